"""Domain constants: site types, species, identifier kinds and file headers."""

from typing import NamedTuple

SIDES = ("origin", "dest")

# Site types. Only the directory types have a facility list that provides names and coordinates.
DIRECTORY_TYPES = ("COLLECTION_CENTER", "SLAUGHTERHOUSE", "CATTLE_FAIR")
ENTERPRISE_TYPES = (*DIRECTORY_TYPES, "ENTERPRISE")
SITE_TYPES = ("FARM", *ENTERPRISE_TYPES)

# Maps the labels used on permits to canonical site types.
SITE_TYPE_BY_LABEL = {
    "PREDIO": "FARM",
    "CONCENTRACION GANADERA": "COLLECTION_CENTER",
    "PLANTA DE BENEFICIO": "SLAUGHTERHOUSE",
    "FERIA GANADERA": "CATTLE_FAIR",
    "EMPRESA": "ENTERPRISE",
}

# Maps permit keywords to the tracked species; the first match takes precedence.
SPECIES_BY_LABEL = {"bovina": "bovinos", "bufalina": "bufalinos"}
SPECIES = tuple(SPECIES_BY_LABEL.values())

# Sentinel code for an unknown locality.
UNKNOWN_ADM3 = 999999999999

# Identifier kinds in priority order (most reliable first), mapped to their feed columns.
FARM_ID_COLUMNS = {
    "SIT_CODE": "sit_code",
    "PRODUCER_ID": "producer_id",
    "GEOFARMER_ID": "geofarmer_id",
}
UNIT_ID_KIND = "PRODUCTIONUNIT_ID"
ENTERPRISE_ID_COLUMNS = {UNIT_ID_KIND: "unit_id", "LICENSE_ID": "license_id"}
VALUE_CHAIN = "LIVESTOCK"

# Source systems that issue permits.
SOURCES = ("SIGMA", "SINIGAN")
DEFAULT_SOURCE = "SIGMA"


class SourceProfile(NamedTuple):
    """Names of the origin and destination site type columns in a source's permit table."""

    origin_type: str = "origin_type"
    dest_type: str = "dest_type"


SOURCE_PROFILES = {
    "SIGMA": SourceProfile(),
    "SINIGAN": SourceProfile(),
    "otro": SourceProfile("origen", "destino"),
}

# Head-count column headers by sex and age, for cattle, buffalo and pigs. The truncated spellings are intentional.
COUNT_LABELS = (
    "HEMBRAS MENOR DE 3 MESES",
    "HEMBRAS ENTRE 3 A 8 MESES",
    "HEMBRAS DE 8 A 12 MESES",
    "HEMBRAS 1 A 2 ANIOS",
    "HEMBRAS 2 A 3 ANIOS",
    "HEMBRAS DE 3 A 5 ANIOS",
    "HEMBRAS MAYORES DE 5 ANIOS",
    "MACHOS MENOR DE 3 MESES",
    "MACHOS ENTRE 3 A 8 MESES",
    "MACHOS DE 8 A 12 MESES",
    "MACHOS DE 1 A 2 ANIOS",
    "MACHOS DE 2 A 3 ANIOS",
    "MACHOS MAYORES A 3 ANIOS",
    "HEMBRA BUFALINA MENOR DE 3 ME",
    "HEMBRA BUFALINA DE 3 A 8 MESE",
    "HEMBRA BUFALINA ENTRE 8 Y 12",
    "HEMBRA BUFALINA DE 1 A 2 ANIO",
    "HEMBRA BUFALINA DE 2 A 3 ANIO",
    "HEMBRA BUFALINA DE 3 A 5 ANIO",
    "HEMBRA BUFALINA MAYOR DE 5 A",
    "MACHOS BUFALINO MENOR DE 3 ME",
    "MACHOS BUFALINO DE 3 A 8 MESE",
    "MACHOS BUFALINO DE 8 A 12 MES",
    "MACHOS BUFALINO DE 1 A 2 ANIO",
    "MACHOS BUFALINO DE 2 A 3 ANIO",
    "MACHOS BUFALINO MAYORES A 3 A",
    "LACTANTES HASTA 30 DIAS",
    "PRECEBO 31 A 60 DIAS",
    "LEVANTE CEBA 61 A 180 DIAS",
    "HEMBRA REEMPLAZO MENOR DE 8 M",
    "HEMBRA CRIA MAYOR A 8 MESES",
    "MACHO REPRODUCTOR MAYOR DE 6",
)
COUNT_COLUMNS = tuple(label.lower().replace(" ", "_") for label in COUNT_LABELS)

# Required permit file headers, mapped to their column names.
PERMIT_HEADERS = {
    "ANIO": "move_year",
    "MES": "move_month",
    "DIA": "move_day",
    "NUMERO_GUIA": "permit_id",
    "TIPO_ORIGEN": "origin_type",
    "TIPO_DESTINO": "dest_type",
    "CODIGO_SIT_ORIGEN": "origin_sit",
    "CODIGO_SIT_DESTINO": "dest_sit",
    "ID_UNIDAD_PRODUCTORA_ORIGEN": "origin_producer",
    "ID_UNIDAD_PRODUCTORA_DESTINO": "dest_producer",
    "ID_DEPARTAMENTO_ORIGEN": "origin_adm1",
    "ID_MUNICIPIO_ORIGEN": "origin_adm2",
    "ID_VEREDA_ORIGEN": "origin_adm3",
    "ID_DEPARTAMENTO_DESTINO": "dest_adm1",
    "ID_MUNICIPIO_DESTINO": "dest_adm2",
    "ID_VEREDA_DESTINO": "dest_adm3",
    "ESPECIE": "species",
    **dict(zip(COUNT_LABELS, COUNT_COLUMNS)),
}
RAW_PERMIT_COLUMNS = tuple(PERMIT_HEADERS.values())

SITE_CODE_COLUMNS = ("origin_sit", "dest_sit", "origin_producer", "dest_producer")
PLACE_CODE_COLUMNS = (
    "origin_adm1",
    "origin_adm2",
    "origin_adm3",
    "dest_adm1",
    "dest_adm2",
    "dest_adm3",
)
CODE_COLUMNS = (*SITE_CODE_COLUMNS, *PLACE_CODE_COLUMNS)
ID_COLUMNS = ("permit_id", *SITE_CODE_COLUMNS)

# Permit columns after the date parts are combined. Permits that match on all of these are duplicates.
PERMIT_VALUE_COLUMNS = (
    "permit_id",
    "move_date",
    "origin_type",
    "dest_type",
    *CODE_COLUMNS,
    "species",
    *COUNT_COLUMNS,
)

# Path patterns of the CSV files loaded from a feed directory. The extension is case-insensitive only for movements.
FEED_FILE_PATTERNS = {
    "farm": r"^farms/[^/]*(?i:new_farms_to_create)[^/]*\.csv\z",
    "enterprise": r"^enterprise/[^/]*(?i:new_enterprise)[^/]*\.csv\z",
    "movement": r"^movement/[^/]*(?i:movement_data_base[^/]*\.csv)\z",
}

# Feed file headers, mapped to their column names.
FEED_HEADERS = {
    "farm": {"TIPO": "site_type", **FARM_ID_COLUMNS, "ADM3": "adm3"},
    "enterprise": {
        "TIPO": "site_type",
        **ENTERPRISE_ID_COLUMNS,
        "ADM2": "adm2",
        "NOMBRE": "site_name",
        "LATITUD": "lat",
        "LONGITUD": "lon",
    },
    "movement": {
        "EXT_ID": "permit_id",
        "DATE": "move_date",
        "ESPECIE": "species",
        "TIPO_ORIGEN": "origin_type",
        "TIPO_DESTINO": "dest_type",
        "SIT_CODE_ORIGEN": "origin_sit",
        "SIT_CODE_DESTINO": "dest_sit",
        "PRODUCER_ID_ORIGEN": "origin_producer",
        "PRODUCER_ID_DESTINO": "dest_producer",
        **{
            f"{kind}_ORIGEN": f"origin_{column}"
            for kind, column in ENTERPRISE_ID_COLUMNS.items()
        },
        **{
            f"{kind}_DESTINO": f"dest_{column}"
            for kind, column in ENTERPRISE_ID_COLUMNS.items()
        },
    },
}

# Informational headers in movement files. Any other unmapped column is treated as a head count.
DESCRIPTIVE_HEADERS = (
    "NUMERO_GUIA",
    "NOMBRE",
    *(
        name + side
        for name in ("NOMBRE", "GEOFARMER_ID", "ADM1", "ADM2", "ADM3")
        for side in ("_ORIGEN", "_DESTINO")
    ),
)


class DirectoryHeaders(NamedTuple):
    """Accepted header aliases for each column of a facility list, in priority order."""

    unit_id: tuple[str, ...]
    site_name: tuple[str, ...]
    lat: tuple[str, ...] = ("LATITUD",)
    lon: tuple[str, ...] = ("LONGITUD",)


DIRECTORY_HEADERS = {
    "COLLECTION_CENTER": DirectoryHeaders(
        unit_id=("ID_CONCENTRACION", "ID_CC", "ID_CENTRO_ACOPIO", "ID_CONCENTRATION"),
        site_name=(
            "NOMBRE_CONCENTRACION",
            "NOMBRE_CC",
            "NOMBRE",
            "NOMBRE_CENTRO_ACOPIO",
        ),
    ),
    "SLAUGHTERHOUSE": DirectoryHeaders(
        unit_id=("ID_PLANTA_BENEFICIO", "ID_PB", "ID_PLANTA"),
        site_name=("NOMBRE_PLANTA_BENEFICIO", "NOMBRE_PB", "NOMBRE"),
    ),
    "CATTLE_FAIR": DirectoryHeaders(
        unit_id=("ID_FERIA", "ID_CATTLE_FAIR", "ID_CF", "ID_CONCENTRACION", "ID_CC"),
        site_name=(
            "NOMBRE_FERIA",
            "NOMBRE_CATTLE_FAIR",
            "NOMBRE",
            "NOMBRE_CONCENTRACION",
            "NOMBRE_CC",
        ),
    ),
}
