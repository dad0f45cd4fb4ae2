"""Shared DuckDB SQL expressions for cleaning and parsing values, used by the cross-check queries."""

from droveway.vocabulary import COUNT_COLUMNS, SITE_TYPE_BY_LABEL

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"

HEAD_COUNT = "coalesce(list_sum([entry.amount FOR entry IN herd]), 0)::BIGINT"

# Stored movements with their head count and their origin and destination site IDs.
LOTS_CTE = f"""lots AS (
    SELECT *, {HEAD_COUNT} AS heads,
           coalesce(origin_farm_id, origin_enterprise_id) AS origin_site,
           coalesce(dest_farm_id, dest_enterprise_id) AS dest_site
    FROM movements)"""


def trim(value: str) -> str:
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def is_blank(value: str) -> str:
    return f"coalesce(lower({trim(value)}) IN ('', 'nan', 'none', 'null'), true)"


def text(value: str) -> str:
    return f"CASE WHEN NOT {is_blank(value)} THEN {trim(value)} END"


def fold(value: str) -> str:
    return f"CASE WHEN NOT {is_blank(value)} THEN replace(strip_accents(lower({value})), chr(160), ' ') END"


def number(value: str) -> str:
    return f"TRY_CAST(regexp_extract({trim(value)}, '^{_NUMBER_PATTERN}$') AS DECIMAL(38, 20))"


def to_integer(value: str) -> str:
    return f"trunc({number(value)})::BIGINT"


def clean_id(value: str) -> str:
    return rf"""CASE WHEN {number(value)} IS NOT NULL AND regexp_matches({trim(value)}, '\.0$|[eE]')
                     THEN rtrim(rtrim({number(value)}::VARCHAR, '0'), '.') ELSE {text(value)} END"""


def parse_coordinate(value: str) -> str:
    stripped = rf"regexp_replace({trim(value)}, '[ ''\x{{a0}}]', '', 'g')"
    normalized = f"""CASE WHEN regexp_matches({stripped}, ',[^.]*$') THEN replace(replace({stripped}, '.', ''), ',', '.')
                       ELSE replace({stripped}, ',', '') END"""
    return f"CASE WHEN {number(normalized)} IS NOT NULL THEN TRY_CAST({normalized} AS DOUBLE) END"


def site_type(value: str) -> str:
    normalized = f"upper({trim(fold(value))})"
    when_clauses = " ".join(
        f"WHEN '{label}' THEN '{type_name}'"
        for label, type_name in SITE_TYPE_BY_LABEL.items()
    )
    return f"CASE {normalized} {when_clauses} ELSE {normalized} END"


def _parse_date(value: str, pattern: str, date_format: str) -> str:
    return (
        f"try_strptime(regexp_extract({value}, '^{pattern}$'), '{date_format}')::DATE"
    )


def _parse_iso_date(value: str) -> str:
    return _parse_date(value, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")


PERMIT_DATE = _parse_iso_date(
    f"{trim('move_year')} || '-' || {trim('move_month')} || '-' || {trim('move_day')}"
)
FEED_DATE = f"""coalesce({_parse_iso_date(trim('move_date'))},
                         {_parse_date(trim('move_date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}', '%d/%m/%Y')})"""
FILE_YEAR = (
    "coalesce(nullif(regexp_extract(source_file, '20[0-9][0-9]'), ''), 'unknown')"
)
COUNT_COLUMNS_SQL = ", ".join(COUNT_COLUMNS)
VALID_COUNTS = f"[n FOR n IN [{to_integer('cell')} FOR cell IN [{COUNT_COLUMNS_SQL}] IF cell IS NOT NULL] IF n >= 0]"

# Admin unit lookup, deduplicated by level and integer code, keeping the highest admin_id.
PLACES_CTE = f"""places AS (
    SELECT admin_level, {to_integer('code')} AS place_code, admin_id, parent_id FROM admin_units
    QUALIFY row_number() OVER (PARTITION BY admin_level, place_code ORDER BY admin_id DESC) = 1)"""
