"""DuckDB SQL equivalents of the farm and enterprise jobs."""

from droveway.queries.terms_sql import (
    PLACES_CTE,
    clean_id,
    parse_coordinate,
    fold,
    to_integer,
    text,
)
from droveway.vocabulary import DIRECTORY_TYPES, ENTERPRISE_TYPES, UNKNOWN_ADM3


def _held(table: str, columns: str) -> str:
    return f"""SELECT DISTINCT {columns}, entry.kind AS kind, {clean_id('entry.code')} AS code
               FROM (SELECT *, unnest(ext_ids) AS entry FROM {table})
               WHERE kind IS NOT NULL AND code IS NOT NULL"""


# External identifiers of the registered farms and enterprises.
IDENTIFIERS_CTES = f"""farm_ids AS ({_held('farms', 'farm_id')}),
enterprise_ids AS ({_held('enterprises', 'enterprise_id, site_type')})"""

PARSE_COORDINATES = f"SELECT row_id, {parse_coordinate('lat')} AS lat, {parse_coordinate('lon')} AS lon FROM enterprise_feed"

FARM_ID_INDEX = f"""
WITH {IDENTIFIERS_CTES} SELECT kind, code, max(farm_id) AS farm_id, count(*) AS holders FROM farm_ids GROUP BY 1, 2"""

ENTERPRISE_ID_INDEX = f"""
WITH {IDENTIFIERS_CTES}
SELECT lookup_type, kind, code, enterprise_id, site_type IS NOT DISTINCT FROM lookup_type AS own_type
FROM (SELECT *, unnest({list(ENTERPRISE_TYPES)}) AS lookup_type FROM enterprise_ids)
QUALIFY row_number() OVER (PARTITION BY lookup_type, kind, code ORDER BY own_type DESC, enterprise_id DESC) = 1"""

_NEW_FARMS_CTES = f"""{IDENTIFIERS_CTES},
mentions AS (
    SELECT row_id, source_file, {clean_id('sit_code')} AS sit_code, {clean_id('producer_id')} AS producer_id,
           {clean_id('adm3')} AS adm3
    FROM farm_feed),
unmatched AS (
    SELECT * FROM mentions
    WHERE NOT EXISTS (FROM farm_ids WHERE kind = 'SIT_CODE' AND code = sit_code)
      AND NOT EXISTS (FROM farm_ids WHERE kind = 'PRODUCER_ID' AND code = producer_id)),
first_by_sit AS (
    SELECT * FROM unmatched QUALIFY sit_code IS NULL OR row_id = min(row_id) OVER (PARTITION BY sit_code)),
new_farms AS (
    SELECT row_id, sit_code, producer_id, adm3 FROM first_by_sit
    QUALIFY producer_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY producer_id))"""

RECONCILE_FARMS = f"WITH {_NEW_FARMS_CTES} SELECT * FROM new_farms"

FARM_MATCH_REPORT = f"""
WITH {_NEW_FARMS_CTES}
SELECT count(*) AS mentions, count(*) - count(unmatched.row_id) AS matched,
       coalesce(100 * avg((unmatched.row_id IS NULL)::INT), 0) AS percent_matched,
       count(unmatched.row_id) AS new_mentions, (SELECT count(*) FROM new_farms) AS new_farms,
       count(*) FILTER (mentions.adm3 = '{UNKNOWN_ADM3}') AS unknown_adm3
FROM mentions LEFT JOIN unmatched ON unmatched.row_id = mentions.row_id"""

FARMS_OUTSIDE_CATALOG = f"""
WITH {_NEW_FARMS_CTES}, {PLACES_CTE}
SELECT * FROM new_farms
WHERE adm3 IS NOT NULL AND NOT EXISTS (FROM places WHERE admin_level = 3 AND place_code = {to_integer('adm3')})"""

UNKNOWN_ADM3_FARMS = f"""
WITH {_NEW_FARMS_CTES} SELECT * EXCLUDE (adm3) FROM mentions WHERE adm3 = '{UNKNOWN_ADM3}'"""

_VALUE_COLUMNS = ("site_type", "site_name", "adm2_id", "lat", "lon")
_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {column} IS DISTINCT FROM lag({column}) OVER earlier THEN '{column}' END"
    for column in _VALUE_COLUMNS
)

# Change history per enterprise: its stored values, if any, followed by the matching feed rows.
ENTERPRISE_HISTORY_CTES = f"""{IDENTIFIERS_CTES}, {PLACES_CTE},
cleaned AS (
    SELECT row_id, upper({text('site_type')}) AS given_type, {clean_id('unit_id')} AS unit_id,
           {text('site_name')} AS site_name, admin_id AS adm2_id,
           {parse_coordinate('lat')} AS lat, {parse_coordinate('lon')} AS lon
    FROM enterprise_feed LEFT JOIN places ON admin_level = 2 AND place_code = {to_integer('adm2')}),
checked AS (
    SELECT *, CASE WHEN given_type IN {DIRECTORY_TYPES} THEN given_type ELSE 'ENTERPRISE' END AS site_type,
           CASE WHEN adm2_id IS NULL THEN 'unknown_adm2' WHEN unit_id IS NULL THEN 'no_identifier'
                WHEN site_name IS NULL THEN 'no_name' WHEN given_type IS NULL THEN 'no_type' END AS rejection
    FROM cleaned),
reaching AS (
    SELECT *, (SELECT enterprise_id FROM enterprise_ids held
               WHERE kind = 'PRODUCTIONUNIT_ID' AND code = checked.unit_id
               ORDER BY held.site_type IS DISTINCT FROM checked.site_type, enterprise_id DESC LIMIT 1) AS stored_id
    FROM checked WHERE rejection IS NULL),
states AS (
    SELECT stored_id IS NULL AS is_new,
           coalesce(stored_id, min(row_id) OVER (PARTITION BY site_type, unit_id)) AS ref_id,
           row_id, {', '.join(_VALUE_COLUMNS)}
    FROM reaching
    UNION ALL
    SELECT false, enterprise_id, NULL, site_type, site_name, adm2_id,
           CASE WHEN NOT isnan(lat) THEN lat END, CASE WHEN NOT isnan(lon) THEN lon END
    FROM enterprises),
history AS (
    SELECT *, lead(true) OVER earlier IS NULL AS is_last,
           CASE WHEN row_number() OVER earlier > 1 THEN nullif(concat_ws(',', {_CHANGED_FIELDS}), '') END AS changed_fields
    FROM states WINDOW earlier AS (PARTITION BY is_new, ref_id ORDER BY row_id NULLS FIRST))"""

UPSERT_ENTERPRISES = f"""
WITH {ENTERPRISE_HISTORY_CTES}
SELECT is_new, ref_id, {', '.join(_VALUE_COLUMNS)},
       count(changed_fields) OVER (PARTITION BY is_new, ref_id) > 0 AS changed
FROM history QUALIFY is_last"""

ENTERPRISE_UPSERT_OUTCOMES = f"""
WITH {ENTERPRISE_HISTORY_CTES}
SELECT row_id,
       CASE WHEN rejection IS NOT NULL THEN rejection WHEN is_new AND ref_id = row_id THEN 'created'
            WHEN changed_fields IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS outcome,
       changed_fields, is_new, ref_id
FROM checked LEFT JOIN history USING (row_id)"""


def _site_problems(entity: str, admin_level: int) -> str:
    return f"""
SELECT '{entity}' AS entity, {entity}_id AS entity_id, 'unknown_place' AS problem FROM {entity}s
WHERE NOT EXISTS (FROM admin_units WHERE admin_level = {admin_level} AND admin_id = adm{admin_level}_id)
UNION
SELECT '{entity}', {entity}_id, 'no_identifier' FROM {entity}s ANTI JOIN {entity}_ids USING ({entity}_id)
UNION
SELECT '{entity}', {entity}_id, 'shared_identifier' FROM {entity}_ids
QUALIFY count(*) OVER (PARTITION BY kind, code) > 1"""


def _dangling_references_sql(side: str) -> str:
    return f"""
SELECT 'movement', movement_id, 'unknown_{side}' FROM movements
WHERE (CASE WHEN {side}_type = 'FARM' THEN {side}_farm_id IN (SELECT farm_id FROM farms)
            ELSE {side}_enterprise_id IN (SELECT enterprise_id FROM enterprises) END) IS NOT TRUE"""


REGISTRY_INTEGRITY = f"""
WITH {IDENTIFIERS_CTES}
{_site_problems('farm', 3)} UNION {_site_problems('enterprise', 2)}
UNION {_dangling_references_sql('origin')} UNION {_dangling_references_sql('dest')}
UNION SELECT 'movement', movement_id, 'undated' FROM movements WHERE move_date IS NULL
UNION SELECT 'movement', movement_id, 'repeated_permit' FROM movements
      QUALIFY movement_id > min(movement_id) OVER (PARTITION BY permit_id)"""

SIMILAR_ENTERPRISE_NAMES = f"""
WITH named AS (
    SELECT enterprise_id, adm2_id, trim(regexp_replace({fold('site_name')}, '[^a-z0-9]+', ' ', 'g')) AS words
    FROM enterprises),
sets AS (
    SELECT *, list_distinct([substring(words, i, 3) FOR i IN range(1, length(words) - 1)]) AS grams
    FROM named WHERE length(words) >= 3)
SELECT a.enterprise_id AS left_id, b.enterprise_id AS right_id,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM sets a JOIN sets b ON a.adm2_id = b.adm2_id AND a.enterprise_id < b.enterprise_id
WHERE similarity >= 0.7"""
