"""DuckDB SQL equivalents of the permit jobs."""

from droveway.queries.terms_sql import (
    COUNT_COLUMNS_SQL,
    FILE_YEAR,
    PERMIT_DATE,
    PLACES_CTE,
    VALID_COUNTS,
    is_blank,
    fold,
    to_integer,
    number,
    site_type,
    text,
)
from droveway.vocabulary import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    PERMIT_VALUE_COLUMNS,
    UNKNOWN_ADM3,
)

_VALUE_COLUMNS = ", ".join(PERMIT_VALUE_COLUMNS)
_SPECIES = f"""CASE WHEN {fold('species')} LIKE '%bovina%' THEN 'bovinos'
                    WHEN {fold('species')} LIKE '%bufalina%' THEN 'bufalinos' ELSE {fold('species')} END"""
_NORMALIZED_COUNTS = ", ".join(
    f"{fold(column)} AS {column}" for column in COUNT_COLUMNS
)
_INTEGER_CODES = ", ".join(
    f"coalesce({to_integer(column)}, {UNKNOWN_ADM3 if column.endswith('adm3') else 'NULL'}) AS {column}"
    for column in CODE_COLUMNS
)

# Standardize every permit and assign its quality verdict.
VALIDATED_CTES = f"""typed AS (
    SELECT row_id, source_file, {FILE_YEAR} AS file_year, {text(fold('permit_id'))} AS permit_id,
           {PERMIT_DATE} AS move_date,
           {site_type('origin_type')} AS origin_type, {site_type('dest_type')} AS dest_type,
           {_INTEGER_CODES}, {_SPECIES} AS species, {_NORMALIZED_COUNTS},
           NOT ({is_blank('origin_sit')} AND {is_blank('origin_producer')}) AS origin_has_id,
           NOT ({is_blank('dest_sit')} AND {is_blank('dest_producer')}) AS dest_has_id,
           NOT ({is_blank('origin_producer')} OR {is_blank('dest_producer')}) AS both_have_producer
    FROM permits),
judged AS (
    SELECT *, CASE WHEN origin_type IS NULL OR dest_type IS NULL THEN 'missing_type'
                   WHEN CASE WHEN origin_type = 'FARM' AND dest_type = 'FARM' THEN origin_has_id AND dest_has_id
                             WHEN origin_type = 'FARM' THEN origin_has_id
                             WHEN dest_type = 'FARM' THEN dest_has_id
                             ELSE both_have_producer END THEN 'kept'
                   ELSE 'missing_id' END AS verdict
    FROM typed)"""

# Deduplicate within each file, keeping the first row, then split into conflicts and curated movements.
CURATED_CTES = f"""{VALIDATED_CTES},
firsts AS (
    SELECT *, count(*) OVER same AS copies FROM judged
    WHERE verdict = 'kept' AND species IN ('bovinos', 'bufalinos')
    WINDOW same AS (PARTITION BY source_file, {_VALUE_COLUMNS})
    QUALIFY row_id = min(row_id) OVER same),
counted AS (SELECT *, count(permit_id) OVER (PARTITION BY source_file, permit_id) AS versions FROM firsts),
conflicts AS (SELECT * FROM counted WHERE versions > 1),
curated AS (SELECT * FROM counted WHERE versions <= 1)"""

_MENTIONS_CTES = f"""{CURATED_CTES},
sides AS (
    SELECT row_id, 'origin' AS side, source_file, file_year, origin_type AS site_type, origin_sit AS sit_code,
           origin_producer AS producer_id, origin_adm2 AS adm2, origin_adm3 AS adm3
    FROM curated
    UNION ALL
    SELECT row_id, 'dest', source_file, file_year, dest_type, dest_sit, dest_producer, dest_adm2, dest_adm3
    FROM curated),
farm_mentions AS (
    SELECT row_id, side, source_file, file_year, sit_code, producer_id, adm3 FROM sides WHERE site_type = 'FARM'
    QUALIFY coalesce(sit_code, producer_id) IS NULL OR 1 = row_number() OVER (
        PARTITION BY source_file, sit_code IS NULL, coalesce(sit_code, producer_id) ORDER BY side DESC, row_id)),
enterprise_mentions AS (
    SELECT row_id, side, source_file, file_year, site_type, producer_id AS unit_id, adm2
    FROM sides WHERE site_type <> 'FARM')"""

STANDARDIZE_PERMITS = f"""
SELECT row_id, source_file, {FILE_YEAR} AS file_year, {fold('permit_id')} AS permit_id,
       {PERMIT_DATE} AS move_date,
       {', '.join(f'{fold(column)} AS {column}' for column in ('origin_type', 'dest_type', *CODE_COLUMNS))},
       {_SPECIES} AS species, {_NORMALIZED_COUNTS}
FROM permits"""

COERCE_CODES = f"""
SELECT row_id, {_INTEGER_CODES},
       len([1 FOR cell IN [{', '.join(CODE_COLUMNS)}] IF NOT {is_blank('cell')} AND {number('cell')} IS NULL])::INT
           AS lost_codes
FROM permits"""

QUALITY_CONTROL_PERMITS = f"WITH {VALIDATED_CTES} SELECT row_id, source_file, origin_type, dest_type, verdict FROM judged"

QUALITY_REPORT = f"""
WITH {VALIDATED_CTES}
SELECT source_file, origin_type, dest_type, origin_type || ' - ' || dest_type AS combination,
       count(*) AS total_records,
       count(*) FILTER (verdict = 'missing_id') AS records_removed,
       count(*) FILTER (verdict = 'kept') AS records_used,
       floor(10000 * records_removed / total_records + 0.5) / 100 AS percent_removed
FROM judged WHERE verdict <> 'missing_type' GROUP BY 1, 2, 3"""

CURATE_MOVEMENTS = f"WITH {CURATED_CTES} SELECT row_id, source_file, file_year, {_VALUE_COLUMNS} FROM curated"

QUARANTINE_CONFLICTS = f"""
WITH {CURATED_CTES} SELECT row_id, source_file, file_year, permit_id, versions, copies FROM conflicts"""

EXTRACT_FARM_MENTIONS = f"WITH {_MENTIONS_CTES} SELECT * FROM farm_mentions"

EXTRACT_ENTERPRISE_MENTIONS = f"WITH {_MENTIONS_CTES} SELECT * FROM enterprise_mentions"

_DISPOSITIONS_CTE = f"""fates AS (
    SELECT source_file, origin_adm1, permit_id, {COUNT_COLUMNS_SQL},
           CASE WHEN verdict <> 'kept' THEN verdict
                WHEN species IS NULL OR species NOT IN ('bovinos', 'bufalinos') THEN 'other_species'
                WHEN row_id IN (SELECT row_id FROM curated) THEN 'movement'
                WHEN row_id IN (SELECT row_id FROM conflicts) THEN 'conflict'
                ELSE 'copy' END AS fate
    FROM judged)"""

CURATION_REPORT = f"""
WITH {_MENTIONS_CTES}, {_DISPOSITIONS_CTE}
SELECT source_file,
       count(*) FILTER (fate NOT LIKE 'missing%') AS valid_permits,
       count(*) FILTER (fate = 'other_species') AS other_species,
       count(*) FILTER (fate = 'copy') AS copies_removed,
       count(*) FILTER (fate = 'conflict') AS conflict_rows,
       count(DISTINCT permit_id) FILTER (fate = 'conflict') AS conflict_ids,
       count(*) FILTER (fate = 'movement') AS movements,
       (SELECT count(*) FROM farm_mentions m WHERE m.source_file = fates.source_file) AS farm_mentions,
       (SELECT count(*) FROM enterprise_mentions m WHERE m.source_file = fates.source_file) AS enterprise_mentions
FROM fates GROUP BY source_file"""

PERMIT_LOSS_BY_DEPARTMENT = f"""
WITH {CURATED_CTES}, {_DISPOSITIONS_CTE}
SELECT origin_adm1, fate, count(*) AS permits, coalesce(sum(list_sum({VALID_COUNTS})), 0)::BIGINT AS heads,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_adm1) AS share
FROM fates GROUP BY 1, 2"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in PERMIT_VALUE_COLUMNS
)

CONFLICT_FIELDS = f"""
WITH {CURATED_CTES},
compared AS (SELECT source_file, [{_DIFFERING_FIELDS}] AS fields FROM conflicts GROUP BY source_file, permit_id)
SELECT source_file, field, count(*) AS conflicts, count(*) FILTER (list_count(fields) = 1) AS sole_cause
FROM (SELECT *, unnest(fields) AS field FROM compared) WHERE field IS NOT NULL GROUP BY 1, 2"""

CROSS_FILE_REPEATS = f"""
WITH {CURATED_CTES}
SELECT permit_id, count(DISTINCT source_file) AS files, count(DISTINCT ({_VALUE_COLUMNS})) AS versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM curated WHERE permit_id IS NOT NULL GROUP BY 1 HAVING files > 1"""

LATE_PERMITS = f"""
WITH dated AS (SELECT source_file, {FILE_YEAR} AS file_year, {PERMIT_DATE} AS move_date FROM permits)
SELECT source_file,
       CASE WHEN move_date IS NULL THEN 'undated'
            WHEN file_year = 'unknown' THEN 'no_file_year'
            WHEN year(move_date) < TRY_CAST(file_year AS INT) THEN 'late'
            WHEN year(move_date) > TRY_CAST(file_year AS INT) THEN 'ahead'
            ELSE 'in_year' END AS timing,
       count(*) AS permits, min(move_date) AS earliest, max(move_date) AS latest
FROM dated GROUP BY 1, 2"""

ADMIN_CODE_CHECK = f"""
WITH {PLACES_CTE},
sides AS (
    SELECT source_file, side, {to_integer('a')} AS adm1, {to_integer('b')} AS adm2, {to_integer('c')} AS adm3
    FROM (SELECT source_file, 'origin', origin_adm1, origin_adm2, origin_adm3 FROM permits
          UNION ALL
          SELECT source_file, 'dest', dest_adm1, dest_adm2, dest_adm3 FROM permits) t(source_file, side, a, b, c))
SELECT source_file, side,
       CASE WHEN one.admin_id IS NULL THEN 'unknown_adm1'
            WHEN two.admin_id IS NULL THEN 'unknown_adm2'
            WHEN two.parent_id IS DISTINCT FROM one.admin_id THEN 'adm2_outside_adm1'
            WHEN adm3 IS NULL THEN 'missing_adm3'
            WHEN three.admin_id IS NULL THEN 'unknown_adm3'
            WHEN three.parent_id IS DISTINCT FROM two.admin_id THEN 'adm3_outside_adm2'
            ELSE 'consistent' END AS verdict,
       count(*) AS permits
FROM sides
LEFT JOIN places one ON one.admin_level = 1 AND one.place_code = adm1
LEFT JOIN places two ON two.admin_level = 2 AND two.place_code = adm2
LEFT JOIN places three ON three.admin_level = 3 AND three.place_code = adm3
GROUP BY 1, 2, 3"""

RECOVER_UNKNOWN_ADM3 = f"""
WITH {_MENTIONS_CTES}, {PLACES_CTE},
farm_sides AS (SELECT * FROM sides WHERE site_type = 'FARM' AND sit_code IS NOT NULL),
polls AS (
    SELECT sit_code, adm3 AS suggested_adm3, count(*) AS votes,
           (sum(count(*)) OVER (PARTITION BY sit_code))::BIGINT AS all_votes
    FROM farm_sides JOIN places ON admin_level = 3 AND place_code = adm3 WHERE adm3 <> {UNKNOWN_ADM3}
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY sit_code ORDER BY count(*) DESC, adm3) = 1)
SELECT row_id, side, sit_code, suggested_adm3, coalesce(votes, 0) AS votes, coalesce(all_votes, 0) AS all_votes
FROM farm_sides LEFT JOIN polls USING (sit_code) WHERE adm3 = {UNKNOWN_ADM3}"""
