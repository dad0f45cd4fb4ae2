"""DuckDB SQL equivalents of the movement feed jobs."""

from droveway.queries.sites_sql import IDENTIFIERS_CTES
from droveway.queries.terms_sql import (
    COUNT_COLUMNS_SQL,
    FEED_DATE,
    LOTS_CTE,
    VALID_COUNTS,
    is_blank,
    clean_id,
    to_integer,
    number,
    text,
)
from droveway.vocabulary import (
    COUNT_COLUMNS,
    ENTERPRISE_TYPES,
    SITE_CODE_COLUMNS,
    SITE_TYPES,
)

_CLEAN_IDS = ", ".join(
    f"{clean_id(column)} AS {column}" for column in ("permit_id", *SITE_CODE_COLUMNS)
)

_CELLS_CTE = f"""cells AS (
    SELECT row_id, source_file, unnest({list(COUNT_COLUMNS)}) AS column_name, unnest([{COUNT_COLUMNS_SQL}]) AS cell,
           unnest(range({len(COUNT_COLUMNS)})) AS column_no
    FROM movement_feed)"""

_FEED_CTE = f"""feed AS (
    SELECT row_id, source_file, {_CLEAN_IDS}, {FEED_DATE} AS move_date, lower({text('species')}) AS species,
           upper({text('origin_type')}) AS origin_type, upper({text('dest_type')}) AS dest_type,
           list_sum({VALID_COUNTS})::BIGINT AS heads
    FROM movement_feed)"""

# `ends` has one row per origin or destination with its matched site; `resolved` joins both sites back to the feed row.
RESOLVED_CTES = f"""{IDENTIFIERS_CTES}, {_FEED_CTE},
sides AS (
    SELECT row_id, 'origin' AS side, origin_type AS site_type, origin_sit AS sit, origin_producer AS producer
    FROM feed
    UNION ALL
    SELECT row_id, 'dest', dest_type, dest_sit, dest_producer FROM feed),
candidates AS (
    SELECT row_id, side, 1 AS preference, farm_id, NULL::BIGINT AS enterprise_id, 'sit' AS matched_by
    FROM sides JOIN farm_ids ON kind = 'SIT_CODE' AND code = sit WHERE site_type = 'FARM'
    UNION ALL
    SELECT row_id, side, 2, farm_id, NULL, 'producer'
    FROM sides JOIN farm_ids ON kind = 'PRODUCER_ID' AND code = producer WHERE site_type = 'FARM'
    UNION ALL
    SELECT row_id, side,
           2 * (kind <> 'PRODUCTIONUNIT_ID')::INT + (held.site_type IS DISTINCT FROM sides.site_type)::INT,
           NULL, enterprise_id, CASE WHEN kind = 'PRODUCTIONUNIT_ID' THEN 'unit_id' ELSE 'other_kind' END
    FROM sides JOIN enterprise_ids held ON code = producer WHERE sides.site_type IN {ENTERPRISE_TYPES}),
ends AS (
    SELECT *, coalesce(farm_id, enterprise_id) AS site FROM sides LEFT JOIN candidates USING (row_id, side)
    QUALIFY row_number() OVER (PARTITION BY row_id, side ORDER BY preference, site DESC) = 1),
resolved AS (
    SELECT feed.*, o.site AS origin_site, d.site AS dest_site FROM feed
    JOIN ends o ON o.row_id = feed.row_id AND o.side = 'origin'
    JOIN ends d ON d.row_id = feed.row_id AND d.side = 'dest')"""

CLEAN_IDENTIFIERS = f"SELECT row_id, {_CLEAN_IDS} FROM movement_feed"

PARSE_MOVEMENT_FEED = f"""
WITH {_FEED_CTE}
SELECT * EXCLUDE (species, heads), species, heads IS NOT NULL AS has_counts, coalesce(heads, 0) AS heads FROM feed"""

DETECT_COUNT_COLUMNS = f"""
WITH {_CELLS_CTE}
SELECT source_file, column_name, count({number('cell')}) AS numeric_cells,
       count(*) FILTER (NOT {is_blank('cell')}) - numeric_cells AS other_cells, numeric_cells > 0 AS holds_counts
FROM cells GROUP BY 1, 2"""

HERD_COMPOSITION = f"""
WITH {_CELLS_CTE}
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY column_no))::INT AS position,
       upper(replace(column_name, '_', ' ')) AS label, {to_integer('cell')} AS amount
FROM cells WHERE amount >= 0"""

RESOLVE_ENDPOINTS = f"WITH {RESOLVED_CTES} SELECT row_id, side, site_type, farm_id, enterprise_id, matched_by FROM ends"

ALREADY_LOADED = f"""
WITH {_FEED_CTE},
periods AS (SELECT source_file, min(move_date) AS earliest, max(move_date) AS latest FROM feed GROUP BY 1)
SELECT row_id, source_file, permit_id, count(*) AS stored_copies
FROM feed JOIN periods USING (source_file) JOIN movements USING (permit_id)
WHERE earliest IS NULL OR movements.move_date BETWEEN earliest AND latest GROUP BY 1, 2, 3"""

RESENT_PERMIT_DRIFT = f"""
WITH {RESOLVED_CTES}, {LOTS_CTE},
latest AS (SELECT * FROM lots QUALIFY movement_id = max(movement_id) OVER (PARTITION BY permit_id))
SELECT row_id, permit_id, movement_id,
       concat_ws(',', CASE WHEN resolved.move_date IS DISTINCT FROM latest.move_date THEN 'date' END,
                      CASE WHEN resolved.species IS DISTINCT FROM latest.species THEN 'species' END,
                      CASE WHEN resolved.origin_site IS DISTINCT FROM latest.origin_site THEN 'origin' END,
                      CASE WHEN resolved.dest_site IS DISTINCT FROM latest.dest_site THEN 'dest' END,
                      CASE WHEN coalesce(resolved.heads, 0) <> latest.heads THEN 'heads' END) AS differences
FROM resolved JOIN latest USING (permit_id) WHERE differences <> ''"""

UNRESOLVED_SITE_BACKLOG = f"""
WITH {RESOLVED_CTES},
waiting AS (
    SELECT DISTINCT row_id, site_type,
           CASE WHEN site_type = 'FARM' AND sit IS NOT NULL THEN 'sit' ELSE 'producer' END AS code_kind,
           CASE WHEN code_kind = 'sit' THEN sit ELSE producer END AS code
    FROM ends WHERE site IS NULL AND site_type IN {SITE_TYPES})
SELECT site_type, code_kind, code, count(*) AS blocked_rows, coalesce(sum(heads), 0)::BIGINT AS heads,
       min(move_date) AS first_date, max(move_date) AS last_date
FROM waiting JOIN feed USING (row_id) WHERE code IS NOT NULL GROUP BY 1, 2, 3"""
