"""DuckDB SQL equivalents of the movement statistics jobs."""

from droveway.queries.terms_sql import LOTS_CTE

_FARM_PLACES_CTE = """farm_places AS (
    SELECT farm_id, adm3_id, locality.parent_id AS adm2_id, municipality.parent_id AS adm1_id
    FROM farms
    LEFT JOIN admin_units locality ON locality.admin_id = adm3_id
    LEFT JOIN admin_units municipality ON municipality.admin_id = locality.parent_id)"""


def _municipality_expr(side: str) -> str:
    return f"""CASE WHEN {side}_farm_id IS NULL
                    THEN (SELECT adm2_id FROM enterprises WHERE enterprise_id = {side}_enterprise_id)
                    ELSE (SELECT adm2_id FROM farm_places WHERE farm_id = {side}_farm_id) END"""


MOVEMENT_CLASS_TOTALS = f"""
WITH {LOTS_CTE}
SELECT date_trunc('month', move_date)::DATE AS month_start, origin_type, dest_type, species,
       origin_type || ' - ' || dest_type AS movement_class, count(*) AS movements, sum(heads)::BIGINT AS heads,
       count(DISTINCT origin_site) AS senders, count(DISTINCT dest_site) AS receivers
FROM lots GROUP BY 1, 2, 3, 4"""

MUNICIPALITY_FLOWS = f"""
WITH {LOTS_CTE}, {_FARM_PLACES_CTE},
placed AS (
    SELECT year(move_date)::INT AS move_year, {_municipality_expr('origin')} AS origin_adm2_id,
           {_municipality_expr('dest')} AS dest_adm2_id, heads
    FROM lots)
SELECT move_year, origin_adm2_id, dest_adm2_id, count(*) AS movements, sum(heads)::BIGINT AS heads,
       sum(heads) / nullif(sum(sum(heads)) OVER (PARTITION BY move_year, origin_adm2_id), 0) AS outflow_share
FROM placed GROUP BY 1, 2, 3"""

OUTFLOW_BY_ADMIN_LEVEL = f"""
WITH {LOTS_CTE}, {_FARM_PLACES_CTE},
leaving AS (
    SELECT year(move_date)::INT AS move_year, heads, dest_type, origin_farm_id,
           unnest(['locality', 'municipality', 'department', 'country']) AS level,
           unnest([adm3_id, adm2_id, adm1_id, NULL]) AS admin_id
    FROM lots LEFT JOIN farm_places ON farm_id = origin_farm_id
    WHERE move_date IS NOT NULL AND origin_farm_id IS NOT NULL)
SELECT move_year, level, admin_id, count(*) AS movements, sum(heads)::BIGINT AS heads,
       coalesce(sum(heads) FILTER (dest_type = 'SLAUGHTERHOUSE'), 0)::BIGINT AS slaughter_heads,
       count(DISTINCT origin_farm_id) AS farms
FROM leaving GROUP BY 1, 2, 3"""

FARM_HEAD_BALANCE = f"""
WITH {LOTS_CTE},
entries AS (
    SELECT dest_farm_id AS farm_id, move_date, heads AS arriving, 0 AS leaving FROM lots
    UNION ALL
    SELECT origin_farm_id, move_date, 0, heads FROM lots)
SELECT farm_id, date_trunc('month', move_date)::DATE AS month_start,
       sum(arriving)::BIGINT AS heads_in, sum(leaving)::BIGINT AS heads_out,
       (sum(sum(arriving - leaving)) OVER (PARTITION BY farm_id ORDER BY month_start))::BIGINT AS balance
FROM entries WHERE farm_id IS NOT NULL AND move_date IS NOT NULL GROUP BY 1, 2"""

HERD_MIX = """
WITH entries AS (
    SELECT movement_id, year(move_date)::INT AS move_year, dest_type, species, unnest(herd, recursive := true)
    FROM movements)
SELECT move_year, dest_type, species, label, sum(amount)::BIGINT AS heads,
       count(DISTINCT movement_id) AS movements,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY move_year, dest_type, species) AS share
FROM entries WHERE amount > 0 GROUP BY 1, 2, 3, 4"""

TOP_SUPPLIER_FARMS = f"""
WITH {LOTS_CTE},
supplies AS (
    SELECT dest_enterprise_id AS enterprise_id, origin_farm_id AS farm_id, count(*) AS movements,
           sum(heads)::BIGINT AS heads
    FROM lots WHERE origin_farm_id IS NOT NULL AND dest_enterprise_id IS NOT NULL GROUP BY 1, 2)
SELECT enterprise_id,
       (row_number() OVER (PARTITION BY enterprise_id ORDER BY heads DESC, farm_id))::INT AS supplier_rank,
       farm_id, movements, heads, heads / nullif(sum(heads) OVER (PARTITION BY enterprise_id), 0) AS share
FROM supplies QUALIFY supplier_rank <= 10"""

INDIRECT_SUPPLIERS = f"""
WITH {LOTS_CTE},
deliveries AS (
    SELECT origin_farm_id AS via, dest_enterprise_id AS enterprise_id, move_date AS delivered_on FROM movements
    WHERE dest_type = 'SLAUGHTERHOUSE' AND dest_enterprise_id IS NOT NULL AND move_date IS NOT NULL),
qualifying AS (
    SELECT DISTINCT enterprise_id, origin_farm_id AS farm_id, via, movement_id, heads
    FROM lots JOIN deliveries ON via = dest_farm_id
    WHERE origin_farm_id <> via AND delivered_on - move_date BETWEEN 0 AND 365)
SELECT enterprise_id, farm_id, count(DISTINCT via) AS via_farms, sum(heads)::BIGINT AS heads,
       EXISTS (FROM deliveries d WHERE d.via = q.farm_id AND d.enterprise_id = q.enterprise_id) AS also_direct
FROM qualifying q GROUP BY 1, 2"""
