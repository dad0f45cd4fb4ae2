"""Expected results of the streaming jobs, as DuckDB batch queries over the full tables."""

from droveway.queries.loads_sql import RESOLVED_CTES
from droveway.queries.permits_sql import CURATED_CTES, VALIDATED_CTES
from droveway.queries.sites_sql import ENTERPRISE_HISTORY_CTES
from droveway.queries.terms_sql import LOTS_CTE

STREAM_QUALITY_COUNTS = f"""
WITH {VALIDATED_CTES}
SELECT source_file, date_trunc('month', move_date)::DATE AS month_start,
       count(*) FILTER (verdict = 'kept') AS kept, count(*) FILTER (verdict = 'missing_type') AS missing_type,
       count(*) FILTER (verdict = 'missing_id') AS missing_id
FROM judged GROUP BY 1, 2"""

STREAM_CURATE_PERMITS = f"""
WITH {CURATED_CTES}
SELECT row_id, source_file, permit_id, copies, CASE WHEN versions > 1 THEN 'conflict' ELSE 'movement' END AS status
FROM counted"""

STREAM_LOAD_MOVEMENTS = f"""
WITH {RESOLVED_CTES}
SELECT permit_id, row_id, move_date, origin_site, dest_site, heads
FROM resolved ANTI JOIN movements USING (permit_id)
WHERE permit_id IS NOT NULL AND species IN ('bovinos', 'bufalinos') AND origin_site IS NOT NULL
  AND dest_site IS NOT NULL AND heads IS NOT NULL AND move_date IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY permit_id)"""

STREAM_UPSERT_ENTERPRISES = f"""
WITH {ENTERPRISE_HISTORY_CTES}
SELECT is_new, ref_id, site_type, site_name, adm2_id, lat, lon, row_id AS last_row_id FROM history WHERE is_last"""

STREAM_WEEKLY_ARRIVALS = f"""
WITH {LOTS_CTE}
SELECT dest_enterprise_id AS enterprise_id, date_trunc('week', move_date)::DATE AS week_start, site_name,
       count(*) AS movements, sum(heads)::BIGINT AS heads, max(heads) AS largest_lot
FROM lots LEFT JOIN enterprises ON enterprises.enterprise_id = dest_enterprise_id
WHERE move_date IS NOT NULL AND dest_enterprise_id IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_QUICK_RESALES = f"""
WITH {LOTS_CTE}
SELECT departure.movement_id, departure.origin_farm_id AS farm_id, departure.move_date, count(*) AS arrivals,
       sum(arrival.heads)::BIGINT AS heads_in, min(departure.move_date - arrival.move_date)::INT AS days_held
FROM lots departure JOIN lots arrival ON arrival.dest_farm_id = departure.origin_farm_id
WHERE arrival.movement_id <> departure.movement_id AND departure.move_date - arrival.move_date BETWEEN 0 AND 7
GROUP BY 1, 2, 3"""
