"""DuckDB SQL reference queries for the estimation jobs whose results are exact."""

from droveway.queries.terms_sql import clean_id, site_type

HEAVY_DESTINATIONS = f"""
WITH named AS (
    SELECT {site_type('dest_type')} AS dest_type, {clean_id('dest_producer')} AS dest_producer FROM permits)
SELECT dest_type, dest_producer, count(*) AS permits, (sum(count(*)) OVER ())::BIGINT AS all_permits
FROM named WHERE dest_type IS NOT NULL AND dest_producer IS NOT NULL
GROUP BY 1, 2 QUALIFY 200 * count(*) >= all_permits"""
