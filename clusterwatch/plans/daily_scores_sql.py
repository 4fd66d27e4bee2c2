"""DuckDB reference query for the score table after all days have been upserted."""

from clusterwatch.plans.traffic_sql import SCORED_TRAFFIC_CTES

DAILY_SCORE_UPSERT = f"""{SCORED_TRAFFIC_CTES}
SELECT conn_id, started_at::DATE AS started_date, profile_id, sq_dist,
       coalesce(sq_dist >= threshold, false) AS is_anomaly
FROM scored_live, cutoff
"""
