"""DuckDB query that computes host incidents over the full feed."""

from clusterwatch.plans.traffic_sql import SCORED_TRAFFIC_CTES

STREAM_HOST_INCIDENTS = f"""{SCORED_TRAFFIC_CTES}
SELECT host_id, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n,
       max(sq_dist) AS max_sq_dist
FROM (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY host_id ORDER BY started_at) AS incident
    FROM (
        SELECT host_id, started_at, sq_dist,
               started_at - INTERVAL 10 MINUTE
                   > lag(started_at) OVER (PARTITION BY host_id ORDER BY started_at) AS after_gap
        FROM scored_live, cutoff WHERE sq_dist >= threshold AND host_id IS NOT NULL
    )
)
GROUP BY host_id, incident
"""
