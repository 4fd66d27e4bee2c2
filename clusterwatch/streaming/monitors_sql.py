"""DuckDB queries for the streaming monitors' expected results over the full feed."""

from clusterwatch.plans.traffic_sql import (
    UNPIVOT_NUMERICS,
    SCORED_TRAFFIC_CTES,
    TRAFFIC_CTES,
    with_family,
)

STREAM_HOURLY_FAMILY_COUNTS = f"""
SELECT date_trunc('hour', started_at) AS hour_start, family, count(DISTINCT conn_id) AS n
FROM {with_family("live_connections")}
GROUP BY ALL
"""

STREAM_CLUSTER_WINDOWS = f"""{SCORED_TRAFFIC_CTES}
SELECT date_trunc('hour', started_at) - to_hours(hours_before) AS window_start, profile_id,
       count(*) AS n, avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist
FROM (SELECT *, unnest([0, 1]) AS hours_before FROM scored_live)
GROUP BY ALL
"""

STREAM_SCALING_STATISTICS = f"""{TRAFFIC_CTES}
SELECT feature, count(*) AS n, avg(value) AS mean_value,
       if(min(value) < max(value), stddev_samp(value), 0) AS std
FROM (SELECT {UNPIVOT_NUMERICS} FROM live)
GROUP BY feature
"""
