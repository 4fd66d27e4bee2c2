"""DuckDB reference queries for the drift reports."""

from clusterwatch.plans.traffic_sql import (
    UNPIVOT_CATEGORIES,
    UNPIVOT_NUMERICS,
    SCORED_TRAFFIC_CTES,
    TRAFFIC_CTES,
)

UNSEEN_CATEGORY_REPORT = f"""{TRAFFIC_CTES}
SELECT feature, value, count(*) AS n, count(DISTINCT host_id) AS n_hosts,
       min(started_at) AS first_seen
FROM (SELECT host_id, started_at, {UNPIVOT_CATEGORIES} FROM live)
ANTI JOIN vocabulary USING (feature, value)
GROUP BY feature, value
"""

FEATURE_DRIFT_REPORT = f"""{TRAFFIC_CTES},
cells AS (
    SELECT true AS is_old, {UNPIVOT_NUMERICS} FROM archive
    UNION ALL SELECT false, {UNPIVOT_NUMERICS} FROM live
),
shares AS (
    SELECT *,
           sum(is_old::INT) OVER up_to / nullif((SELECT count(*) FROM archive), 0) AS old_share,
           sum(1 - is_old::INT) OVER up_to / nullif((SELECT count(*) FROM live), 0) AS new_share,
           if(is_old, value, NULL) AS old_value
    FROM cells WINDOW up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, avg(old_value) AS archive_mean, avg(value) FILTER (NOT is_old) AS live_mean,
       if(min(old_value) < max(old_value),
          (live_mean - archive_mean) / stddev_samp(old_value), NULL) AS scaled_shift,
       max(abs(old_share - new_share)) AS ks_distance
FROM shares GROUP BY feature
"""

CLUSTER_SHARE_DRIFT = f"""{SCORED_TRAFFIC_CTES},
a AS (SELECT profile_id, count(*) AS n, avg(sq_dist) AS cost FROM scored_archive GROUP BY ALL),
l AS (SELECT profile_id, count(*) AS n, avg(sq_dist) AS cost FROM scored_live GROUP BY ALL)
SELECT profile_id, coalesce(a.n, 0) AS archive_n, coalesce(l.n, 0) AS live_n,
       archive_n / sum(a.n) OVER () AS archive_share, live_n / sum(l.n) OVER () AS live_share,
       a.cost AS archive_cost, l.cost AS live_cost
FROM traffic_profiles LEFT JOIN a USING (profile_id) LEFT JOIN l USING (profile_id)
"""
