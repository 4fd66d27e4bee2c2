"""DuckDB reference queries for the jobs that use stored profiles."""

from clusterwatch.plans.traffic_sql import CONTRIBUTIONS, ENTROPY, SCORED_TRAFFIC_CTES

ASSIGN_NEAREST_PROFILE = (
    f"{SCORED_TRAFFIC_CTES} SELECT conn_id, profile_id, sq_dist FROM scored_archive"
)

PROFILE_LABEL_ENTROPY = f"""{SCORED_TRAFFIC_CTES}
SELECT profile_id, sum(n)::BIGINT AS n, count(*) AS n_labels,
       first(label ORDER BY n DESC, label NULLS LAST) AS top_label, max(n) AS top_n,
       {ENTROPY} AS entropy, sum(n) * {ENTROPY} AS size_times_entropy
FROM (
    SELECT profile_id, label, count(*) AS n, sum(n) OVER (PARTITION BY profile_id) AS total
    FROM scored_archive GROUP BY profile_id, label
)
GROUP BY profile_id
"""

COMPARE_PROFILE_LEVELS = f"""{SCORED_TRAFFIC_CTES},
nearest_per_level AS (
    SELECT level, label, profile_id, {" + ".join(CONTRIBUTIONS.values())} AS sq_dist
    FROM encoded_archive r, scales, encoded_profiles p
    JOIN (SELECT DISTINCT detail_level AS level FROM traffic_profiles) ON detail_level <= level
    QUALIFY row_number() OVER (PARTITION BY level, conn_id ORDER BY sq_dist, profile_id) = 1
)
SELECT level AS detail_level,
       (SELECT count(*) FROM traffic_profiles WHERE detail_level <= level) AS n_profiles,
       count(DISTINCT profile_id) AS n_used, sum(cost) / sum(n) AS mean_cost,
       sum(n * ln(total / n)) / sum(n) AS weighted_entropy
FROM (
    SELECT level, profile_id, count(*) AS n, sum(sq_dist) AS cost,
           sum(n) OVER (PARTITION BY level, profile_id) AS total
    FROM nearest_per_level GROUP BY level, profile_id, label
)
GROUP BY level
"""

PROFILE_EXEMPLARS = f"""{SCORED_TRAFFIC_CTES}
SELECT profile_id,
       row_number() OVER (PARTITION BY profile_id ORDER BY sq_dist, conn_id)::INT AS position,
       conn_id, label, sq_dist
FROM scored_archive QUALIFY position <= 5
"""

LABEL_LIVE_BY_CLUSTER = f"""{SCORED_TRAFFIC_CTES}
SELECT conn_id, profile_id, suggested_label, confidence, label = suggested_label AS agrees
FROM scored_live LEFT JOIN (
    SELECT profile_id, first(label ORDER BY n DESC, label) AS suggested_label,
           max(n) / sum(n) AS confidence
    FROM (SELECT profile_id, label, count(*) AS n FROM scored_archive GROUP BY ALL)
    WHERE label IS NOT NULL
    GROUP BY profile_id
) USING (profile_id)
"""
