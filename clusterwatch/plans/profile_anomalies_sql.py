"""DuckDB reference queries for the profile-based anomaly detection jobs."""

from clusterwatch.plans.traffic_sql import CONTRIBUTIONS, SCORED_TRAFFIC_CTES

TOP_DISTANCES = f"""{SCORED_TRAFFIC_CTES}
SELECT row_number() OVER (ORDER BY sq_dist DESC, conn_id)::INT AS position,
       conn_id, profile_id, sq_dist
FROM scored_archive QUALIFY position <= 100
"""

ANOMALY_THRESHOLD = f"""{SCORED_TRAFFIC_CTES}
SELECT min(threshold) AS threshold, count(*) AS n_flagged
FROM scored_archive, cutoff WHERE sq_dist >= threshold
"""

FLAG_PROFILE_ANOMALIES = f"""{SCORED_TRAFFIC_CTES}
SELECT * FROM connections
WHERE conn_id IN (SELECT conn_id FROM scored_archive, cutoff WHERE sq_dist >= threshold)
"""

FIRST_ANOMALY = f"{FLAG_PROFILE_ANOMALIES} ORDER BY started_at, conn_id LIMIT 1"

EXPLAIN_ANOMALIES = f"""{SCORED_TRAFFIC_CTES}
SELECT conn_id, feature, profile_id, contribution, contribution / sq_dist AS share
FROM (
    SELECT conn_id, profile_id, sq_dist, unnest({list(CONTRIBUTIONS)}) AS feature,
           unnest([{", ".join(CONTRIBUTIONS.values())}]) AS contribution
    FROM scored_archive r JOIN encoded_profiles p USING (profile_id), scales, cutoff
    WHERE sq_dist >= threshold
)
WHERE contribution > 0
"""

PER_PROFILE_ANOMALIES = f"""{SCORED_TRAFFIC_CTES}
SELECT conn_id, profile_id, count(*) OVER profile AS cluster_size, sq_dist,
       avg(sq_dist) OVER profile + 3 * stddev_samp(sq_dist) OVER profile AS threshold
FROM scored_archive
WINDOW profile AS (PARTITION BY profile_id)
QUALIFY sq_dist > threshold AND sq_dist > min(sq_dist) OVER profile
"""

HOST_ANOMALY_SUMMARY = f"""{SCORED_TRAFFIC_CTES}
SELECT host_id, count(*) AS n, count(*) FILTER (sq_dist >= threshold) AS n_anomalies,
       count(DISTINCT profile_id) AS n_profiles, avg(sq_dist) AS mean_sq_dist,
       max(sq_dist) AS max_sq_dist, first(conn_id ORDER BY sq_dist DESC, conn_id) AS worst_conn_id
FROM scored_archive, cutoff GROUP BY host_id
"""
