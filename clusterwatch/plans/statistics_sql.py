"""DuckDB reference queries for the exact feature statistics."""

from clusterwatch.plans.traffic_sql import UNPIVOT_NUMERICS, NUMERIC_NAMES, TRAFFIC_CTES

NUMERIC_FEATURE_SUMMARY = f"""{TRAFFIC_CTES}
SELECT *, std * std / nullif(sum(std * std) OVER (), 0) AS variance_share
FROM (
    SELECT feature, count(*) AS n, count(*) FILTER (value <> 0) AS n_nonzero,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           if(min_value < max_value, stddev_samp(value), 0) AS std
    FROM (SELECT {UNPIVOT_NUMERICS} FROM archive)
    GROUP BY feature
)
"""

FEATURE_CORRELATIONS = f"""{TRAFFIC_CTES},
cells AS (SELECT conn_id, {UNPIVOT_NUMERICS}, unnest(range(len({NUMERIC_NAMES}))) AS place FROM archive)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
          corr(a.value, b.value), NULL) AS correlation
FROM cells a JOIN cells b ON a.conn_id = b.conn_id AND a.place < b.place
GROUP BY a.feature, b.feature
"""
