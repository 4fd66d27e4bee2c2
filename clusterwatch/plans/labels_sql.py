"""DuckDB reference queries for the label reports."""

from clusterwatch.plans.traffic_sql import UNPIVOT_CATEGORIES, ENTROPY, with_family

LABEL_COUNTS = "SELECT label, count(*) AS n FROM connections GROUP BY label"

TOP_LABELS = f"""
SELECT row_number() OVER (ORDER BY n DESC, label NULLS LAST)::INT AS position, label, n
FROM ({LABEL_COUNTS})
QUALIFY position <= 25
"""

ATTACH_ATTACK_FAMILY = (
    f"SELECT conn_id, label, attack, family FROM {with_family('connections')}"
)

UNKNOWN_LABEL_RECORDS = f"""
SELECT conn_id, label FROM {with_family("connections")} c
WHERE NOT EXISTS (SELECT 1 FROM known_labels k WHERE k.label = c.attack)
"""

FAMILY_LABEL_COUNTS = f"""
SELECT CASE grouping(family, attack) WHEN 0 THEN 'attack' WHEN 1 THEN 'family' ELSE 'all' END
           AS level,
       family, attack, count(*) AS n,
       count(*) / nullif((SELECT count(*) FROM connections), 0) AS share
FROM {with_family("connections")}
GROUP BY ROLLUP (family, attack)
"""

LABEL_ENTROPY_BY_CATEGORY = f"""
SELECT feature, value, sum(n)::BIGINT AS n, count(*) AS n_labels, {ENTROPY} AS entropy
FROM (
    SELECT feature, value, count(*) AS n, sum(n) OVER (PARTITION BY feature, value) AS total
    FROM (SELECT {UNPIVOT_CATEGORIES}, label FROM connections)
    GROUP BY feature, value, label
)
GROUP BY feature, value
UNION ALL
SELECT 'all', NULL, coalesce(sum(n), 0)::BIGINT, count(*), {ENTROPY}
FROM (SELECT n, sum(n) OVER () AS total FROM ({LABEL_COUNTS}))
"""
