"""DuckDB queries for the exact detection quality metrics."""

from clusterwatch.plans.traffic_sql import SCORED_TRAFFIC_CTES, with_family

THRESHOLD_PRECISION_RECALL = f"""{SCORED_TRAFFIC_CTES},
judged AS (
    SELECT sq_dist, row_number() OVER (ORDER BY sq_dist DESC) AS place,
           attack = 'normal' AS is_normal,
           NOT is_normal AND attack IN (SELECT attack FROM attack_types) AS is_attack
    FROM {with_family("scored_archive")}
),
budgets AS (
    SELECT top_n, (SELECT min(sq_dist) FROM judged WHERE place <= top_n) AS threshold
    FROM (SELECT unnest([10, 100, 1000, 10000]) AS top_n)
)
SELECT top_n, threshold, count(sq_dist) AS n_flagged,
       count(*) FILTER (is_attack) AS n_attacks, count(*) FILTER (is_normal) AS n_normal,
       n_attacks / nullif(n_attacks + n_normal, 0) AS precision,
       n_attacks / nullif((SELECT count(*) FROM judged WHERE is_attack), 0) AS recall
FROM budgets LEFT JOIN judged ON sq_dist >= threshold
GROUP BY top_n, threshold
"""

DETECTOR_AUC_BY_FAMILY = f"""{SCORED_TRAFFIC_CTES},
judged AS {with_family("scored_archive")},
normal AS (SELECT sq_dist FROM judged WHERE attack = 'normal')
SELECT family, count(*) AS n_attacks, (SELECT count(*) FROM normal) AS n_normal,
       avg((SELECT avg(sign(a.sq_dist - n.sq_dist) + 1) / 2 FROM normal n)) AS auc
FROM judged a WHERE attack <> 'normal' AND family IS NOT NULL
GROUP BY family
"""
