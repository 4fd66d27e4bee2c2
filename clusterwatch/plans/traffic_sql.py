"""Shared inputs for the traffic jobs, as DuckDB common table expressions.

The ``*_sql`` modules contain reference queries that define each job's expected output. They favour
clarity over performance and are intended for validating results on small tables.
"""

from clusterwatch.sources.schema import CATEGORIES, NUMERICS

NUMERIC_NAMES = str(list(NUMERICS))
NUMERIC_VALUES = f"[{', '.join(NUMERICS)}]::DOUBLE[]"
UNPIVOT_NUMERICS = (
    f"unnest({NUMERIC_NAMES}) AS feature, unnest({NUMERIC_VALUES}) AS value"
)
UNPIVOT_CATEGORIES = (
    f"unnest({list(CATEGORIES)}) AS feature, unnest([{', '.join(CATEGORIES)}]) AS value"
)

# Label entropy of a group. Expects one row per label, with its count n and the group's total.
ENTROPY = "coalesce(sum(n / total * ln(total / n)), 0)"

_VALID_ROW_FILTER = " AND ".join(
    [f"isfinite({name}::DOUBLE)" for name in NUMERICS]
    + [f"{name} IS NOT NULL" for name in CATEGORIES]
)
_SCALES = ", ".join(
    f"if(min({name}) < max({name}), 1 / stddev_samp({name}::DOUBLE), 0) AS {name}_scale"
    for name in NUMERICS
)

# Per-feature contributions to the squared distance between an encoded row r and profile p.
CONTRIBUTIONS = {
    **{
        name: f"pow(r.{name} * {name}_scale - p.{name} * {name}_scale, 2)"
        for name in NUMERICS
    },
    **{
        name: f"if(r.{name} = p.{name}, 0, pow(r.{name}_height, 2) + pow(p.{name}_height, 2))"
        for name in CATEGORIES
    },
}


def with_family(table: str) -> str:
    """Build a subquery that adds ``attack`` and ``family`` columns to ``table``."""
    return f"""(
        SELECT *, if(attack = 'normal', 'normal',
                     (SELECT min(family) FROM attack_types a WHERE a.attack = t.attack)) AS family
        FROM (SELECT *, if(label LIKE '%.', label[:-2], label) AS attack FROM {table}) t
    )"""


def _encode_categories_sql(table: str) -> str:
    indicator_scales = ", ".join(
        f"coalesce((SELECT height FROM vocabulary WHERE feature = '{name}' "
        f"AND value = t.{name}), 0) AS {name}_height"
        for name in CATEGORIES
    )
    return f"SELECT *, {indicator_scales} FROM {table} t"


def _assign_profiles_sql(table: str) -> str:
    return f"""
        SELECT r.*, nearest.profile_id, nearest.sq_dist
        FROM {table} r JOIN (
            SELECT conn_id, profile_id, {" + ".join(CONTRIBUTIONS.values())} AS sq_dist
            FROM {table} r, encoded_profiles p, scales
            QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY sq_dist, profile_id) = 1
        ) nearest USING (conn_id)"""


TRAFFIC_CTES = f"""
WITH archive AS (SELECT * FROM connections WHERE {_VALID_ROW_FILTER}),
live AS (SELECT DISTINCT * FROM live_connections WHERE {_VALID_ROW_FILTER}),
scales AS (SELECT {_SCALES} FROM archive),
vocabulary AS (
    SELECT feature, value, n, value_index, value_index < n_values - 1 AS has_indicator,
           if(has_indicator, sqrt(total * (total - 1) / (n * (total - n))), 0) AS height
    FROM (
        SELECT feature, value, count(*) AS n,
               (row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1)::INT
                   AS value_index,
               count(*) OVER (PARTITION BY feature) AS n_values,
               sum(n) OVER (PARTITION BY feature) AS total
        FROM (SELECT {UNPIVOT_CATEGORIES} FROM archive)
        GROUP BY feature, value
    )
)"""

SCORED_TRAFFIC_CTES = f"""{TRAFFIC_CTES},
encoded_profiles AS ({_encode_categories_sql("traffic_profiles")}),
encoded_archive AS ({_encode_categories_sql("archive")}),
encoded_live AS ({_encode_categories_sql("live")}),
scored_archive AS ({_assign_profiles_sql("encoded_archive")}),
scored_live AS ({_assign_profiles_sql("encoded_live")}),
cutoff AS (
    SELECT min(sq_dist) AS threshold
    FROM (SELECT sq_dist FROM scored_archive ORDER BY sq_dist DESC LIMIT 100)
)"""
