"""DuckDB reference queries for the feature vector jobs."""

from clusterwatch.plans.traffic_sql import NUMERIC_VALUES, TRAFFIC_CTES
from clusterwatch.sources.schema import CATEGORIES, NUMERICS


def _one_hot_sql(category: str, on_value: str) -> str:
    return f"""coalesce((
        SELECT list(if(value = {category}, {on_value}, 0)::DOUBLE ORDER BY value_index)
        FROM vocabulary WHERE feature = '{category}' AND has_indicator), [])"""


def _index(category: str) -> str:
    return f"""(
        SELECT value_index FROM vocabulary WHERE feature = '{category}' AND value = {category})"""


_VECTOR = " || ".join(
    [NUMERIC_VALUES, *(_one_hot_sql(name, "1") for name in CATEGORIES)]
)
_SCALED_NUMERICS = f"[{', '.join(f'{name} * {name}_scale' for name in NUMERICS)}]"
_SCALED_VECTOR = " || ".join(
    [_SCALED_NUMERICS, *(_one_hot_sql(name, "height") for name in CATEGORIES)]
)
_ENCODED_CATEGORIES = ", ".join(
    f"{_index(name)} AS {name}_indexed, {_one_hot_sql(name, '1')} AS {name}_vec"
    for name in CATEGORIES
)

ASSEMBLE_NUMERIC_VECTORS = f"""{TRAFFIC_CTES}
SELECT conn_id, label, {NUMERIC_VALUES} AS features FROM archive
"""

SCALE_NUMERIC_FEATURES = f"""{TRAFFIC_CTES}
SELECT conn_id, {", ".join(f"{name} * {name}_scale AS {name}" for name in NUMERICS)}
FROM archive, scales
"""

INDEX_CATEGORIES = (
    f"{TRAFFIC_CTES} SELECT feature, value, n, value_index FROM vocabulary"
)

ONE_HOT_ENCODE_CATEGORIES = (
    f"{TRAFFIC_CTES} SELECT conn_id, {_ENCODED_CATEGORIES} FROM archive"
)

MIXED_FEATURE_VECTORS = f"""{TRAFFIC_CTES}
SELECT conn_id, {_VECTOR} AS features, {_SCALED_VECTOR} AS scaled_features FROM archive, scales
"""

ENCODE_LIVE_TRAFFIC = f"""{TRAFFIC_CTES}
SELECT conn_id, {_SCALED_VECTOR} AS scaled_features,
       {" + ".join(f"({_index(name)} IS NULL)::INT" for name in CATEGORIES)} AS n_unseen
FROM live, scales
"""
