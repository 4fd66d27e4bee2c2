"""Tests for feature encoding and scaling."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql.functions import concat, lit

from clusterwatch.limits import MAX_DIMENSIONS
from clusterwatch.operators.features import FeatureSpace, FeatureSpec
from clusterwatch.plans.traffic import MIXED_SPEC, archive
from clusterwatch.sources.small import create_small_df
from clusterwatch.workspace import setting
from tests.comparing import assert_close

SCHEMA = "x INT, same DOUBLE, kind STRING, only STRING"
SPEC = FeatureSpec(("x", "same"), ("kind", "only"))


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (1, 0.1, "b", "z"),
        (2, 0.1, "a", "z"),
        (3, 0.1, "c", "z"),
        (6, 0.1, "c", "z"),
    ]
    return create_small_df(spark, values, SCHEMA)


@pytest.fixture(scope="module")
def space(rows):
    return FeatureSpace.fit(rows, SPEC)


def vectors(rows, space):
    return [row[0] for row in rows.select(space.vector()).collect()]


def test_one_hot_encoding_orders_by_frequency_and_drops_last_category(rows, space):
    assert [name for name, _ in space.dimensions] == ["x", "same", "kind=c", "kind=a"]
    expected = [[1, 0.1, 0, 0], [2, 0.1, 0, 1], [3, 0.1, 1, 0], [6, 0.1, 1, 0]]
    assert vectors(rows, space.unscaled()) == expected


def test_scales_to_unit_std_and_zeroes_constant_features(rows, space):
    scaled = np.array(vectors(rows, space))
    assert_close(scaled.std(axis=0, ddof=1), [1, 0, 1, 1])
    assert scaled[:, 0] == pytest.approx([0.4629, 0.9258, 1.3887, 2.7775], abs=1e-4)
    assert not scaled[:, 1].any()


def test_encodes_unseen_categories_and_zero_variance_features_as_zero(spark, space):
    assert vectors(create_small_df(spark, [(0, 9.0, "new", "y")], SCHEMA), space) == [
        [0, 0, 0, 0]
    ]


def test_feature_space_save_load_round_trip(spark, space, tmp_path):
    space.save(spark, f"{tmp_path}/space")
    assert FeatureSpace.load(spark, f"{tmp_path}/space") == space


def test_std_is_numerically_stable_with_large_mean(spark):
    df = create_small_df(spark, [(2_000_000_000 + n,) for n in (1, 2, 3)], "x INT")
    assert FeatureSpace.fit(df, FeatureSpec(("x",))).summaries[
        "x"
    ].std == pytest.approx(1)


def test_rejects_high_cardinality_categorical_feature(spark, rows):
    with setting(spark, MAX_DIMENSIONS, "4"), pytest.raises(
        ValueError, match=MAX_DIMENSIONS
    ):
        FeatureSpace.fit(rows, SPEC)
    assert spark.conf.get(MAX_DIMENSIONS, None) is None


def test_hash_lookup_encodes_large_vocabulary(spark):
    names = sorted(f"sérvice {i}" for i in range(1000))
    df = create_small_df(spark, zip([*names, "unseen", None]), "kind STRING")
    space = FeatureSpace.fit(df.filter("kind != 'unseen'"), FeatureSpec((), ("kind",)))
    codes = dict(df.select("kind", space.code("kind")).collect())
    assert codes == {name: code for code, name in enumerate(names)} | {
        "unseen": -1,
        None: None,
    }


def test_excluding_infers_features_from_remaining_columns(spark):
    schema = "id INT, a STRING, b DOUBLE, d DATE"
    df = create_small_df(spark, [(1, "a", 2.0, date(2025, 1, 1))], schema)
    assert FeatureSpec.excluding(df, ["id", "d"]) == FeatureSpec(("b",), ("a",))
    with pytest.raises(ValueError, match="neither numbers nor strings: d"):
        FeatureSpec.excluding(df, ["id"])


def test_vectors_match_mllib_pipeline(spark, stored_tables):
    df = archive(spark, str(stored_tables / "sf0.001"))
    cat_cols = list(MIXED_SPEC.categories)
    # MLlib's encoder rejects empty strings. Adding a common prefix preserves the sort order.
    df = df.withColumns({col: concat(lit("="), col) for col in cat_cols})
    index_cols = [f"{col}_index" for col in cat_cols]
    ohe_cols = [f"{col}_hot" for col in cat_cols]
    stages = [
        StringIndexer(inputCols=cat_cols, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols),
        VectorAssembler(
            inputCols=[*MIXED_SPEC.numerics, *ohe_cols], outputCol="assembled"
        ),
        StandardScaler(inputCol="assembled", outputCol="expected", withMean=False),
    ]
    transformed_df = Pipeline(stages=stages).fit(df).transform(df)
    pairs = transformed_df.select(
        FeatureSpace.fit(df, MIXED_SPEC).vector(), "expected"
    ).collect()
    assert_close(
        [actual for actual, _ in pairs], [expected.toArray() for _, expected in pairs]
    )
