"""Data quality checks for whether rows can be converted to feature vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    expr,
    isnan,
    size,
    transform,
    when,
)

from clusterwatch.functions.columns import typed_array, name_at, quoted

FLOATING_TYPES = ("float", "double")


def is_usable(df: DataFrame, features: Sequence[str]) -> Column:
    """Check that all features are non-null and finite. Never null, so safe to negate."""
    dtypes = dict(df.dtypes)
    not_null_checks = [f"{quoted(name)} IS NOT NULL" for name in features]
    # Spark orders NaN above infinity, so one comparison rules out both.
    finite_checks = [
        f"abs({quoted(name)}) < double('inf')"
        for name in features
        if dtypes[name] in FLOATING_TYPES
    ]
    return expr(" AND ".join(not_null_checks + finite_checks))


def usable_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows whose features are all non-null and finite."""
    return df.filter(is_usable(df, features))


def unusable_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows that :func:`usable_rows` filters out."""
    return df.filter(~is_usable(df, features))


def diagnose_unusable(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return unusable rows with an ``n_bad`` count, the ``first_bad`` feature and its ``problem``."""
    dtypes = dict(df.dtypes)
    values = typed_array(
        f"length({quoted(name)})" if dtypes[name] == "string" else quoted(name)
        for name in features
    )

    def classify_problem(value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(isnan(value), "nan")
            .when(F.abs(value) == math.inf, "infinite")
        )

    problems = array_compact("_problems")
    return (
        unusable_rows(df, features)
        .withColumn("_problems", transform(values, classify_problem))
        .withColumns(
            {
                "n_bad": size(problems),
                "first_bad": name_at(
                    features, array_position("_problems", problems[0]) - 1
                ),
                "problem": problems[0],
            }
        )
        .drop("_problems")
    )
