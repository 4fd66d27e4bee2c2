"""Feature vector assembly: category indexing, one-hot encoding and scaling.

Fitting takes a single scan. The transform is a plain column expression, so it works the same on
training data, new batches and streams.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    avg,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    transform,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType, StringType

from clusterwatch.functions.columns import (
    typed_array,
    double_literal,
    quoted,
    string_literal,
)
from clusterwatch.limits import MAX_DIMENSIONS, limit
from clusterwatch.operators.geometry import Layout
from clusterwatch.sources.small import collect_at_most, create_small_df

# Category values are hashed into buckets of about this size, so each lookup scans one bucket.
VALUES_PER_BUCKET = 64


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns, and whether to scale each dimension to unit standard deviation."""

    numerics: tuple[str, ...]
    categories: tuple[str, ...] = ()
    scaled: bool = True

    @classmethod
    def excluding(
        cls, df: DataFrame, excluded_cols: Iterable[str], scaled: bool = True
    ) -> FeatureSpec:
        """Use all columns except ``excluded_cols``, in schema order. Strings are categorical."""
        fields = df.drop(*excluded_cols).schema.fields
        numeric_cols = tuple(
            f.name for f in fields if isinstance(f.dataType, NumericType)
        )
        categorical_cols = tuple(
            f.name for f in fields if isinstance(f.dataType, StringType)
        )
        if unsupported := [
            f.name for f in fields if f.name not in numeric_cols + categorical_cols
        ]:
            raise ValueError(f"neither numbers nor strings: {', '.join(unsupported)}")
        return cls(numeric_cols, categorical_cols, scaled)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numerics + self.categories


@dataclass(frozen=True)
class NumericSummary:
    """Summary statistics for a numeric column.

    ``std`` is the sample standard deviation (divisor n - 1), and exactly 0 for a constant column.
    """

    n_nonzero: int = 0
    minimum: float = 0.0
    maximum: float = 0.0
    mean: float = 0.0
    std: float = 0.0

    @classmethod
    def with_zeros(cls, nonzero: Row, n_rows: int) -> NumericSummary:
        """Build a summary from the non-zero values' statistics, treating all other rows as 0."""
        n_zero = n_rows - nonzero.n
        extremes = [nonzero.low, nonzero.high] + [0.0] * (n_zero > 0)
        minimum, maximum = min(extremes), max(extremes)
        if minimum == maximum:
            return cls(nonzero.n, minimum, maximum, minimum, 0.0)
        sum_sq_dev = nonzero.n * (
            nonzero.variance + nonzero.mean * nonzero.mean * n_zero / n_rows
        )
        mean = nonzero.mean * nonzero.n / n_rows
        return cls(
            nonzero.n, minimum, maximum, mean, math.sqrt(sum_sq_dev / (n_rows - 1))
        )


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted feature encoder and scaler.

    A vector holds the numeric features followed by the one-hot encoded categories. Values are
    ordered by descending frequency, with ties broken bytewise. The last value and unseen values
    encode as all zeros. Scaling divides every dimension, including indicators, by its standard
    deviation without centring, so rare values get large weights. Constant dimensions scale to 0.
    """

    spec: FeatureSpec
    n_rows: int
    summaries: dict[str, NumericSummary]
    value_counts: dict[str, dict[str, int]]

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> FeatureSpace:
        """Fit the feature space on ``df``. All features must be non-null and finite."""
        description = f"feature dimensions; see {MAX_DIMENSIONS}"
        stats = collect_at_most(
            _aggregate_feature_stats(df, spec), limit(MAX_DIMENSIONS), description
        )
        n_rows = sum(row.n for row in stats if row.pos == len(spec.columns))
        summaries = dict.fromkeys(spec.numerics, NumericSummary())
        value_counts = {name: {} for name in spec.categories}
        for row in sorted(stats, key=lambda row: (-row.n, row.value.encode())):
            if row.pos < len(spec.numerics):
                summaries[spec.columns[row.pos]] = NumericSummary.with_zeros(
                    row, n_rows
                )
            elif row.pos < len(spec.columns):
                value_counts[spec.columns[row.pos]][row.value] = row.n
        return cls(spec, n_rows, summaries, value_counts)

    @cached_property
    def dimensions(self) -> list[tuple[str, NumericSummary]]:
        """Name and unscaled statistics of each dimension. Indicators are named ``column=value``."""
        dimensions = list(self.summaries.items())
        n = self.n_rows
        for name, counts in self.value_counts.items():
            for value, count in list(counts.items())[:-1]:
                std = math.sqrt(count * (n - count) / (n * (n - 1)))
                summary = NumericSummary(count, 0.0, 1.0, count / n, std)
                dimensions.append((f"{name}={value}", summary))
        return dimensions

    @cached_property
    def scales(self) -> np.ndarray:
        """The scale factor for each dimension."""
        if not self.spec.scaled:
            return np.ones(len(self.dimensions))
        return np.array(
            [1 / summary.std if summary.std else 0.0 for _, summary in self.dimensions]
        )

    @cached_property
    def layout(self) -> Layout:
        sizes = [max(len(counts) - 1, 0) for counts in self.value_counts.values()]
        scale_groups = np.split(self.scales, np.cumsum([len(self.summaries), *sizes]))
        return Layout(len(self.summaries), tuple(scale_groups[1:-1]))

    @property
    def mean_vector(self) -> np.ndarray:
        return self.scales * [summary.mean for _, summary in self.dimensions]

    @property
    def total_scatter(self) -> float:
        """The training rows' total squared distance to their mean (the k-means cost for k = 1)."""
        scaled_stds = self.scales * [summary.std for _, summary in self.dimensions]
        return float(np.square(scaled_stds).sum()) * max(self.n_rows - 1, 0)

    def unscaled(self) -> FeatureSpace:
        """Return the same encoding with scaling disabled."""
        spec = FeatureSpec(self.spec.numerics, self.spec.categories, scaled=False)
        return FeatureSpace(spec, self.n_rows, self.summaries, self.value_counts)

    def code(self, category_col: str) -> Column:
        """Return the category index: 0 for the most frequent value, -1 for an unseen value."""
        return expr(self._code_sql(category_col))

    def indicators(self, category_col: str) -> Column:
        """Return the one-hot encoding of a categorical column, with scale factors applied."""
        scales = self.layout.heights[self.spec.categories.index(category_col)]
        code = self.code(category_col)
        scale = get(typed_array(map(double_literal, scales)), code)
        padding = array_repeat(lit(0.0), len(scales) - 1)
        all_zeros = array_repeat(lit(0.0), len(scales))
        return when(scale.isNull(), all_zeros).otherwise(
            array_insert(padding, code + 1, scale)
        )

    def vector(self) -> Column:
        """Return the dense feature vector as an array column."""
        return concat(
            typed_array(self._numerics_sql()),
            *map(self.indicators, self.spec.categories),
        )

    def point(self) -> Column:
        """Return the compact representation: numeric features followed by category codes."""
        return typed_array(
            [*self._numerics_sql(), *map(self._code_sql, self.spec.categories)]
        )

    def incomplete_point(self) -> Column:
        """Return :meth:`point` with null and non-finite features replaced by NaN."""
        return transform(
            self.point(),
            lambda value: when(F.abs(value) < math.inf, value).otherwise(math.nan),
        )

    def _numerics_sql(self) -> list[str]:
        return [
            f"{quoted(name)} * {double_literal(scale)}"
            for name, scale in zip(self.spec.numerics, self.scales)
        ]

    def _code_sql(self, category_col: str) -> str:
        values = self.value_counts[category_col]
        column = quoted(category_col)
        buckets = [[] for _ in range(len(values) // VALUES_PER_BUCKET or 1)]
        for code, value in enumerate(values):
            buckets[zlib.crc32(value.encode()) % len(buckets)] += [
                string_literal(value),
                str(code),
            ]
        maps = [
            f"cast(map({', '.join(entries)}) AS map<string, int>)"
            for entries in buckets
        ]
        bucket_map = (
            f"array({', '.join(maps)})[int(crc32(binary({column})) % {len(maps)})]"
        )
        lookup_map = bucket_map if len(maps) > 1 else maps[0]
        return f"if({column} IS NULL, NULL, coalesce(try_element_at({lookup_map}, {column}), -1))"

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureSpace:
        data = json.loads(text)
        summaries = {
            name: NumericSummary(**value) for name, value in data["summaries"].items()
        }
        value_counts = data["value_counts"]
        spec = FeatureSpec(
            tuple(summaries), tuple(value_counts), data["spec"]["scaled"]
        )
        return cls(spec, data["n_rows"], summaries, value_counts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature space as JSON to a new directory."""
        create_small_df(spark, [(self.to_json(),)], "value STRING").write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSpace:
        return cls.from_json(spark.read.text(path).first().value)


def _aggregate_feature_stats(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Aggregate numeric moments, category value counts and, at the last position, the row count.

    Most counters are 0 in most rows, so filtering out zeros avoids most of the aggregation work.
    """
    agg_inputs = typed_array(
        [*map(quoted, spec.numerics), *["1"] * (len(spec.categories) + 1)]
    )
    when_clauses = " ".join(
        f"WHEN {spec.columns.index(name)} THEN {quoted(name)}"
        for name in spec.categories
    )
    category_value = (
        expr(f"CASE _pos {when_clauses} ELSE '' END") if when_clauses else lit("")
    )
    return (
        df.select("*", posexplode(agg_inputs).alias("_pos", "_amount"))
        .filter("_amount != 0")
        .groupBy(col("_pos").alias("pos"), category_value.alias("value"))
        .agg(
            F.count("*").alias("n"),
            avg("_amount").alias("mean"),
            var_pop("_amount").alias("variance"),
            F.min("_amount").alias("low"),
            F.max("_amount").alias("high"),
        )
    )
