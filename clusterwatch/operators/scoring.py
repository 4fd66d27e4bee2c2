"""Score batch or streaming DataFrames with a fitted model.

Comparing a row with hundreds of centres is a matrix product. As a SQL expression it would be
interpreted term by term, so it runs on Arrow batches instead. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import StructType

from clusterwatch.operators.geometry import to_matrix
from clusterwatch.operators.ranking import nth_largest


class Flagged(NamedTuple):
    """Scored rows at or above a threshold. The threshold is None if the input was empty."""

    rows: DataFrame
    threshold: float | None

    def with_threshold(self) -> DataFrame:
        return self.rows.withColumn("threshold", lit(self.threshold).cast("double"))


@dataclass(frozen=True)
class Scorer:
    """Maps each row's ``point`` to the ``schema`` columns with a vectorised ``score`` function."""

    point: Column
    schema: str
    score: Callable[[np.ndarray], Sequence[np.ndarray | pa.Array]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the score columns to the DataFrame."""
        return (
            df.withColumn("_scores", self._scores())
            .select("*", "_scores.*")
            .drop("_scores")
        )

    def highest(self, df: DataFrame, n: int) -> Flagged:
        """Flag the top ``n`` rows by the last score column, including ties.

        One pass over only the scores finds the threshold, which is then applied as a filter.
        Nothing is materialised, regardless of the number of ties.
        """
        if n < 1:
            raise ValueError("the number of rows to flag must be at least 1")
        scored_df = self.apply(df)
        [threshold] = nth_largest(scored_df, scored_df.columns[-1], [n])
        return Flagged(
            scored_df.filter(col(scored_df.columns[-1]) >= lit(threshold)), threshold
        )

    def _scores(self) -> Column:
        score = self.score
        schema = StructType.fromDDL(self.schema)

        @arrow_udf(schema)
        def score_points(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for points in batches:
                yield pa.StructArray.from_arrays(score(to_matrix(points)), schema.names)

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
        return score_points.asNondeterministic()(self.point)
