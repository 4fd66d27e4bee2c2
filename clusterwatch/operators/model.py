"""A clustering model for scoring DataFrames: a feature space, centres and their cluster ids."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    forall,
    lit,
    posexplode,
    size,
    zip_with,
)

from clusterwatch.functions.columns import typed_array, name_at, quoted
from clusterwatch.limits import MAX_COORDINATES, limit
from clusterwatch.operators import kmeans
from clusterwatch.operators.features import FeatureSpace, FeatureSpec
from clusterwatch.operators.geometry import Centres, Layout
from clusterwatch.operators.kmeans import (
    DEFAULT_SEED,
    THOROUGH_STOPPING_RULE,
    StoppingRule,
)
from clusterwatch.operators.points import (
    PointSet,
    build_distinct_entries,
    entry_sparsity_key,
    build_row_entries,
)
from clusterwatch.operators.sampling import build_coreset, neighbourhoods
from clusterwatch.operators.scoring import Flagged, Scorer
from clusterwatch.sources.small import collect_at_most, create_small_df


def cache_points(
    rows: DataFrame, space: FeatureSpace, n_models: int = 1
) -> AbstractContextManager[PointSet]:
    """Cache the distinct points of the rows that ``space`` was fitted on, weighted by row count."""
    entries = build_distinct_entries(rows, space.point(), space.spec.columns)
    arrange = partial(neighbourhoods, space.layout)
    sort_key = entry_sparsity_key(space.layout)
    return PointSet.cached(
        entries, space.n_rows, n_models, shuffled=True, arrange=arrange, order=sort_key
    )


@contextmanager
def feature_points(
    rows: DataFrame, spec: FeatureSpec, n_models: int = 1
) -> Iterator[tuple[FeatureSpace, PointSet]]:
    """Fit the feature space on valid rows and keep their points cached until the context exits.

    A small table is spread over more tasks when more models share each pass.
    """
    space = FeatureSpace.fit(rows, spec)
    with cache_points(rows, space, n_models) as points:
        yield space, points


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Fitted or stored centres. ``ids`` are sorted ascending, so ties go to the lowest id."""

    space: FeatureSpace
    centroids: np.ndarray
    ids: np.ndarray
    id_column: str = "cluster"

    def __post_init__(self) -> None:
        if self.centroids.size > (max_size := limit(MAX_COORDINATES)):
            raise ValueError(
                f"more than {max_size:,} centre coordinates; see {MAX_COORDINATES}"
            )

    @classmethod
    def numbered(cls, space: FeatureSpace, centres: Centres) -> ClusterModel:
        """Create a model with sequential cluster ids starting at 0."""
        return cls(space, centres.vectors, np.arange(len(centres), dtype=np.int32))

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        spec: FeatureSpec,
        k: int,
        rule: StoppingRule = THOROUGH_STOPPING_RULE,
        seed: int = DEFAULT_SEED,
    ) -> ClusterModel:
        """Fit the encoding, the scaling and k-means on valid rows."""
        with feature_points(rows, spec) as (space, points):
            [centres] = kmeans.fit(points, space.layout, [k], rule, seed)
        return cls.numbered(space, centres)

    @classmethod
    def fit_on_sample(
        cls,
        rows: DataFrame,
        id_column: str,
        spec: FeatureSpec,
        k: int,
        sample_size: int,
        seed: int = DEFAULT_SEED,
    ) -> ClusterModel:
        """Fit the encoding and scaling on all rows, and k-means on a weighted sample of them.

        This takes two scans and shuffles no rows. Sampling is keyed on the unique ``id_column``.
        """
        space = FeatureSpace.fit(rows, spec)
        points = PointSet.once(build_row_entries(rows, space.point(), id_column))
        sample = build_coreset(points, space, sample_size, seed)
        return cls.numbered(
            space,
            kmeans.fit_block(sample, space.layout, k, THOROUGH_STOPPING_RULE, seed),
        )

    @classmethod
    def from_table(
        cls, space: FeatureSpace, centres_df: DataFrame, id_column: str
    ) -> ClusterModel:
        """Load centres from rows of raw features, encoding and scaling them like any other row."""
        encoded_df = centres_df.select(id_column, space.point())
        max_rows = limit(MAX_COORDINATES) // space.layout.width
        records = sorted(
            collect_at_most(encoded_df, max_rows, f"centres; see {MAX_COORDINATES}")
        )
        points = np.array([point for _, point in records]).reshape(
            -1, len(space.spec.columns)
        )
        ids = np.array([centre_id for centre_id, _ in records], np.int64)
        return cls(space, space.layout.vectors(points), ids, id_column)

    @property
    def centres(self) -> Centres:
        return Centres(self.space.layout, self.centroids)

    @property
    def id_type(self) -> str:
        return "INT" if self.ids.dtype == np.int32 else "BIGINT"

    def moved_to(self, centroids: np.ndarray) -> ClusterModel:
        """Return a copy of the model with the given centroids and the same cluster ids."""
        return ClusterModel(self.space, centroids, self.ids, self.id_column)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the id of each valid row's nearest centre and ``sq_dist``, its squared distance."""
        return self._scorer().apply(self._assignable(rows))

    def assign_incomplete(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but accept any row and ignore its missing features."""
        return self._scorer(complete=False).apply(self._assignable(rows))

    def farthest(self, rows: DataFrame, n: int) -> Flagged:
        """Flag the ``n`` rows farthest from their assigned centres, including ties."""
        return self._scorer().highest(self._assignable(rows), n)

    def centroid_table(
        self, spark: SparkSession, sizes: np.ndarray | None = None
    ) -> DataFrame:
        """Return one row per centre: its id, its size ``n`` if given, and its ``centroid``."""
        columns = {f"{self.id_column} {self.id_type}": self.ids}
        if sizes is not None:
            columns["n BIGINT"] = sizes
        columns["centroid ARRAY<DOUBLE>"] = self.centroids
        return create_small_df(spark, zip(*columns.values()), ", ".join(columns))

    def with_centroid(self, assigned_df: DataFrame) -> DataFrame:
        """Add the ``centroid`` of each row's assigned cluster using a broadcast join."""
        centroids_df = broadcast(self.centroid_table(assigned_df.sparkSession))
        joined_df = assigned_df.join(centroids_df, self.id_column, "left")
        return joined_df.select(assigned_df["*"], "centroid")

    def explain(self, assigned_df: DataFrame) -> DataFrame:
        """Explode each row's squared distance into positive ``contribution`` values by feature."""
        layout = self.space.layout
        sq_diffs = zip_with(
            self.space.vector(), "centroid", lambda a, b: (a - b) * (a - b)
        )
        per_category = typed_array(
            f"aggregate(slice(_squares, {span.start + 1}, {len(scales)}), 0D, (a, b) -> a + b)"
            for span, scales in zip(layout.spans, layout.heights)
        )
        per_feature = concat(F.slice("_squares", 1, layout.n_numerics), per_category)
        return (
            self.with_centroid(assigned_df)
            .withColumn("_squares", sq_diffs)
            .select("*", posexplode(per_feature).alias("_place", "contribution"))
            .filter(col("contribution") > 0)
            .withColumn("feature", name_at(self.space.spec.columns, "_place"))
            .drop("centroid", "_squares", "_place")
        )

    def _assignable(self, rows: DataFrame) -> DataFrame:
        return rows if len(self.ids) else rows.filter(lit(False))

    def _scorer(self, complete: bool = True) -> Scorer:
        assign = self.centres.assign if complete else self.centres.assign_incomplete
        ids = self.ids

        def score_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            index, sq_dist = assign(points)
            return ids[index], sq_dist

        point_col = self.space.point() if complete else self.space.incomplete_point()
        return Scorer(
            point_col, f"{self.id_column} {self.id_type}, sq_dist DOUBLE", score_points
        )


def fit_with_sizes(
    rows: DataFrame, spec: FeatureSpec, k: int, seed: int = DEFAULT_SEED
) -> tuple[ClusterModel, np.ndarray]:
    """Like :meth:`ClusterModel.fit`, but also return the row count of each cluster."""
    with feature_points(rows, spec) as (space, points):
        [centres] = kmeans.fit(points, space.layout, [k], seed=seed)
        sizes = kmeans.evaluate_models(points, {0: centres})[0].sizes
    return ClusterModel.numbered(space, centres), sizes


def cluster_vectors(
    rows: DataFrame, column: str, n_dims: int, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster an array column without encoding or scaling, and add ``cluster`` and ``sq_dist``.

    Rows are dropped if the array's length is not ``n_dims`` or it has a null or non-finite value.
    """
    vector = col(quoted(column)).cast("array<double>")
    all_finite = forall(vector, lambda value: F.abs(value) < np.inf)
    valid_df = rows.filter((size(vector) == n_dims) & all_finite)
    entries = build_distinct_entries(valid_df, vector, [column])
    with PointSet.cached(entries, rows.count(), shuffled=True) as points:
        [centres] = kmeans.fit(points, Layout(n_dims), [k], seed=seed)
    return Scorer(vector, "cluster INT, sq_dist DOUBLE", centres.assign).apply(valid_df)
