"""Document table normalization and join helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    lit,
    max_by,
    struct,
    to_json,
)

from clusterwatch.functions.columns import quoted
from clusterwatch.workspace import stored

MAX_BROADCAST_NUMBERS = 2_000_000

Model = TypeVar("Model")


def documents(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by ``doc_id``, keeping all columns.

    Rows with a null id are dropped. Among rows that share an id, the one with the bytewise
    greatest text is kept. Text is only shuffled if there are duplicate ids.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    n_rows, n_ids = valid_docs.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return valid_docs
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row)))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a long ``doc_id``, non-null ``text`` and ``extra_columns``, deduplicated by id."""
    return documents(
        docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_columns)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``."""
    return _join_on_doc_id(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``."""
    return _join_on_doc_id(docs, ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(ids.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def broadcast_if_small(
    lookup: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Materialize a numeric lookup table and add a broadcast hint if it is small enough.

    Size is the sum of ``values_per_row``, which defaults to the column count. Larger tables fall
    back to a shuffle join, where materialization lets adaptive query execution split skewed keys.
    """
    lookup = stored(lookup, "lookup")
    values_per_row = (
        lit(len(lookup.columns)) if values_per_row is None else values_per_row
    )
    [n_values] = lookup.agg(F.sum(values_per_row)).first()
    return broadcast(lookup) if (n_values or 0) <= MAX_BROADCAST_NUMBERS else lookup


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a function that rebuilds it in a task.

    Only the fields are broadcast, so executors do not need this package installed.
    """
    model_cls, fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**fields.value)


def apply_edits(
    docs: DataFrame, edits: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    """Left join ``docs`` with ``edits`` on ``doc_id`` and add the columns in ``updates``.

    Each update may reference columns of ``edits`` and replaces any column with the same name. All
    other ``docs`` columns pass through, regardless of their names.
    """
    columns = {name.lower(): docs[quoted(name)] for name in docs.columns}
    columns |= {name: expr.alias(name) for name, expr in updates.items()}
    return docs.join(edits, docs["doc_id"] == edits["doc_id"], "left").select(
        *columns.values()
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so the result can be joined back to ``df`` even under heavy skew.

    Adaptive query execution only splits a skewed key when both sides of the join come directly
    from a shuffle. Returning the key as an aggregate forces an extra shuffle of this small side.
    """
    grouped = df.groupBy(col(key).alias("_key"))
    return grouped.agg(first(key).alias(key), *aggregates).drop("_key")
