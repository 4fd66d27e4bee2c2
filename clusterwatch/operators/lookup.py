"""Join a large DataFrame with skewed join keys to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
N_SALTS = 64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a batch or streaming ``df`` to ``lookup_df`` using an inner join or any left join.

    A small lookup table is broadcast. A large one is replicated for a salted join, so that the
    rows of a hot key are still spread over many tasks.
    """
    head = lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(head) <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES:
        broadcast_df = lookup_df.sparkSession.createDataFrame(head, lookup_df.schema)
        return df.join(broadcast(broadcast_df), list(on), how)

    salted_df = df.withColumn("_salt", pmod(F.hash("*"), lit(N_SALTS)))
    exploded_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(N_SALTS - 1)))
    )
    return salted_df.join(exploded_df, [*on, "_salt"], how).drop("_salt")
