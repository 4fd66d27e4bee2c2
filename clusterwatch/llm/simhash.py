"""189-bit SimHash fingerprints and their blocking keys, computed with built-in SQL functions.

A fingerprint is split into six blocks. By the pigeonhole principle, two fingerprints within Hamming
distance five always share a block, and slightly more distant ones often do. Blocks are wide enough
that unrelated texts rarely collide. See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for
Web Crawling", 2007.

In a text as short as one line, changing a word flips far more than five bits. The pigeonhole
principle is therefore applied to the words too: each block masks out a different sixth of them, so
replacing words within that sixth leaves the block unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    expr,
    lit,
    posexplode_outer,
    shiftright,
    size,
    when,
    xxhash64,
)

# A fingerprint is stored as three longs of two blocks each.
PARTS = ("low", "middle", "high")
PART_BITS = 63
BLOCK_MASKS = (2**32 - 1, 2**PART_BITS - 2**32)
N_BLOCKS = len(PARTS) * len(BLOCK_MASKS)
# Each long packs seven per-bit counters (lanes), so one addition replaces seven.
LANE_BITS = 9
LANE_MASK = sum(1 << bit for bit in range(0, PART_BITS, LANE_BITS))
# The largest batch whose counts cannot overflow into a lane's top bit.
BATCH_WORDS = 255


def compute_simhashes(
    df: DataFrame, keys: Sequence[str], words_col: str, quorum: float = 1.0
) -> DataFrame:
    """Return the ``keys``, which must be unique, and fingerprint ``PARTS`` of each row with words.

    A bit is set if it is set in the hashes of more than half of the distinct words that vote on its
    block. ``quorum`` is the minimum fraction of words that vote. Words are deduplicated because the
    most frequent ones would otherwise dominate the fingerprint of every long text.
    """
    n_voters = f"int(greatest(ceil({quorum}BD * n_words), n_words - ceil(n_words / {N_BLOCKS}), 1))"
    exploded = (
        df.select(*keys, array_distinct(words_col).alias("words"))
        .withColumn("n_words", size("words"))
        .withColumn("n_voters", expr(n_voters))
        # With an inner explode, Spark would infer a filter that evaluates the words twice more.
        .select("*", posexplode_outer("words").alias("place", "word"))
        .filter("place IS NOT NULL")
        .withColumn("hash", xxhash64("word"))
    )
    hashed = exploded.withColumns(
        {part: _masked_word_hash(index) for index, part in enumerate(PARTS)}
    )
    common_aggs = F.max("n_voters").alias("n_voters"), F.max("place").alias("place")
    batch_id = expr(f"place div {BATCH_WORDS}")
    batches = hashed.groupBy(*keys, batch_id).agg(
        *common_aggs, *map(_sum_bit_counts, PARTS)
    )

    is_single_batch = col("place") + 1 < BATCH_WORDS
    long_texts = batches.filter(~is_single_batch).groupBy(*keys)
    long_texts = long_texts.agg(
        *common_aggs, *(collect_list(part).alias(part) for part in PARTS)
    )
    long_texts = long_texts.select(*keys, *map(_majority_bits_over_batches, PARTS))
    return (
        batches.filter(is_single_batch)
        .select(*keys, *map(_majority_bits, PARTS))
        .union(long_texts)
    )


def _masked_word_hash(part_index: int) -> Column:
    """Hash a word for one fingerprint part, zeroing the blocks that exclude the word."""
    word_mask = lit(0)
    for block, block_mask in enumerate(BLOCK_MASKS, part_index * len(BLOCK_MASKS)):
        offset = expr(f"place - {block}L * n_voters div {N_BLOCKS - 1}")
        is_excluded = (offset >= 0) & (offset < expr("n_words - n_voters"))
        word_mask = word_mask.bitwiseOR(when(is_excluded, 0).otherwise(block_mask))
    return xxhash64(col("hash").bitwiseXOR(part_index)).bitwiseAND(word_mask)


def _sum_bit_counts(part: str) -> Column:
    sums = (
        expr(f"sum({part} >> {shift} & {LANE_MASK}L)") for shift in range(LANE_BITS)
    )
    return array(*sums).alias(part)


def _majority_bits(part: str) -> Column:
    """Take a per-bit majority vote, biasing each lane so that only a majority sets its top bit."""
    bias = f"({BATCH_WORDS} - (n_voters >> 1)) * {LANE_MASK}L"
    bits = (
        f"(({part}[{shift}] + {bias} >> {LANE_BITS - 1} & {LANE_MASK}L) << {shift})"
        for shift in range(LANE_BITS)
    )
    return expr(" | ".join(bits)).alias(part)


def _majority_bits_over_batches(part: str) -> Column:
    lane = f"batch[bit % {LANE_BITS}] >> (bit - bit % {LANE_BITS}) & {BATCH_WORDS}"
    votes = f"aggregate({part}, 0L, (total, batch) -> total + ({lane}))"
    set_bit = f"(bits, bit) -> bits | bigint(2 * {votes} > n_voters) << bit"
    return expr(f"aggregate(sequence(0, {PART_BITS - 1}), 0L, {set_bit})").alias(part)


def blocks() -> Column:
    """Return an array of a row's fingerprint blocks, each tagged with its index."""
    values = [
        block
        for part in PARTS
        for block in (col(part).bitwiseAND(BLOCK_MASKS[0]), shiftright(part, 32))
    ]
    return array(*(block * N_BLOCKS + index for index, block in enumerate(values)))


def hamming_distance(left_alias: str, right_alias: str) -> Column:
    """Count the bits that differ between the fingerprints on two aliased sides of a join."""
    return sum(
        expr(f"bit_count({left_alias}.{part} ^ {right_alias}.{part})") for part in PARTS
    )
