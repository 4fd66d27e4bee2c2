"""Deduplicate chat log snapshots and format them as training text, without Python UDFs.

A service that logs the full history with every reply stores an n-turn conversation up to n times.
Each turn gets a rolling 128-bit hash of the conversation up to that turn. A conversation whose
final hash occurs before the end of another is a prefix of it, and is removed with an anti-join.
Conversations are never compared pairwise, and text is only shuffled to render the retained ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    max_by,
    md5,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from clusterwatch.llm.corpus import text_or_empty
from clusterwatch.workspace import stored

PART_TURNS = 2048
TURN_KEY = ["conv_id", "turn", "digest"]
PREFIX_HASH = ["hash_0", "hash_1"]
LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class Template:
    """Chat template with the delimiters around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame, template: Template = Template(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Render the ``text`` of each conversation that is not a prefix of a longer one.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are only used
    for ordering. Identical conversations are deduplicated to the smallest ``conv_id`` and counted
    in ``n_copies``. Each output row holds ``n_turns`` turns. Conversations with more than
    ``part_turns`` turns are split across rows, indexed by a zero-based ``part``. ``trained_spans``
    holds the zero-based ``start`` and the ``length``, in characters, of each message from the
    trained role, including its closing delimiter.

    Rows with a null ``conv_id`` are dropped, and duplicate rows count once. A null role becomes
    "unknown", null text becomes empty, and a null turn sorts last. Ties on turn number are broken
    by content digest. Text is never truncated or altered, even if it contains the template's
    delimiters. Other columns are ignored, and empty input produces empty output.
    """
    cleaned_turns = _clean_turns(turns)
    retained_keys = deduplicate_prefixes(cleaned_turns.select(TURN_KEY))
    part = floor((col("position") - 1) / part_turns).alias("part")

    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    end_offset = F.sum(length(header) + length(body)).over(part_window)
    span = struct(
        (end_offset - length(body)).alias("start"), length(body).alias("length")
    )
    sorted_turns = sort_array(collect_list(struct("position", "text")))
    return (
        cleaned_turns.join(retained_keys.select("*", part), TURN_KEY)
        .distinct()
        .withColumn("span", when(col("role") == template.trained_role, span))
        .withColumn("text", concat(header, body))
        .groupBy("conv_id", "part", "n_copies")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["text"], "").alias("text"),
            sort_array(collect_list("span")).alias("trained_spans"),
        )
    )


def deduplicate_prefixes(turn_keys: DataFrame) -> DataFrame:
    """Drop conversations that are duplicates or prefixes of another.

    Return the remaining turn keys with their one-based ``position`` and ``n_copies``.
    """
    # Range boundaries are sampled, so materialize the partition ids before anything uses them.
    partitioned = turn_keys.distinct().repartitionByRange(*TURN_KEY)
    partitioned = stored(partitioned.withColumn("range", spark_partition_id()), "turns")
    numbered = _add_running_aggregates(
        partitioned, {"position": lit(1)}, F.sum, lambda a, b: a + b
    )
    turn_hashes = {
        name: xxhash64(lit(name), "position", "digest") for name in PREFIX_HASH
    }
    prefixes = _add_running_aggregates(
        numbered, turn_hashes, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )

    final_hashes = [max_by(name, "position").alias(name) for name in PREFIX_HASH]
    unique_convs = (
        prefixes.groupBy("conv_id")
        .agg(*final_hashes)
        .groupBy(PREFIX_HASH)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        # Stop Spark from pushing the anti-join below the aggregation, where duplicates cause skew.
        .transform(stored, "conversations")
    )
    # XORing out a turn's own hash gives the hash of its parent prefix.
    parents = prefixes.select(
        *(turn_hashes[name].bitwiseXOR(col(name)) for name in PREFIX_HASH)
    )
    retained_convs = unique_convs.join(
        parents.toDF(*PREFIX_HASH).distinct(), PREFIX_HASH, "left_anti"
    )
    retained_turns = prefixes.join(
        retained_convs.select("conv_id", "n_copies"), "conv_id"
    )
    return retained_turns.select(*TURN_KEY, "position", "n_copies")


def _clean_turns(turns: DataFrame) -> DataFrame:
    normalized = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty(),
    )
    return normalized.withColumn("digest", unhex(md5(concat(md5("role"), "text"))))


def _add_running_aggregates(
    turns: DataFrame,
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate of each expression per conversation.

    The identity element of ``agg_fn`` must be zero. Each range partition is aggregated separately
    and then combined with the preceding ones, so a very long conversation does not cause skew.
    """
    segment_key = struct("conv_id", "range").alias("piece")
    carry_window = Window.partitionBy("piece.conv_id").orderBy("piece.range")
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        turns.groupBy(segment_key)
        .agg(*(agg_fn(expr).alias(name) for name, expr in exprs.items()))
        .select(
            "piece",
            *(agg_fn(col(name)).over(carry_window).alias(name) for name in exprs),
        )
        .dropna()
    )
    running_window = Window.partitionBy("piece").orderBy("turn", "digest")
    running_aggs = {
        name: combine_fn(
            agg_fn(expr).over(running_window), coalesce(name, lit(0).cast("long"))
        )
        for name, expr in exprs.items()
    }
    with_carries = turns.select("*", segment_key).join(carries, "piece", "left")
    return stored(with_carries.withColumns(running_aggs).drop("piece"), "turns")
