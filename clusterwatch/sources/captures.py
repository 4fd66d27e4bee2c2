"""Read and validate capture files: headerless CSV, one record per line, no quoting or trimming.

Lines are read as text and split here. Spark's CSV reader is too lenient to detect malformed
records: it parses ``NaN``, ``1d`` and non-ASCII digits as numbers, and it validates only the
columns that a query references.

Spark treats files whose names start with ``_`` or ``.`` or end with ``._COPYING_`` as incomplete
and ignores them. A byte order mark at the start of a file is skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    split,
    trim,
    url_decode,
    when,
    zip_with,
)

from clusterwatch.functions.columns import typed_array, name_at, quoted
from clusterwatch.sources.small import collect_at_most
from clusterwatch.sources.tables import file_stream

INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Field types from narrowest to widest. Each type can represent all values of the preceding ones.
TYPES = ("INT", "BIGINT", "DOUBLE", "STRING")

# Values matching these patterns are always safe to cast. Longer integers need a range check.
SAFE_CAST_PATTERNS = {
    "INT": r"(?:[+-]?+[0-9]{1,9}+)?+",
    "BIGINT": r"(?:[+-]?+[0-9]{1,18}+)?+",
    "DOUBLE": f"(?:{DECIMAL_PATTERN})?+",
    "STRING": r"[^,]*+",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the capture files at ``path`` into a single ``line`` column."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def stream_lines(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream ``file_name`` and ``line`` from existing and new capture files in a directory.

    A capture is a single file or a directory of part files named ``file_name=<name>.parts``. The
    suffix is optional unless the name is empty or looks like that of an incomplete file.
    """
    lines_df = file_stream(spark, **options).text(input_dir, recursiveFileLookup=True)
    # All names are URI-encoded. Directory names are encoded a second time as partition values.
    path = col("_metadata.file_path")
    parts_pattern = r"/file_name=([^/]*?)(?:\.parts)?/[^/]*+$"
    partition_value = when(
        path.rlike(parts_pattern), _unescape(regexp_extract(path, parts_pattern, 1))
    )
    file_name = coalesce(partition_value, "_metadata.file_name")
    return lines_df.select(
        _unescape(file_name).alias("file_name"), col("value").alias("line")
    )


def validate_lines(lines_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Drop blank lines and add the validation columns ``n_fields``, ``reason`` and ``bad_column``.

    ``reason`` is null for a valid line, otherwise ``field_count`` or ``bad_number``. For
    ``bad_number``, ``bad_column`` names the first field that does not match its declared type.
    """
    n_fields = count_fields()
    field_validity = zip_with(
        split("line", ","),
        typed_array((str(TYPES.index(dtype)) for dtype in types.values()), "int"),
        lambda field, declared_rank: (field == "")
        | (_type_rank(field) <= declared_rank),
    )
    is_safe_to_cast = col("line").rlike(
        _anchor_pattern(",".join(SAFE_CAST_PATTERNS[dtype] for dtype in types.values()))
    )
    # The error is null if valid, empty for a wrong field count, or the first invalid field's name.
    # Fast path: one regex accepts nearly every line, and only the rest are checked field by field.
    validation_error = (
        when(is_safe_to_cast, None)
        .when(n_fields != len(types), "")
        .otherwise(name_at(list(types), array_position(field_validity, False) - 1))
    )
    # Use explode so validation is evaluated once, regardless of downstream filters and projections.
    validated_df = _drop_blank_lines(lines_df).withColumn(
        "_verdict", explode(array(validation_error))
    )
    has_count_mismatch = col("_verdict") == ""
    return validated_df.withColumns(
        {
            "n_fields": when(has_count_mismatch, n_fields).otherwise(len(types)),
            "reason": when(has_count_mismatch, "field_count").when(
                ~has_count_mismatch, "bad_number"
            ),
            "bad_column": nullif("_verdict", lit("")),
        }
    ).drop("_verdict")


def with_parsed_fields(
    lines_df: DataFrame, types: Mapping[str, str], line_col: Column | str = "line"
) -> DataFrame:
    """Add typed columns from lines that match ``types``. Empty fields and null lines yield null."""
    field_exprs = []
    for position, (name, dtype) in enumerate(types.items()):
        raw_expr = f"get(_fields, {position})"
        typed_expr = (
            f"nullif({raw_expr}, '')"
            if dtype == "STRING"
            else f"try_cast({raw_expr} AS {dtype})"
        )
        field_exprs.append(f"{typed_expr} AS {quoted(name)}")
    # Use explode so each line is split once, regardless of downstream filters on the fields.
    split_df = lines_df.withColumn("_fields", explode(array(split(line_col, ","))))
    return split_df.selectExpr("*", *field_exprs).drop("_fields")


def parse_valid_records(lines_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse valid lines into typed columns, dropping malformed lines."""
    valid_df = validate_lines(lines_df, types).filter(col("reason").isNull())
    return with_parsed_fields(valid_df.select("line"), types).drop("line")


def count_fields() -> Column:
    """Return the number of fields in ``line``."""
    return octet_length("line") - octet_length(replace("line", lit(","))) + 1


class InferredColumn(NamedTuple):
    position: int
    column_name: str
    inferred_type: str
    n_empty: int


def infer_field_count(lines_df: DataFrame) -> int | None:
    """Return the most common field count, or None if all lines are blank."""
    field_counts_df = (
        _drop_blank_lines(lines_df).groupBy(count_fields().alias("width")).count()
    )
    most_common = field_counts_df.orderBy(desc("count"), "width").first()
    return most_common and most_common.width


def validate_column_count(
    lines_df: DataFrame, names: Sequence[str], n_columns: int | None = None
) -> int:
    """Return the column count, inferred if omitted. Raise if it differs from ``len(names)``."""
    n_columns = n_columns or infer_field_count(lines_df) or len(names)
    if len(names) != n_columns:
        raise ValueError(
            f"{len(names)} column names were given for {n_columns} columns"
        )
    return n_columns


def infer_columns(
    lines_df: DataFrame, names: Sequence[str], n_columns: int | None = None
) -> list[InferredColumn]:
    """Assign column names by position and infer the narrowest type for each column.

    ``n_columns`` defaults to the most common field count. Lines with a different field count are
    ignored. Raises ``ValueError`` if the number of names does not match the column count.
    """
    n_columns = validate_column_count(lines_df, names, n_columns)
    column_stats_df = (
        lines_df.filter(count_fields() == n_columns)
        .select(posexplode(split("line", ",")).alias("place", "field"))
        # Values are highly repetitive, so aggregate first and classify each distinct value once.
        .groupBy("place", "field")
        .count()
        .groupBy("place")
        .agg(
            F.max(when(col("field") != "", _type_rank(col("field")))),
            F.sum(when(col("field") == "", col("count")).otherwise(0)),
        )
    )
    stats_by_index = {
        index: ("STRING" if rank is None else TYPES[rank], n_empty)
        for index, rank, n_empty in collect_at_most(
            column_stats_df, n_columns, "columns"
        )
    }
    return [
        InferredColumn(index + 1, name, *stats_by_index.get(index, ("STRING", 0)))
        for index, name in enumerate(names)
    ]


def parse_with_inferred_schema(
    lines_df: DataFrame,
    names: Sequence[str],
    keep_as_text: Sequence[str] = (),
    n_columns: int | None = None,
) -> DataFrame:
    """Parse lines into the named columns, using the types from :func:`infer_columns`."""
    columns = infer_columns(lines_df, names, n_columns)
    types = {column.column_name: column.inferred_type for column in columns}
    matching_df = lines_df.filter(count_fields() == len(names)).select("line")
    return with_parsed_fields(
        matching_df, types | dict.fromkeys(keep_as_text, "STRING")
    ).drop("line")


def find_field_count_mismatches(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Return the non-blank lines whose field count differs from ``n_fields``."""
    return _drop_blank_lines(lines_df).filter(count_fields() != n_fields)


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(trim("line") != "")


def _type_rank(field: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that can represent a non-empty field."""
    is_integer = field.rlike(_anchor_pattern(INTEGER_PATTERN))
    return (
        when(is_integer & field.try_cast("int").isNotNull(), TYPES.index("INT"))
        .when(is_integer & field.try_cast("bigint").isNotNull(), TYPES.index("BIGINT"))
        .when(field.rlike(_anchor_pattern(DECIMAL_PATTERN)), TYPES.index("DOUBLE"))
        .otherwise(TYPES.index("STRING"))
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _unescape(text: Column) -> Column:
    """Decode percent-encoding, preserving plus signs, which do not represent spaces in paths."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
