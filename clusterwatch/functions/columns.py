"""Helpers for expressions over many columns.

Wide expressions are built as SQL strings: Spark parses a string in one call, whereas the Column
API makes several JVM calls per term.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def string_literal(value: str) -> str:
    """Format a string as a hex SQL literal, which avoids escaping and variable substitution."""
    return f"string(X'{value.encode().hex()}')"


def typed_array(expressions: Iterable[str], element_type: str = "double") -> Column:
    """Build an array from SQL expressions, with the given element type even when empty."""
    elements = ", ".join(f"cast({expr} AS {element_type})" for expr in expressions)
    return F.expr(f"array({elements})").cast(f"array<{element_type}>")


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Return the name at a zero-based index, or null if the index is out of bounds."""
    return get(typed_array(map(string_literal, names), "string"), index)
