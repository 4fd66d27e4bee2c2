"""Column expressions for class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log, nullif, regexp_replace

NORMAL = "normal"


def attack_name(label: Column | str) -> Column:
    """Strip one trailing dot from the label, without normalizing case, whitespace or Unicode."""
    return regexp_replace(label, r"\.\z", "")


def entropy(count: Column | str) -> Column:
    """Aggregate a group with one row per class into its Shannon entropy, in nats.

    Classes with a count of zero are ignored. The result is clamped to [0, ln(classes)], so a
    single-class group gives exactly 0 despite floating-point error.
    """
    n = nullif(count, lit(0)).cast("double")
    raw_entropy = log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)
    return greatest(lit(0.0), least(raw_entropy, log(F.count(n))))
