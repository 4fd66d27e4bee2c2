"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import lit

from clusterwatch.sources.small import create_small_df

SYLLABLES = "ba be di do fu ga hé ki lo mu na ño pe ra si to ü vi wa ze".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "node group tile component digest n line lines runs row others score ids start position "
    "removed_lines removed_words _key a.b"
).split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def replace_random_words(rng: random.Random, text: str, n: int) -> str:
    tokens = text.split(" ")
    for index, word in zip(rng.sample(range(len(tokens)), n), words(rng, n)):
        tokens[index] = word
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, and null, negative and duplicate IDs."""
    rng = random.Random(first_id)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "ONE",
        "Ünï　cödé 🙂\r\n",
        random_text(rng, 40_000),
    ]
    duplicate_row = (first_id + 100, random_text(rng, 20))
    return [
        *enumerate(texts, first_id),
        *[duplicate_row] * 3,
        (first_id + 101, "aaa " + random_text(rng, 20)),
        (first_id + 101, "zzz " + random_text(rng, 20)),
        (None, random_text(rng, 20)),
        (-(2**62), random_text(rng, 20)),
    ]


def deduplicate_by_id(rows) -> dict[int, str | None]:
    """Return the lexicographically greatest text for each non-null ID."""
    ordered = sorted(
        (row for row in rows if row[0] is not None), key=lambda r: (r[0], r[1] or "")
    )
    return dict(ordered)


def frame(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, schema).repartition(3)
    extra_cols = (
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_cols)


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())


def reference_connected_components(nodes, edges) -> dict:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
