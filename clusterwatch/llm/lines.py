"""Corpus-wide removal of exact and near-duplicate lines. No Python runs on the executors.

1. Normalise each line to its lowercase runs of letters. Lines that differ only in case, numbers,
   punctuation or spacing are exact duplicates, and only one of them goes on to the next step.
2. Generate blocking keys for the distinct lines, such that any two similar lines share some
   (``_blocking_keys``). Drop keys unique to one line, and merge keys shared by the same set of
   lines into one group (``shared_keys``).
3. Compare each line with two leaders of each of its keys. This connects a cluster of similar
   lines at linear cost.
4. Prune as many of each line's most frequent keys as is safe. If a key's lines still span several
   components, self-join them in tiles so that no edge is missed. Lines with similar lengths and
   word counts get an edge if their edit distance is small.
5. Keep only the first occurrence in each connected component.

Until the last step, only hashes and the few lines that need comparing are shuffled.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    decode,
    explode,
    expr,
    inline,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from clusterwatch.llm.components import connected_components, tiles_across_components
from clusterwatch.llm.corpus import (
    documents,
    apply_edits,
    broadcast_if_small,
    aggregate_for_skew_join,
)
from clusterwatch.llm.shared_keys import probe, sharing_groups
from clusterwatch.operators.tasks import shuffle_partitions
from clusterwatch.workspace import setting, stored, stored_lists

TILE_LINES = 1024
# Low bits of ``monotonically_increasing_id`` that hold the row number. The partition id is above.
ROW_BITS = 33
# Limit on a line's spare keys: a base count, plus one per WORDS_PER_SPARE_KEY words.
SPARE_KEYS, WORDS_PER_SPARE_KEY = 7, 20
# A key holds a hash in its low HASH_BITS bits, and above it word lengths capped at LONG_WORD_LETTERS.
HASH_BITS, LONG_WORD_LETTERS = 40, 9
PIECE_WORDS = (24, 2000)
# Above this length, counting common words is much faster than computing the edit distance.
LONG_LINE_WORDS = 400
NGRAM_WORDS = 3
# The bitmap is split into 64-bit columns. A word's first few occurrences in a line set one bit each.
BITMAP = [f"bits_{number}" for number in range(12)]
MARKED_OCCURRENCES = 8
# Number of keys carried with each line to detect pairs already compared under an earlier key.
RECALLED_KEYS = 6
# Hash columns that together identify a normalised line.
DIGEST_COLUMNS = ["digest", "second_digest"]


def remove_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` and add their count as ``removed_lines``.

    Texts with nothing to remove, including null and empty ones, are returned unchanged. Long lines
    are never truncated. Null and duplicate ids are handled by ``corpus.documents``. Other columns
    pass through, except that an existing ``removed_lines`` is replaced. Empty input gives empty
    output.
    """
    docs = documents(docs)
    duplicates = find_repeated_lines(docs.select("doc_id", "text"), min_similarity)
    line_numbers = sort_array(collect_list("line")).alias("lines")
    edits = broadcast_if_small(
        duplicates.groupBy("doc_id").agg(line_numbers), 1 + size("lines")
    )
    output_columns = {
        "text": coalesce(_remove_lines(docs["text"], edits["lines"]), docs["text"]),
        "removed_lines": coalesce(array_size(edits["lines"]), lit(0)),
    }
    return apply_edits(docs, edits, output_columns)


def find_repeated_lines(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line`` of all but the first line of each cluster.

    Two normalised lines are connected if and only if their word-level edit distance is at most
    ``1 - min_similarity`` times the longer line's word count. Lines are ordered by ``doc_id``,
    which must be unique, and then by line number. Text is split on line feeds, and lines without
    letters are never treated as duplicates.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "content")
    )
    with _without_overflow_checks(lines):
        fingerprints = _fingerprint_lines(lines, min_similarity)
    fingerprints = stored_lists(fingerprints, "line-prints").filter("n_words > 0")
    fingerprints, n_nodes, n_keys = _assign_compact_ids(fingerprints)

    digest_stats = fingerprints.groupBy(DIGEST_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicate_digests = broadcast_if_small(
        digest_stats.filter("n > 1").drop("n").toDF("digest", "expected", "first")
    )
    # A broadcast join on two keys allocates a page of up to 64 MB, regardless of row count.
    exact_matches = fingerprints.join(duplicate_digests, "digest").filter(
        "second_digest ^ expected = 0"
    )
    exact_duplicates = stored(
        exact_matches.filter("place != first").select("node", "place"), "line-copies"
    )
    distinct_lines = fingerprints.join(
        broadcast_if_small(exact_duplicates.select("node")), "node", "left_anti"
    )

    candidates = _find_candidate_lines(
        sharing_groups(distinct_lines, n_nodes, n_keys), fingerprints
    )
    initial_components = connected_components(
        _links_to_leaders(candidates, texts, min_similarity)
    )
    edges = _find_cross_component_edges(
        initial_components, candidates, texts, min_similarity
    )
    components = (
        initial_components
        if edges.isEmpty()
        else connected_components(initial_components.union(edges))
    )
    return exact_duplicates.select("place.*").union(
        _select_duplicate_lines(components, candidates)
    )


def _without_overflow_checks(df: DataFrame) -> AbstractContextManager[None]:
    """Disable ANSI mode while building per-word or per-pair sums that cannot overflow."""
    return setting(df.sparkSession, "spark.sql.ansi.enabled", "false")


def _fingerprint_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each line's unique ``node`` id, position (``place``), digests and blocking keys.

    A line shares at least ``n_needed`` keys with each similar line.
    """
    width, max_lost_ngrams = _ngram_parameters(min_similarity)
    word_length = f"bigint(least(length(word), {LONG_WORD_LETTERS}))"
    word_code = f"crc32(binary(word)) * {2 ** (HASH_BITS - 32) - 1}L - ({word_length} << {HASH_BITS + 2})"
    padding = f"array_repeat(0L, {width - 1})"
    hashed_lines = lines.select(
        "doc_id", "line", _extract_words("content").alias("words")
    ).select(
        struct("doc_id", "line").alias("place"),
        xxhash64("words").alias("digest"),
        F.hash("words").alias("second_digest"),
        size("words").alias("n_words"),
        expr(
            f"concat({padding}, transform(words, word -> {word_code}), {padding})"
        ).alias("codes"),
    )
    n_spare = _spare_keys("n_words", min_similarity)
    return hashed_lines.withColumn("keys", _blocking_keys(min_similarity)).select(
        monotonically_increasing_id().alias("node"),
        "place",
        *DIGEST_COLUMNS,
        "n_words",
        size("keys").alias("n_keys"),
        expr(
            f"greatest(least(size(keys) - {max_lost_ngrams}, {n_spare} + 1), 1)"
        ).alias("n_needed"),
        "keys",
        probe("keys"),
    )


def _assign_compact_ids(fingerprints: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the lines with compact ``node`` ids, an upper bound on the ids, and the key count."""
    partition_id = f"(node >> {ROW_BITS})"
    row_index = f"(node & {2**ROW_BITS - 1}L)"
    totals = fingerprints.selectExpr(
        f"max({partition_id}) + 1", f"max({row_index}) + 1", "sum(n_keys)"
    ).first()
    n_partitions, max_rows, n_keys = (total or 0 for total in totals)
    renumbered = fingerprints.withColumn(
        "node", expr(f"{partition_id} * {max_rows} + {row_index}")
    )
    return renumbered, n_partitions * max_rows, n_keys


def _extract_words(line: Column | str) -> Column:
    # Listing a-z first avoids the Unicode category lookup for most letters.
    return regexp_extract_all(lower(line), lit(r"[a-z\p{L}\p{M}]+"), 0)


def _ngram_parameters(min_similarity: float) -> tuple[int, str]:
    """Return the n-gram width, and SQL for how many of a line's n-grams a similar line can lack.

    Lines are padded at both ends. An edit destroys at most ``width`` n-grams, and an insertion
    one fewer. The width is small enough that some n-grams remain intact.
    """
    max_edit_ratio = 1 - Fraction(str(min_similarity))
    width = max(n for n in range(1, NGRAM_WORDS + 1) if n * max_edit_ratio <= 1)
    return width, f"int({width} * (1 - {min_similarity}BD) * n_words)"


def _spare_keys(n_words: str, min_similarity: float) -> str:
    """Return SQL for the number of keys a line gets beyond the required minimum.

    The count never decreases with line length, and mostly excludes the n-grams at a line's ends.
    """
    width, _ = _ngram_parameters(min_similarity)
    n_available = f"int((1 - {width} * (1 - {min_similarity}BD)) * {n_words}) - {width}"
    return f"greatest(least({n_available}, {SPARE_KEYS} + int({n_words} div {WORDS_PER_SPARE_KEY})), 0)"


def _blocking_keys(min_similarity: float) -> Column:
    """Select n-gram hashes of the word ``codes`` such that any two similar lines share some.

    This is prefix filtering: in any fixed order, the first k n-grams that two similar lines share
    are among the first ``max_lost_ngrams + k`` of both. Long n-grams sort first because they tend
    to be rare. See Xiao, Wang and Lin, "Ed-Join", 2008. Spare keys distinguish similar lines from
    those that share a phrase by chance.
    """
    width, max_lost_ngrams = _ngram_parameters(min_similarity)
    mix_constant = 0x9E3779B97F4A7C15 >> 64 - HASH_BITS
    key = "code"
    for offset in range(1, width):
        key = f"(({key} ^ {mix_constant}L) + codes[at + {offset}])"
    start_codes = f"slice(codes, 1, size(codes) - {width - 1})"
    ngrams = f"transform({start_codes}, (code, at) -> coalesce({key}, 0L))"
    max_match_length = f"int(least(n_words div {min_similarity}BD, {2**30}))"
    n_keys = f"{max_lost_ngrams} + 1 + {_spare_keys(max_match_length, min_similarity)}"
    allows_edits = f"n_words > 0 AND {_max_edits('(n_words + 1)', min_similarity)} > 0"
    sorted_ngrams = f"sort_array(array_distinct({ngrams}))"
    return expr(f"if({allows_edits}, slice({sorted_ngrams}, 1, {n_keys}), array())")


def _find_candidate_lines(members: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return lines that share enough keys to be candidates, with their ``leaders`` and ``groups``.

    A key's leaders are the first line read, which is often the original, and a random line. Each
    line keeps the leaders that appear under enough of its keys. Its groups come from all its keys
    except the ``n_needed - 1`` most frequent. The rarest key shared by two similar lines sorts
    before at least that many others in both, so neither prunes it. Lines that share only
    boilerplate are never compared.
    """
    lines = (
        members.groupBy("node")
        .agg(F.sum("n_keys").alias("n_shared"))
        .join(fingerprints.select("node", "place", "n_words", "n_needed"), "node")
        .filter("n_shared >= n_needed")
        .transform(stored, "sharing-lines")
    )

    def repeat_per_key(field: str) -> str:
        return f"flatten(transform(shares, share -> array_repeat(share.{field}, share.n_keys)))"

    random_leader = expr("if(drawn = first, node, drawn) AS drawn")
    groups_by_size = sort_array(
        collect_list(struct("n", "group", "n_keys", "first", random_leader))
    )
    all_leaders = f"sort_array(array_remove(concat({repeat_per_key('first')}, {repeat_per_key('drawn')}), node))"
    frequent_leaders = (
        "filter(followed, (leader, at) -> leader = get(followed, at + n_needed - 1))"
    )
    return (
        members.join(broadcast_if_small(lines.select("node")), "node")
        # A partition rarely holds two groups of the same line, so partial aggregation would not help.
        .repartition("node")
        .groupBy("node")
        .agg(groups_by_size.alias("shares"))
        .join(lines, "node")
        .withColumn("followed", expr(all_leaders))
        .selectExpr(
            "node",
            "place",
            "n_words",
            f"array_distinct({frequent_leaders}) AS leaders",
            f"array_distinct(slice({repeat_per_key('group')}, 1, int(n_shared) - n_needed + 1)) AS groups",
        )
        .transform(stored, "suspect-lines")
    )


def _links_to_leaders(
    candidates: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Compare each line with its leaders and return an edge for each similar pair."""
    line_leaders = candidates.select(
        "node", "n_words", explode("leaders").alias("other")
    )
    pairs = (
        line_leaders.alias("one")
        .join(candidates.selectExpr("node AS other", "n_words").alias("two"), "other")
        .filter(
            f"abs(one.n_words - two.n_words) <= {_max_edits_for_pair(min_similarity)}"
        )
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
        .transform(stored, "led-lines")
    )
    word_hashes = _fetch_word_hashes(_explode_pair_nodes(pairs), candidates, texts)
    prefiltered = _prefilter_pairs(pairs, word_hashes, min_similarity)
    unresolved = prefiltered.filter("is_similar IS NULL").drop("is_similar")
    matches = _similar_pairs(
        unresolved, _encode_for_levenshtein(unresolved, word_hashes), min_similarity
    )
    return prefiltered.filter("is_similar").drop("is_similar").union(matches)


def _prefilter_pairs(
    pairs: DataFrame, word_hashes: DataFrame, min_similarity: float
) -> DataFrame:
    """Add ``is_similar`` from cheap edit distance bounds, or null where they are inconclusive.

    The upper bound is the number of positions at which the words differ. The lower bound is the
    number of distinct words present in one line but not the other.
    """
    max_length = "greatest(size(one), size(two))"
    max_edits = _max_edits(max_length, min_similarity)
    n_mismatches = "size(array_remove(zip_with(one, two, (a, b) -> a <=> b), true))"
    is_similar = (
        f"CASE WHEN {n_mismatches} <= {max_edits} THEN true "
        f"WHEN size(array_except(one, two)) > {max_edits} THEN false END"
    )
    return (
        pairs.join(word_hashes.toDF("node", "one"), "node")
        .join(word_hashes.toDF("other", "two"), "other")
        .selectExpr("node", "other", f"{is_similar} AS is_similar")
        .transform(stored, "judged-lines")
    )


def _find_cross_component_edges(
    components: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return an edge between any two components, including singletons, that have similar lines."""
    members = candidates.join(broadcast_if_small(components), "node", "left").select(
        explode("groups").alias("group"),
        "node",
        coalesce("component", "node").alias("component"),
    )
    unresolved = stored(_filter_distinct_unresolved_groups(members), "unsettled-groups")
    word_hashes = _fetch_word_hashes(unresolved, candidates, texts)
    sketches = (
        unresolved.repartition("node")
        .groupBy("node", "component")
        .agg(sort_array(collect_list("group")).alias("groups"))
        .join(_build_sketches(word_hashes, min_similarity), "node")
        .transform(stored, "line-sketches")
        .select("*", posexplode("groups").alias("at", "group"), lit(1).alias("weight"))
        .withColumn("earlier", expr(f"slice(groups, 1, least(at, {RECALLED_KEYS}))"))
        .drop("groups", "at")
    )
    pairs = _close_pairs(tiles_across_components(sketches, TILE_LINES))
    return _find_connecting_pairs(
        pairs, _encode_for_levenshtein(pairs, word_hashes), min_similarity
    )


def _filter_distinct_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the members of each ``group`` that spans more than one ``component``.

    Groups with identical members are deduplicated, keeping the smallest group id.
    """
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    groups = members.groupBy("group").agg(
        is_mixed, bit_xor(xxhash64("node")).alias("digest")
    )
    distinct_groups = (
        groups.filter("is_mixed").groupBy("digest").agg(F.min("group").alias("group"))
    )
    return members.join(broadcast_if_small(distinct_groups.drop("digest")), "group")


def _find_connecting_pairs(
    pairs: DataFrame, contents: DataFrame, min_similarity: float
) -> DataFrame:
    """Return at least one similar pair for each component pair (``gap``) that has any.

    Two components can have as many candidate pairs as the product of their sizes, but one edge is
    enough to merge them. One pair per ``gap`` is checked first, and the rest only if it fails.
    """
    first_per_gap = pairs.groupBy("gap").agg(
        F.min(struct("node", "other")).alias("pair")
    )
    initial_pairs = stored(first_per_gap.select("gap", "pair.*"), "tried-lines")
    matches = _similar_pairs(initial_pairs, contents, min_similarity)
    unmatched = initial_pairs.join(matches, ["node", "other"], "left_anti")
    unmatched = unmatched.selectExpr("gap", "node AS one", "other AS two")
    remaining = (
        pairs.join(unmatched, "gap")
        .filter("node != one OR other != two")
        .select("node", "other")
    )
    remaining = stored(remaining, "untried-lines")
    return (
        matches
        if remaining.isEmpty()
        else matches.union(_similar_pairs(remaining, contents, min_similarity))
    )


def _select_duplicate_lines(components: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``line`` of all but the first line of each component."""
    roots = components.select(col("component").alias("node"), "component").distinct()
    positions = components.union(roots).join(candidates.select("node", "place"), "node")
    positions = stored(positions, "placed-lines")
    first_positions = aggregate_for_skew_join(
        positions, "component", F.min("place").alias("first")
    )
    return (
        positions.join(first_positions, "component")
        .filter("place != first")
        .select("place.*")
    )


def _max_edits(max_length: str, min_similarity: float) -> str:
    return f"int({max_length} - ceil({min_similarity}BD * {max_length}))"


def _max_edits_for_pair(min_similarity: float) -> str:
    return _max_edits("greatest(one.n_words, two.n_words)", min_similarity)


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("node", "other")).alias("node"))


def _encode_for_levenshtein(pairs: DataFrame, word_hashes: DataFrame) -> DataFrame:
    """Encode each ``node`` in ``pairs`` as a ``content`` string with one character per word."""
    hex_code_points = transform(
        "words", lambda word: lpad(F.hex(word + (1 << 16)), 8, "0")
    )
    content = decode(unhex(concat_ws("", hex_code_points)), "UTF-32").alias("content")
    paired_lines = word_hashes.join(
        broadcast_if_small(_explode_pair_nodes(pairs).distinct()), "node"
    )
    return stored(paired_lines.select("node", content), "compared-lines")


def _fetch_word_hashes(
    nodes: DataFrame, candidates: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row per distinct ``node``, with its ``words`` as 20-bit hashes."""
    lines = candidates.join(nodes.select("node").distinct(), "node")
    line_refs = collect_list(struct("place.line", "node")).alias("wanted")
    refs_by_doc = broadcast_if_small(
        lines.groupBy("place.doc_id").agg(line_refs), 1 + 2 * size("wanted")
    )
    selected_lines = expr(
        "transform(wanted, one -> struct(one.node, get(lines, one.line) AS content))"
    )
    word_hashes = transform(
        _extract_words("content"), lambda word: F.hash(word).bitwiseAND((1 << 20) - 1)
    )
    return (
        texts.join(refs_by_doc, "doc_id")
        .select("wanted", split("text", "\n").alias("lines"))
        .select(inline(selected_lines))
        .select("node", word_hashes.alias("words"))
        .transform(stored_lists, "line-words")
    )


def _build_sketches(word_hashes: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each ``node``'s ``n_words``, minimum matching words (``n_matched``) and bitmap.

    A similar line lacks at most ``n_losable`` of the bits. Each bit of a very frequent word
    represents a share of its occurrences, so a line of a few repeated words can lose few bits.
    """
    n_words = "sum(if(occurrence = 1, n, 0))"
    max_edits = _max_edits(n_words, min_similarity)
    losable_rare_bits = f"count_if(n <= {MARKED_OCCURRENCES})"
    min_frequent_count = f"min(n) FILTER (WHERE n > {MARKED_OCCURRENCES})"
    losable_frequent_bits = (
        f"coalesce({max_edits} * {MARKED_OCCURRENCES}L div {min_frequent_count}, 0)"
    )
    occurrences = expr(
        f"explode(sequence(1, least(n, {MARKED_OCCURRENCES}))) AS occurrence"
    )
    bitmap_columns = (
        expr(f"bit_or(if(bit >> 6 = {index}, 1L << (bit & 63), 0L)) AS {column}")
        for index, column in enumerate(BITMAP)
    )
    return (
        word_hashes.repartition(shuffle_partitions(word_hashes.sparkSession), "node")
        .select("node", explode("words").alias("word"))
        .groupBy("node", "word")
        .agg(count("*").alias("n"))
        .select("*", occurrences)
        .withColumn("bit", pmod(F.hash("word", "occurrence"), lit(64 * len(BITMAP))))
        .groupBy("node")
        .agg(
            expr(f"{n_words} AS n_words"),
            expr(f"{n_words} - {max_edits} AS n_matched"),
            expr(f"{losable_rare_bits} + {losable_frequent_bits} AS n_losable"),
            *bitmap_columns,
        )
    )


def _close_pairs(tiled: DataFrame) -> DataFrame:
    """Self-join each tile to find candidate pairs (``node``, ``other``) in different components.

    Similar lines match in at least the longer line's ``n_matched`` words, and each bit set in only
    one bitmap is an unmatched word. This filter runs inside the join, so rejected pairs are never
    shuffled. A pair that also shares an ``earlier`` key is handled under that key. The ``gap``
    column holds the two components that the pair would merge.
    """

    def build_bitmap_filter(left: str, right: str) -> str:
        bit_counts = (
            f"bit_count({left}.rest.{column} & ~{right}.rest.{column})"
            for column in BITMAP
        )
        max_unmatched = f"{left}.n_words - greatest(one.n_matched, two.n_matched)"
        return (
            f"{' + '.join(bit_counts)} <= least({max_unmatched}, {left}.rest.n_losable)"
        )

    predicates_by_cost = [
        "one.component > two.component",
        "least(one.n_words, two.n_words) >= greatest(one.n_matched, two.n_matched)",
        build_bitmap_filter("one", "two"),
        build_bitmap_filter("two", "one"),
        "NOT arrays_overlap(one.rest.earlier, two.rest.earlier)",
    ]
    # A join reads every column in its condition for each pair, but reads struct fields lazily.
    lazy_fields = struct(*BITMAP, "n_losable", "earlier").alias("rest")
    lines = tiled.select(
        "group", "tile", "node", "component", "n_words", "n_matched", lazy_fields
    )
    with _without_overflow_checks(tiled):
        pairs = (
            lines.alias("one")
            .join(lines.alias("two").hint("merge"), ["group", "tile"])
            .filter(" AND ".join(predicates_by_cost))
        )
    component_pair = "array(one.component, two.component) AS gap"
    return stored(
        pairs.selectExpr("one.node", "two.node AS other", component_pair).distinct(),
        "close-lines",
    )


def _similar_pairs(
    pairs: DataFrame, contents: DataFrame, min_similarity: float
) -> DataFrame:
    pair_contents = pairs.join(contents, "node").join(
        contents.toDF("other", "other_content"), "other"
    )
    is_similar = _is_within_edit_distance("content", "other_content", min_similarity)
    return stored(
        pair_contents.filter(is_similar).select("node", "other"), "similar-lines"
    )


def _is_within_edit_distance(left: str, right: str, min_similarity: float) -> Column:
    """Check whether two strings are within the edit distance allowed by ``min_similarity``.

    Edit distance takes quadratic time. Summing the distances of aligned chunks gives an upper
    bound in linear time. The number of characters in the longer string that the other lacks is a
    lower bound. The full distance is computed only when both bounds are inconclusive.
    """
    max_length = f"greatest(length({left}), length({right}))"
    max_edits = _max_edits(max_length, min_similarity)

    def build_chunk_check(chunk_size: int) -> str:
        chunks = ", ".join(
            f"substr({side}, at, {chunk_size})" for side in (left, right)
        )
        starts = f"sequence(1, {max_length}, {chunk_size})"
        upper_bound = (
            f"aggregate({starts}, 0, (total, at) -> total + levenshtein({chunks}))"
        )
        return f"WHEN {max_length} > {chunk_size} AND {upper_bound} <= {max_edits} THEN true"

    is_dissimilar = f"{max_length} - {_count_common_chars(left, right)} > {max_edits}"
    small_chunk_check, large_chunk_check = map(build_chunk_check, PIECE_WORDS)
    fast_paths = f"{small_chunk_check} WHEN {max_length} > {LONG_LINE_WORDS} AND {is_dissimilar} THEN false {large_chunk_check}"
    return expr(
        f"CASE {fast_paths} ELSE levenshtein({left}, {right}, {max_edits}) >= 0 END"
    )


def _count_common_chars(left: str, right: str) -> str:
    """Return SQL for the size of the multiset intersection of two strings' characters."""
    tagged_chars = (
        f"transform(regexp_extract_all({string}, '.', 0), letter -> 2 * ascii(letter) + {side})"
        for side, string in enumerate((left, right))
    )
    # Sorting puts a character's left occurrences first. Count them, then match the right ones.
    format_state = "named_struct('mark', {}, 'waiting', {}, 'matched', {})".format
    pending_state = format_state(
        "mark", "if(seen.mark = mark, seen.waiting, 0) + 1", "seen.matched"
    )
    matched_state = format_state("seen.mark", "seen.waiting - 1", "seen.matched + 1")
    next_state = (
        f"CASE WHEN mark % 2 = 0 THEN {pending_state} "
        f"WHEN seen.mark = mark - 1 AND seen.waiting > 0 THEN {matched_state} ELSE seen END"
    )
    sorted_chars = f"sort_array(concat({', '.join(tagged_chars)}))"
    return f"aggregate({sorted_chars}, {format_state(-1, 0, 0)}, (seen, mark) -> {next_state}, seen -> seen.matched)"


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Return ``text`` without the given lines, or null if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the split in a single-element array so that it runs once, not once per remaining line.
    return when(
        line_numbers.isNotNull(),
        transform(array(split(text, "\n")), join_remaining_lines)[0],
    )
