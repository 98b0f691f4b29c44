"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

Each line is normalised to its lower-cased runs of letters and digits. Two distinct lines are linked
if their edit similarity meets a threshold. A pair is a candidate if the SimHashes of their word
sets are close, or if they share an anchor (see ``anchors``), since changing one word can flip many
SimHash bits. The first occurrence in the corpus is retained for each connected component.

Links are found in two passes, so that a large cluster of near-duplicates costs about one edit
distance computation per line instead of one per pair. The first pass compares only neighbours in
each bucket. The second self-joins the buckets, but verifies only pairs that are not yet connected.
"""

from functools import partial, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.anchors import (
    find_anchor_neighbours,
    shared_anchors,
    find_unconnected_anchor_links,
)
from shelfcast.llm.components import connected_components, relabel, with_links
from shelfcast.llm.edits import are_similar
from shelfcast.llm.frames import (
    carried,
    document_key,
    store,
    store_result,
    unpack_passthrough_columns,
)
from shelfcast.llm.hamming import BUCKET_KEY, assign_bounded_buckets, segment_masks
from shelfcast.operators.layout import break_codegen_stage

_WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"
# Each long packs the counters for two bit positions into its lower and upper 32 bits.
_TWO_COUNTER_MASK = 1 + 2**32
# Bit counts are first pre-aggregated a few words at a time in the nibbles of four longs.
_NIBBLE_COUNTER_MASK = 0x1111_1111_1111_1111
_WORDS_PER_ROW = 7
# Each verification round handles one pair per _LINES_PER_PAIR lines, but at least _MIN_PAIRS.
_LINES_PER_PAIR = 8
_MIN_PAIRS = 60_000
# A pair's first text is shuffled twice and its second once.
_TEXTS_PER_PAIR = 3
# Texts are more expensive to compare than fingerprints, so each task gets fewer of them.
_BLOCKS_PER_BUCKET = 4


def deduplicate_lines(
    documents: DataFrame,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    bucket_size: int = 2048,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, adding ``n_lines`` and ``n_removed_lines``.

    Lines are split on LF. They are compared if they share an anchor or their fingerprints differ in
    at most ``max_distance`` of 64 bits. Similarity is 1 - edit distance / length of the longer line,
    computed after normalisation. ``bucket_size`` limits the fingerprints per bucket, and an anchor
    block holds about a quarter as many lines. It does not affect the result.

    The retained occurrence is the one with the smallest ``doc_id`` (nulls last, ties broken by text
    hash), then the earliest position in its text. Lines without a letter or digit are always kept
    and are not counted. Null and empty texts are returned unchanged, and long texts are not
    truncated. Rows with the same id and text are treated as one document and get the same result.
    Other columns pass through unless they share a name with an output column. Empty input returns
    no rows.
    """
    compute_positions = partial(
        _retained_line_positions, documents, max_distance, min_similarity, bucket_size
    )
    retained_positions = store_result(documents.sparkSession, compute_positions)

    keyed_df = documents.select(document_key().alias("document"), carried(documents))
    split_df = keyed_df.join(retained_positions, "document", "left").select(
        "carried",
        split("carried.text", "\n").alias("lines"),
        coalesce("kept", array().cast("array<int>")).alias("kept"),
    )
    non_word_positions = transform(
        "lines", lambda line, pos: when(~line.rlike(f"[{_WORD_CHARACTERS}]"), pos)
    )
    marked_df = split_df.withColumn("wordless", array_compact(non_word_positions))
    retained_lines = transform(
        sort_array(concat("kept", "wordless")), lambda pos: col("lines")[pos]
    )
    n_lines = coalesce(array_size("lines") - array_size("wordless"), lit(0)).cast(
        "long"
    )
    cleaned_df = marked_df.withColumns(
        {
            "text": array_join(retained_lines, "\n"),
            "n_lines": n_lines,
            "n_removed_lines": n_lines - size("kept"),
        }
    )
    return unpack_passthrough_columns(cleaned_df, "text", "n_lines", "n_removed_lines")


def normalised_words(line: Column) -> Column:
    # Most characters are a-z, which the lookahead rejects before any Unicode class lookup.
    return array_remove(split(lower(line), f"(?![a-z])[^{_WORD_CHARACTERS}]+"), "")


def _retained_line_positions(
    documents: DataFrame, max_distance: int, min_similarity: float, bucket_size: int
) -> DataFrame:
    """Return, per ``document``, the positions of lines that occur first in their component."""
    lines = store(_distinct_lines(documents))
    components = _find_line_components(
        lines.select("line", "text"), max_distance, min_similarity, bucket_size
    )
    labelled_lines = lines.select("line", "first").join(
        components.toDF("line", "group"), "line", "left"
    )
    first_occurrences = labelled_lines.groupBy(coalesce("group", "line")).agg(
        F.min("first").alias("first")
    )
    # A numeric leading key lets Spark use prefix sorting, which it can't do for a struct.
    by_document = first_occurrences.groupBy(
        "first.document.text_hash", "first.document"
    )
    return by_document.agg(collect_list("first.place").alias("kept")).drop("text_hash")


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct normalised ``text`` with its ``first`` occurrence and a ``line`` id.

    The ids are nondeterministic until the result is materialized.
    """
    occurrence = struct(
        document_key(col("text_hash")).alias("document"), "place"
    ).alias("first")
    return (
        documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("place", "line"),
        )
        # Use explode to normalise only once; a projection would be re-evaluated for the filter.
        .withColumn(
            "text", explode(array(array_join(normalised_words(col("line")), " ")))
        )
        .filter("text != ''")
        .select(xxhash64("text").alias("digest"), "text", occurrence)
        .groupBy("digest", "text")
        .agg(F.min("first").alias("first"))
        .select(monotonically_increasing_id().alias("line"), "text", "first")
    )


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    """Compute the SimHash of each line's set of words."""
    hashes = array_distinct(transform(split("text", " "), lambda word: xxhash64(word)))
    return (
        break_codegen_stage(
            _count_bits(texts.select("line", hashes.alias("hashes")), ["line"])
        )
        .withColumn("headroom", expr(f"({2**30 - 1} - n) * {_TWO_COUNTER_MASK}"))
        .select("line", _majority_bits().alias("fingerprint"))
    )


def _count_bits(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Count each line's word hashes (``n``) and how many of them have each bit set.

    The hashes are exploded into rows because Spark generates code for aggregations but interprets
    lambdas. ``coalesce`` marks the values as non-nullable, which keeps the generated code small.
    """
    hash_columns = {
        f"hash_{offset}": expr(f"coalesce(get(hashes, at + {offset}), 0L)")
        for offset in range(_WORDS_PER_ROW)
    }
    nibble_columns = {
        f"nibbles_{bit}": expr(
            " + ".join(f"({h} >> {bit} & {_NIBBLE_COUNTER_MASK})" for h in hash_columns)
        )
        for bit in range(4)
    }
    counter_exprs = [
        f"nibbles_{bit % 4} >> {bit // 4 * 4} & {15 * _TWO_COUNTER_MASK}"
        for bit in range(32)
    ]
    return (
        lines.withColumn("lowest", array_min("hashes"))
        .withColumn("at", expr(f"explode(sequence(0, size(hashes), {_WORDS_PER_ROW}))"))
        .withColumns(hash_columns)
        .withColumns(nibble_columns)
        .groupBy(*keys)
        .agg(
            expr(f"coalesce(sum(least(size(hashes) - at, {_WORDS_PER_ROW})), 0) AS n"),
            xxhash64(F.min("lowest")).alias("casting_vote"),
            *[
                expr(f"coalesce(sum({c}), 0) AS counter_{bit}")
                for bit, c in enumerate(counter_exprs)
            ],
        )
    )


def _majority_bits() -> Column:
    """Return the bits that are set in more than half of a line's word hashes.

    Ties are broken pseudo-randomly, since resolving them to zero would skew short lines into a few
    buckets. Both counters in a long are evaluated at once: adding ``headroom`` makes a majority
    carry into bit 30.
    """

    def compute_bit_pair(bit: int) -> Column:
        votes = f"shiftleft(counter_{bit}, 1) | (shiftright(casting_vote, {bit}) & {_TWO_COUNTER_MASK})"
        return expr(
            f"shiftleft(shiftright(({votes}) + headroom, 30) & {_TWO_COUNTER_MASK}, {bit})"
        )

    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(compute_bit_pair, range(32))
    )


def _find_line_components(
    texts: DataFrame, max_distance: int, min_similarity: float, bucket_size: int
) -> DataFrame:
    """Return the connected ``component`` of each line (``node``) that is linked to another."""
    spark = texts.sparkSession
    per_round = max(texts.count() // _LINES_PER_PAIR, _MIN_PAIRS)

    def verify(candidates: DataFrame) -> DataFrame:
        return store_result(
            spark,
            partial(_verify_candidates, candidates, texts, min_similarity, per_round),
        )

    anchors = store_result(spark, partial(shared_anchors, texts, min_similarity))
    fingerprints = store(_compute_fingerprints(texts))
    fingerprint_counts = store(
        fingerprints.groupBy("fingerprint").agg(count("*").alias("variants"))
    )
    entries = store(
        _matched_bucket_entries(fingerprint_counts, max_distance, bucket_size)
    )
    candidate_lines = store(fingerprints.join(entries, "fingerprint", "left_semi"))

    initial_pairs = store(
        _deduplicate_pairs(
            _neighbour_pairs(candidate_lines, entries, max_distance),
            find_anchor_neighbours(anchors, min_similarity),
        )
    )
    initial_components = connected_components(verify(initial_pairs))

    def find_remaining_pairs() -> DataFrame:
        pairs = _deduplicate_pairs(
            _unconnected_pairs(
                initial_components, candidate_lines, entries, max_distance
            )
        )
        return pairs.join(initial_pairs, ["a", "b"], "left_anti")

    def find_anchor_links() -> DataFrame:
        block_size = ceil(bucket_size / _BLOCKS_PER_BUCKET)
        n_texts = _TEXTS_PER_PAIR * per_round
        return find_unconnected_anchor_links(
            initial_components, anchors, texts, min_similarity, block_size, n_texts
        )

    links = verify(store_result(spark, find_remaining_pairs)).unionByName(
        store_result(spark, find_anchor_links)
    )
    return with_links(initial_components, links)


def _deduplicate_pairs(*candidates: DataFrame) -> DataFrame:
    pairs = reduce(DataFrame.unionByName, candidates)
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _is_within_hamming_distance(max_distance: int) -> Column:
    return expr(f"bit_count(fingerprint ^ other) <= {max_distance}")


def _meet(max_distance: int) -> Column:
    # The bucket id almost always determines the block, and a single join key sorts much faster.
    return expr("bucket = other_bucket") & _is_within_hamming_distance(max_distance)


def _rename_for_self_join(entries: DataFrame) -> DataFrame:
    renames = {name: f"other_{name}" for name in entries.columns}
    return entries.withColumnsRenamed(renames | {"fingerprint": "other"})


def _matched_bucket_entries(
    fingerprint_counts: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return bucket entries whose fingerprint has a near match or is shared by multiple lines."""
    entries = assign_bounded_buckets(
        fingerprint_counts, segment_masks(max_distance + 1), max_distance, bucket_size
    )
    join_condition = _meet(max_distance) & (col("fingerprint") != col("other"))
    exact_matches = fingerprint_counts.filter("variants > 1").select(
        lit(-1).alias("block"), col("fingerprint").alias("bucket"), "fingerprint"
    )
    return entries.join(
        _rename_for_self_join(entries).hint("merge"), join_condition, "left_semi"
    ).unionByName(exact_matches)


def _neighbour_pairs(
    lines: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each line with its fingerprint's representative, the line with the smallest id.

    Representatives of close fingerprints that are adjacent in a bucket are also paired.
    """
    representatives = lines.groupBy("fingerprint").agg(F.min("line").alias("b"))
    previous = lag("fingerprint").over(
        Window.partitionBy(*BUCKET_KEY).orderBy("fingerprint")
    )
    adjacent_df = (
        entries.withColumn("other", previous)
        .filter(_is_within_hamming_distance(max_distance))
        .join(representatives.toDF("other", "line"), "other")
        .select("fingerprint", "line")
    )
    pairs = lines.unionByName(adjacent_df).join(representatives, "fingerprint")
    return pairs.selectExpr("line AS a", "b").filter("a != b")


def _unconnected_pairs(
    components: DataFrame, lines: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Return all line pairs (``a``, ``b``) with close fingerprints and different components."""
    singletons = lines.selectExpr("fingerprint", "line AS component", "line")
    labelled_lines = store(relabel(singletons, "component", components))
    labelled_entries = entries.join(
        labelled_lines.select("fingerprint", "component").distinct(), "fingerprint"
    )
    join_condition = _meet(max_distance) & (col("component") < col("other_component"))
    matches = labelled_entries.join(
        _rename_for_self_join(labelled_entries), join_condition
    )
    return (
        matches.select("fingerprint", "component", "other", "other_component")
        .distinct()
        .join(
            labelled_lines.toDF("fingerprint", "component", "a"),
            ["fingerprint", "component"],
        )
        .join(
            labelled_lines.toDF("other", "other_component", "b"),
            ["other", "other_component"],
        )
        .select("a", "b")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, min_similarity: float, per_round: int
) -> DataFrame:
    """Return the candidate pairs whose lines ``a`` and ``b`` meet ``min_similarity``.

    Pairs are joined to their texts in rounds of about ``per_round``, so that disk usage scales with
    the corpus size rather than the number of pairs.
    """
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rounds = ceil(candidates.count() / per_round)
    if not n_rounds:
        return candidates
    line_ids = candidates.select(explode(array("a", "b")).alias("line")).distinct()
    candidate_texts = store(texts.join(line_ids, "line", "left_semi"))
    is_similar = are_similar(col("our_text"), col("their_text"), min_similarity)

    def verify_round(round_index: int) -> DataFrame:
        pairs = (
            candidates.filter(pmod(xxhash64("a", "b"), n_rounds) == round_index)
            .join(candidate_texts.toDF("a", "our_text"), "a")
            .join(candidate_texts.toDF("b", "their_text"), "b")
            .repartition(n_partitions, "a", "b")
        )
        # Materialize before filtering, or Spark would push the costly predicate into the skewed join.
        return store(pairs.select("a", "b", is_similar.alias("is_alike")))

    return (
        reduce(DataFrame.union, map(verify_round, range(n_rounds)))
        .filter("is_alike")
        .select("a", "b")
    )
