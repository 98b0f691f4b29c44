"""Generate candidate pairs for an edit similarity check from lines that share a substring.

A line's anchors are its blocking keys: hashes of substrings short enough to survive the edits that
the similarity threshold allows. There are two types:

- End anchors hash a prefix and a suffix together, at several split ratios. A single contiguous
  edit, such as a changed word, leaves one of them intact, so such pairs always become candidates,
  regardless of length.
- Inner anchors are about two dozen character n-grams, sampled by hash, for lines edited in several
  places. Short lines use shorter n-grams and keep all of them. For longer lines, recall drops as
  the edits get denser, and is zero if no n-gram is left intact.

No anchor is dropped for being too frequent. Most lines that share one are dissimilar, so two lower
bounds on the edit distance prune pairs in the task that generates them, before any text is joined:
a position filter and a character count filter. Neither drops a similar pair whose edits leave an
anchor intact. Each remaining pair is compared once, in the join that generates it, so only links
are materialised. The cost is quadratic in the number of dissimilar lines that share a phrase.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    encode,
    exists,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lag,
    lit,
    log,
    min_by,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.components import relabel, with_links
from shelfcast.llm.edits import are_similar, max_edit_distance
from shelfcast.llm.frames import store, store_result
from shelfcast.operators.layout import break_codegen_stage

_END_ANCHORS = 4
_INNER_ANCHORS = 24
# About three words, which unrelated lines rarely share.
_MAX_ANCHOR_WIDTH = 16
# Lengths are rounded down to powers of this, so lines of similar length use the same anchor width.
_LENGTH_STEP = 1.25
# Characters are counted in 16 buckets, with each count unary-encoded in up to 16 bits.
_CHAR_COUNT_COLUMNS = [f"tally_{i}" for i in range(4)]
# A count must fit in a signed byte. Longer lines saturate most buckets and would rarely be pruned.
_MAX_CHAR_COUNT_LENGTH = 127
_MEMBER_COLUMNS = ["length", "line", "first_place", "last_place", *_CHAR_COUNT_COLUMNS]
_ANCHOR_POSITION_COLUMNS = ["anchor", "first_place", "last_place"]
# Lines that are neighbours on fewer anchors than this rarely share more than a phrase.
_INFORMATIVE_ANCHORS = 4
_FLANK_OPERATORS = {"left_flank": "<=", "right_flank": ">"}
# Two lines that match on any of these are already connected, or are paired on another anchor.
_PAIR_PRUNING_COLUMNS = ["component", *_FLANK_OPERATORS]
# Approximate number of entries with the same shuffle size as one text.
_ENTRIES_PER_TEXT = 8
# Initial size and growth factor of the subgroups in which a hot anchor's lines are first compared.
_FIRST_TEAM, _TEAM_GROWTH = 16, 32


def shared_anchors(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per ``anchor`` and ``line``, for anchors that occur more than once.

    ``lines`` must have a non-empty ``text`` for each ``line``. The result also has the anchor's
    ``occurrences``, its flanking anchors in the line and the columns used by the lower bounds.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"a similarity lies above 0 and up to 1, not at {min_similarity}"
        )
    with_lengths = lines.select("line", "text", F.length("text").alias("length"))
    with_lengths = with_lengths.withColumn(
        "common", _required_overlap_lengths(min_similarity)
    )
    widths = f"array_distinct(transform(common, size -> least(int(ceil(size / 3)), {_MAX_ANCHOR_WIDTH})))"
    with_widths = with_lengths.withColumn("width", explode(expr(widths)))
    wide_anchors = _inner_anchors(with_widths.filter(f"width = {_MAX_ANCHOR_WIDTH}"))
    other_anchors = _inner_anchors(
        with_widths.filter(f"width < {_MAX_ANCHOR_WIDTH}")
    ).unionByName(_end_anchors(with_lengths))
    # Anchors never match across these three batches, so they can be shuffled one at a time.
    batches = [
        wide_anchors.filter("(anchor & 1) = 0"),
        wide_anchors.filter("(anchor & 1) = 1"),
        other_anchors,
    ]
    shared = reduce(
        DataFrame.unionByName,
        [store(_filter_shared_anchors(batch)) for batch in batches],
    )

    short_text = when(col("length") <= _MAX_CHAR_COUNT_LENGTH, col("text")).alias(
        "text"
    )
    candidate_lines = with_lengths.select("line", "length", short_text).join(
        shared, "line", "left_semi"
    )
    return _with_flanking_anchors(shared).join(
        _count_characters(candidate_lines), "line"
    )


def find_anchor_neighbours(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each line (``a``) with the longest and the next longer line (``b``) of each anchor.

    Only pairs found on several anchors are returned. Pairing with the next longer line connects a
    group of near-duplicates even if the longest line is not one of them.
    """
    by_length = Window.partitionBy("anchor").orderBy(desc("length"), desc("line"))
    neighbours = array(first("ours").over(by_length), lag("ours").over(by_length))
    pairs = (
        entries.withColumn("ours", struct(*_MEMBER_COLUMNS))
        .withColumn("partners", neighbours)
        .withColumn("theirs", explode(array_distinct("partners")))
    )
    candidates = _select_line_pairs(
        pairs.filter(_passes_lower_bounds(min_similarity))
    ).filter("a != b")
    return (
        candidates.groupBy("a", "b")
        .count()
        .filter(f"count >= {_INFORMATIVE_ANCHORS}")
        .drop("count")
    )


def find_unconnected_anchor_links(
    groups: DataFrame,
    entries: DataFrame,
    texts: DataFrame,
    min_similarity: float,
    block_size: int,
    per_round: int,
) -> DataFrame:
    """Return links (``a``, ``b``) that, with ``groups``, connect all similar lines of each anchor.

    For a hot anchor, the number of links can be quadratic in its lines. These are first compared
    within random subgroups, which connects the lines that have many links. A final pass compares
    all pairs that are still unconnected, few of which are links.
    """
    spark, link_dfs = entries.sparkSession, []
    find_links = partial(
        _find_remaining_links, texts, min_similarity, block_size, per_round
    )
    for subgroups in _iter_anchor_subgroups(entries):
        link_dfs.append(store_result(spark, partial(find_links, groups, subgroups)))
        groups = store_result(spark, partial(with_links, groups, link_dfs[-1]))
    return reduce(DataFrame.union, link_dfs, find_links(groups, entries))


def _iter_anchor_subgroups(entries: DataFrame) -> Iterator[DataFrame]:
    """For each subgroup size, yield the entries of much larger anchors, salted into subgroups.

    Each subgroup gets its own anchor value. Every line is assigned twice, so that the subgroups
    overlap and their links form larger components.
    """
    subgroup_size = _FIRST_TEAM
    max_occurrences = entries.agg(F.max("occurrences")).first()[0] or 0
    while max_occurrences > subgroup_size * _TEAM_GROWTH:
        hot_entries = entries.filter(col("occurrences") > subgroup_size * _TEAM_GROWTH)
        replicated = hot_entries.withColumn("deal", explode(lit([0, 1])))
        salt = expr(
            f"pmod(xxhash64(line, anchor, deal), ceil(occurrences / {subgroup_size}))"
        )
        salted_anchor = xxhash64("anchor", "deal", salt)
        yield replicated.withColumns(
            {"anchor": salted_anchor, "occurrences": lit(subgroup_size)}
        )
        subgroup_size *= _TEAM_GROWTH


def _find_remaining_links(
    texts: DataFrame,
    min_similarity: float,
    block_size: int,
    per_round: int,
    groups: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Return all similar pairs (``a``, ``b``) that share an anchor but are unconnected in ``groups``.

    A text is shuffled once to each tile where it has candidates that pass the lower bounds,
    regardless of how many. A pair is compared on the smallest anchor where it passes those bounds.
    Each round shuffles about ``per_round`` texts, and ``texts`` is joined once for all rounds.
    """
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labelled = relabel(
        entries.withColumn("component", col("line")), "component", groups
    )
    is_tile_pair = expr("ours.side + theirs.side = 0 AND ours.line != theirs.line")
    is_candidate = (
        is_tile_pair & ~_is_redundant_pair() & _passes_lower_bounds(min_similarity)
    )
    members = _filter_matched_entries(
        _assign_tiles(labelled, block_size), is_candidate, _ENTRIES_PER_TEXT * per_round
    )
    num_rounds = max(ceil(members.count() / per_round), 1)
    member_texts = store(_join_member_texts(members, texts))
    smaller_anchors = F.filter("anchors", _is_smaller_anchor).alias("smaller")

    def has_matching_anchor(left: Column) -> Column:
        return exists(
            "theirs.smaller",
            lambda right: (left.anchor == right.anchor)
            & _passes_position_filter(left, right, min_similarity),
        )

    left_text, right_text, position = map(
        col, ("ours.text", "theirs.text", "ours.first_place")
    )
    is_link = (
        when(expr("ours.line > theirs.line") | ~is_candidate, False)
        .when(exists("ours.smaller", has_matching_anchor), False)
        .otherwise(
            are_similar(left_text, right_text, min_similarity, shared_at=position)
        )
    )

    def find_round_links(round_index: int) -> DataFrame:
        batch = (
            member_texts.select("*", inline("seats"))
            .filter(f"pmod(xxhash64(tile), {num_rounds}) = {round_index}")
            .select(
                "tile",
                "anchor",
                "side",
                *_PAIR_PRUNING_COLUMNS,
                *_MEMBER_COLUMNS,
                "text",
                smaller_anchors,
            )
            .repartition(num_partitions, "tile", "anchor")
        )
        return store(_select_line_pairs(_meet(batch, is_link, "inner")))

    return reduce(DataFrame.union, map(find_round_links, range(num_rounds)))


def _filter_matched_entries(
    tiled_entries: DataFrame, condition: Column, per_round: int
) -> DataFrame:
    """Keep the entries that have a match in their tile, shuffling about ``per_round`` at a time."""
    num_rounds = max(ceil(tiled_entries.count() / per_round), 1)

    def find_round_matches(round_index: int) -> DataFrame:
        # Materialise the entries so both sides of the self-join reuse one shuffle.
        batch = store(
            tiled_entries.filter(f"pmod(xxhash64(tile), {num_rounds}) = {round_index}")
        )
        return _meet(batch, condition, "left_semi")

    matched_dfs = [
        store_result(tiled_entries.sparkSession, partial(find_round_matches, i))
        for i in range(num_rounds)
    ]
    return reduce(DataFrame.union, matched_dfs)


def _join_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per member line with ``text``, ``anchors`` and tile assignments (``seats``)."""
    by_line = members.repartition("line").groupBy(
        "line", "length", "component", *_CHAR_COUNT_COLUMNS
    )
    aggregated = by_line.agg(
        collect_set(struct(*_ANCHOR_POSITION_COLUMNS)).alias("anchors"),
        collect_list(
            struct("tile", "side", *_ANCHOR_POSITION_COLUMNS, *_FLANK_OPERATORS)
        ).alias("seats"),
    )
    return texts.join(members, "line", "left_semi").join(aggregated, "line")


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign each anchor's lines to tiles, so that every non-redundant pair falls in one ``tile``.

    A hot anchor is split into blocks of about ``block_size`` lines, with dedicated blocks for large
    components. Two blocks form ``side`` 1 and -1 of a tile; a block paired with itself has side 0.
    """

    def count_lines_by(column: str) -> Column:
        return F.count("*").over(Window.partitionBy("anchor", column))

    is_hot = col("occurrences") > block_size
    hot_entries = store(
        entries.filter(is_hot)
        .withColumn(
            "owner", when(count_lines_by("component") > block_size, col("component"))
        )
        .withColumn("parts", F.ceil(count_lines_by("owner") / block_size))
        .withColumn(
            "block", expr("xxhash64(anchor, owner, pmod(xxhash64(line), parts))")
        )
    )
    shared_value_exprs = [
        expr(
            f"IF(count({c}) = count(*) AND min({c}) = max({c}), min({c}), NULL) AS {c}"
        )
        for c in _PAIR_PRUNING_COLUMNS
    ]
    blocks = hot_entries.groupBy("anchor", "block").agg(*shared_value_exprs)
    tiles = (
        blocks.alias("ours")
        .join(
            blocks.alias("theirs"),
            expr("ours.anchor = theirs.anchor") & ~_is_redundant_pair(),
        )
        .selectExpr(
            "ours.block",
            "xxhash64(least(ours.block, theirs.block), greatest(ours.block, theirs.block)) AS tile",
            "int(ours.block < theirs.block) - int(ours.block > theirs.block) AS side",
        )
    )
    columns = ["tile", "anchor", "side", *_PAIR_PRUNING_COLUMNS, *_MEMBER_COLUMNS]
    unsplit_entries = entries.filter(~is_hot).withColumns(
        {"tile": col("anchor"), "side": lit(0)}
    )
    return unsplit_entries.select(*columns).union(
        hot_entries.join(tiles, "block").select(*columns)
    )


def _meet(members: DataFrame, condition: Column, how: str) -> DataFrame:
    join_condition = (
        expr("ours.tile = theirs.tile AND ours.anchor = theirs.anchor") & condition
    )
    return members.alias("ours").join(
        members.alias("theirs").hint("merge"), join_condition, how
    )


def _select_line_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("ours.line AS a", "theirs.line AS b")


def _is_redundant_pair() -> Column:
    return expr(
        " OR ".join(
            f"(ours.{name} = theirs.{name}) <=> true" for name in _PAIR_PRUNING_COLUMNS
        )
    )


def _is_smaller_anchor(other: Column) -> Column:
    """Check whether ``other`` sorts before the row's anchor in unsigned order, as in sampling."""
    return shiftrightunsigned(other.anchor, 1) < shiftrightunsigned("anchor", 1)


def _with_flanking_anchors(entries: DataFrame) -> DataFrame:
    """Add a hash of the nearest smaller anchor and its offset, for each side of every anchor.

    Two lines with the same flank also share that smaller anchor, with the same position shift. The
    comparison can be deferred to it, so they are paired only on a shared passage's smallest anchor.
    """

    def nearest_flank_hash(operator: str) -> Column:
        offset = expr("other.first_place - first_place")
        flank_hash = xxhash64("other.anchor", offset)
        is_eligible = _is_smaller_anchor(col("other")) & expr(
            f"other.first_place {operator} first_place"
        )
        sort_key = F.abs(offset).cast("long") * 2**32 + shiftright(flank_hash, 32)
        return min_by(flank_hash, when(is_eligible, sort_key))

    # Explode each line's anchors: row expressions use codegen, while a lambda would be interpreted.
    line_anchors = collect_list(struct(*_ANCHOR_POSITION_COLUMNS)).over(
        Window.partitionBy("line")
    )
    return (
        entries.withColumn("others", line_anchors)
        .withColumn("other", explode("others"))
        .filter(_is_smaller_anchor(col("other")) | expr("other.anchor = anchor"))
        .filter("other.last_place - other.first_place = last_place - first_place")
        .groupBy(*entries.columns)
        .agg(
            *[
                nearest_flank_hash(operator).alias(name)
                for name, operator in _FLANK_OPERATORS.items()
            ]
        )
    )


def _passes_lower_bounds(min_similarity: float) -> Column:
    """Check whether an anchor's lines ``ours`` and ``theirs`` pass the edit distance lower bounds.

    The character count bound holds because an edit removes at most one character and adds at most one.
    """
    excess_counts = [
        " + ".join(
            f"bit_count({left}.{column} & ~{right}.{column})"
            for column in _CHAR_COUNT_COLUMNS
        )
        for left, right in (("ours", "theirs"), ("theirs", "ours"))
    ]
    max_length = greatest("ours.length", "theirs.length")
    passes_count_filter = greatest(*map(expr, excess_counts)) <= max_edit_distance(
        max_length, min_similarity
    )
    positions = [
        struct(f"{alias}.first_place", f"{alias}.last_place")
        for alias in ("ours", "theirs")
    ]
    return _passes_position_filter(*positions, min_similarity) & (
        (max_length > _MAX_CHAR_COUNT_LENGTH) | passes_count_filter
    )


def _passes_position_filter(
    left_positions: Column, right_positions: Column, min_similarity: float
) -> Column:
    """Check whether an anchor's shift between ``ours`` and ``theirs`` fits the allowed edit distance.

    The prefixes before the anchor need at least as many edits as their difference in length, and so
    do the suffixes after it.
    """
    length_diff = expr("ours.length - theirs.length")
    lower_bounds = [
        F.abs(length_diff),
        2 * (left_positions.first_place - right_positions.last_place).cast("long")
        - length_diff,
        2 * (right_positions.first_place - left_positions.last_place).cast("long")
        + length_diff,
    ]
    max_length = greatest("ours.length", "theirs.length")
    return greatest(*lower_bounds) <= max_edit_distance(max_length, min_similarity)


def _count_characters(lines: DataFrame) -> DataFrame:
    def pack_counts(half: int) -> Column:
        return expr(
            f"""
            aggregate(split(text, ''), 0L, (counts, one) -> counts
                + IF((ascii(one) & 8) = {8 * half}, shiftleft(1L, (ascii(one) & 7) * 8), 0L))"""
        )

    def encode_unary(bucket: int) -> str:
        count = f"int(least(shiftright(counters_{bucket // 8}, {bucket % 8 * 8}) & 255, 16))"
        return f"shiftleft(shiftleft(1L, {count}) - 1, {bucket % 4 * 16})"

    packed_counts = {
        f"counters_{half}": coalesce(pack_counts(half), lit(0)) for half in range(2)
    }
    unary_counts = [
        expr(" | ".join(map(encode_unary, range(4 * i, 4 * i + 4)))).alias(name)
        for i, name in enumerate(_CHAR_COUNT_COLUMNS)
    ]
    return lines.withColumns(packed_counts).select("line", "length", *unary_counts)


def _filter_shared_anchors(entries: DataFrame) -> DataFrame:
    """Keep the anchors that occur more than once, with their first and last position per line.

    Counts use a window: nearly all anchors are unique, so map-side aggregation would only spill.
    """
    return (
        entries.withColumn(
            "occurrences", F.count("*").over(Window.partitionBy("anchor"))
        )
        .filter("occurrences > 1")
        .groupBy("anchor", "occurrences", "line")
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    )


def _required_overlap_lengths(min_similarity: float) -> Column:
    """Return a similar pair's minimum character overlap, per length bucket of its longer line."""
    min_bucket, max_bucket = (
        floor(log(_LENGTH_STEP, length))
        for length in (col("length"), floor(col("length") / min_similarity + 1e-6))
    )
    return transform(
        sequence(min_bucket, max_bucket),
        lambda bucket: F.ceil(
            F.ceil(F.pow(_LENGTH_STEP, bucket)) * min_similarity - 1e-9
        ),
    )


def _with_utf32(lines: DataFrame) -> DataFrame:
    """Add the text as fixed-width UTF-32, which allows constant-time character indexing."""
    return lines.withColumn("utf32", encode("text", "UTF-32"))


def _end_anchors(lines: DataFrame) -> DataFrame:
    prefix_bytes = f"4 * int((part - 1) * (size + 1) / {_END_ANCHORS})"
    suffix_bytes = f"4 * (int(size + 1) - int(part * (size + 1) / {_END_ANCHORS}))"
    anchors = f"""
        array_distinct(flatten(transform(common, size -> transform(sequence(1, {_END_ANCHORS}),
            part -> xxhash64(substring(utf32, 1, {prefix_bytes}), substring(utf32, -{suffix_bytes}, {suffix_bytes}))))))"""
    return _with_utf32(lines).selectExpr(
        f"explode({anchors}) AS anchor", "line", "0 AS place"
    )


def _inner_anchors(lines: DataFrame) -> DataFrame:
    """Sample each line's character n-grams by hash.

    The n-grams are exploded: row expressions use codegen, while a lambda would be interpreted.
    """
    num_positions = "greatest(int(length(utf32) / 4) - width + 1, 1)"
    return (
        break_codegen_stage(
            _with_utf32(lines).withColumn("places", expr(num_positions))
        )
        # Columns that the generator itself references are read once per line, not once per n-gram.
        .withColumn("place", expr(f"explode(sequence(1, {num_positions}))"))
        .withColumn(
            "anchor", expr("xxhash64(substring(utf32, 4 * place - 3, 4 * width))")
        )
        .filter(f"shiftrightunsigned(anchor, 32) * places < {_INNER_ANCHORS * 2**32}")
        .select("anchor", "line", "place")
    )
