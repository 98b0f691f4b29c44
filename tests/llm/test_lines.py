import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from shelfcast.llm import anchors, edits, frames, reports
from shelfcast.llm.components import connected_components
from shelfcast.llm.lines import are_similar, deduplicate_lines
from shelfcast.workspace import generate_intermediate_path, materialize, scratch
from tests.compare import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_word,
)


def _normalise_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def _are_similar(left: str, right: str) -> bool:
    return 5 * brute_force.edit_distance(left, right) <= max(len(left), len(right))


@cache
def _build_char_bitmasks(line: str) -> Counter:
    """Map each character to a bitmask of its positions in the line."""
    bitmasks = Counter()
    for i, char in enumerate(line):
        bitmasks[char] |= 1 << i
    return bitmasks


def _may_be_similar(left: str, right: str) -> bool:
    """Check whether the longest common subsequence covers at least 80% of the longer line.

    All similar lines pass this prefilter, which is much faster than computing edit distance.
    """
    threshold = 4 * max(len(left), len(right))
    if 5 * min(len(left), len(right)) < threshold:
        return False
    bitmasks = _build_char_bitmasks(left)
    unmatched = full_mask = 2 ** len(left) - 1
    for char in right:
        matches = unmatched & bitmasks[char]
        unmatched = (unmatched + matches) | (unmatched ^ matches)
    return 5 * (len(left) - (unmatched & full_mask).bit_count()) >= threshold


def _compute_expected(rows: list[dict]) -> Counter:
    """Group lines by all-pairs edit similarity and keep each group's first line in doc_id order."""
    documents = {
        (row["doc_id"], row["text"]): (row["text"] or "").split("\n") for row in rows
    }
    distinct_lines = {
        _normalise_line(line) for lines in documents.values() for line in lines
    } - {""}
    group_by_line = brute_force.groups(
        distinct_lines, lambda a, b: _may_be_similar(a, b) and _are_similar(a, b)
    )
    seen, results = set(), {}
    for doc_id, text in sorted(
        documents, key=lambda key: (key[0] is None, key[0] or 0)
    ):
        lines, retained_lines = documents[doc_id, text], []
        for line in lines:
            group = group_by_line.get(_normalise_line(line))
            if group is None or group not in seen:
                retained_lines.append(line)
            seen.add(group)
        n_lines = sum(map(bool, map(_normalise_line, lines)))
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            len(lines) - len(retained_lines),
        )
    return Counter(results[row["doc_id"], row["text"]] for row in rows)


def _collect_results(deduplicated_df) -> Counter:
    return to_multiset(deduplicated_df, "doc_id", "text", "n_lines", "n_removed_lines")


def test_keeps_one_line_per_duplicate_group_on_corpus(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").toArrow().to_pylist()
    deduplicated_df = reports.deduplicated_lines(spark, small_tables)
    assert _collect_results(deduplicated_df) == _compute_expected(rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduplicated_df))


def test_handles_oversized_buckets_and_edge_case_rows(spark):
    line = generate_text("notice", 80)
    variants = [replace_word(line, i % 80, f"v{i}") for i in range(150)]
    reordered = " ".join(reversed(line.split(" ")))
    texts = [
        f"{line}\n\n---\nHome | About\n{reordered}\nhome, ABOUT!\r\n---",
        *[
            f"{generate_text(i, 12)}\n{variant}\nHome | About"
            for i, variant in enumerate(variants)
        ],
    ]
    rows = make_edge_case_documents() + make_documents(texts)

    deduplicated_df = deduplicate_lines(
        make_dataframe(spark, rows), bucket_size=40
    ).cache()

    assert _collect_results(deduplicated_df) == _compute_expected(rows)
    assert deduplicated_df.where("doc_id = 0").first().text == texts[0].replace(
        "home, ABOUT!\r\n", ""
    )
    assert deduplicated_df.where("n_removed_lines = 2").count() > 100
    assert to_multiset(deduplicated_df, "lines", "kept", "`odd.name`") == {
        ("mine",) * 3: len(rows)
    }


def _count_missed_duplicate_pairs(
    spark, pairs: list[tuple[str, str]]
) -> tuple[int, int]:
    """Return (missed, total) counts for pairs that meet the edit similarity threshold."""
    texts = ["\n".join(pair) for pair in pairs if _are_similar(*pair)]
    deduplicated_df = deduplicate_lines(
        make_dataframe(spark, make_documents(texts), clashing=False)
    )
    return deduplicated_df.where("n_removed_lines = 0").count(), len(texts)


def test_detects_single_word_variants_at_every_line_length(spark):
    rng, pairs = random.Random(1), []
    for i in range(600):
        n_words = 2 + i % 100
        line = generate_text(i, n_words)
        word = rng.choice(["q", "other", "two more"])
        pairs.append((line, replace_word(line, rng.randrange(n_words), word)))
    n_missed, n_similar = _count_missed_duplicate_pairs(spark, pairs)
    assert n_missed == 0 and n_similar > 550


def test_recall_for_lines_with_many_edits(spark):
    # The word substitutions and typos are synthetic.
    rng, pairs = random.Random(2), []
    for i in range(300):
        line = generate_text(i, 8 + i % 90)
        words = ["other" if rng.random() < 0.15 else word for word in line.split(" ")]
        pairs.append((line, " ".join(words)))
        line = generate_text(f"typed {i}", 8 + i % 90)
        chars = ["q" if char != " " and rng.random() < 0.05 else char for char in line]
        pairs.append((line, "".join(chars)))
    n_missed, n_similar = _count_missed_duplicate_pairs(spark, pairs)
    assert n_missed <= 0.01 * n_similar and n_similar > 500


def test_compares_lines_sharing_only_boilerplate(spark):
    # Synthetic typos leave the shared phrase as the only long exact match.
    def add_typos(text: str) -> str:
        return "".join("q" if pos % 10 == 0 else char for pos, char in enumerate(text))

    phrase, pairs = generate_text("stock", 14), []
    for i in range(50):
        prefix = generate_text(f"before {i}", 15)
        suffix = generate_text(f"after {i}", 15)
        variant = f"{add_typos(prefix)} {phrase} {add_typos(suffix)}"
        pairs.append((f"{prefix} {phrase} {suffix}", variant))
    assert _count_missed_duplicate_pairs(spark, pairs) == (0, 50)


def test_does_not_materialize_dissimilar_pairs_sharing_boilerplate(spark, monkeypatch):
    # Synthetic typos leave the shared phrase as the only long exact match.
    def add_typos(text: str) -> str:
        return "".join("q" if pos % 6 == 0 else char for pos, char in enumerate(text))

    def materialize_spy(df):
        materialized_df = materialize(df)
        if {"a", "b"} <= set(materialized_df.columns):
            pair_counts.append(materialized_df.count())
        return materialized_df

    phrase = generate_text("stock", 14)
    pair_counts = []
    affixes = [
        (generate_text(f"before {i}", 15), generate_text(f"after {i}", 15))
        for i in range(300)
    ]
    affixes += [
        (add_typos(prefix), add_typos(suffix)) for prefix, suffix in affixes[:40]
    ]
    texts = [f"{prefix} {phrase} {suffix}" for prefix, suffix in affixes]
    monkeypatch.setattr(frames, "materialize", materialize_spy)

    deduplicated_df = deduplicate_lines(
        make_dataframe(spark, make_documents(texts), clashing=False), bucket_size=256
    )

    duplicate_ids = to_multiset(deduplicated_df.where("n_removed_lines = 1"), "doc_id")
    assert duplicate_ids == {(doc_id,): 1 for doc_id in range(300, 340)}
    assert max(pair_counts) <= 4 * len(texts)


def test_joins_texts_once_across_comparison_rounds(spark, monkeypatch):
    def materialize_spy(df):
        reads_texts.append(bool(set(df.inputFiles()) & set(texts_df.inputFiles())))
        return materialize(df)

    lines, reads_texts = [generate_text(i, 40) for i in range(30)], []
    lines += [replace_word(line, 20, "other") for line in lines]
    texts_df = materialize(
        spark.createDataFrame(list(enumerate(lines)), "line long, text string")
    )
    anchors_df = materialize(anchors.shared_anchors(texts_df, 0.8))
    empty_components_df = spark.createDataFrame([], "node long, component long")
    monkeypatch.setattr(frames, "materialize", materialize_spy)

    edges_df = anchors.find_unconnected_anchor_links(
        empty_components_df, anchors_df, texts_df, 0.8, 64, per_round=100
    )

    assert to_multiset(edges_df) == {(i, i + 30): 1 for i in range(30)}
    assert sum(reads_texts) == 1 and len(reads_texts) > 3


def test_semi_joins_anchor_entries_in_batches(spark, monkeypatch):
    def join_spy(members, condition, how):
        if how == "left_semi":
            batch_sizes.append(members.count())
        return original_join(members, condition, how)

    lines, batch_sizes, original_join = (
        [generate_text(i, 40) for i in range(30)],
        [],
        anchors._meet,
    )
    lines += [replace_word(line, 20, "other") for line in lines]
    texts_df = materialize(
        spark.createDataFrame(list(enumerate(lines)), "line long, text string")
    )
    anchors_df = materialize(anchors.shared_anchors(texts_df, 0.8))
    empty_components_df = spark.createDataFrame([], "node long, component long")
    monkeypatch.setattr(anchors, "_meet", join_spy)

    edges_df = anchors.find_unconnected_anchor_links(
        empty_components_df, anchors_df, texts_df, 0.8, 64, per_round=100
    )

    assert to_multiset(edges_df) == {(i, i + 30): 1 for i in range(30)}
    assert sum(batch_sizes) == anchors_df.count() and max(batch_sizes) < 0.6 * sum(
        batch_sizes
    )


def test_flanks_identify_nearest_smaller_anchor_without_higher_order_functions(spark):
    positions_by_line = {
        0: {1: 5, 2: 9, 4: 20},
        1: {1: 1, 2: 14, 4: 25},
        2: {1: 40, 2: 9, 4: 21},
    }
    rows = [
        (anchor, line, pos, pos)
        for line, positions in positions_by_line.items()
        for anchor, pos in positions.items()
    ]
    anchors_df = spark.createDataFrame(
        rows, "anchor long, line long, first_place int, last_place int"
    )

    flanks_df = anchors._with_flanking_anchors(anchors_df)

    flanks = {
        (row.anchor, row.line): (row.left_flank, row.right_flank)
        for row in flanks_df.collect()
    }
    assert len(flanks) == len(rows) and {
        flanks[1, line] for line in positions_by_line
    } == {(None, None)}
    assert flanks[4, 0] == flanks[4, 1] and flanks[2, 0] != flanks[2, 1]
    assert None not in flanks[4, 2] and flanks[4, 2][0] != flanks[4, 0][0]
    assert "lambdafunction" not in get_executed_plan(flanks_df)


def test_prefix_and_suffix_filters_accept_all_pairs_within_max_edit_distance(spark):
    # Synthetic runs of edits, sized at the maximum edit distance or one above it.
    pairs = []
    for length in (20, 105, 400, 1600):
        line = generate_text(length, length)[:length]
        for n_edits in (length // 5, length // 5 + 1):
            for pos in (0, length // 3, length - n_edits):
                pairs += [
                    (line, line[:pos] + replacement + line[pos + n_edits :])
                    for replacement in ("", "q" * n_edits)
                ]
            pairs.append((line, line[n_edits - n_edits // 2 :] + "q" * (n_edits // 2)))
    pairs += [pair[::-1] for pair in pairs]
    similarity_exprs = [
        are_similar(col("ours"), col("theirs"), 0.8, anchor_pos)
        for anchor_pos in (None, lit(1), F.length("ours"))
    ]
    result_df = spark.createDataFrame(pairs, "ours string, theirs string").select(
        "*", *similarity_exprs
    )
    assert to_multiset(result_df) == Counter(
        (*pair, *[_are_similar(*pair)] * 3) for pair in pairs
    )


def test_connects_large_near_duplicate_cluster_without_all_pairwise_edges(spark):
    # Synthetic typos leave the shared phrase as the only long exact match.
    phrase, suffixes = generate_text("stock", 14), [
        generate_text(f"after {i}", 15) for i in range(10)
    ]
    suffixes += [
        "".join(char if pos % 6 else "q" for pos, char in enumerate(suffix))
        for suffix in suffixes
    ]
    lines = [f"{phrase} {suffix}" for suffix in [*suffixes, *range(600)]]
    texts_df = materialize(
        spark.createDataFrame(list(enumerate(lines)), "line long, text string")
    )
    anchors_df = materialize(anchors.shared_anchors(texts_df, 0.8))
    empty_components_df = spark.createDataFrame([], "node long, component long")

    edges_df = anchors.find_unconnected_anchor_links(
        empty_components_df, anchors_df, texts_df, 0.8, 512, 10_000
    )

    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_set("node"))
    )
    expected = [[i, i + 10] for i in range(10)] + [list(range(20, 620))]
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == expected
    assert edges_df.count() <= 50 * len(lines)


def test_missing_segment_filter_rejects_dissimilar_lines_without_overestimating_distance(
    spark,
):
    # The edits are synthetic. Many cluster at the ends of the line to maximise the alignment shift.
    rng = random.Random(4)
    rows = []
    phrase = generate_text("stock", 4)
    for i in range(600):
        left = generate_text(i, rng.randint(1, 20)).replace("a", rng.choice("aé語𐐨"))
        right = list(left)
        for _ in range(rng.randint(0, len(left) // 3)):
            pos = rng.choice([0, len(right) - 1, rng.randrange(len(right))][i % 3 :])
            right[pos : pos + rng.randrange(2)] = rng.choices("0ж", k=rng.randrange(2))
        right = "".join(right)
        distance = brute_force.edit_distance(left, right)
        rows += [(left, right, distance, False), (right, left, distance, False)]
    for i in range(50):
        left, right = (
            f"{phrase} é {generate_text(f'{side} {i}', 90)}" for side in "ab"
        )
        rows.append((left, right, len(left) // 5, True))
    pairs_df = spark.createDataFrame(
        rows, "ours string, theirs string, budget int, unlike boolean"
    )

    is_rejected = edits.has_too_many_missing_segments(
        col("ours"), col("theirs"), col("budget")
    )

    assert pairs_df.where(~is_rejected.eqNullSafe(col("unlike"))).collect() == []


def test_similarity_fast_paths_match_brute_force_edit_distance(spark):
    rng = random.Random(3)
    pairs = [("abcde", "abcdx"), ("abcd", "abcx"), ("a", "a b c")]
    for i in range(300):
        left = generate_text(i, rng.randint(1, 60)).split(" ")
        right = list(left)
        for _ in range(rng.choice([1, 2, 4, 9])):
            pos = rng.randrange(len(right))
            right[pos : pos + rng.randrange(3)] = rng.choices(left, k=rng.randint(1, 2))
        pairs.append((" ".join(left), " ".join(right)))
    result_df = spark.createDataFrame(pairs, "ours string, theirs string").withColumn(
        "alike", are_similar(col("ours"), col("theirs"), 0.8)
    )
    assert to_multiset(result_df) == Counter(
        (*pair, _are_similar(*pair)) for pair in pairs
    )


def test_deduplication_cleans_up_intermediate_files(spark):
    line = generate_text("notice", 30)
    texts = [line, replace_word(line, 7, "other")]
    with scratch(spark):
        deduplicated_df = deduplicate_lines(
            make_dataframe(spark, make_documents(texts), clashing=False)
        )
        assert len(list(Path(generate_intermediate_path(spark)).parent.iterdir())) == 1
        assert to_multiset(deduplicated_df, "doc_id", "n_removed_lines") == {
            (0, 0): 1,
            (1, 1): 1,
        }


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_dataframe(spark, [])).count() == 0
