import hashlib
import random
from collections import Counter
from unittest.mock import patch

import pytest

from shelfcast.llm import reports, substrings
from shelfcast.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_word,
)


def _compute_expected(texts: list, window: int) -> list[tuple[int, int, str]]:
    tokenized_texts = [brute_force.words(text) for text in texts]
    return [
        (
            len(words),
            len(repeated_positions),
            " ".join(
                word for i, word in enumerate(words) if i not in repeated_positions
            ),
        )
        for words, repeated_positions in zip(
            tokenized_texts,
            brute_force.find_repeated_positions(tokenized_texts, window),
        )
    ]


def _assert_matches_brute_force(
    spark, rows: list[dict], window: int, **options
) -> None:
    actual = remove_repeated_passages(
        make_dataframe(spark, rows), window, **options
    ).collect()
    expected = _compute_expected([row["text"] for row in rows], window)
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(brute_force.words(row.text)))
        for row in actual
    ) == Counter((row["doc_id"], *result) for row, result in zip(rows, expected))
    assert sum(row.text is None for row in actual) == sum(
        row["text"] is None for row in rows
    )


def test_repeated_passage_removal_matches_brute_force_on_corpus(
    spark, corpus_folder, supplied_texts
):
    expected = _compute_expected(list(supplied_texts.values()), 35)
    assert to_multiset(reports.repeated_passages(spark, corpus_folder)) == Counter(
        (doc_id, n_words, n_removed, hashlib.sha256(retained_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, retained_text) in zip(supplied_texts, expected)
    )


def test_detects_full_window_at_every_alignment_and_ignores_shorter_repeats(spark):
    texts = [
        f"{generate_text((side, shift, length), prefix_length)} {generate_text((shift, length), length)} end{side}"
        for length in (34, 35)
        for shift in range(19)
        for side, prefix_length in enumerate([shift, 7 * shift % 18])
    ]
    _assert_matches_brute_force(spark, make_documents(texts), 35, chunk_bytes=2000)


@pytest.mark.parametrize("window", [1, 8, 9])
def test_handles_overlapping_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    _assert_matches_brute_force(
        spark, make_documents([*texts, "z " * (window + 1), "once"]), window
    )


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    passage = generate_text("common", 90)
    variants = [replace_word(passage, i % 90, f"own{i}") for i in range(200)]
    self_repeating_text = f"{generate_text(1, 40)}\nbetween\t{generate_text(1, 40).upper()} {generate_text(1, 36)}"
    rows = make_edge_case_documents() + make_documents([*variants, self_repeating_text])
    _assert_matches_brute_force(spark, rows, 35, chunk_bytes=50_000)


def test_deduplicates_rows_that_would_exceed_chunk_size(spark):
    passage = generate_text("crowd", 60)
    skewed_rows = [
        document(7, passage),
        document(None, generate_text("short", 34)),
        document(8, None),
    ]
    unique_rows = make_documents(
        [
            f"{generate_text(1, 9)} {generate_text('crowd', 40)} end",
            generate_text(2, 50),
            generate_text(3, 2000),
        ]
    )

    with patch.object(
        substrings, "_cut_in_chunks", wraps=substrings._cut_in_chunks
    ) as chunking_spy:
        _assert_matches_brute_force(
            spark, skewed_rows * 100 + unique_rows, 35, chunk_bytes=5000
        )

    assert chunking_spy.call_args.args[0].count() == len(skewed_rows) + len(unique_rows)


def test_extends_matches_to_maximal_repeats_and_preserves_formatting(spark):
    passage = generate_text("long", 100)
    documents_df = make_dataframe(
        spark, make_documents([f"Title\n\n{passage}\nThe end", f"a b c {passage}"])
    )
    first, second = remove_repeated_passages(documents_df).orderBy("doc_id").collect()
    assert (first.text, first.repeats) == ("Title\n\n\nThe end", [(1, 101)])
    assert (second.text, second.repeats) == ("a b c ", [(3, 103)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_dataframe(spark, [])).count() == 0
