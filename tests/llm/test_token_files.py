import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import reports
from shelfcast.llm.grammar import MIN_USES, Grammar
from shelfcast.llm.token_files import read_token_store, write_token_store
from shelfcast.llm.tokenizing import Encoder
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

_FRAGMENTS = [*" \n\t\r\x1c\x00\x85\xa0   　aZ7.,é漢🙂", "'s", "  ", "word" * 7]
_TEXTS = st.lists(st.sampled_from([*_FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
    "".join
)
_RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 9)), max_size=20
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer = brute_force.tokenizer(name)
    encoder = Encoder(tokenizer.to_str(), slots=64)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.none() | _TEXTS, min_size=1, max_size=4))
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]

    assert_matches_tokenizer()


@settings(deadline=None, database=None)
@given(_RUNS, st.integers(0, 200), st.integers(0, 200))
def test_grammar_replaces_all_frequent_pairs_and_extracts_any_range(
    runs, start, length
):
    token_ids = [
        token_id for pattern, n_repeats in runs for token_id in pattern * n_repeats
    ]
    grammar = Grammar.of(np.array(token_ids, np.uint32))

    assert grammar.extract().tolist() == token_ids
    assert (
        grammar.extract(start, start + length).tolist()
        == token_ids[start : start + length]
    )
    sequence_str = "".join(map(chr, grammar.sequence))
    assert all(
        sequence_str.count(first + second) < MIN_USES
        for first, second in pairwise(sequence_str)
    )


def test_grammar_replaces_most_frequent_pair_first_and_compresses_long_repeats():
    grammar = Grammar.of(np.array([0, 1, 2] * 4 + [1, 2, 3, 1, 2]))
    assert grammar.rules.tolist() == [[1, 2], [0, 4]] and grammar.lengths.tolist() == [
        2,
        3,
    ]

    # Token IDs this large exercise the general-purpose sort fallback.
    passage = np.random.default_rng(0).integers(0, 2**25, 5000)
    grammar = Grammar.of(np.tile(passage, 8))
    assert len(grammar.sequence) < 40 and np.array_equal(
        grammar.extract(10_000, 15_000), passage
    )


def test_corpus_round_trips_in_order(spark, corpus_folder, supplied_texts, tmp_path):
    report_df = reports.stored_tokens(spark, corpus_folder, str(tmp_path))

    tokenized_texts = [brute_force.token_ids(text) for text in supplied_texts.values()]
    start_offsets = accumulate(map(len, tokenized_texts), initial=0)
    assert to_multiset(report_df) == Counter(
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(brute_force.serialize_token_ids(token_ids)),
        )
        for doc_id, start, token_ids in zip(
            supplied_texts, start_offsets, tokenized_texts
        )
    )
    size_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert size_bytes < 1.4 * sum(map(len, tokenized_texts))


def test_edge_case_rows_round_trip_and_support_lookup_by_id(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = make_edge_case_documents() + make_documents(
        generate_text(i % 9, 30) for i in range(100)
    )
    path = str(tmp_path / "store")
    write_token_store(make_dataframe(spark, rows), path, shard_tokens=500)

    stored_rows = read_token_store(spark, path).orderBy("start").collect()

    assert Counter((row.doc_id, row.ids) for row in stored_rows) == Counter(
        (
            row["doc_id"],
            brute_force.serialize_token_ids(brute_force.token_ids(row["text"])),
        )
        for row in rows
    )
    assert [row.start for row in stored_rows[1:]] == list(
        accumulate(row.n_tokens for row in stored_rows[:-1])
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row.doc_id for row in stored_rows[2:]),
    ]
    filtered_rows = (
        read_token_store(spark, path, [3, 4, 57, 5000, 9001]).orderBy("start").collect()
    )
    assert filtered_rows == [
        row for row in stored_rows if row.doc_id in (3, 4, 57, 9001)
    ]


def test_empty_store_returns_no_rows_and_incomplete_store_raises(spark, tmp_path):
    write_token_store(make_dataframe(spark, []), str(tmp_path / "empty"))
    assert read_token_store(spark, str(tmp_path / "empty")).count() == 0
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))
