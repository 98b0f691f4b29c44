import zlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import reports
from shelfcast.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    place_pieces,
    plan_runs,
)
from shelfcast.workspace import generate_intermediate_path, materialize, scratch
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def _split_document(doc_id: int | None, text: str | None, capacity: int) -> list[tuple]:
    token_ids = brute_force.token_ids(text)
    end_offsets = list(range(len(token_ids), 0, -capacity))[::-1]
    return [
        (
            doc_id,
            piece_index,
            start,
            end - start,
            brute_force.serialize_token_ids(token_ids[start:end]),
        )
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
    ]


def _pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop(0))
        if candidate_lengths := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[0])
            bin_loads[-1] += candidate_lengths[0]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def _get_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return sorted sequence lengths, asserting that pieces are contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        to_multiset(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    sequence_lengths = Counter()
    for run in plan_runs(Counter(lengths), 30):
        for rank in range(run.pieces):
            sequence_index, slot = divmod(rank, run.per_sequence)
            assert (
                sequence_lengths[run.first_sequence + sequence_index]
                == run.first_offset + slot * run.length
            )
            sequence_lengths[run.first_sequence + sequence_index] += run.length
    assert sorted(sequence_lengths.values()) == _pack_sequentially(lengths, 30)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    runs = plan_runs({length: 10**9 + length**2 for length in range(1, 1025)}, 1024)
    assert len(runs) < 10 * 1024


def test_splitting_and_packing_match_reference_on_corpus(
    spark, corpus_folder, supplied_texts
):
    packed_df = reports.packed_pieces(spark, corpus_folder).cache()

    expected_pieces = [
        piece
        for entry in supplied_texts.items()
        for piece in _split_document(*entry, 1024)
    ]
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter((*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces)
    assert _get_sequence_lengths(packed_df, 1024) == _pack_sequentially(
        [piece[3] for piece in expected_pieces], 1024
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_documents() + make_documents(
        " a" * count for count in (254, 255, 256, 511)
    )
    packed_df = place_pieces(
        tokenize_and_split(make_dataframe(spark, rows), 256), 256
    ).cache()

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    expected_pieces = [
        piece
        for row in rows
        for piece in _split_document(row["doc_id"], row["text"], 256)
    ]
    assert Counter(expected_pieces) == Counter(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    assert sum(_get_sequence_lengths(packed_df, 256)) == sum(
        piece[3] for piece in expected_pieces
    )


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert place_pieces(tokenize_and_split(make_dataframe(spark, []))).count() == 0
    with pytest.raises(ValueError, match="longer than 8"):
        place_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_packing_uses_less_scratch_space_than_plain_materialization(spark):
    def measure_scratch_bytes(transform) -> int:
        with scratch(spark):
            transform(pieces_df)
            files = Path(generate_intermediate_path(spark)).parent.rglob("*.parquet")
            return sum(file.stat().st_size for file in files)

    pieces_df = tokenize_and_split(
        make_dataframe(spark, make_documents(generate_text(i, 500) for i in range(200)))
    )
    assert measure_scratch_bytes(place_pieces) < 0.8 * measure_scratch_bytes(
        materialize
    )
