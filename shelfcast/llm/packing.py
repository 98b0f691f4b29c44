"""Pack tokenized documents into as few training sequences as possible.

Pieces longer than a third of the capacity fit at most two per sequence and are paired greedily:
the longest piece with the longest other piece that still fits. Shorter pieces are then packed with
best-fit decreasing, opening a new sequence when no existing one has room.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from the length
histogram, whose size depends only on the capacity. Spark then ranks the pieces and joins them to
the plan. The result is independent of partitioning and cluster size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm import arrays
from shelfcast.llm.frames import carried, store_result, unpack_passthrough_columns
from shelfcast.llm.tokenizing import EOS_TOKEN_ID, encoder_for, broadcast_tokenizer
from shelfcast.operators.ranking import with_row_number
from shelfcast.workspace import create_local_dataframe

MAX_SEQUENCE_LENGTH = 1024
# Kept small because packing shares its executors with the Python workers of upstream steps.
_WORD_CACHE_SIZE = 1_000_000


class PackingRun(NamedTuple):
    """Equal-length pieces assigned to consecutive sequences, ``per_sequence`` each from an offset."""

    length: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    number: int


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents that exceed the capacity.

    A document's first piece holds the remainder and all others are full. Returns ``doc_id``,
    ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. Null
    or empty text yields only ``end_id``. Rows with null or duplicate ids are processed normally.
    Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value, _WORD_CACHE_SIZE)
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"]):
                token_ids, doc_offsets = encoder.encode(
                    batch["text"][row_slice], end_id
                )
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], token_ids, doc_offsets, capacity
                )

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def place_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and the capacity. Other
    columns pass through unless they collide with an output column. Equal-length pieces are assigned
    in id order, nulls first, and duplicate rows are placed separately. Empty input returns no rows.
    """
    # Materialize eagerly so the generated row ids stay stable across reads.
    indexed_df = pieces.select(
        carried(pieces), monotonically_increasing_id().alias("row")
    )
    stored_df = store_result(pieces.sparkSession, lambda: indexed_df)
    keys_df = stored_df.select(
        "carried.length", "carried.doc_id", "carried.piece", "row"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keys_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are empty or longer than {capacity}"
        )

    runs = sorted(plan_runs(histogram, capacity))
    first_ranks = arrays.offsets_from_lengths([run.pieces for run in runs]).tolist()
    schema = StructType(
        [StructField(name, LongType()) for name in (*PackingRun._fields, "first_rank")]
    )
    plan_df = create_local_dataframe(
        pieces.sparkSession,
        [(*run, rank) for run, rank in zip(runs, first_ranks)],
        schema,
    )
    placements_df = (
        with_row_number(keys_df, keys_df.columns, "rank")
        .join(broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return unpack_passthrough_columns(
        stored_df.join(placements_df, "row"), "sequence_id", "offset"
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_runs(histogram: dict[int, int], capacity: int) -> list[PackingRun]:
    """Build a packing plan from a histogram of piece lengths, with a few runs per length."""
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    runs, groups = _match_large_pieces(Counter(large_counts), capacity)
    next_sequence_id = sum(group.number for group in groups)
    # Add enough empty sequences for the worst case. They have the most room, so are chosen last.
    groups = sorted(
        [*groups, _SequenceGroup(capacity, next_sequence_id, sum(histogram.values()))]
    )
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        runs += _pack_best_fit(length, histogram[length], groups, capacity)
    return runs


def _match_large_pieces(
    remaining: Counter, capacity: int
) -> tuple[list[PackingRun], list[_SequenceGroup]]:
    runs, groups, next_sequence_id = [], [], 0
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        num_candidates = len(lengths) - (remaining[longest] == 1)
        num_fitting = bisect_right(lengths, capacity - longest, hi=num_candidates)
        matched_lengths = (
            [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        count = min(
            remaining[length] // matched_lengths.count(length)
            for length in matched_lengths
        )
        for length, offset in zip(matched_lengths, (0, longest)):
            runs.append(PackingRun(length, count, 1, next_sequence_id, offset))
            remaining[length] -= count
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]
        groups.append(
            _SequenceGroup(capacity - sum(matched_lengths), next_sequence_id, count)
        )
        next_sequence_id += count
    return runs, groups


def _pack_best_fit(
    length: int, remaining: int, groups: list[_SequenceGroup], capacity: int
) -> list[PackingRun]:
    """Pack all pieces of one length by best fit, updating the sorted ``groups`` in place.

    A sequence that receives a piece stays the best fit while it has room, so each sequence is
    filled before the next is used.
    """
    runs = []
    while remaining:
        free_space, first_sequence, group_size = groups.pop(
            bisect_left(groups, (length,))
        )
        per_sequence = min(free_space // length, remaining)
        num_used = min(group_size, remaining // per_sequence)
        runs.append(
            PackingRun(
                length,
                num_used * per_sequence,
                per_sequence,
                first_sequence,
                capacity - free_space,
            )
        )
        remaining -= num_used * per_sequence
        insort(
            groups,
            _SequenceGroup(
                free_space - per_sequence * length, first_sequence, num_used
            ),
        )
        if num_used < group_size:
            insort(
                groups,
                _SequenceGroup(
                    free_space, first_sequence + num_used, group_size - num_used
                ),
            )
    return runs


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
):
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_ends = (
        doc_offsets[doc_indices + 1]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    piece_offsets = np.append(0, piece_ends)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": arrays.pack_rows(token_ids, piece_offsets),
        }
    )
