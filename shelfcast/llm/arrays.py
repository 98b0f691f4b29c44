"""NumPy and Arrow helpers for the work inside a task.

A ragged array is a flat array of ``values`` with ``bounds``: row i is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once. It keeps a task's working arrays small, and near the processor.
SLICE_BYTES = 2**19


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the half-open ranges, one range after another."""
    bounds = offsets_from_lengths(ends - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, in order. Ranges that merely touch stay apart."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(members)).to_numpy(zero_copy_only=False)


def pack_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as one binary value per row."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def unpack_rows(
    rows: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``pack_rows``."""
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    rows = rows.cast(pa.large_binary())
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    _, offsets, content = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Cut rows into runs of about ``SLICE_BYTES`` of text. No text is cut."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64) + 256
    starts = run_starts(offsets_from_lengths(sizes)[:-1] // SLICE_BYTES)
    for start, end in pairwise([0, *starts[1:].tolist(), len(texts)]):
        yield slice(start, end)


def apply_in_slices(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Make a function of texts take a large batch a slice at a time."""

    def sliced(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[rows]) for rows in iter_slices(texts)])

    return sliced
