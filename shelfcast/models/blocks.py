"""Convert packed rows to NumPy blocks and compress them for fits that scan them repeatedly.

Each compressed block is a single Spark row, so it reaches NumPy without per-value conversion.
The per-scope copies of a labelled row are adjacent and nearly identical, so they compress well.
"""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.features.levels import POSITION_COLUMNS
from shelfcast.models.arrays import as_matrix

_BLOCK_ROWS = 30_000
_CODEC = "zstd"
_COMPRESSED_SCHEMA = pa.schema({"size": pa.int64(), "content": pa.binary()})


class Block(NamedTuple):
    """A columnar batch of rows. ``numbers`` and ``hot`` have shape (n_columns, n_rows)."""

    scopes: np.ndarray
    held_out: np.ndarray
    held_out_ids: pa.Array
    numbers: np.ndarray
    hot: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Block":
        numeric, positions = np.split(
            as_matrix(batch["values"]).T, [-len(POSITION_COLUMNS)]
        )
        return cls(
            batch["scope"].to_numpy().astype(np.int8),
            np.asarray(batch["held_out"]),
            batch["row_id"].filter(batch["held_out"]),
            np.ascontiguousarray(numeric),
            np.ascontiguousarray(positions, np.int16),
        )


def from_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield Block.of(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield Block.of(pa.concat_batches(buffer))


def compress_blocks(packed_df: DataFrame) -> DataFrame:
    return packed_df.mapInArrow(_compress, from_arrow_schema(_COMPRESSED_SCHEMA))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in from_rows(batches):
        serialized = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
        content = pa.compress(serialized, _CODEC, asbytes=True)
        yield pa.record_batch([[len(serialized)], [content]], schema=_COMPRESSED_SCHEMA)


def from_compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for size, content in zip(
            batch["size"].to_pylist(), batch["content"], strict=True
        ):
            yield pickle.loads(pa.decompress(content.as_buffer(), size, _CODEC))
