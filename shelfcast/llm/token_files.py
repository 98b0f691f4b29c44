"""Token ID storage, with each shard compressed using a Re-Pair grammar.

A token store is a directory containing two Parquet tables::

    shards/   one row per shard of whole documents, ordered by doc_id: the grammar rules, their
              expansion lengths, the compressed sequence, and each document's ID and length
    parts/    the global token offset of each write partition

Grammar arrays are stored as byte planes, least significant byte first, using only as many planes as
the largest value requires. Spark commits the files, so task retries leave no partial or duplicate
output.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.frames import prepare_workers
from shelfcast.llm import arrays
from shelfcast.llm.grammar import Grammar
from shelfcast.llm.tokenizing import (
    EOS_TOKEN_ID,
    TOKEN_ID_DTYPE,
    encoder_for,
    broadcast_tokenizer,
)
from shelfcast.operators.ranking import exclusive_prefix_sum
from shelfcast.sources import files

SHARD_TOKENS = 2**18
_WORD_CACHE_SIZE = 2_500_000

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "first_rule": pa.int64(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
_PART_SCHEMA = "part int, part_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the IDs to a new store at ``path``.

    A shard is flushed once it holds at least ``shard_tokens`` tokens; documents are never split or
    truncated. Null or empty text is encoded as just ``end_id``. Rows are sorted by ``doc_id`` (nulls
    first), with ties broken by a hash of the text, and are not deduplicated. Extra columns are
    ignored. An empty DataFrame produces an empty store.
    """
    spark = documents.sparkSession
    encode_fn = partial(
        _encode_shards, broadcast_tokenizer(spark, tokenizer_path), end_id, shard_tokens
    )
    texts_df = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    partitioned_df = sorted_df.withColumn("part", spark_partition_id())
    shards_df = partitioned_df.mapInArrow(encode_fn, from_arrow_schema(_SHARD_SCHEMA))
    shards_df.write.options(**_FILE_OPTIONS).parquet(f"{path}/shards")

    sizes_df = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    offsets_df = sizes_df.select(
        "part", exclusive_prefix_sum(col("size"), ["part"]).alias("part_start")
    )
    offsets_df.write.parquet(f"{path}/parts")
    files.mark_complete(spark, path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Decode all documents, or use random access to decode only those in ``doc_ids``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (token IDs packed as little-endian 32-bit integers).
    """
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no complete token store at {path}")
    prepare_workers(spark)
    shards_df = _read_shards(spark, path)
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        min_id = min(requested_ids, default=0)
        max_id = max(requested_ids, default=0)
        in_range = (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        has_requested_id = arrays_overlap(
            "doc_ids", lit(requested_ids).cast("array<long>")
        )
        shards_df = shards_df.where(in_range & has_requested_id)
    # Safe to broadcast: one row per write partition, regardless of the number of documents.
    offsets_df = broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    return shards_df.join(offsets_df, "part").mapInArrow(
        partial(_decode_shards, requested_ids), _DOCUMENT_SCHEMA
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _encode_shards(
    definition: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(definition.value, _WORD_CACHE_SIZE)
    buffered_docs = []
    token_count = 0
    shard_offset = 0
    for batch in batches:
        partition_id = batch["part"][0].as_py()
        for row_slice in arrays.iter_slices(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            for doc_id, doc_tokens in zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
            ):
                buffered_docs.append((doc_id, doc_tokens))
                token_count += len(doc_tokens)
                if token_count >= shard_tokens:
                    yield _build_shard(partition_id, shard_offset, buffered_docs)
                    buffered_docs, token_count, shard_offset = (
                        [],
                        0,
                        shard_offset + token_count,
                    )
    if buffered_docs:
        yield _build_shard(partition_id, shard_offset, buffered_docs)


def _build_shard(
    partition_id: int, shard_offset: int, documents: list[tuple[int, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, token_arrays = zip(*documents)
    doc_lengths = [len(doc_tokens) for doc_tokens in token_arrays]
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    grammar = Grammar.of(np.concatenate(token_arrays))
    row = {
        "part": partition_id,
        "start_in_part": shard_offset,
        "n_tokens": sum(doc_lengths),
        "first_doc_id": min(non_null_ids, default=None),
        "last_doc_id": max(non_null_ids, default=None),
        "doc_ids": doc_ids,
        "doc_lengths": doc_lengths,
        "first_rule": grammar.first_rule,
        "rules": _to_byte_planes(grammar.rules.ravel()),
        "lengths": _to_byte_planes(grammar.lengths),
        "sequence": _to_byte_planes(grammar.sequence),
    }
    return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


def _decode_shards(
    wanted: list[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            grammar = Grammar(
                shard["first_rule"],
                _from_byte_planes(shard["rules"]).reshape(-1, 2),
                _from_byte_planes(shard["lengths"]),
                _from_byte_planes(shard["sequence"]),
            )
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            lengths = np.array(shard["doc_lengths"])
            offsets = arrays.offsets_from_lengths(lengths)[:-1]
            if wanted is None:
                token_ids = grammar.extract()
            else:
                indices = np.flatnonzero(
                    pc.is_in(doc_ids, pa.array(wanted, pa.int64()))
                )
                doc_ids = doc_ids.take(indices)
                offsets = offsets[indices]
                lengths = lengths[indices]
                token_ids = np.concatenate(
                    list(map(grammar.extract, offsets, offsets + lengths))
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": offsets + shard["part_start"] + shard["start_in_part"],
                    "n_tokens": lengths,
                    "ids": arrays.pack_rows(
                        np.asarray(token_ids, TOKEN_ID_DTYPE),
                        arrays.offsets_from_lengths(lengths),
                    ),
                }
            )


def _to_byte_planes(values: np.ndarray) -> bytes:
    n_planes = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    value_bytes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4)
    return (
        bytes([n_planes]) + np.ascontiguousarray(value_bytes[:, :n_planes].T).tobytes()
    )


def _from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8)[1:].reshape(data[0], -1)
    return sum(
        plane.astype(np.uint32) << 8 * index for index, plane in enumerate(planes)
    )
