"""Remove duplicate passages from a corpus using exact substring matching with fixed-block anchors.

1. Index: split each text into non-overlapping blocks of half a window, so that every window
   contains a complete block.
2. Probe: look up the rolling hash at every word position in the index. A block that occurs more
   than once is an anchor, and each of its occurrences is a hit.
3. Extend: expand hits left and right to full windows and compute a 95-bit fingerprint for each.
   Windows with matching fingerprints are merged into maximal repeats. This avoids pairwise
   comparison, which would be quadratic in the number of copies of a passage.

Documents are hash-partitioned into chunks. Each chunk deduplicates its hashes and packs them into
one binary value per bucket. This limits skew: even a passage found in a third of all documents adds
only one entry per chunk to a bucket. A row duplicated often enough to overflow a chunk is a hot
key: one representative is shuffled, and the copies are processed map-side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, xxhash64

from shelfcast.llm import arrays
from shelfcast.llm.frames import prepare_workers, store, store_and_count
from shelfcast.llm.words import (
    SECOND_BASE,
    WHITE_SPACE,
    TokenizedTexts,
    build_translation_table,
    replace_spans,
    rolling_hashes,
)

_ALPHABET = build_translation_table(WHITE_SPACE, fold_case=False)

# A probe is a 30-bit hash plus two flag bits. A false positive only costs a failed extension.
_PROBE_BITS = 30
_SEEN_AGAIN, _IS_BLOCK = 1, 2
# The lowest bit of an extension's check field holds the _SEEN_AGAIN flag.
_EXTENSION_DTYPE = np.dtype([("key", "<u8"), ("check", "<u4")])
_CHUNKS_PER_BUCKET = 4
# A hot key exceeds this fraction of total bytes, so at most a million keys are broadcast.
_HOT_KEY_FRACTION = 1e-6

_PACKET_SCHEMA = "chunk long, bucket long, entries binary"
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long,"
    " repeats array<struct<first_word long, end_word long>>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, chunk_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within a single document, and duplicates are detected on the original
    input. ``chunk_bytes`` bounds task memory and does not affect the result.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved, the
    original ``n_words``, ``n_removed``, and the maximal ``repeats`` as half-open word ranges.
    Null texts stay null and have zero words. Long texts are not truncated. IDs are not used for
    matching and may be null; duplicate rows count as repeats of each other. Extra columns are
    ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(col("doc_id").cast("long"), "text")
    row_stats = store(
        texts.groupBy(_row_hash().alias("row_hash")).agg(
            count("*").alias("copies"),
            expr("sum(coalesce(octet_length(text), 0) + 64L) AS bytes"),
        )
    )
    total_bytes = row_stats.agg(F.sum("bytes")).first()[0] or 0
    n_chunks = max(
        ceil(total_bytes / chunk_bytes), spark.sparkContext.defaultParallelism
    )
    search = _Search(window, n_chunks)

    is_oversized = col("bytes") > max(chunk_bytes, total_bytes * _HOT_KEY_FRACTION)
    hot_keys, n_hot_keys = store_and_count(
        row_stats.filter("copies > 1").filter(is_oversized).select("row_hash")
    )
    flagged_texts = texts.withColumn("stand_in", lit(False))
    if not n_hot_keys:
        return _cut_in_chunks(flagged_texts, search)
    join_condition = _row_hash() == col("row_hash")
    hot_rows = texts.join(broadcast(hot_keys), join_condition, "left_semi")
    representatives = hot_rows.distinct().withColumn("stand_in", lit(True))
    rows_to_shuffle = flagged_texts.join(
        broadcast(hot_keys), join_condition, "left_anti"
    ).union(representatives)
    hot_results = _with_string_text(
        hot_rows.mapInArrow(lambda rows: search.cut_copies(rows), _RESULT_SCHEMA)
    )
    return _cut_in_chunks(rows_to_shuffle, search).union(hot_results)


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def _with_string_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", col("text").cast("string"))


def _cut_in_chunks(texts: DataFrame, search: "_Search") -> DataFrame:
    # All three passes over the texts reuse the same shuffle files.
    chunk_id = pmod(_row_hash(), lit(search.chunks))
    by_chunk = texts.withColumn("chunk", chunk_id).repartition("chunk").groupBy("chunk")
    probes = by_chunk.applyInArrow(lambda rows: search.probe(rows), _PACKET_SCHEMA)
    hits = probes.groupBy("bucket").applyInArrow(_find_anchor_hits, _PACKET_SCHEMA)
    extensions = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(
        lambda rows, chunk_hits: search.extend(rows, chunk_hits), _PACKET_SCHEMA
    )
    repeats = extensions.groupBy("bucket").applyInArrow(
        _find_matching_extensions, _PACKET_SCHEMA
    )
    deduplicated = by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(
        lambda rows, chunk_repeats: search.cut(rows, chunk_repeats), _RESULT_SCHEMA
    )
    return _with_string_text(deduplicated)


@dataclass(frozen=True)
class _Search:
    """The probe, extend and removal passes over a chunk. All are independent of row order."""

    window: int
    chunks: int

    @property
    def buckets(self) -> int:
        return ceil(self.chunks / _CHUNKS_PER_BUCKET)

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, rows: pa.Table) -> pa.Table:
        words = TokenizedTexts(rows["text"], _ALPHABET)
        positions, keys = self._rolling_keys(words)
        is_block_start = (
            positions - words.bounds[words.owners[positions]]
        ) % self.block == 0
        unique_keys, counts = np.unique(keys, return_counts=True)
        probes = (unique_keys << 2).astype(np.uint32)
        probes[counts > 1] |= _SEEN_AGAIN
        probes[np.searchsorted(unique_keys, keys[is_block_start])] |= _IS_BLOCK
        return _build_packets(rows, unique_keys >> _PROBE_BITS, probes)

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        words = TokenizedTexts(rows["text"], _ALPHABET)
        positions, keys = self._rolling_keys(words)
        positions = positions[
            arrays.is_in(keys, arrays.unpack_rows(hits["entries"], np.uint64)[0])
        ]
        doc_indices = words.owners[positions]
        min_starts = np.maximum(
            positions + self.block - self.window, words.bounds[doc_indices]
        )
        max_starts = np.minimum(positions, words.bounds[doc_indices + 1] - self.window)
        in_bounds = min_starts <= max_starts
        starts = arrays.concat_ranges(
            *arrays.merge_overlaps(min_starts[in_bounds], max_starts[in_bounds] + 1)
        )

        extensions = np.empty(len(starts), _EXTENSION_DTYPE)
        extensions["key"] = rolling_hashes(words.hashes, self.window)[starts]
        check_hashes = rolling_hashes(words.hashes, self.window, SECOND_BASE)[starts]
        extensions["check"] = check_hashes >> 33 << 1
        order, group_starts, group_sizes = _group_equal_fingerprints(extensions)
        unique_extensions = extensions[order[group_starts]]
        unique_extensions["check"] |= group_sizes > 1
        buckets = (unique_extensions["key"] >> 24) % self.buckets
        bucket_order = np.argsort(buckets, kind="stable")
        return _build_packets(
            rows, buckets[bucket_order], unique_extensions[bucket_order]
        )

    def cut(self, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        words = TokenizedTexts(rows["text"], _ALPHABET)
        starts = words.window_starts(self.window)
        duplicate_keys, _ = arrays.unpack_rows(repeats["entries"], np.uint64)
        starts = starts[
            arrays.is_in(
                rolling_hashes(words.hashes, self.window)[starts], duplicate_keys
            )
        ]
        return self._without(rows, words, starts).filter(pc.invert(rows["stand_in"]))

    def cut_copies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove all windows from known duplicate rows, where every window is a repeat."""
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"]):
                rows = batch[row_slice]
                words = TokenizedTexts(rows["text"], _ALPHABET)
                yield from self._without(
                    rows, words, words.window_starts(self.window)
                ).to_batches()

    def _without(
        self, rows: pa.Table | pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
    ):
        """Build the result table, removing the windows that begin at word indices ``starts``."""
        span_starts, span_ends = arrays.merge_overlaps(starts, starts + self.window)

        offsets = np.searchsorted(span_starts, words.bounds)
        byte_spans = np.column_stack(words.byte_spans(span_starts, span_ends)).tolist()
        texts = [
            replace_spans(text, byte_spans[offsets[i] : offsets[i + 1]], b"")
            for i, text in enumerate(words.texts)
        ]
        doc_starts = words.bounds[words.owners[span_starts]]
        repeats = arrays.to_struct_array(
            first_word=span_starts - doc_starts, end_word=span_ends - doc_starts
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text": pa.array(
                    texts, pa.binary(), mask=np.asarray(rows["text"].is_null())
                ),
                "n_words": words.counts,
                "n_removed": np.diff(
                    arrays.offsets_from_lengths(span_ends - span_starts)[offsets]
                ),
                "repeats": arrays.to_list_array(repeats, offsets),
            }
        )

    def _rolling_keys(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each valid block position and its key: bucket (high bits) and probe hash (low)."""
        positions = words.window_starts(self.block)
        hashes = rolling_hashes(words.hashes, self.block)[positions]
        return positions, hashes // np.uint64(2**64 // (self.buckets << _PROBE_BITS))


def _build_packets(
    rows: pa.Table, buckets: np.ndarray, entries: np.ndarray
) -> pa.Table:
    bucket_starts = arrays.run_starts(buckets)
    return pa.table(
        {
            "chunk": np.full(len(bucket_starts), rows["chunk"][0].as_py()),
            "bucket": buckets[bucket_starts].astype(np.int64),
            "entries": arrays.pack_rows(
                entries, np.append(bucket_starts, len(entries))
            ),
        }
    )


def _build_reply_packets(
    packets: pa.Table,
    offsets: np.ndarray,
    selected_indices: np.ndarray,
    keys: np.ndarray,
):
    """Build packets that return the ``keys`` of the selected entries to their source chunks."""
    offsets = np.searchsorted(selected_indices, offsets)
    replies = packets.set_column(2, "entries", arrays.pack_rows(keys, offsets))
    return replies.filter(np.diff(offsets) > 0)


def _find_anchor_hits(packets: pa.Table) -> pa.Table:
    probes, offsets = arrays.unpack_rows(packets["entries"], np.uint32)
    hashes = probes >> 2
    candidates = np.flatnonzero(arrays.is_in(hashes, hashes[probes & _IS_BLOCK > 0]))
    _, group_ids, chunk_counts = np.unique(
        hashes[candidates], return_inverse=True, return_counts=True
    )
    hits = candidates[
        (chunk_counts[group_ids] > 1) | (probes[candidates] & _SEEN_AGAIN > 0)
    ]
    bucket_prefix = np.uint64(packets["bucket"][0].as_py() << _PROBE_BITS)
    return _build_reply_packets(packets, offsets, hits, hashes[hits] | bucket_prefix)


def _find_matching_extensions(packets: pa.Table) -> pa.Table:
    extensions, offsets = arrays.unpack_rows(packets["entries"], _EXTENSION_DTYPE)
    order, _, group_sizes = _group_equal_fingerprints(extensions)
    is_duplicate = extensions["check"] & _SEEN_AGAIN > 0
    is_duplicate[order[np.repeat(group_sizes > 1, group_sizes)]] = True
    return _build_reply_packets(
        packets, offsets, np.flatnonzero(is_duplicate), extensions["key"][is_duplicate]
    )


def _group_equal_fingerprints(
    extensions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order that groups equal fingerprints, and each group's start and size."""
    keys = extensions["key"]
    check_hashes = extensions["check"] >> 1
    order = np.lexsort([check_hashes, keys])
    is_group_start = np.zeros(len(order), bool)
    is_group_start[arrays.run_starts(keys[order])] = is_group_start[
        arrays.run_starts(check_hashes[order])
    ] = True
    group_starts = np.flatnonzero(is_group_start)
    return order, group_starts, np.diff(group_starts, append=len(order))
