"""Detect near-duplicate documents using SimHash and pigeonring filtering.

A fingerprint's m segments are arranged in a ring. If two fingerprints differ in at most d bits,
some segment starts a chain whose first l segments differ in at most l * d / m bits, for every l
(Qin and Xiao, "Pigeonring", VLDB 2018). The shortest prefixes of a chain must match exactly and the
next may differ in only one bit, which gives long bucket keys. Within a bucket, the rest of the
chain prunes candidates before the full Hamming distance check.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    min_by,
    size,
    sort_array,
    when,
    xxhash64,
)

from shelfcast.llm import arrays
from shelfcast.llm.components import connected_components, relabel
from shelfcast.llm.frames import (
    nondeterministic_arrow_udf,
    carried,
    document_key,
    prepare_workers,
    store,
    unpack_passthrough_columns,
)
from shelfcast.llm.hamming import BUCKET_KEY, assign_bounded_buckets, segment_masks
from shelfcast.llm.words import WHITE_SPACE, TokenizedTexts, build_translation_table
from shelfcast.operators.lookup import Lookup, attach

SHINGLE_SEED = 42

_ALPHABET = build_translation_table(WHITE_SPACE, fold_case=True)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for finding fingerprints within a Hamming distance of ``max_distance``.

    ``segments`` and ``bucket_size`` trade shuffle size against comparisons and don't affect results.
    """

    max_distance: int = 3
    segments: int = 8
    bucket_size: int = 1024

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments:
            raise ValueError(
                "the ring needs more segments than the bits that may differ"
            )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int) -> list[int]:
        """Return all segment masks in ring order, beginning at ``start``."""
        masks = segment_masks(self.segments)
        return masks[start:] + masks[:start]

    def keys(self) -> list[tuple[int, int]]:
        """Return a (chain start, mask of bits that must match) pair for each viable match pattern."""
        budgets = [self.budget(length) for length in range(1, self.segments + 1)]
        exact_length = budgets.count(0)
        prefix_length = budgets.count(0) + budgets.count(1)
        return [
            (start, sum(self.chain(start)[:prefix_length]) - excluded_mask)
            for start in range(self.segments if self.max_distance else 1)
            for excluded_mask in self.chain(start)[exact_length:prefix_length] or [0]
        ]

    def close_pairs(
        self, diff_bits: np.ndarray, prefix_masks: np.ndarray, chain_starts: np.ndarray
    ):
        """Return the indices of candidates within every prefix budget and ``max_distance``."""
        candidates = np.arange(len(diff_bits))
        for length in range(1, self.segments):
            if 0 < self.budget(length) < self.budget(length + 1):
                distances = np.bitwise_count(
                    diff_bits[candidates]
                    & prefix_masks[chain_starts[candidates], length - 1]
                )
                candidates = candidates[distances <= self.budget(length)]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. Text shorter than a shingle is
    treated as one shingle. Null text or text without words has fingerprint 0.
    """
    return nondeterministic_arrow_udf(
        arrays.apply_in_slices(partial(_simhash, width=shingle_words)), "long"
    )(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within the maximum Hamming distance, and
    ``component_id`` is the smallest id in the connected component. Texts without words have
    fingerprint 0 and are matched like any other. Long texts are not truncated. Null ids sort last,
    so ``component_id`` is null only if all ids in the group are null. Duplicate rows are preserved,
    other columns are ignored, and empty input returns an empty result.
    """
    fingerprints_df = _build_fingerprint_table(documents, shingle_words)
    representatives = Lookup.of(
        _find_group_representatives(fingerprints_df, ring), "fingerprint"
    )
    representative_id = when(~col("leader.nameless"), col("leader.id"))
    joined_df = attach(fingerprints_df, [representatives], identity="document")
    return joined_df.select(
        "doc_id", "fingerprint", representative_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    Groups are defined by ``near_duplicate_groups``. Ties on id are broken by a hash of the text,
    then by a hash of the whole row.
    """
    representatives_df = store(
        _find_group_representatives(
            _build_fingerprint_table(documents, shingle_words), ring
        )
    )
    keyed_df = documents.select(document_key().alias("document"), carried(documents))
    # The join casts each row's key to the stored key's type, so we must group by the stored key
    # to avoid shuffling the texts a second time.
    candidates_df = keyed_df.join(
        representatives_df.select("leader").distinct(), expr("document = leader")
    )
    selected_row = min_by("carried", xxhash64(col("carried").cast("string")))
    return unpack_passthrough_columns(
        candidates_df.groupBy("leader").agg(selected_row.alias("carried"))
    )


def fingerprint_links(
    fingerprints_df: DataFrame, ring: HammingSearchConfig = HammingSearchConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that preserve close-pair connectivity.

    Each bucket emits a spanning forest, so the edge count scales with fingerprints, not pairs.
    """
    prepare_workers(fingerprints_df.sparkSession)
    masks = [mask for _, mask in ring.keys()]
    entries_df = assign_bounded_buckets(
        fingerprints_df, masks, ring.max_distance, ring.bucket_size
    )
    buckets_df = entries_df.groupBy(*BUCKET_KEY).agg(
        collect_list("fingerprint").alias("members")
    )
    candidates_df = buckets_df.filter(size("members") > 1).select(
        "block", sort_array("members").alias("members")
    )
    return candidates_df.mapInArrow(
        lambda batches: map(partial(_build_spanning_forest, ring), batches),
        "a long, b long",
    )


def _build_fingerprint_table(documents: DataFrame, shingle_words: int) -> DataFrame:
    prepare_workers(documents.sparkSession)
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    return store(
        documents.select("doc_id", document_key().alias("document"), fingerprint_col)
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, ring: HammingSearchConfig
) -> DataFrame:
    """Deduplicate fingerprints, then map each to the smallest document key in its group."""
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    components = connected_components(fingerprint_links(distinct_df, ring))
    labeled_df = relabel(
        distinct_df.withColumn("group", col("fingerprint")), "group", components
    )
    representatives_df = labeled_df.groupBy("group").agg(
        F.min("document").alias("leader")
    )
    return labeled_df.join(store(representatives_df), "group").select(
        "fingerprint", "leader"
    )


def _simhash(texts: pa.Array, width: int) -> pa.Array:
    words = TokenizedTexts(texts, _ALPHABET)
    is_short = (words.counts > 0) & (words.counts < width)
    window_starts = words.window_starts(width)
    shingle_starts = np.concatenate([window_starts, words.bounds[:-1][is_short]])
    shingles = words.phrases(
        shingle_starts,
        np.concatenate([window_starts + width, words.bounds[1:][is_short]]),
    )
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8)
    )

    doc_indices = words.owners[shingle_starts].astype(np.int64)
    byte_counts = [
        np.bincount(doc_indices * 256 + byte, None, len(texts) * 256)
        for byte in hash_bytes.T
    ]
    set_bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in byte_counts]
    )
    majority_bits = (
        2 * set_bit_counts > np.bincount(doc_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_spanning_forest(
    ring: HammingSearchConfig, buckets: pa.RecordBatch
) -> pa.RecordBatch:
    """Build spanning forest edges by comparing members 1, 2, ... apart, vectorized across buckets."""
    blocks, member_lists = buckets.columns
    members = member_lists.flatten().to_numpy()
    bucket_sizes = member_lists.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    chain_starts = np.repeat(
        np.array([start for start, _ in ring.keys()])[blocks.to_numpy()], bucket_sizes
    )
    chains = np.array([ring.chain(start) for start in range(ring.segments)], np.uint64)
    prefix_masks = chains.cumsum(axis=1)

    roots = np.arange(len(members))
    left = np.arange(len(members))
    for offset in range(1, bucket_sizes.max(initial=0)):
        left = left[left + offset < bucket_ends[left]]
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        matches = left[ring.close_pairs(diff_bits, prefix_masks, chain_starts[left])]
        roots = _union_roots(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return pa.record_batch({"a": members[non_roots], "b": members[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left_roots = roots[left[unmerged]]
        right_roots = roots[right[unmerged]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
