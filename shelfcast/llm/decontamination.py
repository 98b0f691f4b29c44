"""Detect benchmark contamination in training documents and remove the passages or documents.

The benchmark's normalised word n-grams are broadcast as a hash set. Each task computes rolling
hashes over its own documents, so the corpus is never shuffled. Every hash match is verified against
the n-gram text to rule out collisions.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    nondeterministic_arrow_udf,
    carried,
    prepare_workers,
    store,
    unpack_passthrough_columns,
)
from shelfcast.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    build_translation_table,
    replace_spans,
    rolling_hashes,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.settings import BROADCAST_BYTES

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
CONTAMINATION_COLUMNS = ("n_words", "n_hit", "item_ids", "passages", "contaminated")

_ALPHABET = build_translation_table(ASCII_NON_ALPHANUMERIC, fold_case=True)
_SCAN_RESULT_SCHEMA = (
    "struct<n_words long, item_ids array<string>,"
    " passages array<struct<first_word long, end_word long, first_byte long, end_byte long>>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    contaminated_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Add ``CONTAMINATION_COLUMNS`` by matching against a benchmark of ``item_id`` and ``text``.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. Every
    n-gram of ``window`` words in an item is searched for; shorter items are matched whole.
    ``n_hit`` counts the words covered by any match, ``passages`` holds the matched spans, and
    ``item_ids`` lists the distinct matched items as sorted strings. A document with matches is
    ``contaminated`` if they cover at least ``contaminated_percent`` percent of its words. A
    benchmark that exceeds the broadcast limit is processed in multiple passes.

    Null and empty texts have no words in either input, and long texts are not truncated. An item
    with a null id is matched but not listed. Rows are evaluated independently, so their ids may be
    null or duplicated. Other columns pass through unless they share a name with an output column.
    Empty input returns no rows, and an empty benchmark produces no matches.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    df = documents.select(carried(documents))
    scan_columns = []
    for ngram_index in _build_ngram_indexes(benchmark, window):
        if scan_columns:
            df = store(df)
        scan_fn = arrays.apply_in_slices(
            partial(_scan, spark.sparkContext.broadcast(ngram_index))
        )
        scan_columns.append(f"scan_{len(scan_columns)}")
        df = df.withColumn(
            scan_columns[-1],
            nondeterministic_arrow_udf(scan_fn, _SCAN_RESULT_SCHEMA)("carried.text"),
        )

    def merge_scan_results(field: str) -> Column:
        return sort_array(concat(*[col(name)[field] for name in scan_columns]))

    scanned_df = df.withColumns(
        {
            "n_words": col(scan_columns[0])["n_words"],
            "item_ids": array_distinct(merge_scan_results("item_ids")),
            "passages": merge_scan_results("passages"),
        }
    ).withColumn("n_hit", _count_covered_words("passages"))
    meets_threshold = 100 * col("n_hit") >= contaminated_percent * col("n_words")
    flagged_df = scanned_df.withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )
    return unpack_passthrough_columns(flagged_df, *CONTAMINATION_COLUMNS)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the remaining texts unchanged."""
    flagged_df = find_contamination(documents, benchmark, **options)
    return flagged_df.where(~col("contaminated")).drop(*CONTAMINATION_COLUMNS)


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Return all rows with the passages matched by ``find_contamination`` removed from ``text``."""
    flagged_df = find_contamination(documents, benchmark, window)
    cleaned_text = nondeterministic_arrow_udf(_remove_passages, "binary")(
        flagged_df.text.cast("binary"), "passages"
    )
    return flagged_df.withColumn("text", cleaned_text.cast("string")).drop(
        *CONTAMINATION_COLUMNS
    )


class _NgramIndex:
    """Mapping from benchmark n-grams to item ids, with a hash set for each n-gram size."""

    def __init__(self, ngrams: pa.Table):
        words = TokenizedTexts(ngrams["window"], _ALPHABET)
        self.items = dict(zip(words.texts, ngrams["item_ids"].to_pylist()))
        self._hashes = {
            size: rolling_hashes(words.hashes, size)[
                words.bounds[:-1][words.counts == size]
            ]
            for size in np.unique(words.counts).tolist()
        }

    @cached_property
    def by_width(self) -> dict[int, pd.Index]:
        return {
            size: pd.Index(hashes).unique() for size, hashes in self._hashes.items()
        }


def _build_ngram_indexes(benchmark: DataFrame, window: int) -> Iterator[_NgramIndex]:
    """Yield indexes of the distinct n-grams, sharded so that each fits the broadcast limit."""
    if window < 1:
        raise ValueError("a window holds at least one word")
    ngrams = nondeterministic_arrow_udf(
        partial(_extract_ngrams, window), "array<binary>"
    )("text")
    ngrams_df = benchmark.select(
        col("item_id").cast("string"), explode(ngrams).alias("window")
    )
    distinct_df = ngrams_df.groupBy("window").agg(
        collect_set("item_id").alias("item_ids")
    )
    lookup = Lookup.of(
        distinct_df.withColumn("window", col("window").cast("string")), "window"
    )
    n_shards = max(
        1, ceil(lookup.size_bytes / max(1, BROADCAST_BYTES.of(benchmark.sparkSession)))
    )
    for shard in range(n_shards):
        shard_df = lookup.table.where(pmod(xxhash64("window"), lit(n_shards)) == shard)
        yield _NgramIndex(shard_df.toArrow())


def _extract_ngrams(window: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, _ALPHABET)
    sizes = np.minimum(words.counts, window)
    counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    ngrams = words.phrases(starts, starts + np.repeat(sizes, counts))
    return arrays.to_list_array(
        pa.array(list(ngrams), pa.binary()), arrays.offsets_from_lengths(counts)
    )


def _scan(shared: Broadcast, texts: pa.Array) -> pa.Array:
    ngram_index = shared.value
    words = TokenizedTexts(texts, _ALPHABET)
    matches = []
    item_ids = [set() for _ in range(len(texts))]
    for size, hashes in ngram_index.by_width.items():
        starts = np.flatnonzero(
            hashes.get_indexer(rolling_hashes(words.hashes, size)) >= 0
        )
        doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        in_bounds = starts + size <= words.bounds[doc_indices + 1]
        starts = starts[in_bounds]
        doc_indices = doc_indices[in_bounds]
        for start, doc_index, ngram in zip(
            starts, doc_indices, words.phrases(starts, starts + size)
        ):
            if ngram in ngram_index.items:
                matches.append((start, start + size))
                item_ids[doc_index].update(ngram_index.items[ngram])

    starts, ends = arrays.merge_overlaps(*np.array(matches, np.int64).reshape(-1, 2).T)
    start_bytes, end_bytes = words.byte_spans(starts, ends)
    passages = arrays.to_struct_array(
        first_word=starts - words.bounds[words.owners[starts]],
        end_word=ends - words.bounds[words.owners[starts]],
        first_byte=start_bytes,
        end_byte=end_bytes,
    )
    return arrays.to_struct_array(
        n_words=words.counts,
        item_ids=pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        passages=arrays.to_list_array(passages, np.searchsorted(starts, words.bounds)),
    )


def _count_covered_words(passages: str) -> Column:
    """Count the words covered by sorted passages. Passages from different passes may overlap."""
    return expr(f"""
        aggregate({passages}, named_struct('words', 0L, 'reach', 0L),
            (seen, next) -> named_struct(
                'words',
                seen.words + greatest(next.end_word - greatest(next.first_word, seen.reach), 0L),
                'reach', greatest(seen.reach, next.end_word)),
            seen -> seen.words)""")


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    cleaned_texts = [
        text
        and replace_spans(
            text, [(span["first_byte"], span["end_byte"]) for span in spans], b""
        )
        for text, spans in zip(texts.to_pylist(), passages.to_pylist())
    ]
    return pa.array(cleaned_texts, pa.binary())
