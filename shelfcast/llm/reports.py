"""Run each corpus operator on a data directory and summarize its output as counts and digests.

The reports are small enough to retain and allow row-by-row comparison of two runs over a corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelfcast.llm.credentials import find_secrets
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.lines import deduplicate_lines
from shelfcast.llm.packing import tokenize_and_split, place_pieces
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.sharding import plan_shards
from shelfcast.llm.simhash import HammingSearchConfig, near_duplicate_groups
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.llm.tables import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from shelfcast.llm.token_files import read_token_store, write_token_store
from shelfcast.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from shelfcast.workspace import resolve_output_folder

_STRONG_KINDS = ("assign", "access", "hex")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across 40 shards of roughly equal byte size.

    ``law`` names the quantity the shards are balanced on. ``grown_shard`` is null because adding a
    shard rebuilds the tree, with no guarantee about which rows move.
    """
    return plan_shards(read_documents(spark, data_dir), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in repeated 35-grams and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, data_dir), window=35
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts and whether they pass for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the 1,024-token training sequences."""
    pieces_df = tokenize_and_split(read_documents(spark, data_dir), capacity=1024)
    return place_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=1024
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of strong matches.

    Spans of ``_STRONG_KINDS`` cover the full match, so an assignment starts at its variable name.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return find_secrets(
        read_documents(spark, data_dir), keep=["doc_id"], with_names=True
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _STRONG_KINDS
        ],
        _sha256(format_spans(filter_by_kind(*_STRONG_KINDS))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` rows' labels.

    ``predicted`` uses the default threshold, and ``rejected`` uses the per-language threshold.
    """
    documents = read_documents(spark, data_dir)
    model = ToxicityModel.fit(documents, read_training_labels(spark, data_dir))
    return model.score(documents.select("doc_id", "lang", "text")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in benchmark 13-grams and summarize the matched items."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        documents, read_benchmark(spark, data_dir), window=13
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    documents = read_documents(spark, data_dir)
    groups_df = near_duplicate_groups(
        documents, shingle_words=3, ring=HammingSearchConfig(max_distance=3)
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to the ``tokens`` token store, then read it back and report each document."""
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_store(read_documents(spark, data_dir), path)
    return (
        read_token_store(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
