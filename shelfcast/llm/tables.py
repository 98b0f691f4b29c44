"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfcast.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select(
        *DOCUMENT_COLUMNS
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark")).select(
        "item_id", "text"
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of IDs held out for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels for training, excluding the holdout set."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~is_held_out()).select("doc_id", "toxic")
