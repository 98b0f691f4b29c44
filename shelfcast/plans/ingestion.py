"""Ingest raw CSV deliveries into typed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from shelfcast.sources import deliveries, files
from shelfcast.sources.csv_files import read_records
from shelfcast.sources.tables import read_table, table_path
from shelfcast.workspace import (
    materialize,
    resolve_output_folder,
    scratch,
    run_concurrently,
    write_table,
)

# Marks a data folder whose input tables were imported, so a later import may overwrite them.
_IMPORT_MARKER = "_IMPORTED"


def ingest_labelled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid labelled records to a typed table and quarantine the rejected lines.

    All missing-value markers are converted to null. A rerun overwrites both tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "csv_lines")
    with scratch(spark):
        records = deliveries.ingest(lines, deliveries.LABELLED, f"{folder}/quarantine")
        return write_table(records, f"{folder}/labelled_records")


def ingest_unlabelled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid unlabelled records with the zero-based row ids that a submission requires.

    The ids depend only on file and line number, so they are stable across reruns.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "csv_lines")
    with scratch(spark):
        records = deliveries.ingest(
            lines, deliveries.UNLABELLED, f"{folder}/quarantine"
        )
        return write_table(
            deliveries.add_row_ids(records), f"{folder}/unlabelled_records"
        )


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by validation status: skipped, rejected (by reason) or accepted."""
    lines = read_table(spark, data_dir, "csv_lines")
    unknown_kind_lines = lines.filter(
        ~col("file_kind").isin([kind.name for kind in deliveries.FILE_KINDS])
    )
    validated_dfs = [
        deliveries.parse_and_validate_lines(lines, kind)
        for kind in deliveries.FILE_KINDS
    ]
    validated_dfs.append(
        unknown_kind_lines.withColumn("verdict", lit(deliveries.SKIPPED))
    )
    statuses = reduce(
        DataFrame.union, [df.select("file_id", "verdict") for df in validated_dfs]
    )
    counts = [
        expr(f"count_if(verdict = '{name}') AS n_{name}")
        for name in deliveries.LINE_STATUSES
    ]
    return statuses.groupBy("file_id").agg(count("*").alias("n_lines"), *counts)


def import_csv_files(
    spark: SparkSession, train_csv: str, test_csv: str, data_dir: str
) -> DataFrame:
    """Import labelled and unlabelled CSV files as the two input tables of a data folder.

    Each path may be a file, a folder or a glob. Columns are matched by header name, and a row's id
    is its position among the records. Rejected records go to ``quarantine`` without affecting other
    ids. A rerun overwrites tables only if an earlier import wrote them. Returns the accepted rows
    with their ``split``, ``file`` and ``file_position``.
    """
    paths = {deliveries.LABELLED: train_csv, deliveries.UNLABELLED: test_csv}
    tables = {kind: table_path(data_dir, f"{kind.name}_rows") for kind in paths}
    if not files.exists(spark, f"{data_dir}/{_IMPORT_MARKER}"):
        if any(files.exists(spark, table) for table in tables.values()):
            raise FileExistsError(f"{data_dir} has input tables that no import wrote")
        files.write_text(spark, f"{data_dir}/{_IMPORT_MARKER}", "")

    def read_and_validate(kind: deliveries.FileKind) -> DataFrame:
        return materialize(read_records(spark, paths[kind], kind))

    def write_records(kind: deliveries.FileKind, records: DataFrame) -> DataFrame:
        is_accepted = col("verdict") == deliveries.ACCEPTED
        rejected = records.filter(~is_accepted).selectExpr(
            "file", "file_position", "row_id", "text", "verdict AS reason"
        )
        write_table(rejected, f"{data_dir}/quarantine/{kind.name}")
        accepted = records.filter(is_accepted).drop("verdict", "text")
        write_table(accepted.select("row_id", *kind.record.names), tables[kind])
        return accepted.select(lit(kind.name).alias("split"), "*")

    validated_dfs = run_concurrently(
        spark, *[partial(read_and_validate, kind) for kind in paths]
    )
    train, test = run_concurrently(
        spark, *[partial(write_records, *entry) for entry in zip(paths, validated_dfs)]
    )
    return train.unionByName(test, allowMissingColumns=True)
