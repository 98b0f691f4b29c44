"""Read archived predictions and write submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import read_labelled, read_table, read_unlabelled


def join_predictions(predictions: DataFrame, df: DataFrame) -> DataFrame:
    """Join predictions to ``df`` on ``row_id``, dropping null predictions and unmatched ids.

    Each id occurs once per model, so the join key is not skewed.
    """
    return predictions.dropna(subset="prediction").join(df, "row_id")


def read_archived_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived out-of-fold predictions joined to their features and labels."""
    return join_predictions(
        read_table(spark, data_dir, "oof_archive"), read_labelled(spark, data_dir)
    )


def read_archived_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived raw predictions for the test rows."""
    ids = read_unlabelled(spark, data_dir).select("row_id")
    return join_predictions(read_table(spark, data_dir, "score_archive"), ids)


def write_submission(
    scored: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write ``row_id,Y`` as CSV part files, sorted by row_id when read in file name order.

    With ``partition_cols``, partition the output and overwrite only the partitions being written.
    """
    sorted_df = scored.selectExpr(*partition_cols, "row_id", "y AS Y").orderBy(
        *partition_cols, "row_id"
    )
    writer = sorted_df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.csv(path, mode="overwrite", header=True)
