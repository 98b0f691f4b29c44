"""Read Parquet tables from a data folder, converting NaN so that null is the only missing value."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, raise_error
from pyspark.sql.types import StructType

from shelfcast.sources import files, schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_columns(
    spark: SparkSession, path: str, required_cols: Iterable[str]
) -> None:
    """Check a Parquet footer for required columns; Spark silently reads missing ones as null."""
    actual_cols = files.read_parquet_columns(spark, path)
    if actual_cols is not None:
        missing_cols = [
            name for name in required_cols if name not in map(str.lower, actual_cols)
        ]
        if missing_cols:
            raise ValueError(f"missing columns in {path}: {', '.join(missing_cols)}")


def nan_as_null(df: DataFrame) -> DataFrame:
    double_cols = [
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    ]
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def require_labels(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails the first job to read a null ``y``, avoiding an extra scan."""
    error_message = lit("missing label: a labelled row has no y")
    return df.withColumn("y", coalesce("y", raise_error(error_message)))


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet table with the given schema; only ``optional`` columns may be missing."""
    df = spark.read.schema(schema).parquet(path)
    require_columns(
        spark, path, [name for name in schema.names if name not in optional]
    )
    return nan_as_null(df)


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read a table from a data folder using its schema in ``schemas.TABLES``."""
    return read_parquet(
        spark, table_path(data_dir, name), schemas.TABLES[name], optional
    )


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_labels(read_table(spark, data_dir, "train_rows"))


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_rows")


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the labelled training rows and the unlabelled test rows."""
    return read_labelled(spark, data_dir), read_unlabelled(spark, data_dir)
