"""Regression error metrics, computed against the label column ``y``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

REPORTED_DIGITS = 5


def residual(prediction: str | Column = "prediction") -> Column:
    """Return ``y - prediction``, which is positive when the model underpredicts."""
    return col("y") - (col(prediction) if isinstance(prediction, str) else prediction)


def mae(prediction: str | Column = "prediction") -> Column:
    return avg(F.abs(residual(prediction)))


def rmse(prediction: str | Column = "prediction") -> Column:
    error = residual(prediction)
    return sqrt(avg(error * error))


def round_metric(metric: str | Column) -> Column:
    """Round a metric to the precision used for reporting and ranking."""
    return F.round(metric, REPORTED_DIGITS)


def error_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count, mean residual (bias), MAE and RMSE."""
    return [
        count("*").alias("n"),
        avg(residual()).alias("mean_residual"),
        mae().alias("mae"),
        rmse().alias("rmse"),
    ]
