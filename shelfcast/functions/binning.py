"""Column expressions for binning numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, length, lit, when

QUARTILE_LABELS = ("Q1", "Q2", "Q3", "Q4")


def equal_width_bin(
    value: Column, lo: float | None, hi: float | None, n_bins: int
) -> Column:
    """Return the zero-based bin index, with ``hi`` in the last bin. Return 0 if ``lo == hi``."""
    if lo == hi:
        return lit(0)
    return least(floor((value - lo) / (hi - lo) * n_bins), lit(n_bins - 1)).cast("int")


def quartile_bin(value: Column, edges: Column, clamp: bool = False) -> Column:
    """Assign a quartile label using five ascending edges. Bins include their upper edge.

    Null and out-of-range values get the first label. With ``clamp``, values above the top edge
    get the last label instead.
    """
    q1, q2, q3, q4 = QUARTILE_LABELS
    return (
        when(value > edges[4], q4 if clamp else q1)
        .when(value > edges[3], q4)
        .when(value > edges[2], q3)
        .when(value > edges[1], q2)
        .otherwise(q1)
    )


def power_of_two_floor(count: Column) -> Column:
    """Round ``count`` down to the nearest power of two, or return 0 if it is 0."""
    return (
        when(count == 0, 0).otherwise(F.pow(2.0, length(F.bin(count)) - 1)).cast("long")
    )
