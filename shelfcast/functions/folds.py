"""Cross-validation folds, and the scopes used to fit all folds in a single job.

A *scope* identifies the rows a statistic is fitted on: scope ``k`` is all rows outside fold
``k``, and ``FULL`` is all rows. Unlabelled rows have a null fold and belong to every scope.
A fitted statistic is an array with one slot per scope, ``FULL`` first, so six fits share one
shuffle. Each slot is aggregated from its own rows rather than by subtracting a fold from the
total, so the held-out fold cannot leak in, even through floating-point rounding errors.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, get, lit, pmod

from shelfcast.settings import N_FOLDS

Scopes = Sequence[int]

FULL = -1
FULL_FIT: Scopes = (FULL,)
VALIDATION: Scopes = tuple(range(N_FOLDS))
VALIDATION_AND_FULL_FIT: Scopes = (FULL, *VALIDATION)


def fold_of(row_id: str | Column) -> Column:
    return pmod(row_id, N_FOLDS).cast("int")


def inner_fold_of(row_id: str | Column) -> Column:
    """Return floor(row_id / 5) mod 5, independent of the outer fold and exact for any 64-bit id."""
    return (pmod(row_id, N_FOLDS * N_FOLDS) / N_FOLDS).cast("int")


def slots(scopes: Scopes) -> range:
    """Return the scope of each array slot in a statistic that covers ``scopes``."""
    return range(FULL, max(scopes) + 1)


def slot_of(scope: int) -> int:
    return scope - FULL


def inside(scope: int) -> str:
    """Return a SQL predicate that matches the rows in ``scope``."""
    return "true" if scope == FULL else f"fold IS DISTINCT FROM {scope}"


def explode_scopes(scopes: Scopes) -> Column:
    """Return a ``scope`` column that explodes each row into one row per scope."""
    return lit(scopes[0]) if len(scopes) == 1 else explode(lit(list(scopes)))


def at_scope(statistic: str | Column) -> Column:
    """Return the element of the ``statistic`` array for the row's ``scope``."""
    return get(statistic, expr(f"scope - ({FULL})"))


def is_training_row() -> Column:
    """Check whether the row is labelled and in the training set of its ``scope``."""
    return expr("fold IS NOT NULL AND fold != scope")


def is_held_out() -> Column:
    return expr("fold = scope")
