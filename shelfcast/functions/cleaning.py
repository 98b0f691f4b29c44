"""Cleaning rules and stateless row-level features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnotnull,
    lit,
    log1p,
    substring,
    try_divide,
    when,
)

from shelfcast import settings


def zero_as_missing(value: Column) -> Column:
    return when(value != 0, value)


def item_family(item_id: Column) -> Column:
    return substring(item_id, 1, 2)


def clean_fat_label(label: Column, family: Column) -> Column:
    """Normalize known fat label spellings. Non-edible items always get the non-edible label."""
    normalized = when(family == settings.NON_EDIBLE_FAMILY, settings.NON_EDIBLE_LABEL)
    for canonical_label, spellings in settings.FAT_LABEL_SPELLINGS.items():
        normalized = normalized.when(label.isin(*spellings), canonical_label)
    return normalized.otherwise(label)


def outlet_age(opening_year: Column, base_year: int = settings.BASE_YEAR) -> Column:
    """Return whole years since opening, as a long to avoid overflow on extreme input years."""
    return base_year - opening_year.cast("long")


def log_price(price: Column) -> Column:
    """Return ln(1 + price), or 0 for negative prices. Unlike ``greatest``, this preserves nulls."""
    return when(price < 0, 0.0).otherwise(log1p(price))


def interaction_key(left: Column, right: Column) -> Column:
    """Concatenate two categorical columns into a non-null interaction key."""
    null_placeholder = lit("nan")
    return concat_ws(
        "_", coalesce(left, null_placeholder), coalesce(right, null_placeholder)
    )


def ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(1.0))


def first_non_null_name(columns_by_name: dict[str, str], default: str) -> Column:
    """Return the first name whose mapped column is non-null, or ``default`` if all are null."""
    candidates = [
        when(isnotnull(column), name) for name, column in columns_by_name.items()
    ]
    return coalesce(*candidates, lit(default))
