"""DuckDB SQL equivalents of the data quality checks."""

from shelfcast.plans.tables_sql import POOLED, union_all

_RULES = {
    "item_missing": "x1 IS NULL",
    "outlet_missing": "x7 IS NULL",
    "prefix_unknown": "left(x1, 2) NOT IN ('FD', 'DR', 'NC')",
    "label_unlisted": "x3 NOT IN ('Low Fat', 'LF', 'low fat', 'Regular', 'reg')",
    "price_negative": "x6 < 0",
    "price_out_of_range": "x6 < lo OR x6 > hi",
    "year_too_late": "x8 > 2013",
    "target_outside_band": "y < 3 OR y > 10",
}
_FAILURES = union_all(
    f"""SELECT '{split}' AS split, '{rule}' AS rule, count(*) AS n_rows,
           count(*) FILTER ({violation}) AS n_failed
    FROM pooled, span WHERE pooled.split = '{split}'"""
    for split in ("train", "test")
    for rule, violation in _RULES.items()
    if (split, rule) != ("test", "target_outside_band")
)

INPUT_DOMAIN_CHECK = f"""
WITH pooled AS {POOLED},
span AS (SELECT min(x6) AS lo, max(x6) AS hi FROM pooled WHERE split = 'train')
{_FAILURES}"""

ITEM_OVERLAP = """
SELECT count(*) AS n_rows, count(*) FILTER (seen) AS n_seen,
       count(x1) FILTER (NOT seen) AS n_unseen, count(*) FILTER (x1 IS NULL) AS n_no_item,
       count(DISTINCT x1) FILTER (NOT seen) AS n_unseen_items, avg(seen::INTEGER) AS seen_share
FROM (SELECT x1, EXISTS (FROM train_rows WHERE x1 = t.x1) AS seen FROM test_rows AS t)"""

UNSEEN_ITEM_ROWS = """
SELECT row_id, x1, x7, EXISTS (FROM train_rows WHERE x7 = t.x7) AS outlet_seen
FROM test_rows AS t WHERE x1 IS NOT NULL AND NOT EXISTS (FROM train_rows WHERE x1 = t.x1)"""

SUBMISSION_FORMAT_CHECK = """
SELECT model, (SELECT count(*) FROM test_rows) AS n_expected,
       count(*) FILTER (expected AND has_value) AS n_usable,
       count(*) FILTER (expected AND NOT has_value) AS n_no_value,
       (SELECT count(*) FROM test_rows) - count(*) FILTER (expected) AS n_absent,
       count(*) FILTER (NOT expected) AS n_stray,
       count(*) FILTER (expected AND has_value AND prediction NOT BETWEEN 3 AND 10)
         AS n_outside_band,
       n_usable = (SELECT count(*) FROM test_rows) AND n_stray = 0 AS is_complete
FROM (SELECT *, row_id IN (SELECT row_id FROM test_rows) AS expected,
             coalesce(NOT isnan(prediction), false) AS has_value
      FROM score_archive)
GROUP BY model"""
