"""DuckDB reference queries for the exact exploration jobs."""

from shelfcast.plans.tables_sql import (
    LABELLED,
    UNLABELLED,
    equal_width_bin,
    histogram,
    union_all,
)

GROUPED_TARGETS = """(
FROM (SELECT row_id, y, 'x1_prefix' AS group_column, left(x1, 2) AS group_value FROM train_rows
      UNION ALL SELECT row_id, y, 'x11', x11 FROM train_rows
      UNION ALL SELECT row_id, y, 'outlet_years', (2013 - x8::BIGINT)::VARCHAR FROM train_rows)
WHERE group_value IS NOT NULL)"""

NUMERIC_VALUES = (
    f"(SELECT x2, nullif(x4, 0) AS x4, x6, x8::DOUBLE AS x8, y FROM {LABELLED})"
)

_TARGETS_WITH_FENCES = f"""(
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM {GROUPED_TARGETS}
JOIN (SELECT group_column, group_value, quantile_cont(y, 0.25) AS q1,
             quantile_cont(y, 0.5) AS q2, quantile_cont(y, 0.75) AS q3
      FROM {GROUPED_TARGETS} GROUP BY ALL) USING (group_column, group_value))"""

_MISSING_PERCENTAGES = union_all(
    f"""SELECT 'x{i}' AS column_name,
    (SELECT 100 * avg((x{i} IS NULL)::INTEGER) FROM {LABELLED}) AS train_pct,
    (SELECT 100 * avg((x{i} IS NULL)::INTEGER) FROM {UNLABELLED}) AS test_pct"""
    for i in range(1, 12)
)

TARGET_HISTOGRAM = f"""
SELECT * EXCLUDE (n_zero) FROM ({histogram("SELECT y AS v FROM train_rows", 40)})"""

VISIBILITY_HISTOGRAM = histogram(f"SELECT x4 AS v FROM {LABELLED}", 60)

MISSING_VALUE_SHARES = f"""
SELECT *, (row_number() OVER (ORDER BY train_pct, column_name))::INTEGER AS place
FROM ({_MISSING_PERCENTAGES}) WHERE train_pct > 0 OR test_pct > 0"""

RAW_LABEL_COUNTS = """
SELECT x3, count(*) AS n, (row_number() OVER (ORDER BY n DESC, x3))::INTEGER AS place
FROM train_rows WHERE x3 IS NOT NULL GROUP BY x3"""

PRICE_TARGET_GRID = f"""
WITH priced AS (FROM {LABELLED} WHERE x6 IS NOT NULL)
SELECT {equal_width_bin("x6", "x6_lo", "x6_hi", 40)} AS price_bin,
       {equal_width_bin("y", "y_lo", "y_hi", 40)} AS target_bin,
       count(*) AS n, avg(x6) AS mean_price, avg(y) AS mean_y
FROM priced,
     (SELECT min(x6) AS x6_lo, max(x6) AS x6_hi, min(y) AS y_lo, max(y) AS y_hi FROM priced)
GROUP BY ALL"""

TARGET_BOX_STATS = f"""
SELECT group_column, group_value, count(*) AS n, least(min(y) FILTER (y >= low), q1) AS whisker_lo,
       q1, q2, q3, greatest(max(y) FILTER (y <= high), q3) AS whisker_hi,
       count(*) FILTER (y < low OR y > high) AS n_outliers
FROM {_TARGETS_WITH_FENCES} GROUP BY group_column, group_value, q1, q2, q3"""

TARGET_BOX_OUTLIERS = f"""
SELECT group_column, row_id, group_value, y, if(y < low, 'low', 'high') AS side
FROM {_TARGETS_WITH_FENCES} WHERE y < low OR y > high"""

CORRELATION_MATRIX = union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM {NUMERIC_VALUES} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in ("x2", "x4", "x6", "x8", "y")
    for b in ("x2", "x4", "x6", "x8", "y")
)

EXPLORATION_REPORT = union_all(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows, {total}::BIGINT AS n_total FROM ({dataset})"
    for name, dataset, total in [
        ("target_histogram", TARGET_HISTOGRAM, "sum(n)"),
        (
            "target_density_curve",
            "FROM range(200) WHERE (SELECT min(y) < max(y) FROM train_rows)",
            "NULL",
        ),
        ("missing_value_shares", MISSING_VALUE_SHARES, "NULL"),
        ("raw_label_counts", RAW_LABEL_COUNTS, "sum(n)"),
        ("visibility_histogram", VISIBILITY_HISTOGRAM, "sum(n)"),
        ("price_target_grid", PRICE_TARGET_GRID, "sum(n)"),
        ("target_box_stats", TARGET_BOX_STATS, "sum(n)"),
        ("target_box_outliers", TARGET_BOX_OUTLIERS, "NULL"),
        ("correlation_matrix", CORRELATION_MATRIX, "sum(n)"),
    ]
)
