"""DuckDB reference queries for the diagnostic jobs."""

from shelfcast.plans.tables_sql import (
    LEADERBOARD_ROWS,
    OOF_RESIDUALS,
    equal_width_bin,
    histogram,
    union_all,
)

_BEST_MODEL = (
    f"(SELECT model FROM {LEADERBOARD_ROWS} ORDER BY oof_mae NULLS LAST, model LIMIT 1)"
)
_ERROR_METRICS = """count(*) AS n, avg(residual) AS mean_residual, avg(abs(residual)) AS mae,
sqrt(avg(residual ** 2)) AS rmse"""

BEST_MODEL_RESIDUALS = f"""
SELECT row_id, model, y, prediction, residual FROM {OOF_RESIDUALS} WHERE model = {_BEST_MODEL}"""

PREDICTED_VS_ACTUAL_GRID = f"""
WITH best AS ({BEST_MODEL_RESIDUALS})
SELECT {equal_width_bin("prediction", "lo", "hi", 40)} AS predicted_bin,
       {equal_width_bin("y", "lo", "hi", 40)} AS actual_bin, model, lo, hi, count(*) AS n
FROM best, (SELECT min(least(y, prediction)) AS lo, max(greatest(y, prediction)) AS hi FROM best)
GROUP BY ALL"""

MODEL_DIAGNOSTICS_REPORT = f"""
SELECT {_BEST_MODEL} AS model, * EXCLUDE (n_zero)
FROM ({histogram(f"SELECT residual AS v FROM ({BEST_MODEL_RESIDUALS})", 40)})"""

MODEL_AGREEMENT = """
WITH usable AS (SELECT row_id, model, prediction AS p FROM oof_archive WHERE NOT isnan(prediction))
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
       if(min(a.p) < max(a.p) AND min(b.p) < max(b.p), corr(a.p, b.p), NULL) AS correlation,
       avg(abs(a.p - b.p)) AS mean_abs_difference
FROM usable AS a JOIN usable AS b ON a.row_id = b.row_id AND a.model < b.model
GROUP BY a.model, b.model"""

ERROR_BY_TARGET_DECILE = f"""
SELECT model, decile, {_ERROR_METRICS}
FROM {OOF_RESIDUALS}
JOIN (SELECT row_id,
             (1 + 10 * (rank() OVER (ORDER BY y) - 1) // count(*) OVER ())::INTEGER AS decile
      FROM train_rows) USING (row_id)
GROUP BY model, decile"""

ERROR_BY_SEGMENT = union_all(
    f"""SELECT model, '{name}' AS group_column, {expr} AS group_value, {_ERROR_METRICS}
    FROM {OOF_RESIDUALS} WHERE {expr} IS NOT NULL GROUP BY model, group_value"""
    for name, expr in [("x1_prefix", "left(x1, 2)"), ("x11", "x11"), ("x7", "x7")]
)

ERROR_BY_ITEM_HISTORY = f"""
SELECT model, if(others < 1, 0, 2 ** floor(log2(greatest(others, 1))))::BIGINT AS history_from,
       {_ERROR_METRICS}
FROM {OOF_RESIDUALS}
JOIN (SELECT row_id, count(x1) OVER (PARTITION BY x1) - 1 AS others FROM train_rows) USING (row_id)
GROUP BY model, history_from"""
