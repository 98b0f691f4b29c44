"""DuckDB reference queries for the leaderboard jobs."""

from shelfcast.plans.tables_sql import LEADERBOARD_ROWS, OOF_RESIDUALS, nan_to_null

_RANK_COLUMN = (
    "(row_number() OVER (ORDER BY oof_mae NULLS LAST, model))::INTEGER AS place"
)

_ERROR_METRICS = f"""(
SELECT model, count(*) AS n_rows, round(avg(abs(residual)), 5) AS oof_mae,
       round(sqrt(avg(residual * residual)), 5) AS oof_rmse
FROM {OOF_RESIDUALS} GROUP BY model)"""

LEADERBOARD_FROM_OOF = f"SELECT *, {_RANK_COLUMN} FROM {_ERROR_METRICS}"

LEADERBOARD_UPSERT = f"""
SELECT *, {_RANK_COLUMN} FROM (
  SELECT *, 'kept' AS outcome FROM {LEADERBOARD_ROWS} WHERE model NOT IN (SELECT model FROM {_ERROR_METRICS})
  UNION ALL
  SELECT model, oof_mae, oof_rmse, NULL, '{{}}',
         if(model IN (SELECT model FROM model_board), 'replaced', 'added')
  FROM {_ERROR_METRICS})"""

LEADERBOARD_REPLAY_RUNS = f"""
WITH reports AS (
  SELECT DISTINCT * FROM {nan_to_null("run_reports", "oof_mae", "oof_rmse", "fit_seconds")}),
full_runs AS (
  SELECT run_id FROM reports GROUP BY run_id
  HAVING list(model ORDER BY model)
         = ['gbt_depthwise', 'gbt_leafwise', 'lasso_te200', 'quantile_mae', 'rf']),
latest AS (
  FROM (FROM reports UNION ALL BY NAME FROM {LEADERBOARD_ROWS}) AS r
  WHERE NOT EXISTS (FROM full_runs AS f WHERE f.run_id > r.run_id OR r.run_id IS NULL)
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY run_id DESC NULLS LAST) = 1)
SELECT model, run_id, oof_mae, oof_rmse, fit_seconds, best_params, {_RANK_COLUMN} FROM latest"""

LEADERBOARD_VIEW = f"""
SELECT *, place = 1 AS is_best FROM (SELECT * EXCLUDE (best_params), {_RANK_COLUMN} FROM {LEADERBOARD_ROWS})"""
