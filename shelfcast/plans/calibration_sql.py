"""DuckDB reference queries for the calibration jobs."""

from shelfcast.plans.tables_sql import OOF_RESIDUALS

_SCORES = """(
SELECT *, least(greatest(calibrated, 3), 10) AS y FROM (
  SELECT model, row_id, prediction, avg(prediction) OVER (PARTITION BY model) AS centre,
         centre + 1.05 * (prediction - centre) + 0.08 AS calibrated
  FROM score_archive JOIN test_rows USING (row_id) WHERE NOT isnan(prediction)))"""

CALIBRATE_ARCHIVED_SCORES = (
    f"SELECT model, row_id, y, y != calibrated AS clipped FROM {_SCORES}"
)

ARCHIVED_CALIBRATION_SUMMARY = f"""
SELECT * FROM (
  SELECT model, avg(abs(residual)) AS base_oof_mae, sqrt(avg(residual ** 2)) AS base_oof_rmse,
         avg(abs(miss)) AS calibrated_oof_mae, sqrt(avg(miss ** 2)) AS calibrated_oof_rmse
  FROM (SELECT *, y - (centre + 1.05 * (prediction - centre) + 0.08) AS miss FROM {OOF_RESIDUALS})
  GROUP BY model)
JOIN (
  SELECT model, avg(prediction) AS base_prediction_mean,
         stddev_pop(prediction) AS base_prediction_std, avg(y) AS prediction_mean,
         stddev_pop(y) AS prediction_std, min(y) AS prediction_min, max(y) AS prediction_max
  FROM {_SCORES} GROUP BY model) USING (model)"""

CALIBRATION_SWEEP = f"""
SELECT model, candidate_id, candidate, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
       (row_number() OVER (PARTITION BY model ORDER BY round(mae, 5), candidate_id))::INTEGER
         AS place
FROM (SELECT model, candidate_id,
             y - (centre + cal_scale * (prediction - centre) + cal_shift) AS miss,
             'cand_' || model
             || translate(printf('_scale%.12g_shift%.12g', cal_scale, cal_shift), '.-', 'pm')
               AS candidate
      FROM {OOF_RESIDUALS}, calibration_grid)
GROUP BY model, candidate_id, candidate"""
