"""DuckDB SQL equivalents of the validation jobs."""

from shelfcast.plans.encoding_sql import (
    VARIANCE_SHRINKAGE_FORMULA,
    SMOOTHED_FORMULA,
    crossfit_encode,
    target_encode,
    union_over_derived,
)
from shelfcast.plans.tables_sql import LABELLED, union_all

_OUT_OF_FOLD_STATS = union_all(
    f"""SELECT fold, x1, y, coalesce(n, 0) AS n, coalesce(s, 0) AS s,
           (SELECT avg(y) FROM {LABELLED} WHERE fold != {fold}) AS g
    FROM {LABELLED}
    LEFT JOIN (SELECT x1 AS k, count(*) AS n, sum(y) AS s FROM {LABELLED}
               WHERE fold != {fold} GROUP BY k) ON x1 IS NOT DISTINCT FROM k
    WHERE fold = {fold}""" for fold in range(5)
)

ITEM_MEAN_BASELINE = f"""
SELECT fold, count(*) AS n_rows, count(*) FILTER (n = 0) AS n_unseen, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(y - g)) AS mean_only_mae
FROM (SELECT *, y - (s + 200 * g) / (n + 200) AS miss FROM ({_OUT_OF_FOLD_STATS})) GROUP BY fold"""

SMOOTHING_SWEEP = f"""
SELECT smoothing, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       (row_number() OVER (ORDER BY round(mae, 5), smoothing))::INTEGER AS place
FROM (SELECT smoothing, y - (s + smoothing * g) / (n + smoothing) AS miss
      FROM ({_OUT_OF_FOLD_STATS}), unnest([1, 2, 5, 10, 20, 50, 100, 200, 500]) AS tried(smoothing))
WHERE miss IS NOT NULL GROUP BY smoothing"""

ENCODING_LEAKAGE_GAP = union_all(
    f"""SELECT '{key}' AS encoded_key, '{smoothing}' AS smoothing, count(*) AS n_rows,
           avg(abs(y - {key}_enc)) AS in_sample_mae,
           (SELECT avg(abs(y - {key}_enc)) FROM {crossfit_encode(formula)}) AS crossfit_mae
    FROM {union_over_derived([target_encode(formula, "split = 'train'", "true")])}"""
    for key in ("x1", "x5_x11")
    for smoothing, formula in (
        ("200", SMOOTHED_FORMULA),
        ("auto", VARIANCE_SHRINKAGE_FORMULA),
    )
)

ITEM_EVIDENCE_GAP = f"""
WITH cases AS (
  SELECT 'validation' AS setting, if(x1 IS NULL, 0, n) AS evidence FROM ({_OUT_OF_FOLD_STATS})
  UNION ALL
  SELECT 'test', coalesce(n, 0)
  FROM test_rows LEFT JOIN (SELECT x1, count(*) AS n FROM train_rows GROUP BY x1) USING (x1))
SELECT setting,
       if(evidence = 0, 0, 2 ** floor(log2(greatest(evidence, 1))))::BIGINT AS evidence_from,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY setting) AS row_share
FROM cases GROUP BY setting, evidence_from"""
