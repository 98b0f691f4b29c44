"""DuckDB SQL for the expected output of the monitoring streams after all input is processed."""

from shelfcast.plans.tables_sql import LABELLED, SCORING_REQUESTS, union_all

_COUNTS_BY_KEY_SQL = union_all(
    f"""SELECT '{kind}' AS key_kind, {key1} AS key1, {key2} AS key2, count(*) AS n,
           count(*) FILTER (from_feed) AS n_feed, avg(nullif(x4, 0)) AS x4_mean
    FROM pool WHERE key1 IS NOT NULL AND key2 IS NOT NULL GROUP BY key1, key2"""
    for kind, key1, key2 in [
        ("x1", "x1", "''"),
        ("x7", "x7", "''"),
        ("x1_x7", "x1", "x7"),
    ]
)

STREAM_POOLED_COUNTS = f"""
WITH pool AS (
  SELECT x1, x7, x4, false AS from_feed FROM {LABELLED}
  UNION ALL SELECT x1, x7, x4, true FROM {SCORING_REQUESTS})
{_COUNTS_BY_KEY_SQL}"""

STREAM_TARGET_ENCODING = """
SELECT x1, n, mean_y, var_y, (n * mean_y + 200 * g) / (n + 200) AS enc_smoothed,
       coalesce(g + n * t / nullif(n * t + var_y, 0) * (mean_y - g), g) AS enc_auto
FROM (SELECT x1, count(*) AS n, avg(y) AS mean_y, var_pop(y) AS var_y FROM train_rows GROUP BY x1),
     (SELECT avg(y) AS g, var_pop(y) AS t FROM train_rows)"""

STREAM_DAILY_INPUT_HEALTH = f"""
SELECT coalesce(observed_at, received_at)::DATE AS observed_day, count(*) AS n_requests,
       count(*) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS n_late,
       count(x1) FILTER (NOT seen) AS n_unseen_item,
       count(*) FILTER (x4 = 0) AS n_zero_visibility, count(*) FILTER (x2 IS NULL) AS n_no_weight,
       count(*) FILTER (x9 IS NULL) AS n_no_size
FROM (SELECT *, EXISTS (FROM train_rows WHERE x1 = r.x1) AS seen FROM {SCORING_REQUESTS} AS r)
GROUP BY observed_day"""

STREAM_OOF_LEADERBOARD = """
SELECT model, count(miss) AS n_rows, count(*) - count(miss) AS n_skipped,
       avg(abs(miss)) AS oof_mae, sqrt(avg(miss ** 2)) AS oof_rmse,
       (row_number() OVER (ORDER BY round(oof_mae, 5) NULLS LAST, model))::INTEGER AS place
FROM (SELECT model, if(isnan(prediction), NULL, y - prediction) AS miss
      FROM oof_archive LEFT JOIN train_rows USING (row_id))
GROUP BY model"""
