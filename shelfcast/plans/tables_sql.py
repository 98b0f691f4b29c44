"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is a view of the same name."""


def nan_to_null(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def equal_width_bin(value: str, lo: str, hi: str, bins: int) -> str:
    bin_index = f"least({bins - 1}, floor(({value} - {lo}) / ({hi} - {lo}) * {bins}))"
    return f"if({hi} = {lo}, 0, {bin_index})::INTEGER"


def histogram(query: str, bins: int) -> str:
    """Build SQL for an equal-width histogram of column ``v`` in ``query``."""
    return f"""
WITH vals AS (SELECT v FROM ({query}) WHERE v IS NOT NULL),
span AS (SELECT min(v) AS lo, max(v) AS hi FROM vals HAVING count(*) > 0),
binned AS (SELECT {equal_width_bin("v", "lo", "hi", bins)} AS bin, v FROM vals, span)
SELECT b::INTEGER AS bin, lo + b * (hi - lo) / {bins} AS bin_lo,
       lo + (b + 1) * (hi - lo) / {bins} AS bin_hi,
       (SELECT count(*) FROM binned WHERE bin = b) AS n,
       (SELECT count(*) FROM binned WHERE bin = b AND v = 0) AS n_zero
FROM range({bins}) AS every_bin(b), span"""


LABELLED = f"""(
SELECT *, ((row_id % 5 + 5) % 5)::INTEGER AS fold,
       ((row_id % 25 + 25) % 25 // 5)::INTEGER AS inner_fold
FROM {nan_to_null("train_rows", "x2", "x4", "x6")})"""

UNLABELLED = nan_to_null("test_rows", "x2", "x4", "x6")

POOLED = f"""(
SELECT 'train' AS split, * FROM {LABELLED}
UNION ALL BY NAME SELECT 'test' AS split, * FROM {UNLABELLED})"""

SCORING_REQUESTS = (
    f"(SELECT DISTINCT * FROM {nan_to_null('scoring_feed', 'x2', 'x4', 'x6')})"
)

LEADERBOARD_ROWS = nan_to_null("model_board", "oof_mae", "oof_rmse", "fit_seconds")

OOF_RESIDUALS = """(
SELECT *, y - prediction AS residual, avg(prediction) OVER (PARTITION BY model) AS centre
FROM oof_archive JOIN train_rows USING (row_id) WHERE NOT isnan(prediction))"""


def with_derived_features(relation: str) -> str:
    return f"""(
SELECT * REPLACE (
         nullif(x4, 0) AS x4,
         CASE WHEN left(x1, 2) = 'NC' THEN 'Non-Edible' WHEN x3 IN ('LF', 'low fat') THEN 'Low Fat'
              WHEN x3 = 'reg' THEN 'Regular' ELSE x3 END AS x3),
       left(x1, 2) AS x1_prefix, 2013 - x8::DOUBLE AS outlet_years,
       ln(1 + if(x6 < 0, 0, x6)) AS log_x6,
       coalesce(x5, 'nan') || '_' || coalesce(x11, 'nan') AS x5_x11
FROM {relation})"""


DERIVED = with_derived_features(POOLED)
