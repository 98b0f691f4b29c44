"""DuckDB reference queries for the feature jobs. Each fold is fitted independently."""

from shelfcast.features.rows import ENGINEERED
from shelfcast.plans.tables_sql import DERIVED, POOLED, union_all

FEATURE_SELECT_LIST = ", ".join(ENGINEERED)


def _fitted_state_ctes(fit_filter: str) -> str:
    """Build CTEs for the feature state fitted on the pooled rows that match ``fit_filter``."""
    return f"""
pool AS (FROM {DERIVED} WHERE {fit_filter}),
fit AS (FROM pool WHERE split = 'train'),
item AS (SELECT x1, avg(x2) AS x2_mean, avg(x4) AS x4_mean FROM fit GROUP BY x1),
pooled_item AS (SELECT x1, avg(x4) AS pooled_x4_mean, count(*) AS n_item FROM pool GROUP BY x1),
pooled_outlet AS (SELECT x7, count(*) AS n_outlet FROM pool GROUP BY x7),
pooled_pair AS (SELECT x1, x7, count(*) AS n_pair FROM pool GROUP BY x1, x7),
filled AS (
  SELECT x7, coalesce(x4, x4_mean, (SELECT avg(x4) FROM fit)) AS x4
  FROM fit LEFT JOIN item USING (x1)),
outlet AS (SELECT x7, avg(x4) AS outlet_x4_mean FROM filled GROUP BY x7),
size_mode AS (
  SELECT x11, x9 AS x9_mode FROM fit WHERE x9 IS NOT NULL GROUP BY x11, x9
  QUALIFY row_number() OVER (PARTITION BY x11 ORDER BY count(*) DESC, x9) = 1),
overall AS (
  SELECT avg(x2) AS global_x2_mean, avg(x4) AS global_x4_mean,
         (SELECT avg(x4) FROM pool) AS global_pooled_x4_mean,
         (SELECT avg(x4) FROM filled) AS global_filled_x4_mean,
         coalesce((SELECT x9 FROM fit WHERE x9 IS NOT NULL GROUP BY x9
                   ORDER BY count(*) DESC, x9 LIMIT 1), 'Medium') AS global_x9_mode,
         min(x6) - 1e-6 AS e0, quantile_cont(x6, 0.25) AS e1, quantile_cont(x6, 0.5) AS e2,
         quantile_cont(x6, 0.75) AS e3, max(x6) + 1e-6 AS e4
  FROM fit)"""


def transform_features(relation: str, fit_filter: str = "true") -> str:
    """Build a subquery adding the 20 features and their inputs to the derived ``relation``."""
    return f"""(
WITH {_fitted_state_ctes(fit_filter)},
looked_up AS (
  SELECT r.* REPLACE (coalesce(x2, x2_mean, global_x2_mean) AS x2,
                      coalesce(x4, x4_mean, global_x4_mean) AS x4,
                      coalesce(x9, x9_mode, global_x9_mode) AS x9),
         if(r.x2 NOTNULL, 'own', if(x2_mean NOTNULL, 'item', 'global')) AS x2_source,
         if(r.x4 NOTNULL, 'own', if(x4_mean NOTNULL, 'item', 'global')) AS x4_source,
         if(r.x9 NOTNULL, 'own', if(x9_mode NOTNULL, 'type', 'global')) AS x9_source,
         coalesce(outlet_x4_mean, global_filled_x4_mean) AS outlet_mean,
         coalesce(pooled_x4_mean, global_pooled_x4_mean) AS pooled_mean,
         coalesce(n_item, 0)::DOUBLE AS x1_count, coalesce(n_outlet, 0)::DOUBLE AS x7_count,
         coalesce(n_pair, 0)::DOUBLE AS x1_x7_count,
         CASE WHEN x6 <= e1 THEN 'Q1' WHEN x6 <= e2 THEN 'Q2' WHEN x6 <= e3 THEN 'Q3'
              WHEN x6 <= e4 THEN 'Q4' ELSE 'Q1' END AS x6_bin
  FROM {relation} AS r
  LEFT JOIN item USING (x1) LEFT JOIN pooled_item USING (x1) LEFT JOIN outlet USING (x7)
  LEFT JOIN pooled_outlet USING (x7) LEFT JOIN pooled_pair USING (x1, x7)
  LEFT JOIN size_mode USING (x11), overall)
SELECT *, coalesce(x4 / nullif(outlet_mean, 0), 1) AS x4_ratio, x4 - pooled_mean AS x4_dev_x1
FROM looked_up)"""


def _feature_state_query(fit_filter: str) -> str:
    numeric_selects = [
        "'x2_mean', x1, '', x2_mean FROM item",
        "'x4_mean', x1, '', x4_mean FROM item",
        "'pooled_x4_mean', x1, '', pooled_x4_mean FROM pooled_item",
        "'outlet_x4_mean', x7, '', outlet_x4_mean FROM outlet",
        "'x1_count', x1, '', n_item FROM pooled_item",
        "'x7_count', x7, '', n_outlet FROM pooled_outlet",
        "'x1_x7_count', x1, x7, n_pair FROM pooled_pair",
        *[
            f"'global_{name}_mean', '', '', global_{name}_mean FROM overall"
            for name in ("x2", "x4", "pooled_x4", "filled_x4")
        ],
        *[f"'price_edge', '{edge}', '', e{edge} FROM overall" for edge in range(5)],
    ]
    return f"""
WITH {_fitted_state_ctes(fit_filter)},
listed(statistic, key1, key2, num_value, text_value) AS (
  SELECT *, NULL::VARCHAR FROM ({union_all(f"SELECT {select}" for select in numeric_selects)})
  UNION ALL SELECT 'x9_mode', x11, '', NULL, x9_mode FROM size_mode
  UNION ALL SELECT 'global_x9_mode', '', '', NULL, global_x9_mode FROM overall)
FROM listed WHERE key1 NOTNULL AND key2 NOTNULL AND (num_value NOTNULL OR text_value NOTNULL)"""


def labelled_mode(column: str, relation: str) -> str:
    return f"""(SELECT {column} FROM {relation} WHERE split = 'train' AND {column} IS NOT NULL
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def labelled_median(column: str, relation: str) -> str:
    return f"(SELECT median({column}) FROM {relation} WHERE split = 'train')"


TRANSFORMED = transform_features(DERIVED)

_COUNTS = ", ".join(
    f"{key}_count::BIGINT AS {key}_count" for key in ("x1", "x7", "x1_x7")
)
_MEDIAN_FILLS = ", ".join(
    f"coalesce(r.{name}, {labelled_median(name, 'r')}) AS {name}"
    for name in ("x6", "log_x6", "outlet_years")
)
_MODE_FILLS = ", ".join(
    f"coalesce({name}, {labelled_mode(name, 'r')}) AS {name}"
    for name in ("x1_prefix", "x3", "x5", "x7", "x10", "x11")
)

POOLED_ROWS = f"SELECT * EXCLUDE (y, fold, inner_fold) FROM {POOLED}"

CLEAN_ITEM_LABELS = f"SELECT split, row_id, x1_prefix, x3 FROM {DERIVED}"

DERIVE_ROW_FEATURES = (
    f"SELECT split, row_id, x4, outlet_years, log_x6, x5_x11 FROM {DERIVED}"
)

IMPUTE_ITEM_MEANS = (
    f"SELECT split, row_id, x2, x4, x2_source, x4_source FROM {TRANSFORMED}"
)

IMPUTE_OUTLET_SIZE = f"SELECT split, row_id, x9, x9_source FROM {TRANSFORMED}"

POOLED_COUNT_ENCODING = f"SELECT split, row_id, {_COUNTS} FROM {TRANSFORMED}"

TRAIN_ONLY_COUNT_ENCODING = f"""
SELECT row_id, {_COUNTS} FROM {transform_features(DERIVED, "split = 'train'")} WHERE split = 'test'"""

VISIBILITY_RATIO = f"SELECT split, row_id, outlet_mean, x4_ratio FROM {TRANSFORMED}"

VISIBILITY_DEVIATION = (
    f"SELECT split, row_id, pooled_mean, x4_dev_x1 FROM {TRANSFORMED}"
)

PRICE_QUARTILE_BINS = f"SELECT split, row_id, x6, x6_bin FROM {TRANSFORMED}"

IMPUTE_NUMERIC_MEDIANS = f"""
WITH r AS {DERIVED}
SELECT split, row_id, {_MEDIAN_FILLS},
       2 * (r.x6 IS NULL AND {labelled_median("x6", "r")} NOTNULL)::INTEGER
       + (r.x8 IS NULL AND {labelled_median("x8", "r")} NOTNULL)::INTEGER AS n_filled
FROM r"""

IMPUTE_MOST_FREQUENT = f"WITH r AS {DERIVED} SELECT split, row_id, {_MODE_FILLS} FROM r"

FEATURE_STATE = _feature_state_query("true")

ENGINEERED_FEATURES = f"SELECT split, row_id, {FEATURE_SELECT_LIST} FROM {TRANSFORMED}"

FOLD_FEATURE_STATE = union_all(
    f"SELECT {fold} AS outer_fold, * FROM ({_feature_state_query(f'fold IS DISTINCT FROM {fold}')})"
    for fold in range(5)
)

OUT_OF_FOLD_FEATURES = union_all(
    f"""SELECT row_id, fold, {FEATURE_SELECT_LIST}
    FROM {transform_features(DERIVED, f"fold IS DISTINCT FROM {fold}")} WHERE fold = {fold}"""
    for fold in range(5)
)
