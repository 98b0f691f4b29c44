"""DuckDB reference queries for the encoding jobs. Each training subset is aggregated separately."""

from shelfcast.features.rows import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from shelfcast.plans.features_sql import TRANSFORMED, labelled_median, labelled_mode
from shelfcast.plans.tables_sql import DERIVED, union_all

SMOOTHED_FORMULA = "(coalesce({0}.n * {0}.m, 0) + 200 * g) / (coalesce({0}.n, 0) + 200)"
VARIANCE_SHRINKAGE_FORMULA = (
    "coalesce(g + {0}.n * t / nullif({0}.n * t + {0}.v, 0) * ({0}.m - g), g)"
)


def target_encode(formula: str, encode_filter: str, fit_filter: str) -> str:
    """Build a query that target-encodes the rows of ``d`` matching ``encode_filter``.

    Target statistics are computed from the labelled rows matching ``fit_filter``.
    """
    fit_source = f"FROM d WHERE split = 'train' AND {fit_filter}"
    aggs = "count(*) AS n, avg(y) AS m, var_pop(y) AS v"
    return f"""
SELECT split, row_id, fold, inner_fold, y,
       {formula.format("item")} AS x1_enc, {formula.format("kind")} AS x5_x11_enc
FROM d
LEFT JOIN (SELECT x1 AS k, {aggs} {fit_source} GROUP BY k) AS item ON x1 IS NOT DISTINCT FROM item.k
LEFT JOIN (SELECT x5_x11 AS k, {aggs} {fit_source} GROUP BY k) AS kind ON x5_x11 = kind.k,
     (SELECT avg(y) AS g, var_pop(y) AS t {fit_source})
WHERE {encode_filter}"""


def union_over_derived(selects) -> str:
    return f"(WITH d AS MATERIALIZED {DERIVED} {union_all(selects)})"


def crossfit_encode(formula: str) -> str:
    return union_over_derived(
        target_encode(formula, f"inner_fold = {inner}", f"inner_fold != {inner}")
        for inner in range(5)
    )


def _encode_test_rows(formula: str) -> str:
    return union_over_derived([target_encode(formula, "split = 'test'", "true")])


def _nested_crossfit_selects(outer: int) -> list[str]:
    filter_pairs = [(f"fold = {outer}", f"fold != {outer}")] + [
        (
            f"fold != {outer} AND inner_fold = {inner}",
            f"fold != {outer} AND inner_fold != {inner}",
        )
        for inner in range(5)
    ]
    return [
        f"SELECT {outer} AS outer_fold, * FROM ({target_encode(SMOOTHED_FORMULA, *filters)})"
        for filters in filter_pairs
    ]


def _standardize(query: str, columns) -> str:
    scaled_columns = ", ".join(
        f"""({name} - (SELECT avg({name}) FROM fit))
        / (SELECT if(stddev_pop({name}) < 1e-12, 1, stddev_pop({name})) FROM fit) AS {name}"""
        for name in columns
    )
    return f"""(WITH raw AS MATERIALIZED ({query}), fit AS (FROM raw WHERE split = 'train')
SELECT split, row_id, {scaled_columns} FROM raw)"""


_NUMERIC_FILLS = ", ".join(
    f"coalesce({c}, {labelled_median(c, 'e')}, 0) AS {c}" for c in NUMERIC_FEATURES
)
_IMPUTED_NUMERIC = f"WITH e AS MATERIALIZED {TRANSFORMED} SELECT split, row_id, {_NUMERIC_FILLS} FROM e"

_CATEGORY_CELLS = union_all(
    f"SELECT split, row_id, {i} AS col, coalesce({c}, {labelled_mode(c, 'e')}) AS level FROM e"
    for i, c in enumerate(CATEGORICAL_FEATURES)
)
_INDEXED_CATEGORIES = f"""
WITH e AS MATERIALIZED {TRANSFORMED}, cells AS ({_CATEGORY_CELLS}),
levels AS (
  SELECT *, (row_number() OVER (ORDER BY col, level) - 1)::INTEGER AS position,
         (row_number() OVER (PARTITION BY col ORDER BY level) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT col, level FROM cells WHERE split = 'train' AND level IS NOT NULL)),
located AS (FROM cells LEFT JOIN levels USING (col, level))"""
_CODES = ", ".join(
    f"coalesce(max(code) FILTER (col = {i}), -1) AS {c}"
    for i, c in enumerate(CATEGORICAL_FEATURES)
)
_LINEAR_ENCODINGS = f"{crossfit_encode(SMOOTHED_FORMULA)} UNION ALL {_encode_test_rows(SMOOTHED_FORMULA)}"

STANDARDIZE_NUMERIC = (
    f"SELECT * FROM {_standardize(_IMPUTED_NUMERIC, NUMERIC_FEATURES)}"
)

ONE_HOT_ENCODE = f"""{_INDEXED_CATEGORIES}
SELECT split, row_id, (SELECT count(*) FROM levels)::INTEGER AS width,
       coalesce(list(position ORDER BY position) FILTER (position NOTNULL), []) AS hot_positions
FROM located GROUP BY split, row_id"""

ORDINAL_ENCODE = f"{_INDEXED_CATEGORIES} SELECT split, row_id, {_CODES} FROM located GROUP BY split, row_id"

TARGET_ENCODE_SMOOTHED = (
    f"SELECT row_id, x1_enc, x5_x11_enc FROM {_encode_test_rows(SMOOTHED_FORMULA)}"
)

TARGET_ENCODE_AUTO = f"SELECT row_id, x1_enc, x5_x11_enc FROM {_encode_test_rows(VARIANCE_SHRINKAGE_FORMULA)}"

CROSSFIT_ENCODE_SMOOTHED = f"""
SELECT row_id, inner_fold, x1_enc, x5_x11_enc FROM {crossfit_encode(SMOOTHED_FORMULA)}"""

CROSSFIT_ENCODE_AUTO = f"""
SELECT row_id, inner_fold, x1_enc, x5_x11_enc FROM {crossfit_encode(VARIANCE_SHRINKAGE_FORMULA)}"""

NESTED_CROSSFIT_ENCODING = f"""
SELECT row_id, outer_fold, fold = outer_fold AS held_out, x1_enc, x5_x11_enc
FROM {union_over_derived(select for outer in range(5) for select in _nested_crossfit_selects(outer))}"""

LINEAR_DESIGN_MATRIX = f"""
SELECT split, row_id, hot.width + 12 AS width,
       (range(10) || [p + 10 FOR p IN hot_positions] || [hot.width + 10, hot.width + 11])::INTEGER[]
         AS positions,
       [{", ".join(NUMERIC_FEATURES)}] || [1::DOUBLE FOR p IN hot_positions]
         || [coalesce(x1_enc, 0), coalesce(x5_x11_enc, 0)] AS entries
FROM ({STANDARDIZE_NUMERIC})
JOIN ({ONE_HOT_ENCODE}) AS hot USING (split, row_id)
JOIN {_standardize(_LINEAR_ENCODINGS, ["x1_enc", "x5_x11_enc"])} USING (split, row_id)"""

TREE_DESIGN_MATRIX = f"""
SELECT split, row_id, [{", ".join(NUMERIC_FEATURES + CATEGORICAL_FEATURES)}, x1_enc, x5_x11_enc] AS features
FROM ({_IMPUTED_NUMERIC})
JOIN ({ORDINAL_ENCODE}) USING (split, row_id)
JOIN ({crossfit_encode(VARIANCE_SHRINKAGE_FORMULA)} UNION ALL {_encode_test_rows(VARIANCE_SHRINKAGE_FORMULA)}) USING (split, row_id)"""
