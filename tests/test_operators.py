import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, desc, expr, lit, spark_partition_id

from shelfcast import settings
from shelfcast.functions.binning import quartile_bin
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.operators.pairwise import compare_series
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.ranking import with_row_number
from tests.compare import get_executed_plan
from tests.made_up import LARGE_SCALE_SETTINGS


@pytest.mark.parametrize(
    "heavy_key", ["7", "NULL", "-1"], ids=["known", "null", "unknown"]
)
def test_large_lookup_spreads_skewed_key_across_partitions(spark, configure, heavy_key):
    configure(LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": 16})
    df = spark.range(6000).selectExpr(
        "id AS row_id", f"int(IF(id < 3000, {heavy_key}, id)) AS k"
    )
    lookup = Lookup.of(spark.range(5000).selectExpr("id AS k", "2 * id AS twice"), "k")

    joined = attach(df, [lookup]).withColumn("task", spark_partition_id()).toPandas()

    assert sorted(joined.row_id) == list(range(6000))
    matched = joined.k.between(0, 4999)
    assert (joined.twice[matched] == 2 * joined.k[matched]).all() and joined.twice[
        ~matched
    ].isna().all()
    assert joined.task.value_counts().max() < 2 * 6000 / 16


def test_lookup_join_strategy_depends_on_measured_size(spark, configure):
    configure(
        {
            settings.BROADCAST_BYTES.key: 50_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(10).selectExpr("id AS row_id", "string(id) AS k")

    def get_join_plan(text_length: int) -> str:
        text_expr = f"array(repeat('x', {text_length})) AS text"
        lookup_df = spark.range(10).selectExpr("string(id) AS k", text_expr)
        return get_executed_plan(attach(df, [Lookup.of(lookup_df, "k")]))

    assert "Exchange hashpartitioning" not in get_join_plan(10)
    assert "ShuffledHashJoin" in get_join_plan(10_000)
    assert "SortMergeJoin" in get_join_plan(100_000)


def test_small_input_prefilters_large_lookup_with_semi_join(spark, configure):
    configure({settings.BROADCAST_BYTES.key: 10_000})
    df = spark.range(4).selectExpr("id AS row_id", "nullif(id * 2000, 0) AS k")
    lookup = Lookup.of(
        spark.range(5000).selectExpr("nullif(id, 0) AS k", "id + 1 AS next"), "k"
    )

    joined_df = attach(df, [lookup])

    assert "LeftSemi" in get_executed_plan(joined_df)
    assert [row.next for row in sorted(joined_df.collect())] == [1, 2001, 4001, None]


@pytest.mark.parametrize("sortable_rows", [1, 50, 10**6])
def test_exact_quantiles_match_numpy(spark, configure, sortable_rows):
    configure({settings.SORTABLE_ROWS.key: sortable_rows})
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(size=3001),
        "tied": np.append(np.full(2000, 5.0), rng.normal(5, 1e-9, 2002)),
        "far apart": np.append(rng.normal(size=99) * 1e-30, [1e300, -1e300, 0.0, -0.0]),
        "single": np.array([3.0]),
    }
    names = [name for name, values in groups.items() for _ in values]
    values = np.concatenate(list(groups.values()))
    table = pa.table({"group": names, "value": values, "row_id": range(len(names))})
    probabilities = [0, 0.25, 0.5, 0.875, 1]

    actual = exact_quantiles(
        spark.createDataFrame(table), ["group"], probabilities
    ).collect()

    assert {row.group: row.n for row in actual} == {
        name: len(v) for name, v in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.group], probabilities)
        np.testing.assert_allclose(row.quantiles, expected, rtol=1e-15)


def test_row_numbers_are_global_across_partitions(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    df = spark.range(0, 1000, numPartitions=5).selectExpr("id * 37 % 1000 AS key")
    numbered = with_row_number(df, [desc("key")], "number").collect()
    assert sorted(numbered) == [(key, 999 - key) for key in range(1000)]


def test_pairwise_correlations_of_many_series_match_numpy(spark):
    values = np.random.default_rng(1).normal(size=(13, 40))
    df = spark.createDataFrame(
        pa.table({f"c{i}": series for i, series in enumerate(values)})
    )
    pairs = [(f"c{a}", f"c{b}") for a in range(13) for b in range(a)]

    entries = array(
        *[expr(f"('{name}' AS name, {name} AS value)") for name in df.columns]
    )
    actual = compare_series(df.select(entries.alias("entries"))).collect()

    assert len(actual) == len(pairs)
    for row in actual:
        assert row.correlation == pytest.approx(
            np.corrcoef(values)[int(row.a[1:]), int(row.b[1:])]
        )


def test_price_on_bin_edge_is_assigned_to_lower_bin(spark):
    prices_df = spark.createDataFrame(
        pa.table({"x": [None, -1.0, 1.0, 1.5, 2.0, 2.5, 4.0, 4.5]})
    )
    edges = lit([0.0, 1.0, 2.0, 2.0, 4.0])
    bins_df = prices_df.select(
        *[quartile_bin(col("x"), edges, clamp) for clamp in (False, True)]
    )
    unclamped, clamped = zip(*bins_df.collect())
    assert unclamped == ("Q1", "Q1", "Q1", "Q2", "Q2", "Q4", "Q4", "Q1")
    assert clamped == (*unclamped[:-1], "Q4")
