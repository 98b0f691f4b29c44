"""The data behind the exploration figures. Each job returns a table small enough to draw."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    xxhash64,
)

from shelfcast.features.rows import TEST, TRAIN, pool
from shelfcast.functions import cleaning
from shelfcast.functions.literals import sql_array
from shelfcast.operators import distributions
from shelfcast.operators.pairwise import compare_series
from shelfcast.operators.quantiles import quartile_sketch, unpack_sketch
from shelfcast.operators.ranking import with_row_number, with_rank
from shelfcast.operators.reshape import unpivot_values
from shelfcast.settings import SEED, SORTABLE_ROWS
from shelfcast.sources.schemas import RAW_FEATURES
from shelfcast.sources.tables import read_inputs, read_labelled
from shelfcast.workspace import (
    materialize,
    resolve_output_folder,
    scratch,
    run_concurrently,
    write_table,
)

TARGET_BINS = 40
VISIBILITY_BINS = 60
GRID_BINS = 40
CURVE_POINTS = 200

_GROUP_KEYS = ("group_column", "group_value")
_N_GROUPINGS = 3
_PRICED_TARGET = "IF(x6 IS NULL, NULL, y)"
_GRID_AGGREGATES = ("count(*) AS n", "avg(x6) AS mean_price", "avg(y) AS mean_y")
# 2^15 registers: a standard error of 0.6% for 32 KB per key.
_LEVEL_SKETCH_BITS = 15


def _numeric_columns() -> dict[str, Column]:
    columns = {name: col(name).cast("double") for name in ("x2", "x4", "x6", "x8", "y")}
    return columns | {"x4": cleaning.zero_as_missing(col("x4"))}


def _grouped_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target as ``value``, once under each of item family, outlet type and outlet age."""
    groups = {
        "x1_prefix": cleaning.item_family(col("x1")),
        "x11": col("x11"),
        "outlet_years": cleaning.outlet_age(col("x8")).cast("string"),
    }
    return (
        read_labelled(spark, data_dir)
        .select("row_id", col("y").alias("value"), unpivot_values(groups, *_GROUP_KEYS))
        .filter("group_value IS NOT NULL")
    )


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled rows in forty equal-width bins of the target."""
    return distributions.histogram(read_labelled(spark, data_dir), "y", TARGET_BINS)


def target_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smooth density of the target, at 200 points, to lay over its histogram."""
    curve = distributions.density_curve(
        read_labelled(spark, data_dir), "y", CURVE_POINTS
    )
    return curve.withColumnRenamed("at", "y_at")


def visibility_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw visibility in sixty bins; ``n_zero`` shows the zeros that stand for unknown."""
    train = read_labelled(spark, data_dir)
    return distributions.histogram(train, "x4", VISIBILITY_BINS, n_zero=col("x4") == 0)


def missing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing values in the labelled and test rows, for columns that have any."""
    shares = [
        f"struct('{name}' AS column_name, "
        f"100 * avg(double({name} IS NULL)) FILTER (WHERE split = '{TRAIN}') AS train_pct, "
        f"100 * avg(double({name} IS NULL)) FILTER (WHERE split = '{TEST}') AS test_pct)"
        for name in RAW_FEATURES
    ]
    by_column = (
        pool(*read_inputs(spark, data_dir))
        .selectExpr(f"{sql_array(shares)} AS shares")
        .selectExpr("inline(shares)")
    )
    return with_rank(
        by_column.filter("train_pct > 0 OR test_pct > 0"), "train_pct", "column_name"
    )


def raw_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the spellings of the fat-content label by frequency, to see what needs cleaning."""
    return _rank_labels(
        read_labelled(spark, data_dir).groupBy("x3").agg(expr("count(*) AS n"))
    )


def _rank_labels(counts: DataFrame) -> DataFrame:
    ranked = with_row_number(counts.dropna(subset="x3"), [desc("n"), "x3"], "before")
    return ranked.selectExpr("x3", "n", "int(before + 1) AS place")


def price_target_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scatter of price against target as counts and means on a forty by forty grid."""
    priced = read_labelled(spark, data_dir).dropna(subset="x6")
    prices, targets = distributions.spreads(priced, "x6", "y")
    return priced.groupBy(
        prices.bin_of("x6", GRID_BINS).alias("price_bin"),
        targets.bin_of("y", GRID_BINS).alias("target_bin"),
    ).agg(*map(expr, _GRID_AGGREGATES))


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """A uniform sample of priced rows for a scatter plot: those with the smallest seeded hash.

    The same ids and seed give the same rows, however the table is stored.
    """
    priced = (
        read_labelled(spark, data_dir).dropna(subset="x6").select("row_id", "x6", "y")
    )
    return priced.orderBy(xxhash64("row_id", lit(seed)), "row_id").limit(size)


def _outliers(sided: DataFrame, target: str = "value") -> DataFrame:
    outliers = sided.dropna(subset="side")
    return outliers.selectExpr(
        "group_column", "row_id", "group_value", f"{target} AS y", "side"
    )


def target_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot figures of the target by item family, outlet type and outlet age."""
    sided = distributions.with_outlier_side(
        _grouped_targets(spark, data_dir), _GROUP_KEYS
    )
    return distributions.box_statistics(
        distributions.aggregate_box_plot_rows(sided, _GROUP_KEYS), _GROUP_KEYS
    )


def target_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows that lie beyond the whiskers of one of their three groups."""
    return _outliers(
        distributions.with_outlier_side(_grouped_targets(spark, data_dir), _GROUP_KEYS)
    )


def approx_target_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of ``target_box_stats`` with sketched quartiles, for the price of one scan."""
    sketches = _grouped_targets(spark, data_dir).groupBy(*_GROUP_KEYS)
    return unpack_sketch(sketches.agg(quartile_sketch(col("value")).alias("sketch")))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and sketched quartiles of every numeric column of the labelled rows, in one scan."""
    columns = _numeric_columns()
    sketches = read_labelled(spark, data_dir).agg(
        *[quartile_sketch(value).alias(name) for name, value in columns.items()]
    )
    by_column = unpivot_values(
        {name: col(name) for name in columns}, "column_name", "sketch"
    )
    return unpack_sketch(sketches.select(by_column))


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the levels of each categorical key, to choose its encoding and size its state.

    Each table is sketched once; the pooled figures come from merging the two sketches.
    """
    keys = {
        name: expr(f"IF({name} IS NULL, NULL, xxhash64({name}))")
        for name in ("x1", "x3", "x5", "x7", "x9", "x10", "x11")
    }
    keys["x1_x7"] = expr("IF(x1 IS NULL OR x7 IS NULL, NULL, xxhash64(x1, x7))")
    keys["x5_x11"] = xxhash64(cleaning.interaction_key(col("x5"), col("x11")))

    def sketched(split: str, rows: DataFrame) -> DataFrame:
        sketches = [
            f"struct('{name}' AS key_name, count({name}) AS n, "
            f"hll_sketch_agg({name}, {_LEVEL_SKETCH_BITS}) AS sketch)"
            for name in keys
        ]
        return (
            rows.withColumns(keys)
            .selectExpr(f"{sql_array(sketches)} AS sketches")
            .selectExpr("inline(sketches)")
            .withColumn("row_set", explode(lit([split, "pooled"])))
        )

    train, test = read_inputs(spark, data_dir)
    return (
        sketched(TRAIN, train)
        .union(sketched(TEST, test))
        .groupBy("row_set", "key_name")
        .agg(
            F.sum("n").alias("n_present"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_levels"),
        )
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the raw numbers and the target; nothing is filled in first."""
    columns = _numeric_columns()
    # A row without values makes every pair appear, also for an empty table.
    numbers = read_labelled(spark, data_dir).select(*columns)
    numbers = numbers.unionByName(
        spark.range(0, 1, numPartitions=1), allowMissingColumns=True
    )
    entries = [
        struct(lit(name).alias("name"), v.alias("value")) for name, v in columns.items()
    ]
    half = compare_series(
        numbers.select(array(*entries).alias("entries")), with_itself=True
    )
    both_orders = array_distinct(array(array("a", "b"), array("b", "a")))
    mirrored = half.withColumn("pair", explode(both_orders))
    return mirrored.selectExpr(
        "pair[0] AS column_a", "pair[1] AS column_b", "n", "correlation"
    )


def _binned_datasets(
    train: DataFrame, spreads: list[distributions.Spread]
) -> dict[str, Callable[[], DataFrame]]:
    """The five datasets that count rows in bins, from one scan."""
    targets, visibilities, prices, priced_targets = spreads
    bins = {
        "y_bin": targets.bin_of("y", TARGET_BINS),
        "y_cell": targets.density_cell("y"),
        "x4_bin": visibilities.bin_of("x4", VISIBILITY_BINS),
        "price_bin": prices.bin_of("x6", GRID_BINS),
        "target_bin": priced_targets.bin_of("priced_y", GRID_BINS),
    }
    groupings = [["y_bin"], ["y_cell"], ["x4_bin"], ["price_bin", "target_bin"], ["x3"]]
    cells = materialize(
        train.withColumn("priced_y", expr(_PRICED_TARGET))
        .withColumns(bins)
        .groupingSets(groupings, *bins, "x3")
        .agg(*map(expr, _GRID_AGGREGATES), expr("count_if(x4 = 0) AS n_zero"))
    )

    def cells_by(key: str, *columns: str) -> DataFrame:
        return cells.dropna(subset=key).selectExpr(*columns)

    return {
        "target_histogram": lambda: distributions.complete_histogram(
            cells_by("y_bin", "y_bin AS bin", "n"), targets, TARGET_BINS
        ),
        "target_density_curve": lambda: distributions.density_curve_from_cells(
            cells_by("y_cell", "n", "mean_y AS value"), targets, CURVE_POINTS
        ).withColumnRenamed("at", "y_at"),
        "visibility_histogram": lambda: distributions.complete_histogram(
            cells_by("x4_bin", "x4_bin AS bin", "n", "n_zero"),
            visibilities,
            VISIBILITY_BINS,
        ),
        "price_target_grid": lambda: cells_by(
            "price_bin", "price_bin", "target_bin", "n", "mean_price", "mean_y"
        ),
        "raw_label_counts": lambda: _rank_labels(cells.select("x3", "n")),
    }


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the nine exploration datasets under ``exploration`` and return the size of each.

    One scan finds all ranges and one fills all bins. Missing shares, correlations and the marks of
    the box plots take one each, and exact quartiles one to three.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/exploration"
    train, _ = read_inputs(spark, data_dir)
    # This reads every label, and so fails on a missing one before an earlier report is replaced.
    spreads = distributions.spreads(train, "y", "x4", "x6", _PRICED_TARGET)

    def store(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        dataset = compute()
        total = "sum(n)" if "n" in dataset.columns else "bigint(NULL)"
        return write_table(dataset, f"{folder}/{name}").selectExpr(
            f"'{name}' AS dataset", "count(*) AS n_rows", f"{total} AS n_total"
        )

    def store_all(datasets: dict[str, Callable[[], DataFrame]]) -> DataFrame:
        sizes = run_concurrently(
            spark, *[partial(store, *entry) for entry in datasets.items()]
        )
        return reduce(DataFrame.union, sizes)

    def box_datasets() -> dict[str, Callable[[], DataFrame]]:
        is_small = _N_GROUPINGS * spreads[0].n <= SORTABLE_ROWS.of(spark)
        sided = distributions.with_outlier_side(
            _grouped_targets(spark, data_dir), _GROUP_KEYS, is_small
        )
        marks = materialize(distributions.aggregate_box_plot_rows(sided, _GROUP_KEYS))
        return {
            "target_box_stats": partial(
                distributions.box_statistics, marks, _GROUP_KEYS
            ),
            "target_box_outliers": partial(_outliers, marks, "lo"),
        }

    plain = (missing_value_shares, correlation_matrix)
    with scratch(spark):
        sizes = run_concurrently(
            spark,
            lambda: store_all(box_datasets()),
            lambda: store_all(_binned_datasets(train, spreads)),
            lambda: store_all(
                {job.__name__: partial(job, spark, data_dir) for job in plain}
            ),
        )
    return reduce(DataFrame.union, sizes)
