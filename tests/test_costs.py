"""Performance regression tests that guard against unnecessary scans, jobs and materialized rows."""

import random
import re
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.parquet as pq

from shelfcast.features import preprocessor, statistics
from shelfcast.features.levels import LEVEL_GROUPINGS
from shelfcast.features.preprocessor import Preprocessor, TrainingSet
from shelfcast.features.rows import is_labelled, read_pool
from shelfcast.features.summaries import level_counts
from shelfcast.features.tally import GroupedAggregates
from shelfcast.features.target_encoding import evidence_cells
from shelfcast.functions.folds import (
    FULL_FIT,
    VALIDATION,
    VALIDATION_AND_FULL_FIT,
    explode_scopes,
)
from shelfcast.models.lineup import LASSO, DEFAULT_LEARNERS
from shelfcast.models.training import fit_model
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.plans import exploration, features
from shelfcast.plans.encoding import linear_design_matrix
from shelfcast.settings import (
    BROADCAST_BYTES,
    INLINE_VALUES,
    ROWS_PER_KEY,
    SUMMED_BYTES,
)
from shelfcast.sources.tables import read_inputs
from shelfcast.streaming.monitoring import stream_pooled_counts
from shelfcast.streaming.monitoring_sql import STREAM_POOLED_COUNTS
from tests.compare import assert_same_rows, get_executed_plan, run_sql


@contextmanager
def _capture_executions(spark):
    """Yield a list that is filled on exit with the Spark SQL executions run in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    captured = []
    yield captured
    captured += [
        execution
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


def test_exploration_report_shares_scans_and_matches_standalone_jobs(
    spark, odd_tables, tmp_path
):
    with _capture_executions(spark) as executions:
        exploration.exploration_report(spark, odd_tables, tmp_path)

    assert (
        sum(
            execution.physicalPlanDescription().count("train_rows.parquet")
            for execution in executions
        )
        <= 8
    )
    output_dirs = list((tmp_path / "exploration").iterdir())
    assert len(output_dirs) == 9
    for output_dir in output_dirs:
        standalone_df = getattr(exploration, output_dir.name)(spark, odd_tables)
        assert_same_rows(pq.read_table(output_dir), standalone_df.toArrow())


def test_statistics_use_one_lookup_table_per_join_key(spark, odd_tables):
    tables = Preprocessor.fit(read_pool(spark, odd_tables)).statistics.tables.values()
    assert len({table.keys for table in tables}) == len(tables)


def test_large_item_and_pair_lookups_share_one_input_shuffle(spark, configure):
    df = spark.range(400).selectExpr(
        "id AS row_id",
        "nullif(least(id % 40, 9), 3) AS item",
        "nullif(id % 7, 2) AS outlet",
    )
    join_keys = {"n_pair": ("item", "outlet"), "n_item": ("item",)}
    lookups = [
        Lookup.of(
            df.where("row_id % 40 != 5").groupBy(*keys).count().toDF(*keys, name), *keys
        )
        for name, keys in join_keys.items()
    ]
    broadcast_result = attach(df, lookups).toArrow()

    # With too many outlets per item for one task, each lookup needs a separate shuffle.
    for rows_per_key, n_shuffles in ((20, 3), (5, 4)):
        configure({BROADCAST_BYTES.key: 0, ROWS_PER_KEY.key: rows_per_key})
        joined_df = attach(df, lookups)
        shuffles = re.findall(
            r"Exchange hashpartitioning.*(?:_route|_salt)", get_executed_plan(joined_df)
        )
        assert len(shuffles) == n_shuffles
        assert_same_rows(joined_df.toArrow(), broadcast_result)


def test_feature_state_is_partitioned_by_fold_without_sort(
    spark, odd_tables, tmp_path, configure
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": 0})
    with _capture_executions(spark) as executions:
        features.fold_feature_state(spark, odd_tables, tmp_path)

    plans = [execution.physicalPlanDescription() for execution in executions]
    (write_plan,) = [plan for plan in plans if "/fold_feature_state" in plan]
    assert "Sort" not in write_plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_held_out_rows_are_stored_as_top_level_columns(spark, odd_tables):
    _, held_out_df = fit_model(
        DEFAULT_LEARNERS[LASSO], *read_inputs(spark, odd_tables), VALIDATION
    )
    stored_df = spark.read.parquet(*held_out_df.inputFiles())
    assert set(held_out_df.columns) <= set(stored_df.columns)


def test_low_cardinality_levels_are_inlined_without_join(spark, odd_tables, configure):
    def prepare_rows():
        return TrainingSet.plan(*read_inputs(spark, odd_tables), [200], VALIDATION).rows

    inlined_df = prepare_rows()
    configure({INLINE_VALUES.key: 0})
    joined_df = prepare_rows()

    assert "_their_x3_key" in get_executed_plan(
        joined_df
    ) and "_their_x3_key" not in get_executed_plan(inlined_df)
    assert_same_rows(inlined_df.toArrow(), joined_df.toArrow())


def test_fitted_row_shuffle_excludes_singleton_pairs_and_redundant_columns(
    spark, odd_tables, odd_training, configure
):
    configure({BROADCAST_BYTES.key: 0})
    df = read_pool(spark, odd_tables)
    scope = explode_scopes(VALIDATION_AND_FULL_FIT)
    prepared_df = odd_training.preprocessor.prepare(
        df.where(is_labelled()), [200], scope, were_fitted=True
    )
    with _capture_executions(spark) as executions:
        actual = prepared_df.toArrow()

    plan = executions[-1].physicalPlanDescription()
    first_shuffle = re.search(r"\) Exchange\nInput.*row_id.*", plan)[0]
    assert "log_x6" not in first_shuffle and "x5_x11" not in first_shuffle
    assert re.search(r"x1_x7_count#\d+\[0\] > 1", plan)
    configure({BROADCAST_BYTES.key: BROADCAST_BYTES.default})
    expected_df = odd_training.preprocessor.prepare(
        df.where(is_labelled()), [200], scope
    )
    assert_same_rows(actual, expected_df.toArrow())


def test_pooled_counts_scale_shuffle_partitions_with_data_size(
    spark, odd_tables, configure
):
    configure({SUMMED_BYTES.key: 500, "spark.sql.shuffle.partitions": 2})
    with _capture_executions(spark) as executions:
        counts_df = stream_pooled_counts(spark, odd_tables)

    plans = [execution.physicalPlanDescription() for execution in executions]
    write_plans = [plan for plan in plans if "-totals" in plan]
    assert len(write_plans) >= 2
    for plan in write_plans:
        assert (
            max(map(int, re.findall(r"hashpartitioning\(key_kind[^)]*, (\d+)\)", plan)))
            > 2
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert_same_rows(counts_df.toArrow(), run_sql(STREAM_POOLED_COUNTS, odd_tables))


def test_scoring_does_not_join_validation_fold_statistics(
    spark, odd_tables, odd_training
):
    with patch.object(statistics, "attach", wraps=attach) as attach_spy:
        odd_training.preprocessor.prepare_unlabelled(
            read_inputs(spark, odd_tables)[1], 200
        )

    for lookup in attach_spy.call_args.args[1]:
        rows = lookup.table.select(*lookup.values).collect()
        assert {len(slots) for row in rows for slots in row if slots is not None} == {1}


def test_level_aggregation_uses_four_copies_of_each_row(spark, odd_tables):
    df = read_pool(spark, odd_tables).where(is_labelled())
    aggregates = GroupedAggregates.of(df, LEVEL_GROUPINGS)
    pandas_df = df.toPandas()

    assert aggregates.cells.groupBy().sum("n").first()[0] == 4 * len(pandas_df)
    columns = ["x1_prefix", "x3", "x5", "x7", "x9", "x10", "x11"]
    actual = level_counts(aggregates, columns, FULL_FIT).collect()
    assert {(row.column, row.level): row.counts[0] for row in actual} == {
        (name, level): n
        for name in columns
        for level, n in pandas_df[name].value_counts().items()
    }


def test_linear_design_matrix_is_stored_compressed_without_labels(spark, odd_tables):
    for path in linear_design_matrix(spark, odd_tables).inputFiles():
        metadata = pq.read_metadata(path.removeprefix("file:").replace("///", "/"))
        assert "y" not in metadata.schema.names
        for group in map(metadata.row_group, range(metadata.num_row_groups)):
            assert (
                group.column(0).has_dictionary_page
                and group.column(0).compression == "ZSTD"
            )


def test_full_fit_aggregates_at_most_five_cells_per_item(spark, small_tables):
    with patch.object(
        preprocessor, "evidence_cells", wraps=evidence_cells
    ) as evidence_spy:
        Preprocessor.fit(read_pool(spark, small_tables))

    cell_counts_df = evidence_cells(*evidence_spy.call_args.args).groupBy("x1").count()
    assert cell_counts_df.groupBy().max("count").first()[0] == 5
