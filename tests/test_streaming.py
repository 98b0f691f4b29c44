"""Streaming results must match batch results regardless of batching, arrival order or restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import settings
from shelfcast.models.lineup import load_model
from shelfcast.sources.tables import read_table, read_unlabelled
from shelfcast.streaming import monitoring, monitoring_sql, scoring, scoring_sql
from shelfcast.streaming.sinks import AppendedTable, RunningTotals
from tests import made_up
from tests.compare import assert_same_rows, run_sql

FEED_TABLE = "scoring_feed"


@pytest.fixture
def run_with_a_stop(spark, configure, monkeypatch, tmp_path):
    """Stream a table as three shuffled files, fail after the second micro-batch is written but
    before it is committed, then restart. The last file arrives while the stream is down.
    """
    configure({settings.FILES_PER_BATCH.key: 1, "spark.sql.shuffle.partitions": 2})

    def inject_failure(write):
        def write_then_fail(sink, batch_df, batch_id):
            write(sink, batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        return write_then_fail

    def run(job, source_table: str):
        tables = made_up.odd_tables()
        rows = tables.pop(source_table)
        random.Random(0).shuffle(rows)
        data_dir = made_up.write_tables(tmp_path / "data", **tables)
        source_dir = tmp_path / "data" / f"{source_table}.parquet"
        source_dir.mkdir()
        for part in range(3):
            folder = source_dir if part < 2 else tmp_path
            pq.write_table(
                made_up.make_arrow_table(source_table, rows[part::3]),
                folder / f"{part}.parquet",
            )

        expect_failure = pytest.raises(StreamingQueryException, match="by the test")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(AppendedTable, "append", inject_failure(AppendedTable.append))
            patch.setattr(RunningTotals, "merge", inject_failure(RunningTotals.merge))
            job(spark, data_dir, tmp_path / "results")
        shutil.copy(tmp_path / "2.parquet", source_dir)
        return data_dir, job(spark, data_dir, tmp_path / "results")

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (
            scoring.stream_engineered_features,
            FEED_TABLE,
            scoring_sql.STREAM_ENGINEERED_FEATURES,
        ),
        (
            monitoring.stream_pooled_counts,
            FEED_TABLE,
            monitoring_sql.STREAM_POOLED_COUNTS,
        ),
        (
            monitoring.stream_daily_input_health,
            FEED_TABLE,
            monitoring_sql.STREAM_DAILY_INPUT_HEALTH,
        ),
        (
            monitoring.stream_target_encoding,
            "train_rows",
            monitoring_sql.STREAM_TARGET_ENCODING,
        ),
    ],
    ids=["features", "counts", "health", "encodings"],
)
def test_restarted_stream_matches_batch_result(run_with_a_stop, job, streamed, sql):
    data_dir, result_df = run_with_a_stop(job, streamed)
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def test_streamed_scores_equal_batch_scores(spark, run_with_a_stop, tmp_path):
    data_dir, result_df = run_with_a_stop(scoring.stream_calibrated_scores, FEED_TABLE)

    model = load_model(spark, f"{tmp_path}/results/streams/calibrated_scores/model")
    centre = float(
        model.score(read_unlabelled(spark, data_dir)).toPandas().prediction.mean()
    )
    requests_df = read_table(spark, data_dir, FEED_TABLE).distinct()
    expected_df = model.score(
        requests_df.withColumnRenamed("request_id", "row_id")
    ).selectExpr(
        "row_id AS request_id",
        "prediction AS base_prediction",
        f"{centre}D AS centre",
        f"least(greatest({centre}D + 1.05 * (prediction - {centre}D) + 0.08, 3), 10) AS y",
    )
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())


def test_large_totals_append_increments_and_compact_later(spark, configure, tmp_path):
    def make_unit_counts(n_keys: int):
        return spark.range(0, n_keys, numPartitions=1).selectExpr(
            "id AS key", "1L AS n"
        )

    configure({settings.REWRITE_BYTES.key: 0})
    RunningTotals(str(tmp_path), ["key"], make_unit_counts(1)).merge(
        make_unit_counts(2), batch_id=0
    )
    totals = RunningTotals(str(tmp_path), ["key"], make_unit_counts(1))
    for batch_id in (0, 1, 1):
        totals.merge(make_unit_counts(2), batch_id)
    assert dict(totals.read().collect()) == {0: 3, 1: 2}

    configure({settings.REWRITE_BYTES.key: 10**6})
    for batch_id in (2, 3, 4):
        totals.merge(make_unit_counts(3), batch_id)
    assert dict(totals.read().collect()) == {0: 6, 1: 5, 2: 3}
    remaining_dirs = sorted(path.name.lstrip("0") for path in tmp_path.iterdir())
    assert remaining_dirs == ["-totals", "1-increment", "4-totals", "5-totals"]
