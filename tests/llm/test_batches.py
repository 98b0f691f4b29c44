"""Test that Arrow batch sizing bounds Python worker memory without affecting results."""

import pytest

from shelfcast.llm import reports
from shelfcast.llm.frames import prepare_workers
from tests.llm.corpus import to_multiset

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_prepare_workers_limits_batch_size_unless_configured(spark):
    def get_max_batch_bytes(settings: dict) -> int:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        prepare_workers(session)
        texts_df = session.range(0, 200, 1, 1).selectExpr(
            "rpad(string(id), 100000, 'x') AS text"
        )
        sizes_df = texts_df.mapInArrow(
            lambda batches: (
                batch.from_pydict({"size": [batch.nbytes]}) for batch in batches
            ),
            "size long",
        )
        return max(row.size for row in sizes_df.collect())

    assert (
        get_max_batch_bytes({})
        < 5 * 2**20
        < get_max_batch_bytes({MAX_BATCH_BYTES_KEY: "16m"})
    )


@pytest.mark.parametrize(
    "report", [reports.repeated_passages, reports.secret_spans, reports.stored_tokens]
)
def test_results_are_independent_of_batch_size(spark, corpus_folder, configure, report):
    expected = to_multiset(report(spark, corpus_folder))
    configure({MAX_BATCH_BYTES_KEY: "2k"})
    assert to_multiset(report(spark, corpus_folder)) == expected
