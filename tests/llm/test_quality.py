import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import reports, sketches
from shelfcast.llm.quality import COUNT_COLUMNS, filter_documents, evaluate_quality
from tests import made_up
from tests.compare import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def _compute_expected(doc_id: int | None, text: str | None) -> tuple:
    counts = brute_force.quality_counts(text)
    return doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


def test_computes_quality_counts_and_keeps_high_quality_corpus_documents(
    spark, corpus_folder, supplied_texts
):
    quality_df = reports.quality_results(spark, corpus_folder)

    expected = Counter(_compute_expected(*entry) for entry in supplied_texts.items())
    assert (
        to_multiset(quality_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed") == expected
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(quality_df))
    labelled_pdf = quality_df.toPandas().merge(
        pq.read_table(f"{corpus_folder}/labels.parquet").to_pandas()
    )
    assert not (labelled_pdf.kept & labelled_pdf.base_failed).any()
    retention_rate = (
        labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.6


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    five_gram = "a b c d e"
    boundary_texts = [
        f"{five_gram} {five_gram} {generate_text(1, n_filler)}" for n_filler in (39, 40)
    ]
    boundary_texts += ["z " * count for count in (5, 6, 9, 10)] + [
        "#a|\n \n \nb\n#a|\nb\r\nb\n<$%&*>"
    ]
    rows = make_edge_case_documents() + make_documents(boundary_texts)

    quality_df = evaluate_quality(make_dataframe(spark, rows))

    expected = Counter(_compute_expected(row["doc_id"], row["text"]) for row in rows)
    assert (
        to_multiset(quality_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed") == expected
    )
    assert to_multiset(quality_df, "counts", "carried") == {("mine", "mine"): len(rows)}
    assert quality_df.where("kept IS NULL").count() == 0


@pytest.mark.parametrize(
    "settings", [{}, made_up.LARGE_SCALE_SETTINGS], ids=["broadcast", "salted"]
)
def test_filters_outliers_relative_to_language_and_source(spark, configure, settings):
    def generate_markup(seed: object) -> str:
        return generate_text(seed, 40).replace(" ", "> <")

    rows = [document(i, generate_text(i, 40), source="news") for i in range(120)]
    rows += [document(200 + i, generate_markup(i), "xml", "feeds") for i in range(120)]
    group_keys = [("en", "news"), ("xml", "feeds"), ("en", "rare"), ("xml", None)]
    rows += [
        document(1000 + i, generate_markup("odd"), *group_key)
        for i, group_key in enumerate(group_keys)
    ]
    configure(settings)

    retained_ids = {
        row.doc_id
        for row in filter_documents(
            make_dataframe(spark, rows, clashing=False)
        ).collect()
    }

    assert {row["doc_id"] for row in rows} - retained_ids == {1000, 1002}


def test_merged_sketches_approximate_global_quantiles(spark):
    rng = random.Random(4)
    values = [0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(900)]
    values_df = spark.createDataFrame(
        [(i % 7, value) for i, value in enumerate(values)], ["key", "v"]
    )
    probabilities = {"lowest": 0.0, "tenth": 0.15, "median": 0.5, "highest": 1.0}

    merged_df = sketches.merge(sketches.sketch(values_df, ["key"], "v"), [])

    assert to_multiset(merged_df) == to_multiset(sketches.sketch(values_df, [], "v"))
    count, *estimates = sketches.quantiles(merged_df, [], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="lower")
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_dataframe(spark, [])).count() == 0
