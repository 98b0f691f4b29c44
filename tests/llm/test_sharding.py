import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfcast.llm import reports
from shelfcast.llm.sharding import plan_shards, write_shards
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def _assert_contiguous_slots(plan_pdf) -> None:
    for _, slots in plan_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_partitions_corpus_into_forty_balanced_shards(
    spark, corpus_folder, supplied_texts
):
    plan_pdf = (
        reports.shard_assignments(spark, corpus_folder).toPandas().sort_values("doc_id")
    )

    contents = [text.encode() for text in supplied_texts.values()]
    assert list(plan_pdf.doc_id) == list(supplied_texts)
    assert list(plan_pdf["size"]) == [len(content) + 16 for content in contents]
    assert list(plan_pdf.text_crc32) == [zlib.crc32(content) for content in contents]
    assert set(plan_pdf.law) == {"bytes"} and plan_pdf.grown_shard.isna().all()
    _assert_contiguous_slots(plan_pdf)
    shard_sizes = plan_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= plan_pdf["size"].max()
    duplicate_stats = plan_pdf.groupby("text_crc32").agg(
        {"size": "sum", "shard": "nunique"}
    )
    assert (
        duplicate_stats.shard[duplicate_stats["size"] <= shard_sizes.mean() / 4] == 1
    ).all()


def test_splits_each_node_at_weighted_median_of_widest_dimension(spark):
    # The first four rows vary most in year, the last four in rating. One row in each half has weight 3.
    coordinates = [
        (1, 5),
        (2, 5),
        (3, 5),
        (400, 5),
        (1000, 9),
        (1001, 1),
        (1002, 3),
        (1003, 2),
    ]
    weights = [1, 1, 1, 3, 3, 1, 1, 1]
    rows = [
        (doc_id, str(doc_id) * (100 * weight - 16), *point)
        for doc_id, (weight, point) in enumerate(zip(weights, coordinates))
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, year int, rating int"
    )

    plan_df = plan_shards(documents_df, ["year", "rating"], target_bytes=300)

    assert [row.shard for row in plan_df.orderBy("doc_id").collect()] == [
        0,
        0,
        0,
        1,
        3,
        2,
        2,
        2,
    ]


def test_distributes_heavily_duplicated_text_across_shards(spark):
    rows = make_documents(["the same"] * 240 + [f"{i:08}" for i in range(60)])
    plan_df = plan_shards(make_dataframe(spark, rows), shards=3)
    assert to_multiset(plan_df, "shard") == {(0,): 100, (1,): 100, (2,): 100}


def test_writes_all_edge_case_rows_to_planned_slots(spark, tmp_path):
    rows = make_edge_case_documents() + [
        document(i, generate_text(i, 9000), source=f"s{i}") for i in range(20)
    ]
    documents_df = make_dataframe(spark, rows)
    plan_df = plan_shards(documents_df, shards=3)

    write_shards(documents_df, plan_df, str(tmp_path / "shards"))

    _assert_contiguous_slots(plan_df.toPandas())
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df, "doc_id", "text") == Counter(
        (row["doc_id"], row["text"]) for row in rows
    )
    assert to_multiset(written_df, "doc_id", "shard", "slot") == to_multiset(
        plan_df, "doc_id", "shard", "slot"
    )
    assert to_multiset(plan_df.where("doc_id < 0"), "size", "text_crc32") == {
        (16, 0): 1
    }
    for path in (tmp_path / "shards").glob("*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_empty_input_returns_empty_plan_and_zero_shards_raises(spark):
    assert plan_shards(make_dataframe(spark, []), shards=40).count() == 0
    with pytest.raises(ValueError, match="positive"):
        plan_shards(make_dataframe(spark, []), shards=0)
