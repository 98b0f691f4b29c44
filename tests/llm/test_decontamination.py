import hashlib
from collections import Counter

import pytest

from shelfcast import settings
from shelfcast.llm import reports
from shelfcast.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

# Synthetic benchmark with short, empty, duplicate and null-ID items.
BENCHMARK_ITEMS = [
    (2, generate_text("question", 20)),
    (10, generate_text("question", 13)),
    (10, generate_text("question", 13)),
    (3, "What is 2+2?"),
    (None, generate_text("nameless item", 14)),
    (4, "?!"),
    (5, None),
]


def _make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def test_benchmark_overlap_matches_brute_force_on_corpus(
    spark, corpus_folder, supplied_texts
):
    items = spark.read.parquet(f"{corpus_folder}/benchmark.parquet").collect()
    expected = brute_force.measure_contamination(list(supplied_texts.values()), items)

    overlap = to_multiset(reports.benchmark_overlap(spark, corpus_folder))

    assert any(row[-1] for row in overlap)
    assert overlap == Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        )
        + (n_hit > 0 and 20 * n_hit >= n_words,)
        for doc_id, (n_words, n_hit, item_ids) in zip(supplied_texts, expected)
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 500], ids=["one pass", "several passes"]
)
def test_handles_edge_case_documents_and_benchmark_items(
    spark, configure, broadcast_bytes
):
    question_words = BENCHMARK_ITEMS[0][1].split(" ")
    texts = [
        "Quote: " + ",\n".join(question_words).replace("a", "A"),
        " ".join(question_words[1:13]),
        " ".join(question_words[13:]),
        "what IS 2 - 2 and what is 2",
        "2",
        f"{BENCHMARK_ITEMS[4][1]} {' '.join(question_words[7:])}",
    ]
    rows = make_edge_case_documents() + make_documents(texts)
    configure({settings.BROADCAST_BYTES.key: broadcast_bytes})

    actual = find_contamination(
        make_dataframe(spark, rows), _make_benchmark_df(spark)
    ).collect()

    expected = brute_force.measure_contamination(
        [row["text"] for row in rows], BENCHMARK_ITEMS
    )
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.carried)
        for row in actual
    ) == Counter(
        (row["doc_id"], *result, "mine") for row, result in zip(rows, expected)
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    texts = [
        f"{BENCHMARK_ITEMS[1][1]} {generate_text('filler', n_filler)}"
        for n_filler in (247, 248)
    ] + ["", None]
    clean_df = drop_contaminated(
        make_dataframe(spark, make_documents(texts), clashing=False),
        _make_benchmark_df(spark),
    )
    assert clean_df.orderBy("doc_id").toArrow().to_pylist() == make_documents(texts)[1:]


def test_removes_benchmark_passages_and_preserves_surrounding_text(spark):
    texts = [f"Ünï: {BENCHMARK_ITEMS[0][1]}.\nWHAT is 2+2? Four", "", None]
    clean_df = remove_benchmark_passages(
        make_dataframe(spark, make_documents(texts)), _make_benchmark_df(spark)
    )
    assert [row.text for row in clean_df.orderBy("doc_id").collect()] == [
        "Ünï: .\n? Four",
        "",
        None,
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        find_contamination(make_dataframe(spark, []), _make_benchmark_df(spark)).count()
        == 0
    )
    result_df = find_contamination(
        make_dataframe(spark, make_documents(["some words"])),
        _make_benchmark_df(spark, []),
    )
    assert to_multiset(result_df, "n_words", "n_hit", "contaminated") == {
        (2, 0, False): 1
    }
