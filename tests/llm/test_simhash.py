import random
from collections import Counter

import pytest

from shelfcast.llm import reports
from shelfcast.llm.components import connected_components
from shelfcast.llm.hamming import BUCKET_KEY, assign_bounded_buckets, segment_masks
from shelfcast.llm.simhash import (
    HammingSearchConfig,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests import made_up
from tests.compare import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_word,
)


def _group_fingerprints(fingerprints, max_distance: int = 3) -> dict[int, frozenset]:
    return brute_force.groups(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def _compute_expected(documents: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force.simhash(text) for _, text in documents]
    group_by_fingerprint = _group_fingerprints(fingerprints)
    doc_ids_by_group = {}
    for (doc_id, _), fingerprint in zip(documents, fingerprints):
        doc_ids_by_group.setdefault(group_by_fingerprint[fingerprint], set()).add(
            doc_id
        )
    return [
        (
            doc_id,
            fingerprint,
            min(
                doc_ids_by_group[group_by_fingerprint[fingerprint]] - {None},
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(documents, fingerprints)
    ]


def _make_clustered_fingerprints() -> list[int]:
    """Generate random fingerprint pairs with small Hamming distances, plus one dense cluster."""
    rng, fingerprints = random.Random(9), set()
    for i in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), i % 6 + 1)),
        }
    for _ in range(300):
        fingerprints.add(
            base
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(2, 5)))
        )
    return [value - 2**63 for value in fingerprints]


def test_near_duplicate_groups_match_brute_force_on_corpus(
    spark, corpus_folder, supplied_texts
):
    assert to_multiset(reports.near_duplicates(spark, corpus_folder)) == Counter(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in _compute_expected(
            list(supplied_texts.items())
        )
    )


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearchConfig(),
        HammingSearchConfig(3, 4, bucket_size=30),
        HammingSearchConfig(5, 7),
        HammingSearchConfig(0, 1),
    ],
)
def test_hamming_search_components_match_brute_force(spark, ring):
    fingerprints = _make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    edges = set(map(frozenset, fingerprint_links(fingerprints_df, ring).collect()))

    components = brute_force.groups(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert components == _group_fingerprints(fingerprints, ring.max_distance)


def test_splits_oversized_buckets_to_size_limit(spark):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in _make_clustered_fingerprints()], ["fingerprint"]
    )
    bucketed_df = assign_bounded_buckets(
        fingerprints_df, segment_masks(4), max_distance=3, bucket_size=30
    )
    assert 15 < max(to_multiset(bucketed_df, *BUCKET_KEY).values()) <= 30


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2000), (None, 5)], "a long, b long"
    )

    nodes_by_component = (
        connected_components(edges_df).toPandas().groupby("component").node
    )

    assert sorted(map(sorted, nodes_by_component.agg(list))) == [
        list(range(301)),
        list(range(1000, 1301)),
    ]


def test_keeps_one_row_per_group_for_edge_cases_and_exact_and_near_duplicates(
    spark, configure
):
    text = generate_text("original", 900)
    variants = [replace_word(text, 9 * i, "other") for i in range(20)]
    rows = make_edge_case_documents() + make_documents(
        [text.replace("a", "A")] * 100 + variants
    )
    expected = _compute_expected([(row["doc_id"], row["text"]) for row in rows])
    configure(made_up.LARGE_SCALE_SETTINGS)

    actual = near_duplicate_groups(make_dataframe(spark, rows)).collect()
    deduplicated_df = drop_near_duplicates(make_dataframe(spark, rows))

    assert Counter(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == Counter(expected)
    assert deduplicated_df.columns == make_dataframe(spark, rows).columns
    group_by_fingerprint = _group_fingerprints(
        fingerprint for _, fingerprint, _ in expected
    )
    canonical_ids = {
        group_by_fingerprint[fingerprint]: canonical_id
        for _, fingerprint, canonical_id in expected
    }
    assert to_multiset(deduplicated_df, "doc_id", "leader") == Counter(
        (canonical_id, "mine") for canonical_id in canonical_ids.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_dataframe(spark, [])).count() == 0


def test_drop_near_duplicates_shuffles_texts_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [
        generate_text("copied", 40),
        generate_text("single", 40),
        generate_text("copied", 40),
    ]

    deduplicated_df = drop_near_duplicates(make_dataframe(spark, make_documents(texts)))

    # One of the two shuffles is for the canonical documents' join keys.
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    assert to_multiset(deduplicated_df, "doc_id") == {(0,): 1, (1,): 1}
