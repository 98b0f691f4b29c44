"""Toxicity model tests. The small corpora use synthetic nonsense tokens as "toxic" words."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import convnet, reports
from shelfcast.llm.arrays import offsets_from_lengths
from shelfcast.llm.tables import read_training_labels
from shelfcast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    TrainingConfig,
    calibrate_thresholds,
)
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

TOXIC_WORDS = ("grblx", "Žnork", "vrrzt")


def _make_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        f"{generate_text(i, 30)} {TOXIC_WORDS[i % 3] * (i % 4 == 0)} {generate_text(-i, 9)}"
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    labels += [
        (None, 1),
        (9001, 0),
        (9001, None),
        (2**63 - 1, 0),
        (-(2**63), 0),
        (77_777, 1),
    ]
    documents_df = make_dataframe(
        spark, make_edge_case_documents() + make_documents(texts)
    )
    return ToxicityModel.fit(documents_df, _make_labels_df(spark, labels))


def test_held_out_accuracy_on_supplied_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = reports.toxicity_scores(spark, data_dir).toPandas()

    assert len(scored) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    train_ids = read_training_labels(spark, data_dir).toPandas().doc_id
    assert not scored.held_out[scored.doc_id.isin(train_ids)].any()
    held_out = scored[scored.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    for flag_column in ("predicted", "rejected"):
        positive_rate = held_out.groupby("toxic")[flag_column].mean()
        assert positive_rate[1] > 0.85 and positive_rate[0] < 0.01


def test_detects_toxic_word_at_end_of_long_text_and_ignores_metadata(spark, model):
    toxic_text = f"{generate_text('long', 120_000)} «ŽNORK»!"
    rows = [
        *make_edge_case_documents(),
        document(1, toxic_text),
        document(None, toxic_text, "xx", None),
    ]

    scored = model.score(make_dataframe(spark, rows)).collect()

    assert len(scored) == len(rows) and all(row.toxic == "mine" for row in scored)
    assert all(
        0 <= row.score <= 1 and row.rejected == (row.text == toxic_text)
        for row in scored
    )
    first, second = (row.score for row in scored if row.text == toxic_text)
    assert first == pytest.approx(second)
    assert len({row.score for row in scored if not row.text}) == 1


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    documents_df = make_dataframe(
        spark,
        make_documents([generate_text(1, 20), f"so {TOXIC_WORDS[0]}", None]),
        clashing=False,
    )
    model.save(str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert to_multiset(loaded.score(documents_df)) == to_multiset(
        model.score(documents_df)
    )


def test_detects_rare_toxic_words_without_dedicated_embeddings(spark, tmp_path):
    texts = [
        f"{generate_text(i, 60)} {f'grblx{i % 40}' * (i % 4 == 0)}" for i in range(400)
    ]
    labels_df = _make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    fitted = ToxicityModel.fit(
        make_dataframe(spark, make_documents(texts)),
        labels_df,
        TrainingConfig(table_rows=20),
    )
    fitted.save(str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))

    unseen_df = make_dataframe(
        spark,
        make_documents(
            [generate_text("new", 60), f"{generate_text('new', 60)} grblx8"]
        ),
    )
    assert to_multiset(fitted.score(unseen_df), "doc_id", "rejected") == {
        (0, False): 1,
        (1, True): 1,
    }
    assert to_multiset(loaded.score(unseen_df)) == to_multiset(fitted.score(unseen_df))


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores = {
        "low": (0.105, 0.305),
        None: (0.855, 0.955),
        "usual": (0.1, 0.9),
        "rare": (0.1, 0.2),
    }
    rows = [
        (lang, toxic, score)
        for lang, by_label in scores.items()
        for toxic, score in enumerate(by_label)
        for _ in range(2 if lang == "rare" else 3)
    ]
    scored_df = spark.createDataFrame(rows, "lang string, toxic int, score double")
    thresholds = dict(calibrate_thresholds(scored_df, min_rows=3).collect())
    assert thresholds == {"low": 0.3, None: 0.86, "usual": DEFAULT_THRESHOLD}


def test_threshold_calibration_uses_all_labelled_documents(spark):
    n_toxic = {"de": 10, "fr": 25, "es": 9}
    cases = [
        (lang, int(i < count)) for lang, count in n_toxic.items() for i in range(60)
    ]
    rows = [
        document(i, f"{generate_text(i, 30)} {TOXIC_WORDS[0] * toxic}", lang)
        for i, (lang, toxic) in enumerate(cases)
    ]
    labels_df = _make_labels_df(
        spark, [(i, toxic) for i, (_, toxic) in enumerate(cases)]
    )
    fitted = ToxicityModel.fit(make_dataframe(spark, rows), labels_df)
    assert {row.lang for row in fitted.thresholds.table.collect()} == {"de", "fr"}


def test_model_fitted_without_labels_rejects_no_documents(spark):
    empty_model = ToxicityModel.fit(
        make_dataframe(spark, []), _make_labels_df(spark, [])
    )
    assert empty_model.score(make_dataframe(spark, [])).count() == 0
    assert to_multiset(
        empty_model.score(make_dataframe(spark, make_documents([TOXIC_WORDS[0], ""]))),
        "rejected",
    ) == {(False,): 2}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    offsets = offsets_from_lengths([9, 0, 1, 20])
    texts = convnet.EncodedTexts(rng.integers(0, 9, 30), rng.random(30) * 4, offsets)
    labels = np.array([1, 0, 1, 0])
    initial_net = convnet.ConvNet.untrained(9, 0.3, rng)
    net = convnet.ConvNet(
        **{k: v + rng.normal(0, 0.1, v.shape) for k, v in vars(initial_net).items()}
    )
    net.kernels[initial_net.kernels == 0] = 0
    gradients, embedding_rows, row_gradients = net.gradients(texts, labels)
    gradients["embeddings"] = np.zeros_like(net.embeddings)
    np.add.at(gradients["embeddings"], embedding_rows, row_gradients)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - net.scores(texts))).mean()

    for name, gradient in gradients.items():
        loss_before = compute_loss()
        vars(net)[name] += 1e-6 * gradient
        assert (compute_loss() - loss_before) / 1e-6 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_bigram_of_non_toxic_words():
    rng = np.random.default_rng(2)
    labels = np.arange(600) % 2
    token_ids = rng.integers(3, 40, (600, 12))
    token_ids[:, 4], token_ids[:, 5] = np.where(labels, 1, 2), np.where(labels, 2, 1)
    texts = convnet.EncodedTexts(
        token_ids.ravel(), np.zeros(token_ids.size), offsets_from_lengths([12] * 600)
    )
    is_validation = np.arange(600) >= 500

    net = convnet.train(texts, labels, is_validation, rows=40, steps=400, seed=0)

    assert ((net.scores(texts) > 0.5) == labels)[is_validation].mean() > 0.95
