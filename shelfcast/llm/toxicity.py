"""Score text toxicity with a convolutional network and apply per-language rejection thresholds.

Spark counts word hashes across all labelled documents, and the network is trained on a bounded
sample of those documents. Five-fold cross-validation produces out-of-fold scores, which are used to
calibrate one threshold per language because scores are not comparable across languages. Inference
uses the first fold's network, with the text as its only input.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.llm import arrays, convnet
from shelfcast.llm.frames import (
    nondeterministic_arrow_udf,
    carried,
    prepare_workers,
    store,
    store_and_count,
    unpack_passthrough_columns,
)
from shelfcast.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    build_translation_table,
    rolling_hashes,
)
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.operators.ranking import exclusive_prefix_sum
from shelfcast.settings import SEED
from shelfcast.sources import files

DEFAULT_THRESHOLD = 0.7

_ALPHABET = build_translation_table(ASCII_NON_ALPHANUMERIC, fold_case=False)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
# Pseudo-count that smooths each word's toxicity rate towards the base rate.
_PRIOR_DOCUMENTS = 4
_FOLDS = 5
_SHARED_EMBEDDING_ROWS = 2**14
_SIGNATURE_WORDS = 5
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on in-memory training data and the minimum sample size for threshold calibration.

    The network trains on a pseudo-random sample of complete labelled texts. Sampling stops at
    ``sample_rows`` or after the text that reaches ``sample_words``. The ``table_rows`` most
    frequent word hashes get dedicated embeddings, at under 100 bytes each. Other words share
    embeddings but keep their own log-odds feature. A language needs ``min_calibration_rows``
    examples of each class to get its own threshold.
    """

    sample_rows: int = 8_000
    sample_words: int = 2_000_000
    table_rows: int = 2**18
    steps: int = 400
    min_calibration_rows: int = 10
    seed: int = SEED


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes and their clean and toxic document frequencies (``counts``).

    If ``own_rows`` is set, only the first ``own_rows`` words get dedicated embeddings. All others,
    including out-of-vocabulary words, are hashed into shared rows so that the embedding index
    does not leak the label.
    """

    hashes: np.ndarray
    counts: np.ndarray
    base_rate: float
    own_rows: int | None = None

    @property
    def embedding_rows(self) -> int:
        return 1 + (
            len(self.hashes)
            if self.own_rows is None
            else self.own_rows + _SHARED_EMBEDDING_ROWS
        )

    def look_up(
        self, hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray | None = None
    ) -> convnet.EncodedTexts:
        """Encode word hashes as network input. Pass ``labels`` for texts included in the counts.

        Leave-one-out encoding then excludes each text's own label, so it looks like unseen data.
        """
        indices = self._index.get_indexer(hashes).astype(np.int32) + 1
        excluded_label = (
            2 if labels is None else np.repeat(labels.astype(np.int8), np.diff(offsets))
        )
        log_odds = self._evidence[excluded_label, indices]
        if self.own_rows is not None:
            is_dedicated = (indices > 0) & (indices <= self.own_rows)
            indices = np.where(
                is_dedicated,
                indices,
                self.own_rows + 1 + hashes % _SHARED_EMBEDDING_ROWS,
            )
        return convnet.EncodedTexts(indices, log_odds, offsets)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _evidence(self) -> np.ndarray:
        """Log odds above the base rate, excluding a clean (row 0), toxic (1) or no (2) document."""
        counts = np.maximum(
            self.counts - np.array([[1, 0], [0, 1], [0, 0]])[:, None], 0
        )
        prior = _PRIOR_DOCUMENTS * np.array([1 - self.base_rate, self.base_rate])
        log_clean, log_toxic = np.log1p(counts / prior).transpose(2, 0, 1)
        log_odds = np.where(
            counts.sum(axis=2) > 1, np.maximum(log_toxic - log_clean, 0), 0
        )
        return np.pad(log_odds, [(0, 0), (1, 0)]).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    words: Vocabulary
    network: convnet.ConvNet
    thresholds: Lookup

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Null IDs and labels are skipped, and conflicting labels resolve to toxic. Exact duplicates
        and most near-duplicates count once. If either class is missing, all texts get roughly the
        same score.
        """
        prepare_workers(documents.sparkSession)
        examples = _build_examples(documents, labels, config.seed)
        vocab = _build_vocabulary(examples, config.table_rows)
        sample = _sample_examples(examples, config)
        sample_labels = sample["toxic"].to_numpy()
        texts = vocab.look_up(
            *arrays.unpack_rows(sample["words"], np.int32), sample_labels
        )
        networks = [
            convnet.train(
                texts,
                sample_labels,
                is_check=sample["fold"].to_numpy() == fold,
                rows=vocab.embedding_rows,
                steps=config.steps,
                seed=config.seed,
            )
            for fold in range(_FOLDS)
        ]
        fold_scores = [
            _score_fold(examples, vocab, *fold_and_network)
            for fold_and_network in enumerate(networks)
        ]
        scored = reduce(DataFrame.union, fold_scores)
        thresholds = calibrate_thresholds(scored, config.min_calibration_rows)
        return cls(vocab, networks[0], Lookup.of(thresholds, "lang"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), the ``threshold`` for the row's ``lang``, and ``rejected``.

        Scores at or above the threshold are rejected. Null and empty texts get the no-signal
        baseline score, and long texts are not truncated. A null ``lang`` is its own language.
        Rows are scored independently, so IDs may be null or duplicated. Extra columns pass through
        unless they share a name with an output column. Empty input produces an empty result.
        """
        prepare_workers(documents.sparkSession)
        model_broadcast = _broadcast_model(
            documents.sparkSession, self.words, self.network
        )
        score_udf = nondeterministic_arrow_udf(
            arrays.apply_in_slices(partial(_score_texts, model_broadcast)), "double"
        )
        scored = documents.select(
            carried(documents),
            "doc_id",
            "lang",
            score_udf(make_valid_utf8("text")).alias("score"),
        )
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        classified = attach(scored, [self.thresholds], identity="doc_id").withColumns(
            {"threshold": threshold, "rejected": col("score") >= threshold}
        )
        return unpack_passthrough_columns(classified, "score", "threshold", "rejected")

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        buffer = io.BytesIO()
        vocab_fields = {
            name: getattr(self.words, name)
            for name in ("hashes", "counts", "base_rate")
        }
        if self.words.own_rows is not None:
            vocab_fields["own_rows"] = self.words.own_rows
        np.savez_compressed(buffer, **vocab_fields, **vars(self.network))
        self.thresholds.table.write.parquet(f"{path}/thresholds")
        spark = self.thresholds.table.sparkSession
        files.write_bytes(spark, f"{path}/network.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        state = dict(
            np.load(io.BytesIO(files.read_bytes(spark, f"{path}/network.npz")))
        )
        base_rate = float(state.pop("base_rate"))
        dedicated_rows = int(state.pop("own_rows")) if "own_rows" in state else None
        vocab = Vocabulary(
            state.pop("hashes"), state.pop("counts"), base_rate, dedicated_rows
        )
        thresholds = Lookup.of(spark.read.parquet(f"{path}/thresholds"), "lang")
        return cls(vocab, convnet.ConvNet(**state), thresholds)


def calibrate_thresholds(scored: DataFrame, min_rows: int) -> DataFrame:
    """Return the lowest-error ``threshold`` per ``lang`` with at least ``min_rows`` of each class.

    Thresholds are searched in steps of 0.01, with ties broken by distance to the default.
    """
    n_bins = _THRESHOLD_STEPS
    score_bin = floor(col("score") * n_bins).alias("step")
    histograms = (
        scored.groupBy("lang", "toxic", score_bin)
        .count()
        .groupBy("lang")
        .agg(
            collect_list(struct("toxic", "step", "count")).alias("cells"),
            expr("least(sum(count * toxic), sum(count * (1 - toxic))) AS rarer"),
        )
    )
    best_candidate = expr(f"""
        array_min(transform(sequence(1, {n_bins - 1}), cut -> named_struct(
            'errors', aggregate(cells, 0L, (errors, cell) ->
                errors + if((cell.step >= cut) != (cell.toxic = 1), cell.count, 0L)),
            'distance', abs(cut - {round(DEFAULT_THRESHOLD * n_bins)}),
            'threshold', cut / {n_bins})))""")
    eligible_languages = histograms.where(col("rarer") >= min_rows)
    return eligible_languages.select(
        "lang", best_candidate["threshold"].alias("threshold")
    )


def _build_examples(documents: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Hash labelled documents into ``words`` and deduplicate by label and MinHash signature."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("doc_id").isNotNull() & col("toxic").isin(0, 1)
    )
    label_lookup = Lookup.of(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
    )
    labelled = attach(
        documents.select("doc_id", "lang", "text"), [label_lookup], identity="text"
    )
    hash_udf = nondeterministic_arrow_udf(
        arrays.apply_in_slices(_hash_example), "struct<words binary, signature long>"
    )
    hashed_examples = labelled.where("toxic IS NOT NULL").withColumn(
        "hashed", hash_udf(make_valid_utf8("text"))
    )
    deduplicated = hashed_examples.groupBy("hashed.signature", "toxic").agg(
        F.min(struct("hashed.words", "lang")).alias("example")
    )
    sampling_key = xxhash64("signature", lit(seed))
    return store(
        deduplicated.select(
            "example.*",
            "toxic",
            sampling_key.alias("draw"),
            pmod(sampling_key, _FOLDS).alias("fold"),
        )
    )


def _build_vocabulary(examples: DataFrame, max_dedicated_rows: int) -> Vocabulary:
    distinct_hashes = nondeterministic_arrow_udf(
        arrays.apply_in_slices(_distinct_hashes), "array<int>"
    )("words")
    doc_frequencies, n_words = store_and_count(
        examples.select("toxic", explode(distinct_hashes).alias("hash"))
        .groupBy("hash")
        .agg(count("*").alias("documents"), F.sum("toxic").alias("toxic"))
        .where("documents > 1")
    )
    parts, dedicated_rows = [doc_frequencies], None
    if n_words > max_dedicated_rows:
        top_words = store(
            doc_frequencies.orderBy(desc("documents"), "hash").limit(max_dedicated_rows)
        )
        # Other words that appear in no toxic document have a zero feature value, so drop them.
        parts = [
            top_words,
            doc_frequencies.where("toxic > 0").join(top_words, "hash", "left_anti"),
        ]
        dedicated_rows = max_dedicated_rows
    table = pa.concat_tables([part.toArrow().sort_by("hash") for part in parts])
    hashes, doc_counts, toxic_counts = (column.to_numpy() for column in table.columns)
    base_rate = examples.agg(
        expr("(count_if(toxic = 1) + 1) / (count(*) + 2)")
    ).first()[0]
    return Vocabulary(
        hashes,
        np.column_stack([doc_counts - toxic_counts, toxic_counts]),
        base_rate,
        dedicated_rows,
    )


def _sample_examples(examples: DataFrame, config: TrainingConfig) -> pa.Table:
    key_columns = ["draw", "toxic"]
    word_counts = examples.select(
        *key_columns, (octet_length("words") / 4).alias("size")
    )
    candidates = word_counts.orderBy(*key_columns).limit(config.sample_rows)
    running_totals = candidates.withColumn(
        "before", exclusive_prefix_sum(col("size"), key_columns)
    )
    within_budget = broadcast(running_totals.where(col("before") < config.sample_words))
    sample = examples.join(within_budget, key_columns, "left_semi").toArrow()
    return sample.sort_by([(name, "ascending") for name in key_columns])


def _score_fold(
    examples: DataFrame, vocab: Vocabulary, fold: int, network: convnet.ConvNet
) -> DataFrame:
    model_broadcast = _broadcast_model(examples.sparkSession, vocab, network)
    score = nondeterministic_arrow_udf(
        partial(_score_examples, model_broadcast), "double"
    )("words", "toxic")
    return examples.where(col("fold") == fold).select(
        "lang", "toxic", score.alias("score")
    )


def _broadcast_model(
    spark: SparkSession, vocab: Vocabulary, network: convnet.ConvNet
) -> Broadcast:
    uncached_vocab = Vocabulary(
        vocab.hashes, vocab.counts, vocab.base_rate, vocab.own_rows
    )
    return spark.sparkContext.broadcast((uncached_vocab, network))


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into lowercase alphanumeric words and compute a 32-bit hash of each."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = TokenizedTexts(normalized, _ALPHABET)
    return words, (words.hashes >> 32).astype(np.int32)


def _hash_example(texts: pa.Array) -> pa.Array:
    words, hashes = _tokenize(texts)
    # Use the minimum shingle hash, or the sum of word hashes if a text is too short for a shingle.
    signatures = np.diff(np.append(np.uint64(0), words.hashes.cumsum())[words.bounds])
    starts = words.window_starts(_SIGNATURE_WORDS)
    group_starts = arrays.run_starts(words.owners[starts])
    shingles = rolling_hashes(words.hashes, _SIGNATURE_WORDS)[starts]
    signatures[words.owners[starts[group_starts]]] = np.minimum.reduceat(
        shingles, group_starts
    )
    return arrays.to_struct_array(
        words=arrays.pack_rows(hashes, words.bounds),
        signature=signatures.view(np.int64),
    )


def _distinct_hashes(examples: pa.Array) -> pa.Array:
    hashes, offsets = arrays.unpack_rows(examples, np.uint32)
    row_prefixes = np.arange(len(offsets), dtype=np.uint64) << 32
    composite_keys = np.sort(np.repeat(row_prefixes[:-1], np.diff(offsets)) | hashes)
    unique_keys = composite_keys[arrays.run_starts(composite_keys)]
    return arrays.to_list_array(
        unique_keys.astype(np.int32), np.searchsorted(unique_keys, row_prefixes)
    )


def _score_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    vocab, network = shared.value
    words, hashes = _tokenize(texts)
    return pa.array(network.scores(vocab.look_up(hashes, words.bounds)))


def _score_examples(
    shared: Broadcast, examples: pa.Array, labels: pa.Array
) -> pa.Array:
    vocab, network = shared.value
    inputs = (
        vocab.look_up(
            *arrays.unpack_rows(examples[row_slice], np.int32),
            labels[row_slice].to_numpy(),
        )
        for row_slice in arrays.iter_slices(examples)
    )
    return pa.array(np.concatenate([network.scores(texts) for texts in inputs]))
