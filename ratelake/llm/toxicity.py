"""A bag-of-subwords toxicity classifier, based on fastText (Joulin et al., 2017).

A text is represented by the mean embedding of its words and all their character n-grams, and a linear softmax layer
maps that vector to clean and toxic probabilities. The embeddings and the softmax layer are trained jointly.
A misspelling unseen in training still shares most of its n-grams with the original word. An unseen harmless word
may share them too, which can flip the prediction for a very short text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm import ragged
from ratelake.llm.columns import TEXT
from ratelake.llm.subwords import SubwordHasher
from ratelake.llm.workers import LazyBroadcast, iter_chunks, map_texts
from ratelake.operators.skew import skew_join
from ratelake.workspace import ScratchFolder

# Embeddings whose step size would be below this fraction of the largest step size stay at zero and aren't stored.
_MIN_STEP = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training runs on the driver, on a seeded random sample of untruncated labelled texts. The sample contains at
    most `rows_per_class` texts and `bytes_per_class` bytes per class. Both classes are weighted equally.
    """

    rows_per_class: int = 10_000
    bytes_per_class: int = 16 << 20
    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 16
    steps: int = 150
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse subword embedding table and a softmax layer. `embeddings` covers `rows`; all other rows are zero."""

    subwords: SubwordHasher
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the toxic class for each text, or 0 for a text with no words."""
        bags = self.subwords.bags(texts)
        return _sigmoid(bags.means(self._margins) + np.diff(self.biases)) * (
            np.diff(bags.text_bounds) > 0
        )

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-feature logit differences. Scoring needs only this linear term, so project first and average scalars."""
        margins = np.zeros(1 << self.subwords.bits, np.float32)
        margins[self.rows] = self.embeddings @ np.diff(self.weights).ravel()
        return margins


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Other labels and null ids are ignored. Texts are deduplicated per class, so duplicate texts or labels add no weight.
    With no labels, the model scores 0.5 for every text that contains a word.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        examples = _sample_training_examples(docs, labels, config, scratch).toArrow()
    examples = examples.sort_by([("lot", "ascending"), ("toxic", "ascending")])
    return fit(examples["text"].combine_chunks(), examples["toxic"].to_numpy(), config)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full text is toxic.

    Texts with no words, including nulls, score 0. Duplicate rows are scored independently. There is no shuffle, and
    the size of the broadcast model is bounded by the subword table.
    """
    broadcast_model = LazyBroadcast(docs.sparkSession, lambda: model)
    return docs.withColumn(
        "score",
        map_texts(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
        ),
    )


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Minimise the cross-entropy jointly over embeddings, weights and biases, using Adam.

    A few abusive words make a long text toxic, but an unconstrained model tends to overfit its many other rare n-grams.
    Each embedding's learning rate is therefore scaled by the probability that its n-gram is associated with the class.
    """
    relevance = _compute_feature_relevance(texts, labels, config.subwords)
    feature_ids = np.flatnonzero(relevance >= _MIN_STEP)
    columns, values, offsets = _build_sparse_matrix(texts, feature_ids, config.subwords)
    sample_weights = 0.5 / np.bincount(labels)[labels]

    embeddings = np.zeros((len(feature_ids), config.dimensions))
    biases = np.zeros(2)
    weights = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    lr = config.learning_rate
    optimizers = (
        _Adam(embeddings, lr * relevance[feature_ids, None]),
        _Adam(weights, lr),
        _Adam(biases, lr),
    )
    for _ in range(config.steps):
        weight_diff = np.diff(weights).ravel()
        margins = ragged.segment_sums(
            (embeddings @ weight_diff)[columns] * values, offsets
        ) + np.diff(biases)
        errors = sample_weights * (_sigmoid(margins) - labels)
        feature_errors = np.bincount(
            columns, values * np.repeat(errors, np.diff(offsets)), len(feature_ids)
        )
        signs = np.array([-1, 1])
        gradients = (
            np.outer(feature_errors, weight_diff),
            np.outer(feature_errors @ embeddings, signs),
            errors.sum() * signs,
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return ToxicityModel(config.subwords, feature_ids, embeddings, weights, biases)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    def __init__(self, params: np.ndarray, learning_rate: float | np.ndarray):
        self._values, self._rate = params, learning_rate
        self._mean, self._square, self._steps = 0, 0, 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.999**self._steps)
        self._values -= self._rate * first_moment / (np.sqrt(second_moment) + 1e-12)


def _compute_feature_relevance(
    texts: pa.Array, labels: np.ndarray, hasher: SubwordHasher
) -> np.ndarray:
    """Estimate the probability that each feature's occurrence depends on the class, scaled to a maximum of 1.

    The evidence is the likelihood ratio against the null hypothesis that the feature is equally likely in both
    classes. The prior odds are one to the number of observed features.
    """
    doc_frequencies = np.zeros((2, 1 << hasher.bits), np.int32)
    for (feature_ids, _), label in zip(_iter_text_features(texts, hasher), labels):
        doc_frequencies[label, feature_ids] += 1
    active_ids = np.flatnonzero(doc_frequencies.any(axis=0))
    relevance = np.zeros(1 << hasher.bits, np.float32)
    observed = doc_frequencies[:, active_ids]
    if observed.any(axis=1).all():
        expected = np.outer(observed.sum(axis=1) / observed.sum(), observed.sum(axis=0))
        log_likelihood_ratio = (
            observed * np.log(np.maximum(observed, 1) / expected)
        ).sum(axis=0)
        posterior = _sigmoid(log_likelihood_ratio - np.log(len(active_ids)))
        relevance[active_ids] = posterior / posterior.max()
    return relevance


def _build_sparse_matrix(
    texts: pa.Array, feature_ids: np.ndarray, hasher: SubwordHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a CSR matrix with one row per text: column indices into `feature_ids`, feature weights and row offsets."""
    column_by_feature = np.full(1 << hasher.bits, -1, np.int32)
    column_by_feature[feature_ids] = np.arange(len(feature_ids))
    columns = [np.empty(0, int)]
    values = [np.empty(0)]
    for text_features, text_weights in _iter_text_features(texts, hasher):
        text_columns = column_by_feature[text_features]
        unique_columns, inverse = np.unique(
            text_columns[text_columns >= 0], return_inverse=True
        )
        columns.append(unique_columns)
        values.append(np.bincount(inverse, text_weights[text_columns >= 0]))
    return (
        np.concatenate(columns),
        np.concatenate(values),
        np.cumsum(list(map(len, columns))),
    )


def _iter_text_features(
    texts: pa.Array, hasher: SubwordHasher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature ids and weights. They use far more memory than the texts, so they aren't cached."""
    for chunk in iter_chunks(texts):
        yield from map(hasher.bags(chunk).shares, range(len(chunk)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Return the probability of the class whose logit exceeds the other's by `margin`."""
    return (1 + np.tanh(margin / 2)) / 2


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig, scratch: ScratchFolder
) -> DataFrame:
    """Sample examples by text hash and size first, so that only the sampled texts are shuffled."""
    texts = docs.selectExpr("doc_id", f"make_valid_utf8({TEXT}) AS text")
    texts = texts.selectExpr(
        "*", f"xxhash64({config.seed}, text) AS lot", "octet_length(text) AS size"
    )
    valid_labels = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    labelled = skew_join(texts.drop("text"), valid_labels, ["doc_id"], "inner")
    candidates = labelled.filter(f"size <= {config.bytes_per_class}").selectExpr(
        "int(toxic) AS toxic", "lot", "size"
    )
    candidates = scratch.keep(candidates.distinct())

    clean, toxic = (
        candidates.filter(f"toxic = {label}")
        .orderBy("lot")
        .limit(config.rows_per_class)
        for label in (0, 1)
    )
    sampled = clean.union(toxic).withColumn(
        "filled", F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
    )
    within_budget = sampled.filter(f"filled <= {config.bytes_per_class}")
    return (
        texts.join(F.broadcast(within_budget), ["lot", "size"])
        .select("toxic", "lot", "text")
        .distinct()
    )
