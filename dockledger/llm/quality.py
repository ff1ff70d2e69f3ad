"""Classify document quality using weak supervision, with no hand-labelled data.

Heuristic labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates
their accuracies from their agreement, and the resulting posterior labels train a linear scorer on hashed
features (Ratner et al., 2016). The scorer also covers documents on which the labelling functions abstain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from dockledger.llm.arrays import list_array
from dockledger.llm.frames import (
    WORD_PATTERN,
    map_texts,
    null_to_empty,
    split_text_batches,
)
from dockledger.llm.labellers import (
    BAD,
    NUM_FEATURES,
    GOOD,
    LABELLING_FUNCTIONS,
    WordFeatures,
    votes,
)
from dockledger.llm.vectors import STRIPED_VECTOR_SCHEMA, to_sparse_stripes, sum_vectors
from dockledger.operators.columns import named

TRAINING_SAMPLE_SIZE = 20_000
QUALITY_THRESHOLD = 0.5

# Prior accuracies for every labelling function, and the prior's weight as a fraction of the corpus. A rule
# accepts most good texts, but detects only one kind of bad text.
_ASSUMED_ON_GOOD = 0.95
_ASSUMED_ON_BAD = 0.5
_ASSUMPTION_SHARE = 0.005
_MAX_EM_ITERATIONS = 500
_ROWS_PER_LEARNER = 2000
_GRADIENT_STEPS = 200
_WEIGHT_DECAY = 1e-4
_SAMPLING_HASH_RANGE = 1 << 62


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labelling function's accuracy on good and bad texts, excluding abstentions."""

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each vote pattern. Abstentions are ignored."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.share_good / (1 - self.share_good))
        return _logistic(
            prior_log_odds
            + (patterns == GOOD) @ good_log_ratio
            - (patterns == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over mean-pooled hashed word features, with the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = WordFeatures(texts)
            logits = self.intercept + words.mean(
                self.weights[words.features()].sum(axis=0)
            )
            return pa.array(np.where(words.count > 0, _logistic(logits), 0.0))

        return map_texts(score_batch, "double", text)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate accuracies from vote pattern counts using EM. Only relative frequencies matter."""
    frequencies = counts / max(counts.sum(), 1)
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD

    def estimate_accuracy(
        mass: np.ndarray, is_correct: np.ndarray, prior: float
    ) -> np.ndarray:
        return (mass @ is_correct + _ASSUMPTION_SHARE * prior) / (
            mass @ (voted_good | voted_bad) + _ASSUMPTION_SHARE
        )

    posterior = 0.5 ** voted_bad.sum(axis=1)
    for _ in range(_MAX_EM_ITERATIONS):
        good_mass = frequencies * posterior
        bad_mass = frequencies * (1 - posterior)
        model = LabelModel(
            (good_mass.sum() + _ASSUMPTION_SHARE / 2)
            / (frequencies.sum() + _ASSUMPTION_SHARE),
            estimate_accuracy(good_mass, voted_good, _ASSUMED_ON_GOOD),
            estimate_accuracy(bad_mass, voted_bad, _ASSUMED_ON_BAD),
        )
        posterior, prev_posterior = model.posterior(patterns), posterior
        if np.allclose(posterior, prev_posterior):
            break
    return model


def train_quality_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    training_rows: int = TRAINING_SAMPLE_SIZE,
) -> QualityModel:
    """Fit the label model on votes for all documents, then train the scorer on a sample of the posterior labels.

    Sampling is by text hash, with an expected sample size of at most `training_rows` distinct texts.
    The sample is partitioned across several learners, whose weights are averaged.
    Votes are collected to the driver only as per-pattern counts, at most 3 ** len(LABELLING_FUNCTIONS) rows.
    """
    text = col("text")
    texts = documents.select(null_to_empty(text_column).alias("text")).filter(
        text.rlike(WORD_PATTERN)
    )
    pattern_counts = (
        texts.select(
            map_texts(_compute_vote_arrays, "array<tinyint>", text).alias("votes")
        )
        .groupBy("votes")
        .count()
    )
    table = pattern_counts.toArrow()
    patterns = (
        table["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LABELLING_FUNCTIONS))
    )
    order = np.lexsort(patterns.T)
    counts = table["count"].to_numpy()
    label_model = fit_label_model(patterns[order], counts[order])

    sample_size = min(training_rows, int(counts.sum()))
    n_learners = sample_size // _ROWS_PER_LEARNER + 1
    text_hash = pmod(xxhash64(text), lit(_SAMPLING_HASH_RANGE))
    sample = texts.filter(
        text_hash < _SAMPLING_HASH_RANGE * sample_size // max(int(counts.sum()), 1)
    ).distinct()
    learner_weights = (
        sample.withColumn("learner", text_hash % n_learners)
        .groupBy("learner")
        .applyInArrow(
            lambda group: pa.table(
                to_sparse_stripes(
                    _fit_scorer(group["text"].sort().combine_chunks(), label_model)
                )
            ),
            STRIPED_VECTOR_SCHEMA,
        )
    )
    weights = sum_vectors(learner_weights, NUM_FEATURES + 1) / n_learners
    return QualityModel(label_model, weights[:-1], weights[-1])


def classify_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    *,
    text_column: str = "text",
    min_score: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add a quality `score` and a `keep` flag to each document. If no model is given, train one on the documents.

    Null and empty texts score 0, long texts are not truncated, and `min_score` is inclusive. Duplicate rows are
    retained and get the same score. Other columns pass through, including nulls, but existing `score` and `keep`
    columns are replaced. Empty input returns an empty result.
    """
    model = model or train_quality_model(documents, text_column=text_column)
    scored = documents.withColumn("score", model.score(named(text_column)))
    return scored.withColumn("keep", col("score") >= min_score)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    *,
    text_column: str = "text",
    min_score: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that `classify_quality` flags as `keep`, with their columns unchanged."""
    model = model or train_quality_model(documents, text_column=text_column)
    return documents.filter(model.score(named(text_column)) >= min_score)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_vote_arrays(texts: pa.Array) -> pa.Array:
    return list_array(
        votes(texts).ravel(), np.full(len(texts), len(LABELLING_FUNCTIONS))
    )


def _compute_feature_frequencies(
    texts: pa.Array, row_offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's feature counts divided by its word count, as a COO matrix (rows, columns, values)."""
    words = WordFeatures(texts)
    keys, counts = np.unique(
        words.text * NUM_FEATURES + words.features(), return_counts=True
    )
    text_indices, feature_indices = np.divmod(keys, NUM_FEATURES)
    return (
        row_offset + text_indices,
        feature_indices,
        counts / words.count[text_indices],
    )


def _fit_scorer(texts: pa.Array, label_model: LabelModel) -> np.ndarray:
    """Fit logistic regression on soft labels with Nesterov accelerated gradient. The last weight is the intercept."""
    parts = split_text_batches(texts)
    soft_labels = np.concatenate(
        [label_model.posterior(votes(texts[part])) for part in parts]
    )
    text_indices, feature_indices, frequencies = map(
        np.concatenate,
        zip(*(_compute_feature_frequencies(texts[part], part.start) for part in parts)),
    )
    weights = lookahead = np.zeros(NUM_FEATURES + 1)
    for step in range(_GRADIENT_STEPS):
        errors = (
            _logistic(
                lookahead[-1]
                + np.bincount(
                    text_indices, lookahead[feature_indices] * frequencies, len(texts)
                )
            )
            - soft_labels
        ) / len(texts)
        gradient = np.append(
            np.bincount(
                feature_indices, errors[text_indices] * frequencies, NUM_FEATURES
            ),
            errors.sum(),
        )
        # Relative frequencies keep the feature norms small enough for a learning rate of 1.
        weights, prev_weights = (
            lookahead - gradient - _WEIGHT_DECAY * lookahead,
            weights,
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
