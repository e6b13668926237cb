"""Score document quality with regularised quadratic discriminant analysis on text statistics.

Each label is modelled as a Gaussian over the transformed features. Its covariance is shrunk towards
the pooled covariance and towards a spherical target (Friedman, "Regularized Discriminant Analysis",
1989). The score is the probability of label 1, computed from the difference of the log densities.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, lit, posexplode

from tierwise.llm.arrays import (
    flatten_bytes,
    offsets_to_row_indices,
    row_sums,
    chunk_texts,
)
from tierwise.llm.corpus import BROADCAST_ROWS, text_or_empty
from tierwise.llm.words import Bags, Words, shingle_hashes

THRESHOLD = 0.3
COVARIANCE_POOLING = 0.3
COVARIANCE_SHRINKAGE = 0.1

FEATURE_NAMES = (
    "words",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "repeated_words",
    "stutters",
    "repeated_phrases",
)
_NUM_FEATURES = len(FEATURE_NAMES)

# ASCII characters to count, grouped by character class.
_CHAR_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
            if byte in chars
        ),
        0,
    )
    for byte in range(256)
)
# Pseudo-counts of typical words added to every text, so very short texts don't get extreme values.
_DAMPING_WORDS = 16
_DAMPING_SHORT_WORDS = 6
_DAMPING_BYTES = 80
# Keeps the covariance matrix invertible when a feature has zero variance.
_RIDGE = 1e-6


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURE_NAMES`` for each full text: log sizes and square-rooted per-word rates."""
    data, text_offsets = flatten_bytes(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    counts = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(char_classes == class_id), text_offsets)
        )
        for class_id, name in enumerate(_CHAR_CLASSES, 1)
    }
    words = Words.of(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    text_idx = offsets_to_row_indices(words.bounds)
    trigrams, trigram_offsets = shingle_hashes(hashes, words.bounds, 3)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    counts |= {
        "short_words": row_sums(words.lengths <= 3, words.bounds)
        + _DAMPING_SHORT_WORDS,
        "repeated_words": word_counts - np.diff(Bags.of(hashes, words.bounds).bounds),
        "stutters": np.bincount(text_idx[1:][is_adjacent_repeat], minlength=len(texts)),
        "repeated_phrases": np.diff(
            trigram_offsets - Bags.of(trigrams, trigram_offsets).bounds
        ),
    }
    damped_words = word_counts + _DAMPING_WORDS
    damped_bytes = row_sums(words.lengths, words.bounds) + _DAMPING_BYTES
    columns = {
        name: np.sqrt(np.log1p(count / damped_words)) for name, count in counts.items()
    }
    columns |= {
        "words": np.log(damped_words),
        "word_length": np.log(damped_bytes / damped_words),
    }
    return np.column_stack([columns[name] for name in FEATURE_NAMES])


def statistics(text: Column) -> Column:
    """Return the features of a text as an array column. Null is treated as an empty string."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.empty((len(texts), _NUM_FEATURES))
        for chunk in chunk_texts(texts):
            features[chunk] = compute_text_features(texts[chunk])
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * _NUM_FEATURES
        return pa.ListArray.from_arrays(offsets, features.ravel())

    return extract_features(text)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, defined by its mean and its covariance's Cholesky factor."""

    mean: np.ndarray
    factor: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.factor).T

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all labels."""
        mahalanobis = np.square((features - self.mean) @ self._whitening).sum(axis=1)
        return -mahalanobis / 2 - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of label 1, and the Gaussians of labels 0 and 1 if both were seen."""

    prior: float
    gaussians: tuple[Gaussian, Gaussian] | None = None

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_odds = np.full(len(features), self.prior)
        if self.gaussians:
            low_quality, high_quality = self.gaussians
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a column produced by :func:`statistics`."""

        @arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.chances(rows.flatten().to_numpy().reshape(-1, _NUM_FEATURES))
            )

        return predict_probability(features)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for every row, including null and duplicate ids."""
    return docs.select("doc_id", statistics(text_or_empty()).alias("statistics"))


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = COVARIANCE_POOLING,
    sphering: float = COVARIANCE_SHRINKAGE,
) -> QualityModel:
    """Fit the model on all documents in ``features`` whose ``quality`` label is 0 or 1.

    Only per-label counts, sums and sums of products are collected to the driver. Duplicate labels
    count once, and a document with both labels counts for both. Unless both labels occur, every
    text's score is the smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality in (0, 1)"
    )
    # Prepend a constant so that the products also include the count and the plain sums.
    terms = [lit(1.0), *(col("statistics")[i] for i in range(_NUM_FEATURES))]
    rows = features.join(valid_labels.distinct(), "doc_id").select(
        "quality", "statistics", posexplode(array(*terms)).alias("row", "term")
    )
    sums = rows.groupBy("quality", "row").agg(
        array(*(F.sum(col("term") * t) for t in terms))
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, row, products in sums.collect():
        moments[label][row] = products
    return _fit_from_moments(moments, pooling, sphering)


def fit_on_texts(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Run :func:`fit_quality_model` on raw documents without shuffling any text.

    If ``labels`` is small enough to broadcast, features are computed only for labelled documents.
    """
    if labels.count() <= BROADCAST_ROWS:
        docs = docs.join(broadcast(labels.select("doc_id")), "doc_id", "semi")
    return fit_quality_model(extract_document_features(docs), labels)


def _fit_from_moments(
    moments: np.ndarray, pooling: float, sphering: float
) -> QualityModel:
    def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    counts = [moments[label][0, 0] for label in (0, 1)]
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not all(counts):
        return QualityModel(prior)
    means, covariances = zip(*(mean_and_covariance(moments[label]) for label in (0, 1)))
    pooled = np.average(covariances, axis=0, weights=counts)
    # The shrinkage target is spherical in standardised units, as the features have no common scale.
    target = np.diag(np.diag(mean_and_covariance(moments[0] + moments[1])[1]))

    def shrink_and_factor(cov: np.ndarray) -> np.ndarray:
        shrunk = (1 - sphering) * (
            (1 - pooling) * cov + pooling * pooled
        ) + sphering * target
        return np.linalg.cholesky(shrunk + _RIDGE * np.eye(_NUM_FEATURES))

    return QualityModel(
        prior, tuple(map(Gaussian, means, map(shrink_and_factor, covariances)))
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``. Each row is scored on its text alone."""
    return docs.filter(model.score(statistics(text_or_empty())) >= threshold)
