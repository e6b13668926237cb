"""Tests for the quality classifier against held-out labels and the discriminant formula."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, stored
from tierwise.llm import jobs, quality
from tierwise.llm.corpus import read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, large_dir):
    labels = stored(large_dir, "labels", "doc_id", "quality")
    scored_rows = collect_sorted_rows(jobs.quality_scores(spark, large_dir))
    assert [row[0] for row in scored_rows] == sorted(
        stored(large_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1
        assert predicted == (score >= 0.3)
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        is_correct = [
            row[3] == label
            for row in scored_rows
            if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_label = when(jobs.held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = read_table(spark, small_dir, "labels").withColumn("quality", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        dict(
            collect_sorted_rows(jobs.quality_scores(spark, data_dir), "doc_id", "score")
        )
        for data_dir in (small_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)


def test_probabilities_match_shrunk_covariance_reference():
    rng = np.random.default_rng(1)
    num_features = len(quality.FEATURE_NAMES)
    labels = np.arange(300) % 3 > 0
    features = rng.normal(size=(300, num_features)) @ rng.normal(
        size=(num_features, num_features)
    )
    features[labels] = 0.8 * features[labels] + 0.3
    model = quality.fit_quality_model(
        make_df(
            "doc_id long, statistics array<double>", list(enumerate(features.tolist()))
        ),
        make_df(
            LABELS_SCHEMA,
            [*enumerate(labels.astype(int).tolist()), (0, 0), (1, None), (None, 1)],
        ),
        pooling=0.25,
        sphering=0.5,
    )
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    weights = []
    for label, count in enumerate((101, 201)):
        pooled_cov = (
            0.75 * class_covs[label] + 0.25 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        shrunk_cov = 0.5 * pooled_cov + 0.5 * np.diag(features.var(axis=0))
        deviations = features - features[labels == label].mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        weights.append(
            count * np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.chances(features) == pytest.approx(weights[1] / sum(weights), abs=1e-5)


def test_features_cover_full_text_and_are_independent_of_batch():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a b",
        generate_text(1, 50_000),
        generate_text(1, 50_000) + " ###",
    ]
    batch_features = quality.compute_text_features(pa.array(texts))
    per_text_features = np.vstack(
        [quality.compute_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.isfinite(batch_features).all()
    assert batch_features == pytest.approx(per_text_features)
    assert (batch_features[-1] != batch_features[-2]).any()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(labels, score):
    features_df = quality.extract_document_features(corpus(EDGE_CASE_TEXTS))
    model = quality.fit_quality_model(features_df, make_df(LABELS_SCHEMA, labels))
    scores = collect_sorted_rows(
        features_df.select(model.score(col("statistics")).alias("score"))
    )
    assert [row[0] for row in scores] == pytest.approx([score] * len(EDGE_CASE_TEXTS))


def test_extracting_features_only_for_labelled_documents_fits_same_model(
    spark, small_dir
):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    features = quality.compute_text_features(
        pa.array(stored(small_dir, "documents", "doc_id").values())
    )
    expected = quality.fit_quality_model(
        quality.extract_document_features(docs), labels
    ).chances(features)
    assert quality.fit_on_texts(docs, labels).chances(features) == pytest.approx(
        expected
    )
