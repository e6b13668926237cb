"""End-to-end tests for the corpus pipeline and edge-case tests for each stage."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, length, lit, raise_error

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.faults import Stopped
from tests.llm.corpora import stored, token_ids, words_of
from tests.llm.test_decontamination import (
    reference_contamination,
    build_benchmark_windows,
)
from tests.llm.test_near_dedup import reference_clusters
from tests.llm.test_odd_tables import ROWS, make_df_with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_dtypes = spark.read.parquet(f"{medium_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    filtered, line_deduped, near_deduped, decontaminated = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = stored(medium_dir, "labels", "doc_id", "quality")
    assert (
        sum((doc_id in filtered) != label for doc_id, label in labels.items())
        <= len(labels) / 100
    )
    assert line_deduped.keys() == filtered.keys()
    assert (
        sum(
            "All rights reserved." in text.split("\n") for text in line_deduped.values()
        )
        == 1
    )
    assert stage_dfs[1].filter(col("n_chars") != length("text")).isEmpty()
    assert near_deduped == {
        i: line_deduped[i]
        for i, cluster_id in reference_clusters(line_deduped)
        if i == cluster_id
    }
    windows = build_benchmark_windows(
        stored(medium_dir, "benchmark", "item_id").items(), 10
    )
    assert decontaminated == {
        i: t
        for i, t in near_deduped.items()
        if not reference_contamination(words_of(t), windows)[1]
    }
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in decontaminated.items()
    }
    assert len(decontaminated) < len(near_deduped) < len(filtered)


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    def run_pipeline(data_dir, **stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
        return corpus_pipeline.run(spark, data_dir, str(tmp_path))

    def append_exclamation(spark, docs, sf_dir):
        return docs.withColumn("text", concat("text", lit("!")))

    def fail_while_writing(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("made-up failure").cast("string"))

    def fail_if_called(spark, docs, sf_dir):
        raise Stopped

    with pytest.raises(PySparkException, match="made-up failure"):
        run_pipeline(small_dir, first=append_exclamation, second=fail_while_writing)
    resumed_df = run_pipeline(
        small_dir, first=fail_if_called, second=append_exclamation
    )
    texts = stored(small_dir, "documents", "doc_id")
    assert collect_sorted_rows(resumed_df, "doc_id", "text") == sorted(
        (i, f"{t}!!") for i, t in texts.items()
    )
    with pytest.raises(ValueError, match="another corpus"):
        run_pipeline(medium_dir, first=append_exclamation, second=append_exclamation)


@pytest.mark.parametrize("rows", [[], ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_and_edge_case_tables(spark, small_dir, name, stage, rows):
    docs = make_df_with_conflicting_columns(rows)
    result_df = stage(spark, docs, small_dir)
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert {row.doc_id for row in result_df.collect()} <= {doc_id for doc_id, _ in rows}
