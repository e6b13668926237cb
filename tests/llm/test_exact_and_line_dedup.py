"""Tests for exact and line-level deduplication against reference SQL and worked examples."""

import itertools
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus
from tierwise.llm import jobs
from tierwise.llm.exact_dedup import assign_content_ids, exact_duplicates
from tierwise.llm.line_dedup import dedup_lines, drop_recurring_lines


def reference_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (i, ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids
    )


@pytest.mark.parametrize("job", [jobs.exact_duplicate_groups, jobs.line_dedup_report])
def test_job_matches_reference_sql(spark, medium_dir, tmp_path, job):
    edge_cases_df = corpus(
        dict(
            enumerate(
                [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\x0b\x0c\r b", "a b"], -100
            )
        )
    )
    sample_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        edge_cases_df.columns
    )
    sample_df.union(edge_cases_df).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = job(spark, str(tmp_path))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(jobs.sql_statement(job))
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())


@pytest.mark.parametrize("buckets", [1, 1 << 31], ids=["every hash collides", "usual"])
def test_content_ids_distinguish_all_short_texts(buckets):
    texts = [
        "".join(chars) for n in range(7) for chars in itertools.product("aé ", repeat=n)
    ]
    groups_df = exact_duplicates(corpus(texts), block_bytes=2, buckets=buckets)
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(texts)


def test_content_ids_are_stable_under_skew():
    texts = ["the  same\ttext" if n % 3 == 0 else f"text {n}" for n in range(900)]
    assert collect_sorted_rows(
        exact_duplicates(corpus(texts), block_bytes=8)
    ) == reference_duplicate_groups(texts)
    unique_docs = corpus(texts).filter("doc_id = 0 OR doc_id % 3 > 0").repartition(5)
    skewed_ids_df = assign_content_ids(corpus(texts), block_bytes=8)
    assert set(
        collect_sorted_rows(assign_content_ids(unique_docs, block_bytes=8))
    ) < set(collect_sorted_rows(skewed_ids_df))


def test_long_texts_differing_only_in_last_byte_are_not_duplicates():
    texts = ["x" * 16_384 + suffix for suffix in ("", "a", "b", "a")]
    assert collect_sorted_rows(exact_duplicates(corpus(texts)), "keep_id") == [
        (0,),
        (1,),
        (1,),
        (2,),
    ]


def test_duplicate_line_is_kept_only_in_first_document():
    docs = {
        7: "Ten chars!\nnine char\nÉcole de Lyon\nonly here, twice\nonly here, twice\nten chars!",
        3: "ten chars!\nnine char\nécole de Lyon\nten chars!",
        9: " \tTEN CHARS!\r",
        8: "ééééééééé\n",
        5: "ééééééééé",
    }
    assert collect_sorted_rows(dedup_lines(corpus(docs)).drop("original")) == [
        (3, docs[3], 4, 0),
        (5, docs[5], 1, 0),
        (7, "nine char\nÉcole de Lyon\nonly here, twice\nonly here, twice", 6, 2),
        (8, docs[8], 2, 0),
        (9, "", 1, 1),
    ]
    assert (
        dedup_lines(corpus(docs), min_documents=4).agg(F.sum("n_dropped")).first()[0]
        == 0
    )


def test_line_dedup_preserves_columns_and_recomputes_n_chars():
    rows = [
        ("a", 1, "a shared line", 13),
        ("b", 2, "own\na shared line", 17),
        ("c", 3, None, None),
    ]
    docs = make_df("lines string, doc_id long, text string, n_chars int", rows)
    assert collect_sorted_rows(drop_recurring_lines(docs)) == [
        rows[0],
        ("b", 2, "own", 3),
        rows[2],
    ]
