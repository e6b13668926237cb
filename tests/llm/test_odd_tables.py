"""Tests that every operator handles empty tables, null or duplicate IDs and column name conflicts."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, collect_sorted_rows
from tierwise.llm import quality
from tierwise.llm.chat import format_sections
from tierwise.llm.corpus import deduplicate_by_doc_id
from tierwise.llm.decontamination import check_corpus_contamination
from tierwise.llm.exact_dedup import exact_duplicates
from tierwise.llm.html_text import extract_main_text
from tierwise.llm.jobs import conversation_digests
from tierwise.llm.line_dedup import dedup_lines
from tierwise.llm.near_dedup import near_duplicates
from tierwise.llm.packing import tokenize_and_split, pack_pieces
from tierwise.llm.pseudonyms import pseudonymise
from tierwise.llm.sharding import assign_shards

DOCUMENT_SCHEMA = "doc_id long, text string"
# Synthetic rows with null and duplicate IDs, and the documents expected after deduplication.
ROWS = [
    (1, "a b"),
    (1, "a b"),
    (2, None),
    (2, "a b"),
    (3, None),
    (None, "a b"),
    (None, None),
]
DOCUMENTS = [(1, "a b"), (2, "a b"), (3, None)]
CONFLICTING_COLUMNS = (
    "count dropped dropped_id group key lines n_chars name offset original payload row score "
    "shard size spans start statistics value"
).split()

DOCUMENT_OPERATORS = {
    "near copies": near_duplicates,
    "packing": lambda docs: pack_pieces(tokenize_and_split(docs)),
    "exact copies": exact_duplicates,
    "lines": lambda docs: dedup_lines(docs).drop("original"),
    "shards": assign_shards,
    "benchmark": lambda docs: check_corpus_contamination(
        docs, make_df("item_id long, text string", [(1, "b")])
    ),
}


def scores(docs):
    features_df = quality.extract_document_features(docs)
    model = quality.fit_quality_model(
        features_df, make_df("doc_id long, quality int", [(1, 1), (3, 0)])
    )
    return features_df.select(model.score(col("statistics")).alias("score")).dropna()


ROW_OPERATORS = {
    "quality": scores,
    "pages": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
    "pseudonyms": lambda docs: pseudonymise(docs, b"made-up key"),
}


def make_df_with_conflicting_columns(rows):
    return make_df(DOCUMENT_SCHEMA, rows).withColumns(
        {name: lit(7) for name in CONFLICTING_COLUMNS}
    )


def test_deduplication_keeps_max_text_per_doc_id():
    assert collect_sorted_rows(
        deduplicate_by_doc_id(make_df_with_conflicting_columns(ROWS))
    ) == collect_sorted_rows(make_df_with_conflicting_columns(DOCUMENTS))


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS)
def test_document_operators_deduplicate_and_drop_null_ids(name):
    actual = collect_sorted_rows(
        DOCUMENT_OPERATORS[name](make_df_with_conflicting_columns(ROWS))
    )
    assert [row[0] for row in actual] == [1, 2, 3]
    assert actual == collect_sorted_rows(
        DOCUMENT_OPERATORS[name](make_df(DOCUMENT_SCHEMA, DOCUMENTS))
    )


@pytest.mark.parametrize("name", ROW_OPERATORS)
def test_row_operators_preserve_row_count(name):
    result_df = ROW_OPERATORS[name](make_df_with_conflicting_columns(ROWS))
    assert len(result_df.collect()) == len(ROWS)
    assert len(set(result_df.columns)) == len(result_df.columns)


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS | ROW_OPERATORS)
def test_empty_input_returns_empty_result(name):
    assert (DOCUMENT_OPERATORS | ROW_OPERATORS)[name](
        make_df(DOCUMENT_SCHEMA, [])
    ).collect() == []


@pytest.mark.parametrize(
    ("rows", "turns"), [([], []), (ROWS, [(None, 2), (1, 2), (2, 2), (3, 1)])]
)
def test_every_row_counts_as_conversation_turn(rows, turns):
    columns = {
        "conv_id": col("doc_id"),
        "turn": lit(0),
        "role": lit(None),
        "total": lit(7),
    }
    sections_df = format_sections(
        make_df_with_conflicting_columns(rows).withColumns(columns)
    )
    assert (
        collect_sorted_rows(conversation_digests(sections_df), "conv_id", "n_turns")
        == turns
    )
