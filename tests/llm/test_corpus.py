"""Tests for joining ids to documents on both sides of the broadcast threshold."""

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import corpus, replace_random_words, generate_text
from tierwise.llm.corpus import exclude_documents
from tierwise.llm.near_dedup import drop_near_duplicates


@pytest.mark.parametrize(
    ("limit", "join", "shuffles"),
    [(3, "BroadcastHashJoin", 0), (2, "ShuffledHashJoin", 2)],
)
def test_documents_are_shuffled_only_when_ids_exceed_broadcast_threshold(
    monkeypatch, limit, join, shuffles
):
    monkeypatch.setattr("tierwise.llm.corpus.BROADCAST_ROWS", limit)
    filtered_df = exclude_documents(
        corpus(["a", None, "c", "d"]), make_df("doc_id long", [(0,), (2,), (None,)])
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert join in plan and plan.count("Exchange hashpartitioning") == shuffles
    assert collect_sorted_rows(filtered_df) == [(1, None), (3, "d")]


def test_drops_near_duplicates_with_broadcast_disabled(monkeypatch):
    monkeypatch.setattr("tierwise.llm.corpus.BROADCAST_ROWS", 0)
    docs = corpus(
        [
            *(
                replace_random_words(generate_text(1, 300), seed, 1)
                for seed in range(3)
            ),
            generate_text(2, 300),
        ]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [(0,), (3,)]
