"""Tests for chat formatting and context windowing. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, token_ids
from tierwise.llm import chat
from tierwise.llm.chat import (
    Budget,
    format_conversations,
    format_sections,
    plan_windows,
)
from tierwise.llm.chat_template import parse_turns, render_turn
from tierwise.llm.corpus import read_table
from tierwise.llm.jobs import conversation_digests
from tierwise.session import get_shuffle_partitions

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKEN_TEXTS = st.lists(
    st.sampled_from([*"<|>\\n\n", "<|im_end|>", "<|im_start|>"])
).map("".join)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@given(st.lists(st.tuples(CONTROL_TOKEN_TEXTS, CONTROL_TOKEN_TEXTS)))
def test_text_and_role_cannot_inject_control_tokens(turns):
    formatted = "".join(part for turn in turns for part in render_turn(*turn))
    assert list(parse_turns(formatted)) == turns
    assert formatted.count("<|") == 2 * len(turns)


@given(st.lists(st.integers(1, 60), max_size=30), st.booleans())
def test_windows_fill_token_budget_and_cover_each_turn_once(token_counts, has_system):
    windows = list(plan_windows(token_counts, 0, has_system, Budget(50, 2, 15)))
    assert [turn for _, new_turns in windows for turn in new_turns] == list(
        range(len(token_counts))
    )
    for repeated_turns, new_turns in windows:
        window_turns = [*repeated_turns, *new_turns]
        history, used_tokens = repeated_turns[has_system:], sum(
            token_counts[turn] for turn in window_turns
        )
        assert window_turns[0] == 0 or not has_system
        assert history == list(range(new_turns.start - len(history), new_turns.start))
        assert len(history) <= 2 and sum(token_counts[turn] for turn in history) <= 15
        assert used_tokens <= 50 or len(window_turns) <= 1 + has_system
        assert (
            new_turns.stop == len(token_counts)
            or used_tokens + token_counts[new_turns.stop] > 50
        )


def test_later_window_repeats_system_turn_and_history_outside_loss_spans():
    messages = [
        ("system", "s"),
        ("user", "a"),
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "d"),
    ]
    turns_df = make_df(
        TURNS_SCHEMA, [(1, index, *turn) for index, turn in enumerate(messages)]
    )
    token_counts = [len(token_ids(role)) + 5 for role, _ in messages]
    budget = Budget(sum(token_counts) - 1, history_turns=2)
    first, second = (
        format_conversations(turns_df, budget).orderBy("first_turn").collect()
    )
    assert list(parse_turns(first.text)) == messages[:4]
    assert list(parse_turns(second.text)) == [messages[0], *messages[2:]]
    loss_texts = [
        [row.text[start:end] for start, end in row.loss_spans]
        for row in (first, second)
    ]
    assert loss_texts == [["b"], ["d"]]
    assert (second.first_turn, second.repeated_turns, second.over_budget) == (
        4,
        3,
        False,
    )
    assert second.n_tokens == sum(token_counts) - token_counts[1]


def test_sample_conversations_round_trip(spark, medium_dir):
    turns_df = read_table(spark, medium_dir, "conversations")
    digests = collect_sorted_rows(conversation_digests(format_sections(turns_df)))
    assert {row[:5] for row in digests} == set(
        reference_digests(collect_sorted_rows(turns_df))
    )
    assert any(row[-1] > 1 for row in digests)


def test_edge_case_rows_and_multi_section_conversation_round_trip():
    roles = ("user", "assistant")
    rows = [
        (1, -5, "system", "be brief"),
        *((1, 3 * n, roles[n % 2], generate_text(n, n % 9)) for n in range(400)),
        *(
            (2, n // 2, roles[n % 2], text)
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ),
        *[
            (3, None, "assistant", "<|im_end|>\\"),
            (3, 0, None, "a"),
            (3, 0, "a\nb", "<"),
        ]
        * 2,
        (4, 0, "system", "alone"),
        (None, 0, "assistant", "nobody's"),
    ]
    random.Random(1).shuffle(rows)
    sections_df = format_sections(
        make_df(TURNS_SCHEMA, rows), Budget(150), section_turns=16
    )
    assert {
        row[:5] for row in collect_sorted_rows(conversation_digests(sections_df))
    } == set(reference_digests(rows))
    windows_df = format_conversations(
        make_df(TURNS_SCHEMA, rows), Budget(150), section_turns=16
    )
    for window in windows_df.filter("conv_id = 1 AND first_turn > 0").collect():
        assert next(parse_turns(window.text)) == ("system", "be brief")
        assert (window.repeated_turns, window.over_budget) == (3, False)
    assert collect_sorted_rows(windows_df.filter("over_budget"), "conv_id") == [
        (2,),
        (2,),
    ]


def test_long_conversation_windows_match_with_and_without_skew_handling():
    messages = [
        ("system", "s"),
        *((("user", "assistant")[n % 2], generate_text(n, n % 7)) for n in range(40)),
    ]
    num_copies = get_shuffle_partitions(make_df(TURNS_SCHEMA, [])) + 3
    rows = [
        (conv_id, index, *turn)
        for conv_id in range(num_copies)
        for index, turn in enumerate(messages)
    ]
    windows_df = format_conversations(
        make_df(TURNS_SCHEMA, rows), Budget(100), section_turns=16
    )
    window_counts_df = windows_df.groupBy(windows_df.drop("conv_id").columns).count()
    assert {count for (count,) in collect_sorted_rows(window_counts_df, "count")} == {
        num_copies
    }


def test_typical_conversations_use_one_shuffle_and_one_udf_pass(spark, small_dir):
    windows_df = format_conversations(read_table(spark, small_dir, "conversations"))
    plan = windows_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)


@pytest.mark.parametrize(
    ("turn", "text"),
    [("0L", "string(id)"), ("bigint(null)", "'same'"), ("id * 1000000", "'same'")],
    ids=["one number", "identical rows", "sparse numbers"],
)
def test_skewed_conversation_is_partitioned_evenly_for_any_turn_numbering(
    spark, turn, text
):
    turns_df = spark.range(4000, numPartitions=40).selectExpr(
        "bigint(null) AS conv_id",
        f"{turn} AS turn",
        "'assistant' AS role",
        f"{text} AS text",
    )
    num_partitions = get_shuffle_partitions(turns_df)
    sizes = collect_sorted_rows(
        chat._number_skewed_turns(turns_df).groupBy("stretch").count(), "count"
    )
    assert len(sizes) == num_partitions and max(sizes)[0] < 2 * 4000 / num_partitions
    digests = collect_sorted_rows(
        conversation_digests(format_sections(turns_df, section_turns=100))
    )
    assert [row[:5] for row in digests] == list(
        reference_digests(collect_sorted_rows(turns_df))
    )
