"""Format conversations as training windows that fit a token budget.

Prefix sums of per-turn token counts give the longest sequence of whole turns that fits. Each window
after the first starts with the system turn and recent history. The loss mask covers only the first
occurrence of a turn, so a model is trained on each assistant message exactly once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    least,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tierwise.llm.arrays import ROW_BYTES, chunk_by_size
from tierwise.llm.chat_template import MARKUP_TOKENS, escape, escape_role, render_turn
from tierwise.llm.corpus import text_or_empty
from tierwise.llm.tokens import ENCODE_BYTES, broadcast_encoder
from tierwise.operators.skew import detect_skewed_keys
from tierwise.session import checkpoint, get_shuffle_partitions

# Maximum number of turns from one conversation that a task holds, excluding history.
SECTION_TURNS = 1024

_WINDOW_TYPE = pa.struct(
    {
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Budget:
    """Limits on a window's total tokens and on the history it repeats as context."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256


def plan_windows(
    token_counts: Sequence[int], first_new_turn: int, has_system: bool, budget: Budget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns.

    Every turn from ``first_new_turn`` onward is new in exactly one window. History is trimmed to
    make room for the next turn. Turns are never truncated, so one that does not fit even with only
    the system turn produces an over-budget window.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new_turn
    while start < len(token_counts):
        system_turns = [0] if has_system and start else []
        available_tokens = budget.tokens - sum(token_counts[i] for i in system_turns)
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - token_counts[start])
        )
        min_history_start = max(len(system_turns), start - budget.history_turns)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        min_end = min(len(token_counts), max(start, has_system) + 1)
        end = max(
            min_end,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield [*system_turns, *range(history_start, start)], range(start, end)
        start = end


def format_conversations(
    turns: DataFrame,
    budget: Budget = Budget(),
    vocabulary: str | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    A window's ``text`` starts with ``repeated_turns`` turns of context, followed by its new turns,
    which begin at zero-based index ``first_turn`` in the conversation. ``loss_spans`` holds the
    code point ranges of the new assistant messages. ``over_budget`` flags windows whose
    ``n_tokens`` exceeds the budget because of a single long turn.

    Every row is a turn, including duplicates. Rows are ordered by ``turn`` (nulls last), then by
    role and text. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form
    one conversation. A system turn is carried into every window only if it is the first turn.
    """
    sections = format_sections(turns, budget, vocabulary, section_turns)
    return sections.select("conv_id", inline("windows"))


def format_sections(
    turns: DataFrame,
    budget: Budget = Budget(),
    vocabulary: str | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Return the :func:`format_conversations` ``windows``, grouped by ``conv_id`` and ``section``.

    A section has up to ``section_turns`` new turns. ``whole`` is true if it is the conversation's
    only section.
    """
    if budget.history_turns > section_turns:
        raise ValueError("The history must not be longer than a section.")
    encoder = broadcast_encoder(turns.sparkSession, vocabulary)

    def count_tokens(texts: Iterator[str]) -> np.ndarray:
        return np.diff(encoder.value.encode(pa.array(texts, pa.string()))[1])

    def build_windows(sections: list[dict]) -> pa.Array:
        all_turns = [turn for section in sections for turn in section["turns"]]
        token_counts = count_tokens(escape_role(turn["role"]) for turn in all_turns)
        token_counts += (
            count_tokens(escape(turn["text"]) for turn in all_turns) + MARKUP_TOKENS
        )
        for turn, count in zip(all_turns, token_counts.tolist()):
            turn["tokens"] = count
        return pa.array(
            [list(_render_windows(section, budget)) for section in sections],
            pa.list_(_WINDOW_TYPE),
        )

    @arrow_udf(from_arrow_type(pa.list_(_WINDOW_TYPE)))
    def build_windows_udf(sections: pa.Array, sizes: pa.Array) -> pa.Array:
        chunks = chunk_by_size(sizes.to_numpy(), ENCODE_BYTES // 2)
        return pa.concat_arrays(
            [build_windows(sections[chunk].to_pylist()) for chunk in chunks]
        )

    df = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    to_sections = partial(
        _split_into_sections, history_turns=budget.history_turns, size=section_turns
    )
    is_skewed = detect_skewed_keys(
        df.groupBy("conv_id").count(), ["conv_id"], "count", section_turns
    )
    if is_skewed is None:
        sections = to_sections(_number_turns(df))
    else:
        skewed_sections = to_sections(_number_skewed_turns(df.where(is_skewed)))
        sections = to_sections(_number_turns(df.where(~is_skewed))).union(
            skewed_sections
        )
    windows = build_windows_udf(struct("turns", "own"), "bytes").alias("windows")
    return sections.select("conv_id", "section", "whole", windows)


def _render_windows(section: dict, budget: Budget) -> Iterator[dict]:
    turns = section["turns"]
    token_counts = [turn["tokens"] for turn in turns]
    has_system = (turns[0]["position"], turns[0]["role"]) == (0, "system")
    for context_turns, new_turns in plan_windows(
        token_counts, len(turns) - section["own"], has_system, budget
    ):
        parts, loss_spans, offset = [], [], 0
        for i in (*context_turns, *new_turns):
            prefix, text, suffix = render_turn(turns[i]["role"], turns[i]["text"])
            if i in new_turns and turns[i]["role"] == "assistant":
                loss_spans.append(
                    (offset + len(prefix), offset + len(prefix) + len(text))
                )
            parts += prefix, text, suffix
            offset += len(prefix) + len(text) + len(suffix)
        n_tokens = sum(token_counts[i] for i in (*context_turns, *new_turns))
        yield {
            "first_turn": turns[new_turns.start]["position"],
            "repeated_turns": len(context_turns),
            "text": "".join(parts),
            "loss_spans": loss_spans,
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
        }


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _number_turns(df: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` and its conversation's ``total`` turn count.

    This is the only shuffle of these turns: their sections and windows are built in the same task.
    """
    conv_window = Window.partitionBy("conv_id")
    position = row_number().over(conv_window.orderBy(*_turn_order())).cast("long") - 1
    return df.withColumns(
        {"position": position, "total": F.count("*").over(conv_window)}
    )


def _number_skewed_turns(df: DataFrame) -> DataFrame:
    """Number turns like :func:`_number_turns`, spreading each skewed conversation across tasks.

    Turns are range-partitioned evenly, even if turn numbers are sparse or duplicated. Only the
    per-partition counts are aggregated across a conversation.
    """
    # The input partition id breaks ties between identical rows.
    sort_keys = ["conv_id", *_turn_order(), "split"]
    # Checkpoint because Spark samples the range boundaries and both reads below must share them.
    df = checkpoint(
        df.withColumn("split", spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("row", monotonically_increasing_id())
        .withColumn("stretch", struct("conv_id", spark_partition_id().alias("task")))
    )
    partition_counts = df.groupBy("stretch").agg(
        F.count("*").alias("turns"), F.min("row").alias("first")
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    preceding_turns = F.sum("turns").over(conv_window.orderBy("first")) - col("turns")
    partition_offsets = partition_counts.select(
        "stretch",
        (preceding_turns - col("first")).alias("shift"),
        F.sum("turns").over(conv_window).alias("total"),
    )
    # Safe to broadcast: skewed conversations never outnumber partitions, so there are at most twice
    # as many offset rows as partitions.
    joined = df.join(broadcast(partition_offsets), "stretch")
    return joined.withColumn("position", col("row") + col("shift"))


def _split_into_sections(
    numbered: DataFrame, history_turns: int, size: int
) -> DataFrame:
    """Group turns into sections of ``size``, each prefixed with the system turn and history."""
    position = col("position")
    last_position = col("total") - 1
    is_system = (position == 0) & (col("role") == "system")
    needed_until = when(is_system, last_position).otherwise(
        least(position + history_turns, last_position)
    )
    primary_section = floor(position / size)
    return (
        numbered.withColumn(
            "section", explode(sequence(primary_section, floor(needed_until / size)))
        )
        .groupBy("conv_id", "section", (last_position < size).alias("whole"))
        .agg(
            sort_array(collect_list(struct("position", "role", "text"))).alias("turns"),
            count_if(primary_section == col("section")).alias("own"),
            F.sum(octet_length("text") + ROW_BYTES).alias("bytes"),
        )
    )
