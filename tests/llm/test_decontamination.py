"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, stored, words_of
from tierwise.llm import jobs
from tierwise.llm.decontamination import (
    compute_contamination,
    drop_contaminated,
    find_matches,
    write_index,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def build_benchmark_windows(items, window_size):
    windows = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size + 1, bool(words))):
            windows[tuple(words[start : start + window_size])].add(str(item_id))
    return windows


def reference_contamination(words, windows):
    matched_positions, matched_ids = set(), set()
    for length in set(map(len, windows)):
        for start in range(len(words) - length + 1):
            if item_ids := windows.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_ids)


def has_near_match(window, words, slop):
    spans = (
        iter(words[start : start + len(window) + slop]) for start in range(len(words))
    )
    return any(all(word in span for word in window) for span in spans)


def test_sample_corpus_report_matches_reference(spark, medium_dir):
    windows = build_benchmark_windows(
        stored(medium_dir, "benchmark", "item_id").items(), 10
    )
    expected = []
    for doc_id, text in sorted(stored(medium_dir, "documents", "doc_id").items()):
        num_words, num_matched, item_ids = reference_contamination(
            words_of(text), windows
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, num_words, num_matched, len(item_ids), digest, num_matched > 0)
        )
    assert any(row[-1] for row in expected)
    assert [
        row[:6]
        for row in collect_sorted_rows(jobs.contamination_report(spark, medium_dir))
    ] == expected


@pytest.mark.parametrize("slop", [0, 2])
def test_small_vocabulary_texts_match_reference_across_segments_and_blocks(
    tmp_path, slop
):
    rng = random.Random(slop)

    def make_text(max_words):
        return " ".join(
            rng.choices(["a", "B", "c,", "é", "É", "7"], k=rng.randint(2, max_words))
        )

    texts = [*(make_text(30) for _ in range(150)), "a " * 500, *EDGE_CASE_TEXTS]
    items = [
        *((n % 12, make_text(7)) for n in range(15)),
        (20, "a " * 9),
        (21, None),
        (22, "..."),
    ]
    index_df = write_index(corpus(texts), f"{tmp_path}/index", segment_bytes=4000)
    matches_df = find_matches(
        index_df, make_df(BENCHMARK_SCHEMA, items), window=4, slop=slop, block_bytes=100
    )
    windows = build_benchmark_windows(items, 4)
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        num_words, num_matched, exact_ids = reference_contamination(words, windows)
        near_ids = {
            i
            for window, ids in windows.items()
            if has_near_match(window, words, slop)
            for i in ids
        }
        expected.append(
            (
                doc_id,
                num_words,
                num_matched,
                exact_ids,
                sorted(near_ids - set(exact_ids)),
            )
        )
    assert index_df.count() > 10
    assert collect_sorted_rows(compute_contamination(index_df, matches_df)) == expected


def test_match_spans_do_not_cross_document_boundaries(tmp_path):
    docs = corpus(
        ["so one two", "three four", "One, two; three four!", "one two and three"]
    )
    index_df = write_index(docs.coalesce(1), f"{tmp_path}/index")
    matches_df = find_matches(
        index_df,
        make_df(BENCHMARK_SCHEMA, [(5, "one two three four")]),
        window=3,
        slop=1,
    )
    assert collect_sorted_rows(matches_df) == [
        (2, "5", 0, 4, True),
        (3, "5", 0, 4, False),
    ]


def test_drops_document_with_ten_word_overlap_but_not_nine():
    words = generate_text(1, 30).split()
    docs = corpus(
        [f"{generate_text(2, 20_000)} {' '.join(words[5 : 5 + n])}" for n in (9, 10)]
    )
    null_id_benchmark_df = make_df(BENCHMARK_SCHEMA, [(None, " ".join(words))])
    assert collect_sorted_rows(
        drop_contaminated(docs, null_id_benchmark_df), "doc_id"
    ) == [(0,)]
    assert drop_contaminated(docs, make_df(BENCHMARK_SCHEMA, [])).count() == 2


def test_repetitive_and_duplicate_items_match_repetitive_document_once(tmp_path):
    index_df = write_index(corpus(["ha ho " * 100_000, "ha ho"]), f"{tmp_path}/index")
    benchmark_df = make_df(
        BENCHMARK_SCHEMA, [*[(1, "ho ha " * 50_000)] * 3, (2, "ha ho " * 5)]
    )
    matches_df = find_matches(index_df, benchmark_df)
    assert collect_sorted_rows(matches_df) == [
        (0, "1", 0, 200_000, True),
        (0, "2", 0, 200_000, True),
    ]
    assert find_matches(
        index_df, make_df(BENCHMARK_SCHEMA, [(1, None), (2, "...")])
    ).isEmpty()
