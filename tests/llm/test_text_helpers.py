"""Tests for word splitting, shingling and tokenization against reference implementations."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, stored, token_ids, vocabulary, words_of
from tierwise.llm import tokens
from tierwise.llm.arrays import chunk_by_size
from tierwise.llm.words import Words, shingle_hashes

TEXT_FRAGMENTS = [
    *"aZ09 \n\t\r.,'_é×÷  \u0085\x1c日😀",
    "  ",
    "'s",
    "<|endoftext|>",
    "long" * 5,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(vocabulary()).read_text("utf-8"))


@given(TEXTS)
def test_words_match_reference_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["before", *texts], pa.string())[1:])
    word_strings = words.spelled().to_pylist()
    hashes = words.hashes().tolist()
    assert split_by_offsets(word_strings, words.bounds) == [
        words_of(text) for text in texts
    ]
    assert (
        len(set(word_strings))
        == len(set(hashes))
        == len(set(zip(word_strings, hashes)))
    )


def test_shingles_respect_word_order_and_text_boundaries():
    words = Words.of(pa.array(["a b c a b", "b a", "", "a", "A, b"]))
    first, second, empty, short, last = split_by_offsets(
        *shingle_hashes(words.hashes(), words.bounds, 2)
    )
    assert first[0] == first[3] == last[0]
    assert len({*first, *second, *empty, *short}) == 6


def test_chunks_cover_all_items_and_isolate_oversized_item():
    chunks = chunk_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


@settings(max_examples=500)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert split_by_offsets(*encoder.encode(pa.array(texts, pa.string()))) == list(
        map(token_ids, texts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_correct_after_cache_eviction(small_dir, monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 300_000)
    encoder = tokens.Encoder(Path(vocabulary(name)).read_text("utf-8"))
    texts = [*stored(small_dir, "documents", "doc_id").values(), *EDGE_CASE_TEXTS]
    for batch in (texts[start : start + 30] for start in range(0, len(texts), 30)):
        assert split_by_offsets(*encoder.encode(pa.array(batch))) == [
            token_ids(text, name) for text in batch
        ]
