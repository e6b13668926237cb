"""Tokenize text with a ``tokenizers`` vocabulary file, caching the ids of each distinct word."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    row_sums,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
# Preferred chunk size for encoding, since every chunk requires a scan of the whole word cache.
ENCODE_BYTES = 4 << 20
# A worker clears its word cache once it exceeds this size.
MEMORY_BYTES = 48 << 20

# Number of uncached words per tokenizer call, and per concatenated text within a call.
_BATCH, _JOINED = 4096, 128
# The representation of a space in a byte-level vocabulary.
_SPACE_TOKEN = "Ġ"
# UTF-8 lead bytes that can start a whitespace or control character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level vocabulary never merges across word boundaries, so texts are split into words and
    the per-word ids are concatenated. With other vocabularies, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._forget()

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _opens_word(self) -> np.ndarray | None:
        """Mask of byte values guaranteed to start a word, or ``None`` if splitting is unsafe."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.token_to_id(_SPACE_TOKEN) is not None
            and not any(
                {*" \n.,", _SPACE_TOKEN} & {*token.content} or token.rstrip
                for token in added_tokens
            )
        ):
            return None
        mask = np.ones(256, bool)
        mask[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        return mask

    @cached_property
    def _is_spaced(self) -> np.ndarray:
        """Mask of the ids whose token starts with a space."""
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE_TOKEN)
            ]
        ] = True
        return mask

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the per-text offsets into them."""
        data, text_offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._opens_word is not None:
            is_split[_find_safe_split_points(data, self._opens_word)] = True
        splits = np.flatnonzero(is_split)
        ids, word_offsets = flatten_bytes(self._ids_of(to_binary_array(data, splits)))
        return (
            ids.view(TOKEN_ID),
            word_offsets[np.searchsorted(splits, text_offsets)] // TOKEN_ID.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        dict_array = words.dictionary_encode()
        # Look up the large cache in this chunk's distinct words to keep the hash table small.
        dict_indices = pc.index_in(self._words, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._are_plain(dict_array.dictionary.take(misses))
        for indices, encode in (
            (misses[is_plain], self._encode_joined),
            (misses[~is_plain], self._encode_each),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            new_words = dict_array.dictionary.take(indices)
            new_ids = [
                encode(new_words[i : i + _BATCH])
                for i in range(0, len(indices), _BATCH)
            ]
            self._ids = pa.concat_arrays([self._ids, *new_ids])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices).take(dict_array.indices)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words whose only space is a leading one at a safe split point."""
        is_plain = np.zeros(len(words), bool)
        if self._opens_word is not None:
            data, offsets = flatten_bytes(words)
            is_space = data == ord(" ")
            idx = np.flatnonzero(
                (row_sums(is_space, offsets) == 1) & (np.diff(offsets) > 1)
            )
            is_plain[idx] = (
                is_space[offsets[idx]] & self._opens_word[data[offsets[idx] + 1]]
            )
        return is_plain

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode plain words as a few long texts for speed, then split the ids at the spaces."""
        data, offsets = flatten_bytes(words)
        joined = to_binary_array(data, np.append(offsets[:-1:_JOINED], offsets[-1]))
        ids = flatten_bytes(self._encode_each(joined))[0].view(TOKEN_ID)
        return to_binary_array(
            ids, np.append(np.flatnonzero(self._is_spaced[ids]), len(ids))
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return to_binary_array(np.fromiter(chain.from_iterable(ids), TOKEN_ID), offsets)


def _find_safe_split_points(data: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span, regardless of the surrounding text.

    These fall before a word's leading space, after a single newline, and between a Latin letter
    and a full stop or comma.
    """
    inner = data[2:-1]
    spaces, newlines = (np.flatnonzero(inner == ord(char)) + 2 for char in " \n")
    punct = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 2
    is_single = (
        (data[newlines - 1] > ord(" "))
        & (data[newlines - 1] < 0x80)
        & starts_word[data[newlines + 1]]
    )
    prev = data[punct - 1] | 0x20
    # Lead byte 0xC3 covers accented letters, but also the multiplication and division signs.
    is_latin = (prev >= ord("a")) & (prev <= ord("z")) | (data[punct - 2] == 0xC3) & (
        prev != 0xB7
    )
    return np.concatenate(
        [
            spaces[starts_word[data[spaces + 1]]],
            newlines[is_single] + 1,
            punct[is_latin],
        ]
    )


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an encoder for a vocabulary file, by default the one in ``$TOKENIZER_DIR``."""
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a vocabulary file, or set TOKENIZER_DIR to its folder."
            )
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(Encoder(Path(vocabulary).read_text("utf-8")))
