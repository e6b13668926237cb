"""Extract words and word shingles from a batch of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tierwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix,
    concat_ranges,
)

# Maps word bytes to their lower-case form and word separators to zero.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word positions in a case-folded byte buffer, with per-text offsets into the words."""

    folded: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        # Separate texts with a zero byte, and pad with eight more so 64-bit reads stay in bounds.
        joined = b"\0".join(
            [b"", *(data[a:b].data for a, b in pairwise(text_offsets)), bytes(8)]
        )
        folded = np.frombuffer(joined.translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
        in_word = folded != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        word_offsets = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        return cls(folded, starts, boundaries[1::2] - starts, word_offsets)

    def spelled(self) -> pa.Array:
        """Return the words as a string array."""
        word_bytes = np.frombuffer(
            self.folded.tobytes().translate(None, b"\0"), np.uint8
        )
        return to_binary_array(word_bytes, lengths_to_offsets(self.lengths)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        blocks = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        hashes = mix(blocks[self.starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)])
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        mask = _PREFIX_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        tail_blocks = blocks[self.starts[word_idx] + offsets] & mask
        np.add.at(
            hashes, word_idx, mix(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes


@dataclass(frozen=True)
class Bags:
    """One multiset per text: its distinct elements in ascending order, with their counts."""

    elements: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> "Bags":
        values = values.copy()
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[offsets] = True
        starts = np.flatnonzero(is_run_start)
        return cls(
            values[starts[:-1]], np.diff(starts), np.searchsorted(starts, offsets)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the elements and counts of the text at ``index``."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.elements[row_slice], self.counts[row_slice]


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle, and the per-text offsets into the hashes.

    A text with fewer words yields one shingle of all its words. Its hash is zero if there are none.
    """
    word_counts = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    return mix(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(word_counts + width)[:-1], shingle_counts)
        ]
    ), lengths_to_offsets(shingle_counts)
