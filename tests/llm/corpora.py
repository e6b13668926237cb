"""Small corpora for tests, and plain readings of them. All texts in them are made up."""

import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.builders import make_df

# Texts that tend to break text handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n",
    "...",
    "a",
    "É É",
    "x\x00y",
    "😀 日本語",
    "w" * 70_000,
]


def corpus(texts: dict[int, str | None] | list[str | None]) -> DataFrame:
    """Documents by id; a list is numbered from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df("doc_id long, text string", list(rows))


def generate_text(seed: int, words: int) -> str:
    """So many random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(words))


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """The text with so many words replaced."""
    rng, words = random.Random(seed), text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def stored(data_dir: str, table: str, key: str, column: str = "text") -> dict:
    """One column of a sample table, by key."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return dict(zip(rows[key].to_pylist(), rows[column].to_pylist()))


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary(name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
