"""Tests that results are unaffected by losing an executor's shuffle output and cached blocks."""

import pytest

from tests.builders import collect_sorted_rows
from tests.faults import simulate_executor_loss, losing_executors
from tests.llm.corpora import corpus, replace_random_words, generate_text
from tests.llm.test_odd_tables import DOCUMENT_OPERATORS

# Synthetic texts with exact duplicates, near-duplicates, a shared line and a benchmark word.
TEXTS = [
    *(
        f"{replace_random_words(generate_text(1, 900), seed, 2)}\na line that all share"
        for seed in range(4)
    ),
    *[f"{generate_text(2, 50)} b"] * 3,
]


@pytest.mark.parametrize("name", DOCUMENT_OPERATORS)
def test_executor_loss_after_each_checkpoint_or_write_preserves_results(spark, name):
    expected = collect_sorted_rows(DOCUMENT_OPERATORS[name](corpus(TEXTS)))
    with losing_executors(spark):
        result_df = DOCUMENT_OPERATORS[name](corpus(TEXTS))
    assert collect_sorted_rows(result_df) == expected
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == expected
