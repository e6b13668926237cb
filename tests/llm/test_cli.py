"""Tests for the corpus CLI. The texts, email address and key are synthetic."""

from itertools import count

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    replace_random_words,
    generate_text,
    stored,
    token_ids,
)
from tierwise.llm.cli import main


@pytest.fixture
def run(tmp_path):
    """Provide a function that runs a CLI command on a table and returns the output directory."""
    run_counter = count()

    def run_command(command, input_path, *options):
        output_dir = f"{tmp_path}/result-{next(run_counter)}"
        main([command, str(input_path), output_dir, *map(str, options)])
        return output_dir

    return run_command


def test_cleaning_commands_can_be_chained(spark, tmp_path, run):
    essay = generate_text(1, 300)
    question = generate_text(2, 12)
    boilerplate = "\na notice that recurs"
    email = "jo@example.org"
    texts = [
        essay + boilerplate,
        "a  b",
        "a b",
        replace_random_words(essay, 1, 1),
        question,
        email + boilerplate,
    ]
    corpus(texts).write.parquet(f"{tmp_path}/raw")
    make_df("item_id long, text string", [(1, question)]).write.parquet(
        f"{tmp_path}/benchmark"
    )
    (tmp_path / "key").write_bytes(b"made-up key")
    table_path = tmp_path / "raw"
    for (command, *options), expected_ids in [
        (["drop-copies"], [0, 1, 3, 4, 5]),
        (["drop-lines"], [0, 1, 3, 4, 5]),
        (["drop-near-copies"], [0, 1, 4, 5]),
        (["decontaminate", "--benchmark", tmp_path / "benchmark"], [0, 1, 5]),
        (["hide-personal-data", "--key-file", tmp_path / "key"], [0, 1, 5]),
        (["shard", "--shards", 2], [0, 1, 5]),
    ]:
        table_path = run(command, table_path, *options)
        cleaned_texts = dict(
            collect_sorted_rows(spark.read.parquet(table_path), "doc_id", "text")
        )
        assert list(cleaned_texts) == expected_ids
    assert cleaned_texts[5] != email and len(cleaned_texts[5]) == len(email)
    sequences = spark.read.parquet(run("pack", table_path, "--tokens", 64)).collect()
    assert {len(sequence.input_ids) for sequence in sequences} == {64}
    expected_token_count = sum(
        len(token_ids(text)) + 1 for text in cleaned_texts.values()
    )
    assert sum(sum(sequence.lengths) for sequence in sequences) == expected_token_count


def test_extraction_chat_and_quality_commands_on_sample_data(spark, small_dir, run):
    def read_ids(path, column="doc_id"):
        return {row[0] for row in collect_sorted_rows(spark.read.parquet(path), column)}

    pages_dir = run("extract-text", f"{small_dir}/pages.parquet")
    assert read_ids(pages_dir) == stored(small_dir, "pages", "page_id", "url").keys()
    chats_dir = run(
        "format-chats", f"{small_dir}/conversations.parquet", "--tokens", 256
    )
    assert (
        read_ids(chats_dir, "conv_id")
        == stored(small_dir, "conversations", "conv_id").keys()
    )
    docs_path = f"{small_dir}/documents.parquet"
    labels_path = f"{small_dir}/labels.parquet"
    retained_ids = read_ids(run("drop-poor", docs_path, "--labels", labels_path))
    labels = stored(small_dir, "labels", "doc_id", "quality")
    assert (
        sum((doc_id in retained_ids) != label for doc_id, label in labels.items())
        <= len(labels) / 20
    )


def test_invalid_arguments_fail_before_writing_output(small_dir, tmp_path, capsys):
    docs_path = f"{small_dir}/documents.parquet"
    output_dir = f"{tmp_path}/out"
    for args, expected_error in [
        (["drop-copies", docs_path, str(tmp_path)], "exists already"),
        (["extract-text", docs_path, output_dir], "html"),
        (
            ["drop-near-copies", docs_path, output_dir, "--threshold", "0.5"],
            "These bands miss",
        ),
        (
            [
                "hide-personal-data",
                docs_path,
                output_dir,
                "--key-file",
                f"{tmp_path}/none",
            ],
            "no key file",
        ),
    ]:
        with pytest.raises(SystemExit, match="1"):
            main(args)
        assert expected_error in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
