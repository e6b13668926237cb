"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierwise.files import SharedPath
from tierwise.llm import decontamination, line_dedup, packing, quality, sharding
from tierwise.llm.chat import Budget, format_conversations
from tierwise.llm.corpus import read_validated_parquet
from tierwise.llm.exact_dedup import drop_exact_duplicates
from tierwise.llm.html_text import extract_main_text
from tierwise.llm.near_dedup import Likeness, drop_near_duplicates
from tierwise.llm.pseudonyms import pseudonymise
from tierwise.session import build_session

Command = Callable[[DataFrame, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An existing output folder is refused before any work is done."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if SharedPath(spark, args.out).exists():
        parser.exit(1, f"{args.out} exists already.\n")
    try:
        args.action(read_validated_parquet(spark, args.input, args.table), args)
    except (AnalysisException, ValueError) as error:
        parser.exit(1, f"{error}\n")


def extract_text(pages: DataFrame, args: argparse.Namespace) -> None:
    """Turn web pages into documents of their main text, with the page id as the document id."""
    docs = extract_main_text(pages)
    docs.withColumn("doc_id", docs["page_id"]).write.parquet(args.out)


def drop_poor(docs: DataFrame, args: argparse.Namespace) -> None:
    """Fit the quality classifier on the labelled documents, and drop those that it rejects."""
    model = quality.fit_on_texts(
        docs, read_validated_parquet(docs.sparkSession, args.labels, "labels")
    )
    quality.drop_low_quality_documents(docs, model, args.threshold).write.parquet(
        args.out
    )


def drop_copies(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep the first of all documents that are equal but for white space."""
    drop_exact_duplicates(docs).write.parquet(args.out)


def drop_lines(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep each recurring line only in its first document."""
    shortened = line_dedup.drop_recurring_lines(
        docs, args.min_documents, args.min_chars
    )
    shortened.write.parquet(args.out)


def drop_near_copies(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep the first document of each class of near copies."""
    likeness = Likeness(args.threshold, bands=args.bands, band_rows=args.band_rows)
    drop_near_duplicates(docs, likeness).write.parquet(args.out)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop the documents that hold a passage of a benchmark."""
    benchmark = read_validated_parquet(docs.sparkSession, args.benchmark, "benchmark")
    decontamination.drop_contaminated(docs, benchmark, args.words).write.parquet(
        args.out
    )


def hide_personal_data(docs: DataFrame, args: argparse.Namespace) -> None:
    """Replace personal data by keyed pseudonyms of the same format."""
    pseudonymise(docs, _read_key(docs.sparkSession, args.key_file)).write.parquet(
        args.out
    )


def format_chats(turns: DataFrame, args: argparse.Namespace) -> None:
    """Format conversations as training windows with loss masks."""
    format_conversations(turns, Budget(args.tokens), args.vocabulary).write.parquet(
        args.out
    )


def pack(docs: DataFrame, args: argparse.Namespace) -> None:
    """Encode documents and pack them into padded training sequences."""
    pieces = packing.tokenize_and_split(docs, args.tokens, args.vocabulary, args.end_id)
    packed = packing.pack_pieces(pieces, args.tokens)
    packing.assemble_sequences(packed, args.tokens, args.pad_id).write.parquet(args.out)


def shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Deal documents into shards of nearly equal bytes."""
    sharding.write_shards(docs, args.out, args.shards)


def _read_key(spark: SparkSession, location: str) -> bytes:
    file = SharedPath(spark, location)
    if not file.is_file():
        raise ValueError(f"There is no key file {location}.")
    return file.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tierwise.llm", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)

    def command(
        action: Command, table: str = "documents", **numbers
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.add_argument("input", help=f"Parquet table of {table}")
        own.add_argument("out", help="new folder for the result")
        own.add_argument("--master", help="Spark master, such as local[8]")
        for option, default in numbers.items():
            flag = f"--{option.replace('_', '-')}"
            own.add_argument(
                flag, type=type(default), default=default, help=f"default {default}"
            )
        own.set_defaults(action=action, table=table)
        return own

    usual = Likeness()
    command(extract_text, "pages")
    command(drop_poor, threshold=quality.THRESHOLD).add_argument(
        "--labels", required=True, help="Parquet table of doc_id and quality"
    )
    command(drop_copies)
    command(
        drop_lines,
        min_documents=line_dedup.MIN_DOCUMENTS,
        min_chars=line_dedup.MIN_CHARS,
    )
    command(
        drop_near_copies,
        threshold=usual.threshold,
        bands=usual.bands,
        band_rows=usual.band_rows,
    )
    command(decontaminate, words=decontamination.WINDOW_WORDS).add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    command(hide_personal_data).add_argument(
        "--key-file", required=True, help="file whose bytes are the secret key"
    )
    for encoding in (
        command(format_chats, "conversations", tokens=Budget().tokens),
        command(pack, tokens=packing.CONTEXT_LENGTH, end_id=0, pad_id=0),
    ):
        encoding.add_argument(
            "--vocabulary", help="tokenizers file; by default in $TOKENIZER_DIR"
        )
    command(shard, shards=sharding.NUM_SHARDS)
    return parser
