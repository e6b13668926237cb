"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
but the last preserve the input columns. Null text is treated as empty, and every stage accepts an
empty table. From the second stage on, rows with a null ``doc_id`` are dropped and rows that share
an id are treated as one document.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tierwise.llm.corpus import read_table
from tierwise.llm.decontamination import drop_contaminated
from tierwise.llm.jobs import training_labels
from tierwise.llm.line_dedup import drop_recurring_lines
from tierwise.llm.near_dedup import drop_near_duplicates
from tierwise.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tierwise.llm.quality import drop_low_quality_documents, fit_on_texts
from tierwise.llm.stage_results import StageCheckpointStore
from tierwise.session import build_session, new_work_folder

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's labelled documents."""
    model = fit_on_texts(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_low_quality_documents(docs, model)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    return drop_recurring_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks_df = tokenize_and_split(docs)
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is checkpointed as Parquet under ``work_dir`` and read back for the next
    stage. ``work_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Pass the
    directory of an interrupted run to resume after its last completed stage, provided the corpus
    has not changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = StageCheckpointStore(
        spark, work_dir or new_work_folder(spark, "corpus")
    )
    checkpoints.claim([f"{sf_dir}/{table}.parquet" for table in INPUT_TABLES])
    for name, stage in STAGES:
        docs = checkpoints.get(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out", help="folder for each stage's result and the padded sequences"
    )
    args = parser.parse_args()
    spark = build_session()
    packed_df = run(spark, args.corpus, args.out)
    StageCheckpointStore(spark, args.out).get(
        "sequences", partial(assemble_sequences, packed_df)
    )


if __name__ == "__main__":
    main()
