"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the
last returns the `documents` columns and passes extra columns through unchanged, regardless of name. Empty input
produces empty output, and texts are never truncated.

    spark-submit corpus_pipeline.py TABLES OUTPUT --run-id v1
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm import mixing, queries
from ebbline.llm.near_duplicates import drop_near_duplicates
from ebbline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from ebbline.llm.quality_rules import drop_low_quality
from ebbline.llm.sanitisation import sanitise
from ebbline.llm.tokenizer import Tokenizer
from ebbline.session import session_builder
from ebbline.storage.scratch import scratch_scope
from ebbline.storage.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers within their language and source.

    Null and empty texts count as too short. A null language or source forms its own group. Duplicate rows are
    either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a 0.8 similarity threshold on 5-word shingles.

    Null and empty texts never match other documents and are kept. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers, secrets and the terms that reveal them, then recompute `n_chars`.

    No rows are dropped, and duplicate rows are masked identically. Null and empty texts are unchanged; `n_chars` is
    null for a null text.
    """
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep their `doc_id`.

    A null source sorts last. Null and empty texts have zero weight but are sampled like any other document.
    Duplicate rows are each sampled the same number of times.
    """
    return mixing.mix_sources(
        docs, queries.plan_mix(mixing.compute_document_stats(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed. Extra columns are
    dropped.
    """
    tokenizer = Tokenizer.load(queries.PACKING_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", remove_personal_data),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`, in a new workspace."""
    return run_pipeline(Workspace.fresh(spark, "corpus_pipeline"), sf_dir)


def run_pipeline(workspace: Workspace, sf_dir: str) -> DataFrame:
    """Run the stages in order, checkpointing each output to Parquet. A restarted run skips completed stages."""
    docs = queries.read_corpus_table(workspace.spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = workspace.store(name, lambda: stage(workspace.spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages, write the final `sequences` table, and print each table's row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the stages' tables and the sequences"
    )
    parser.add_argument(
        "--run-id",
        help="a run that is started again under the same id skips its finished stages",
    )
    args = parser.parse_args(argv)
    workspace = Workspace(session_builder().getOrCreate(), args.output, args.run_id)
    chunks = run_pipeline(workspace, args.tables)
    workspace.store("sequences", lambda: assemble_sequences(chunks))
    for name in [*dict(STAGES), "sequences"]:
        print(f"{name}: {workspace.read(name).count()} rows")


if __name__ == "__main__":
    main()
