"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve the input
columns, including extra columns of any name, and empty input produces empty output. See each
operator for how it handles nulls and duplicate rows.

    python corpus_pipeline.py --data /lake/corpus --folder /lake/corpus/run-1
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bintally.llm.language import fit_language_model
from bintally.llm.minhash import drop_near_duplicates
from bintally.llm.packing import pack_pieces
from bintally.llm.pieces import chunk_documents
from bintally.llm.queries import (
    MAX_PADDING,
    is_held_out,
    read_table,
    build_standard_mix,
)
from bintally.llm.toxicity import fit_toxicity_model
from bintally.session import build_session
from bintally.workspace.locations import Location
from bintally.workspace.scratch import stashed_result
from bintally.workspace.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(docs, train_labels).clean()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with probability above 0.5."""
    return fit_language_model(docs, held_out=is_held_out()).recognised()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source reaches its mixture target."""
    return build_standard_mix(docs).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into sequences. Duplicates are kept."""
    return pack_pieces(chunk_documents(docs), max_padding=MAX_PADDING)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stashed_result(stage, spark, docs, sf_dir)
    return docs


def run_resumable(folder: Location, sf_dir: str) -> dict[str, DataFrame]:
    """Like ``run``, but persist each stage's output in ``folder`` and return all of them by name.

    An interrupted run resumes at its first unfinished stage and reruns all later stages. Finished
    stages are not validated against the input, so new input requires a new folder.
    """
    spark = folder.spark
    results = {}
    is_resuming = True
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        is_resuming = is_resuming and folder.output(name).is_finished()
        if is_resuming:
            docs = spark.read.parquet((folder / name).path)
        else:
            docs = write_table(stage(spark, docs, sf_dir), folder, name)
        results[name] = docs
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the number of rows after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="a folder with documents and labels"
    )
    parser.add_argument(
        "--folder", required=True, help="where the stages keep their results"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, df in run_resumable(Location(spark, args.folder), args.data).items():
        print(f"{name:16}{df.count():>16,}")


if __name__ == "__main__":
    main()
