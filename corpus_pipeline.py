"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the
last preserve their input columns, including extra ones, and all return an empty DataFrame for empty input.

To checkpoint each stage's output and resume an interrupted run::

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import remove_repeated_runs
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.queries import build_piece_manifest, read_table
from tallyhouse.llm.rows import unique_column_name
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.text import WORD
from tallyhouse.operators.shaping import ensure_parallelism
from tallyhouse.operators.staging import IterationCheckpointer, scratch_scope
from tallyhouse.session import build_session, tune_shuffle_partitions
from tallyhouse.sources.tables import RESERVED_COLUMNS, fingerprint, open_output_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicates get the same result.
    """
    return drop_low_quality(ensure_parallelism(docs, "doc_id"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, recompute ``n_chars``, and drop documents left without words.

    Rows with nothing to remove, including null and empty texts, pass through unchanged. Duplicates get the same result.
    """
    runs_col = unique_column_name(docs, "removed_runs")
    cleaned_df = remove_repeated_runs(
        ensure_parallelism(docs, "doc_id"), runs_col=runs_col
    )
    is_unchanged = size(runs_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        cleaned_df.filter(is_unchanged | col("text").rlike(WORD))
        .withColumn("n_chars", n_chars)
        .drop(runs_col)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked when the SimHashes of their 3-word shingles are within a Hamming distance of 3. Texts
    without words, including nulls, form one cluster. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(
        ensure_parallelism(docs, "doc_id"), shingle_words=3, max_distance=3
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicates get the same result.
    """
    return drop_contaminated(
        ensure_parallelism(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences: one row per piece, with its position, checksum and token ``ids``.

    A null or empty text becomes a single end token. Duplicates are packed separately, and extra columns are dropped.
    """
    return build_piece_manifest(
        pack_documents(ensure_parallelism(docs, "doc_id")), "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage_fn in STAGES:
        docs = checkpointer.advance_by(stage_fn, spark, docs, sf_dir)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage under its name in ``output`` and return every stage's result.

    Stages already completed for these input files are skipped, so an application failure loses at most one stage.
    If any ``documents`` or ``benchmark`` file changes, all checkpoints are overwritten. Column names reserved by
    stored tables are prefixed with an underscore.
    """
    docs, input_fingerprint, results = (
        read_table(spark, sf_dir, "documents"),
        _fingerprint_inputs(spark, sf_dir),
        {},
    )
    docs = docs.withColumnsRenamed(
        {name: unique_column_name(docs, name) for name in RESERVED_COLUMNS}
    )
    for name, stage_fn in STAGES:
        table = open_output_table(spark, output, name)
        if input_fingerprint not in table.batches():
            with scratch_scope():
                table.replace(stage_fn(spark, docs, sf_dir), input_fingerprint)
        docs = results[name] = table.read()
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with checkpoints and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the results of all stages")
    args = parser.parse_args(argv)
    spark = build_session()
    tune_shuffle_partitions(spark, f"{args.data_dir}/documents.parquet")
    for name, df in run_with_checkpoints(spark, args.data_dir, args.output).items():
        print(f"{name}: {df.count()} rows")


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    )
    return fingerprint(files_df.select("path", "length", "modificationTime"))


if __name__ == "__main__":
    main()
