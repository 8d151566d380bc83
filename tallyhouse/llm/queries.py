"""Predefined jobs that each apply one operator, with production settings, to a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    size,
    transform,
)

from tallyhouse.llm.classifier import score_documents, train_classifier
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import remove_repeated_runs
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_rules import evaluate_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.text import text_or_empty
from tallyhouse.llm.url_filter import UrlRule, filter_urls, looks_like_spam
from tallyhouse.operators.shaping import ensure_parallelism

SHARDS = 40
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report the removed line ranges."""
    deduplicated = remove_repeated_runs(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed_lines = aggregate(
        "removed_runs",
        lit(0),
        lambda total, run: total + run["last_line"] - run["first_line"] + 1,
    )
    line_ranges = transform(
        "removed_runs", lambda run: concat_ws("-", run["first_line"], run["last_line"])
    )
    return deduplicated.withColumns(
        {
            "removed_runs": array_join(line_ranges, ","),
            "n_removed_lines": n_removed_lines.cast("long"),
        }
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matched items and highest similarity."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against the thresholds for its language and source."""
    evaluated = evaluate_quality(_read_documents(spark, data_dir), carry=["doc_id"])
    return evaluated.withColumn("failed_rules", array_join("failed_rules", ","))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the ``held_out`` third of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_documents(docs, model).select("doc_id", held_out, "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's proportion of spam-like content."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"), "page_id")
    return filter_urls(
        pages, looks_like_spam(col("html")), URL_RULES, carry=["page_id"]
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document mentions or quotes."""
    scanned = scan_licenses(_read_documents(spark, data_dir)).drop("notices")
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size and return each document's position and checksum.

    Balancing by bytes moves every boundary when a shard is added, so ``grown_shard`` is left null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty(col("text"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the piece manifest."""
    return build_piece_manifest(pack_documents(_read_documents(spark, data_dir)))


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each packed piece's position and token id checksum, followed by any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )
