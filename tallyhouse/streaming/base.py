"""Shared lifecycle, source and replay logic for streaming jobs.

Late facts must never be dropped, so no job uses a watermark. Writes are tagged with the micro-batch name, which
makes them idempotent: if Spark retries a batch after a restart, tables that already committed it skip it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.errors import TargetExistsError
from tallyhouse.filesystem import Folder, count_files
from tallyhouse.operators.staging import new_scratch_path, scratch_scope, stage
from tallyhouse.session import get_fixed_partition_count
from tallyhouse.sources.tables import Table

# Keep unbounded state on disk rather than on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one directory and resume from it.

    The main table, ``target``, is named ``table_name`` and is upserted by ``key``.
    """

    table_name: str
    key: Sequence[str] = ()
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark, "stream")).rstrip("/")
        self._tables: dict[str, Table] = {}
        self.target = self.table(self.table_name, self.key)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups updated in each micro-batch."""

    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Write one micro-batch of prepared rows to the job's tables."""
        self.target.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        """Return a snapshot of the target table."""
        return self.target.read()

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return one of the job's tables. Instances are cached to retain their schema and known completed commits."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.folder}/{name}", key)
        return self._tables[name]

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running on a trigger ``interval`` such as ``"1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        state_partition_conf = {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(self.spark))
        }
        with _temporary_session_defaults(
            stream_df.sparkSession, {**state_partition_conf, **self.settings}
        ):
            return writer.start()

    def replay(self, df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Backfill a new job directory from a stored table and return the result.

        Rows are streamed as files in several batches, split by ranges of the first column (a position or an ID).
        """
        if Folder(self.spark, self.folder).contains("checkpoint"):
            raise TargetExistsError(
                f"{self.folder} has seen a stream already; a replay would count rows twice"
            )
        position = col(df.columns[0])
        n_rows, min_pos, max_pos = (
            value or 0
            for value in df.agg(count("*"), F.min(position), F.max(position)).first()
        )
        bounds = [
            min_pos + (max_pos + 1 - min_pos) * index // n_batches
            for index in range(n_batches + 1)
        ]
        rows_per_file = ceil(
            n_rows / n_batches / self.spark.sparkContext.defaultParallelism
        )

        with scratch_scope():
            input_dir = new_scratch_path(self.spark, "inbox")
            for low, high in pairwise(sorted(set(bounds))):
                batch_df = df.filter(position.between(low, high - 1))
                batch_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    input_dir, mode="append"
                )
            n_files = count_files(self.spark.read.schema(df.schema).parquet(input_dir))
            self.start(
                read_file_stream(
                    self.spark, input_dir, df.schema, ceil(n_files / n_batches)
                )
            ).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging computes the batch once for all tables. It runs even if every table has already committed the
        # batch, because Spark must evaluate it to advance the aggregation state.
        with scratch_scope():
            self.store(stage(batch_df, self.spark), f"batch-{batch_id}")


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a streaming query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
