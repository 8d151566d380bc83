"""Parquet tables with atomic, idempotent writes.

Each write goes to its own directory, such as ``commit=00000003-append-january``, and is committed only once Spark
writes the ``_SUCCESS`` marker. Interrupted writes are therefore invisible, readers never see a partial replacement,
and retried batches are detected by name. Only one job may write to a table at a time.

Data is never deleted. Commits superseded by a replacement move to the ``_retired`` subdirectory, which Parquet
readers skip, so any tool can read a table that is only replaced and appended to.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    isnull,
    lit,
    shiftright,
    struct,
    substring_index,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingTableError
from tallyhouse.filesystem import Folder
from tallyhouse.operators.staging import new_scratch_path

# Upserts are merged on read, so the table is compacted once this many have accumulated.
MAX_PENDING_UPSERTS = 32
# Column names used internally on read, and therefore not allowed in stored data.
RESERVED_COLUMNS = ("commit", "_latest")

# Readers skip Parquet pages using min/max key statistics, so smaller pages reduce I/O for lookups.
_KEYED_PAGE_ROWS = 2000
# A bucket covers 2 ** 6 days, one for each bit of a long.
_DAY_BUCKET_BITS = 6
_RETIRED = "_retired"
_BATCH_NAME_PATTERN = r"[A-Za-z0-9_.-]*"


class _Commit(NamedTuple):
    folder: str
    number: int
    mode: str
    batch: str


class Table:
    """A table stored at ``path``. Upserts require a ``key``; passing ``schema`` avoids schema inference on read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._schema = schema
        self._folder = Folder(spark, self.path)
        self._known_finished: set[str] = set()

    def exists(self) -> bool:
        return bool(self._finished())

    def version(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        return max((commit.number for commit in self._finished()), default=0)

    def batches(self) -> set[str]:
        """Return the batch names committed by or since the last replacement."""
        return {commit.batch for commit in self._since("replace") if commit.batch}

    def replace(
        self,
        df: DataFrame,
        batch: str = "",
        partition_by: Sequence[str] = (),
        retire: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result.

        With ``retire=False``, existing readers remain valid until ``retire_superseded`` is called.
        """
        self._schema = df.schema
        self._write(df, "replace", batch, partition_by)
        if retire:
            self.retire_superseded()
        return self.read().select(*df.columns)

    def retire_superseded(self) -> None:
        """Archive all commits before the last replacement, complete or not, so plain Parquet readers skip them."""
        base_commit = self._since("replace")[0]
        for commit in self._started():
            if commit.number < base_commit.number:
                self._folder.rename(commit.folder, f"{_RETIRED}/{commit.folder}")

    def append(self, df: DataFrame, batch: str = "") -> None:
        """Append rows, matching columns by name. Idempotent for named batches."""
        if batch not in self.batches():
            self._write(self._conform(df), "append", batch)

    def upsert(self, df: DataFrame, batch: str = "") -> None:
        """Insert rows, replacing all existing rows with the same key. Idempotent for named batches."""
        self._require_key()
        if batch in self.batches():
            return
        if (
            sum(commit.mode == "upsert" for commit in self._current())
            >= MAX_PENDING_UPSERTS
        ):
            self.rewrite(self.read().sortWithinPartitions(*self.key))
        self._write(self._conform(df).sortWithinPartitions(*self.key), "upsert", batch)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Unlike ``replace``, this preserves the history of applied batches."""
        self._write(self._conform(df), "compact", "")

    def read(self, keys: Column | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later appends and upserts.

        ``keys`` is a predicate on key columns. It is pushed down to the scans before upserts are merged, which
        enables page skipping in files sorted by key, such as those written by upserts.
        """
        commits = self._current()
        predicate = lit(True) if keys is None else keys
        upserts = [commit for commit in commits[1:] if commit.mode == "upsert"]
        if not upserts:
            return self._scan(commits).filter(predicate).drop("commit")
        self._require_key()
        # Rows from the last upsert onward cannot be superseded, so they bypass the join.
        last_upsert_index = commits.index(upserts[-1])
        commit_number = substring_index("commit", "-", 1).cast("int")
        earlier_df, latest_df, upserts_df = (
            self._scan(subset).filter(predicate).withColumn("commit", commit_number)
            for subset in (
                commits[:last_upsert_index],
                commits[last_upsert_index:],
                upserts,
            )
        )
        return (
            _drop_superseded_rows(earlier_df, upserts_df, self.key)
            .unionByName(latest_df)
            .drop("commit")
        )

    def read_batches(self, *batches: str) -> DataFrame:
        """Return the rows written by the named batches."""
        return self._scan(
            [commit for commit in self._since("replace") if commit.batch in batches]
        ).drop("commit")

    def appended_after(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if any later commit is not an append."""
        new_commits = [commit for commit in self._finished() if commit.number > version]
        if any(commit.mode != "append" for commit in new_commits):
            return None
        return (
            self._scan(new_commits).drop("commit")
            if new_commits
            else self.read().limit(0)
        )

    def obsolete_files(self) -> list[str]:
        """Return glob patterns for data from superseded and interrupted writes, deletable once no reader needs it.

        The patterns exclude the empty marker files that identify compacted batches as already applied.
        """
        active = self._current()
        latest_version = self.version()
        stale = [
            commit
            for commit in self._started()
            if commit.number < latest_version and commit not in active
        ]
        retired_globs = (
            [f"{self.path}/{_RETIRED}/*"] if self._folder.contains(_RETIRED) else []
        )
        return [
            *retired_globs,
            *(f"{self.path}/{commit.folder}/[a-zA-Z]*" for commit in stale),
        ]

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(f"open {self.path} with its key to write or read upserts")

    def _conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast ``df`` to the stored schema, since files with different types cannot be read together."""
        commits = self._current()
        if not commits:
            self._schema = df.schema
            return df
        stored_df = self._scan(commits[:1]).drop("commit")
        if sorted(df.columns) != sorted(stored_df.columns):
            raise ValueError(
                f"{self.path} has the columns {stored_df.columns}, not {df.columns}"
            )
        return df.to(stored_df.schema)

    def _write(
        self, df: DataFrame, mode: str, batch: str, partition_by: Sequence[str] = ()
    ) -> None:
        if not re.fullmatch(_BATCH_NAME_PATTERN, batch):
            raise ValueError(
                f"a batch name may hold letters, digits, dots, hyphens and underscores, not {batch!r}"
            )
        if reserved := [
            name for name in df.columns if name.lower() in RESERVED_COLUMNS
        ]:
            raise ValueError(f"a stored table cannot have a column named {reserved[0]}")
        commit_number = 1 + max(
            (commit.number for commit in self._started()), default=0
        )
        folder = f"commit={commit_number:08d}-{mode}" + (f"-{batch}" if batch else "")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.key:
            writer = writer.option("parquet.page.row.count.limit", _KEYED_PAGE_ROWS)
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise MissingTableError(f"{self.path} holds no such finished write")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        )

    def _started(self) -> list[_Commit]:
        pattern = re.compile(
            rf"commit=(\d+)-(replace|compact|append|upsert)-?({_BATCH_NAME_PATTERN})"
        )
        matches = map(pattern.fullmatch, self._folder.children())
        return [
            _Commit(match[0], int(match[1]), match[2], match[3])
            for match in matches
            if match
        ]

    def _finished(self) -> list[_Commit]:
        commits = self._started()
        unverified = {commit.folder for commit in commits} - self._known_finished
        self._known_finished.update(
            folder
            for folder in unverified
            if self._folder.contains(f"{folder}/_SUCCESS")
        )
        return [commit for commit in commits if commit.folder in self._known_finished]

    def _since(self, *modes: str) -> list[_Commit]:
        """Return completed commits starting at the latest one in ``modes``, or all of them if none matches."""
        commits = self._finished()
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.mode in modes),
                default=0,
            ) :
        ]

    def _current(self) -> list[_Commit]:
        return self._since("replace", "compact")


def fingerprint(df: DataFrame) -> str:
    """Return a content-based batch name that is independent of row order and partitioning."""
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    n_rows, checksum = df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return f"{n_rows}-rows-{int(checksum or 0) % 2**64:016x}"


def open_output_table(
    spark: SparkSession, output: str | None, name: str, key: Sequence[str] = ()
) -> Table:
    """Open table ``name`` under ``output`` or, by default, in scratch space that lasts until the application exits."""
    return Table(
        spark,
        f"{output.rstrip('/')}/{name}" if output else new_scratch_path(spark, name),
        key,
    )


def _drop_superseded_rows(
    df: DataFrame, upserts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key appears in ``upserts`` with a higher ``commit`` number.

    If the last key column is a date, keys are matched in 64-day buckets using a bitmask. Each upsert then shuffles
    one row per bucket instead of one per day, and similar rows from adjacent days stay together and compress well.
    """
    key_exprs = [col(name) for name in key]
    bit = lit(1).cast("long")
    if df.select(key_exprs[-1]).dtypes[0][1] == "date":
        epoch_day = unix_date(key_exprs.pop())
        key_exprs.append(shiftright(epoch_day, _DAY_BUCKET_BITS))
        bit = call_function(
            "shiftleft",
            bit,
            coalesce(epoch_day.bitwiseAND(2**_DAY_BUCKET_BITS - 1), lit(0)),
        )
    join_keys = {f"part_{index}": expr for index, expr in enumerate(key_exprs)}
    buckets = upserts.groupBy(
        "commit", *(expr.alias(name) for name, expr in join_keys.items())
    )
    upserted_keys = buckets.agg(bit_or(bit).alias("bits")).select(
        struct("*").alias("_latest")
    )
    latest = col("_latest")
    key_conditions = [
        *(expr.eqNullSafe(latest[name]) for name, expr in join_keys.items()),
        latest["bits"].bitwiseAND(bit) != 0,
    ]
    return df.join(
        upserted_keys, [*key_conditions, latest["commit"] > col("commit")], "left_anti"
    )
