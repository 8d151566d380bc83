"""Storage layer for the star schema."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.errors import TargetExistsError, IncompleteBuildError
from tallyhouse.operators.shaping import single_row_df, union_all
from tallyhouse.operators.staging import run_in_parallel
from tallyhouse.schema import (
    DAILY_BALANCES,
    FACTS,
    LOAD_STAGES,
    STAR_TABLES,
    TIMED_FACTS,
    TableSpec,
)
from tallyhouse.sources.tables import Table

_BUILD_PREFIX = "_build-"
_FACTS_VERSION_PREFIX = "_facts-"


class Warehouse:
    """A directory with one table per ``TableSpec``, plus quarantine tables for rows rejected during loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.path}/{spec.name}", spec.key, spec.ddl)

    def quarantine(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/quarantine/{name}")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def next_id(self, spec: TableSpec) -> int:
        """Return the next surrogate key: the maximum stored ID plus one, or 1 for an empty table."""
        return self.next_ids([spec])[spec]

    def next_ids(self, specs: Sequence[TableSpec]) -> dict[TableSpec, int]:
        """Compute ``next_id`` for several tables in a single pass over their keys."""
        ids = union_all(
            self.read(spec).select(
                lit(spec.name).alias("table"), col(spec.id_column).alias("id")
            )
            for spec in specs
        )
        max_ids = dict(ids.groupBy("table").max("id").collect())
        return {spec: max_ids.get(spec.name, 0) + 1 for spec in specs}

    def create(self) -> None:
        """Create the five star schema tables with no rows. Fail if any already exists."""
        existing = [spec.name for spec in STAR_TABLES if self.table(spec).exists()]
        if existing:
            raise TargetExistsError(f"{self.path} already holds {', '.join(existing)}")
        self.store({spec: empty_table(self.spark, spec) for spec in STAR_TABLES})

    def store(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Create or replace the five tables with their declared schemas, in dependency order, as one build."""
        build_id = f"{_BUILD_PREFIX}{uuid.uuid4().hex[:12]}"

        def write_table(spec: TableSpec) -> None:
            self.table(spec).replace(
                conform_to_schema(tables[spec], spec), build_id, retire=False
            )

        for load_stage in LOAD_STAGES:
            run_in_parallel(
                self.spark, *(partial(write_table, spec) for spec in load_stage)
            )
        # Retire old commits last, since one table's new data may be derived from another's previous version.
        for spec in STAR_TABLES:
            self.table(spec).retire_superseded()

    def check_build(self) -> None:
        """Fail if an interrupted build replaced only some tables, since keys are only consistent within a build."""
        tables = [table for table in map(self.table, STAR_TABLES) if table.exists()]
        build_ids = {
            next(
                (name for name in table.batches() if name.startswith(_BUILD_PREFIX)), ""
            )
            for table in tables
        }
        if len(build_ids) > 1:
            raise IncompleteBuildError(
                f"a build of {self.path} stopped halfway; run it again"
            )

    def coverage(self) -> str:
        """Return the batch name that marks a derived table as up to date with the current fact table version."""
        return f"{_FACTS_VERSION_PREFIX}{self.table(FACTS).version()}"

    def facts_missing_from(self, derived_spec: TableSpec) -> DataFrame | None:
        """Return the facts appended since a derived table's last refresh, or None if it needs a full rebuild."""
        batch_names = [
            name
            for name in self.table(derived_spec).batches()
            if name.startswith(_FACTS_VERSION_PREFIX)
        ]
        processed_versions = [
            int(name.removeprefix(_FACTS_VERSION_PREFIX)) for name in batch_names
        ]
        return (
            self.table(FACTS).appended_after(max(processed_versions))
            if processed_versions
            else None
        )

    def later_loads(self) -> set[str]:
        """Return the names of the fact batches appended since the last build."""
        return {
            name
            for name in self.table(FACTS).batches()
            if not name.startswith(_BUILD_PREFIX)
        }

    def register_views(self) -> None:
        """Register a snapshot of each stored table as a temporary view of the same name."""
        self.check_build()
        for spec in (*STAR_TABLES, TIMED_FACTS, DAILY_BALANCES):
            if self.table(spec).exists():
                self.read(spec).createOrReplaceTempView(spec.name)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns from ``df`` by name, in schema order, and cast them to their declared types."""
    return df.select(*(col(name).cast(dtype) for name, dtype in spec.types.items()))


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the declared schema. The optimizer knows it is empty and prunes joins with it."""
    return (
        single_row_df(spark)
        .select(
            *(lit(None).cast(dtype).alias(name) for name, dtype in spec.types.items())
        )
        .limit(0)
    )
