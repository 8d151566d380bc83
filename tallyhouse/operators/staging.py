"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.filesystem import TempFolder
from tallyhouse.session import is_local

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise TallyhouseError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the checkpoint directory, valid until its ``scratch_scope`` or the application ends."""
    return f"{_create_scratch_folder(spark).path}/{purpose}"


def _create_scratch_folder(spark: SparkSession) -> TempFolder:
    folder = TempFolder(
        spark, f"{get_checkpoint_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"
    )
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged inside the block on exit, so that it does not accumulate in long-running applications."""
    scope_folders: list[TempFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.discard()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the checkpoint directory and read it back, truncating its lineage.

    Unlike a cache or an RDD checkpoint, this allows column pruning and gives the planner an accurate size for
    broadcast decisions. The result is bound to ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    return _write_and_reload(df, spark, _create_scratch_folder(spark))


def stage_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Stage ``df`` and compute the aggregate ``metric`` during the write, avoiding a separate job.

    Rows from retried tasks may be counted twice, so rely only on min/max values and on whether a count is 0.
    """
    observation = Observation()
    staged = stage(df.observe(observation, metric.alias("value")))
    return staged, observation.get.get("value")


class IterationCheckpointer:
    """Checkpoint each iteration of a loop, keeping only the latest checkpoint in storage."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TempFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Stage ``df``, then delete the previous checkpoint. Only ``df`` may still depend on that checkpoint."""
        return self.advance_by(lambda: df)

    def advance_by(self, step: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Checkpoint the result of ``step(*args)`` as in ``advance``, and delete any data the step staged."""
        folder = _create_scratch_folder(self._spark)
        with scratch_scope():
            staged = _write_and_reload(step(*args), self._spark, folder)
        self.release()
        self._folder = folder
        return staged

    def release(self) -> None:
        """Delete the latest checkpoint."""
        if self._folder:
            self._folder.discard()
        self._folder = None


def _write_and_reload(
    df: DataFrame, spark: SparkSession, folder: TempFolder
) -> DataFrame:
    path = f"{folder.path}/stage"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent steps concurrently, so that small stages do not leave the cluster idle.

    At most ``max_workers`` steps run at a time. Results are returned in input order. If a step fails, its exception
    is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
