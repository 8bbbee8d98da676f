"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Unlike files on an executor's own disk, they outlive the loss of an executor. Steps that only lead
to a result go to a ``work_folder``, which is removed afterwards. What a returned DataFrame still
reads is left in place, unless the caller has opened a ``scratch_scope`` around its use.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetpulse.sources.filesystem import FileSystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared scratch directory, defaulting to one under the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        scratch_dir = FileSystem(spark, warehouse_dir).qualified(
            f"{warehouse_dir}/_scratch"
        )
        if scratch_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique output path that is deleted only when an enclosing scratch scope exits."""
    parent = _scope.get() or f"{shared_folder(spark)}/fleetpulse"
    return f"{parent}/{purpose}-{uuid4().hex}"


def work_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a temporary directory and deletes it on exit."""
    parent = f"{shared_folder(spark)}/fleetpulse"
    return FileSystem(spark, parent).work_folder(parent, purpose)


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """On exit, delete the files this thread wrote in the block to back returned DataFrames.

    To keep a result, write it before the block exits, to a path chosen outside the block.
    """
    with work_folder(spark, purpose) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def observe_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects the named aggregates during the next action."""
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return rows.observe(observation, *aggregates), observation


def checkpoint(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows to the shared directory and return them with the named aggregates.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` enabled, Spark deletes the checkpoint
    once it is no longer referenced.
    """
    shared_folder(rows.sparkSession)
    if not measures:
        return rows.checkpoint(), {}
    rows, observation = observe_metrics(rows, **measures)
    return rows.checkpoint(), observation.get


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows as Parquet and read them back, in a ``work_folder`` if one is given."""
    path = (
        f"{folder}/{uuid4().hex}"
        if folder
        else output_folder(rows.sparkSession, "stash")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stash(
    rows: DataFrame, folder: str | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows as Parquet and return them with the named aggregates.

    Prefer this to ``checkpoint`` for large data, as Parquet offers compression and column pruning.
    """
    observed, observation = (
        observe_metrics(rows, **measures) if measures else (rows, None)
    )
    return materialize(observed, folder), observation.get if observation else {}
