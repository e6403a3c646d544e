"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulbook.sources.files import TemporaryFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulbook-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output that is kept after the application exits."""
    return f"{shared_folder(spark)}/haulbook/{prefix}-{uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a subfolder of the shared folder, for files that are not needed after the application exits."""
    return TemporaryFolder(spark, f"{shared_folder(spark)}/haulbook")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size statistics.
    The files are deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    return _write(rows, _scoped_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediate results that it materialized."""
    folder = _scoped_folder(spark)
    with scratch_scope():
        return _write(build(), folder)


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return result_df, observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    result_df, metrics = materialize_and_measure(rows, count=F.count("*"))
    return result_df, metrics["count"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's materialized data on exit, so that a long-running application does not accumulate files.

    DataFrames materialized inside the block cannot be read afterwards. Published tables are not affected.
    """
    with ExitStack() as stack:
        token = _cleanup.set(stack)
        try:
            yield
        finally:
            _cleanup.reset(token)


@contextmanager
def passes() -> Iterator[Callable[[], None]]:
    """Open a scratch scope for a loop in which each pass reads only what the previous pass materialized.

    Call the yielded function at the start of each pass to delete the files from two passes earlier.
    Cleanup of the last two passes is left to the enclosing scope.
    """
    parent_stack = _cleanup.get()
    pass_stacks = [ExitStack()]
    token = _cleanup.set(pass_stacks[-1])

    def start_pass() -> None:
        if len(pass_stacks) == 2:
            pass_stacks.pop(0).close()
        pass_stacks.append(ExitStack())
        _cleanup.set(pass_stacks[-1])

    try:
        yield start_pass
    finally:
        _cleanup.reset(token)
        for stack in pass_stacks if parent_stack else ():
            parent_stack.enter_context(stack)


def _scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = temporary_folder(spark)
    if stack := _cleanup.get():
        stack.enter_context(folder)
    return folder


def _write(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
