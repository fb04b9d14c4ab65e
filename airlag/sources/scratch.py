"""Materialize intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airlag.sources.filesystem import FileSystem, escape_glob
from airlag.sources.sessions import bind_to_session, clone_session

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that all executors can access.

    It is deleted when the enclosing `scratch_scope` exits or, without one, on application exit.
    """
    root = _get_scratch_root(spark)
    return FileSystem(spark, root).new_temporary_folder(root, _SCOPE.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Write `rows` to temporary Parquet files and return a DataFrame that reads them.

    Unlike a cache, the result survives executor loss, never recomputes random values, has a known
    size and supports column pruning. With `release_shuffles`, shuffle files are deleted as soon as
    the result is written, so they do not accumulate on the executors across large steps, and
    Python workers receive small Arrow batches.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), release_shuffles
    )


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch and shuffle files."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(build_df(), folder, release_shuffles=True)


def _write_and_reload(
    rows: DataFrame, folder: str, release_shuffles: bool
) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    if release_shuffles:
        rows = bind_to_session(rows, clone_session(spark, _LOW_FOOTPRINT_SETTINGS))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
