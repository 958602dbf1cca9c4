"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.sizing import is_broadcastable

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_application_dirs: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. It may only be unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage, deleted when the scope or the application ends."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/vinculo-{label}-{uuid.uuid4().hex}"
    cleanup = FileSystem(spark, scratch_dir).create_temporary_folder(scratch_dir)
    if scope := _current_scope.get():
        scope.callback(cleanup)
    return scratch_dir


def get_application_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by the application's sessions. No scope deletes it."""
    if spark.sparkContext not in _application_dirs:
        _application_dirs[spark.sparkContext] = Context().run(
            scratch_folder, spark, "shared"
        )
    return _application_dirs[spark.sparkContext]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so streaming jobs don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back.

    This truncates the lineage, and later joins see the table's actual size instead of an estimate.
    """
    return _read_scratch_table(df, scratch_folder(df.sparkSession, "table"))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete its intermediate scratch tables."""
    scratch_dir = scratch_folder(spark, "table")
    with scratch_scope():
        return _read_scratch_table(step(), scratch_dir)


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough to recompute cheaply."""
    return df if is_broadcastable(df) else materialize(df)


def _read_scratch_table(df: DataFrame, scratch_dir: str) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
