"""Intermediate tables on shared cluster storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from toxledger.sources import filesystem

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="toxledger-"))
    return sc.getCheckpointDir()


@cache
def _create_scratch_folder(spark: SparkSession) -> str:
    return filesystem.make_temporary_folder(spark, get_checkpoint_dir(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for temporary data needed only during this run."""
    return filesystem.join(
        _scoped_scratch_folder.get() or _create_scratch_folder(spark), uuid.uuid4().hex
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit, as long-running jobs require."""
    with filesystem.short_lived_folder(spark, _create_scratch_folder(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to scratch storage for the rest of the run and read it back.

    Like a checkpoint, this truncates the lineage. Using Parquet also enables column pruning and
    gives the planner accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
