"""Session-level helpers: the shared checkpoint folder and reliable materialization.

Iterative jobs (k-distance rounds, connected components) cut their lineage with
reliable checkpoints, which live in the folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; it is only chosen
here when nothing is configured and Spark runs in local mode, where the local disk
is the whole cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_owned: ContextVar[list[DataFrame] | None] = ContextVar("owned stage tables", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from the session if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "for reliable checkpoints on a cluster"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for job outputs and state."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "tessera-work", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as a table in the shared folder, and read it back.

    This cuts the lineage like a reliable checkpoint (the stored table survives
    the loss of any executor, and later plans start from a plain scan), but
    computes ``df`` in a single job, where an eager checkpoint computes it twice.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tessera-stages", uuid.uuid4().hex)
    df.write.parquet(path)
    # With the schema given, no job has to look for it in the files.
    stored = spark.read.schema(df.schema).parquet(path)
    stored._stage_path = path
    if (owned := _owned.get()) is not None:
        owned.append(stored)
    return stored


def materialize_with(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """`materialize`, with named aggregates of the rows that are taken while they are written."""
    seen = Observation()
    stored = materialize(df.observe(seen, *metrics))
    return stored, seen.get


@contextmanager
def own_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the stage tables stored inside the block when it ends.

    The block gets a function that marks a stored table to outlive it. Whatever else is needed
    later must have been written by then.
    """
    stages: list[DataFrame] = []
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df)
        return df

    outer = _owned.get()
    token = _owned.set(stages)
    try:
        yield keep
    finally:
        _owned.reset(token)
        release(*[s for s in stages if not any(s is k for k in kept)])
        if outer is not None:
            outer.extend(kept)


def release(*stored: DataFrame) -> None:
    """Delete stage tables that `materialize` wrote, once nothing reads them any more.

    Frames that didn't come straight from `materialize` are left alone.
    """
    for df in stored:
        path = getattr(df, "_stage_path", None)
        if path is not None:
            spark = df.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by later steps, with a reliable checkpoint.

    A checkpoint both survives the loss of an executor and replaces the plan by
    a scan of the stored result, which keeps later plans small; persisted frames
    would instead stay in every later plan and in the cache lookup of each one.
    """
    return materialize(df)
