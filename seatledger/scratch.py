"""Cache and materialize intermediate results in ways that tolerate executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seatledger.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which every executor can access.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="seatledger-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when Spark exits."""
    return f"{Folder(spark, get_shared_folder(spark)).temporary_subfolder()}/{purpose}"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep `frame` cached while several actions read it. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to Parquet in the shared folder and read it back, truncating its lineage.

    Spark knows a written table's actual size. A checkpoint would inherit its plan's size estimate,
    and join estimates multiply without bound in a loop.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame`, and collect `aggregates` as observed metrics during the write."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metric_columns)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame`, and count its rows during the write."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames materialized in this run. They must not be read afterwards."""
    for df in dfs:
        Folder(df.sparkSession, _materialized_paths.pop(df)).remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    with _cleanup_lock:
        was_disabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) != "true"
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _cleanup_lock:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")
