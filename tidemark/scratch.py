"""Scratch storage shared by all executors, for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import Files, parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only local sessions can fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tidemark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, preserving its partitioning and order."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    parquet_writer(frame).save(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet so downstream plans get column pruning and accurate size statistics."""
    return _materialize(frame, new_folder(frame.sparkSession, "table"))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it recursively on exit."""
    path = new_folder(spark, "temporary")
    try:
        yield path
    finally:
        Files(spark, path).remove_folder(path)


@contextmanager
def temporarily(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``frame`` and delete its files on exit."""
    with temporary_folder(frame.sparkSession) as path:
        yield _materialize(frame, path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that works like ``materialize``, and delete everything it wrote on exit."""
    with temporary_folder(spark) as temp_dir:
        yield lambda frame: _materialize(frame, f"{temp_dir}/{uuid.uuid4().hex}")
