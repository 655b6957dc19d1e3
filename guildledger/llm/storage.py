"""Intermediate tables in the shared work folder, and this library on the executors."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import guildledger
from guildledger.session import work_path

_SHARED: set[str] = set()

BATCH_BYTES = 8 << 20
BROADCAST_ROWS = 500_000

_KEPT: dict[object, object] = {}

_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once under the shared work folder and return a reader of it.

    Later steps then start from stored files: a lost executor repeats only its own
    step, and the shuffle files behind ``df`` are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def small_side(keys: DataFrame) -> DataFrame:
    """``keys``, to be broadcast in a join if it has at most ``BROADCAST_ROWS`` rows; give it numbers only.

    The other side, with its texts or token ids, then stays where it is. Beyond the bound both sides are shuffled.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which grows with the data a job is set up for."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, size: int, *by: str, total: int | None = None) -> DataFrame:
    """About ``size`` rows of ``df``, chosen by a hash of the columns ``by``; never above twice as many.

    ``total`` is the number of rows, if it is known.
    """
    rows = df.count() if total is None else total
    place = F.pmod(F.xxhash64(*by), F.lit(1 << 32)) / float(1 << 32)
    return df.where(place * rows < size).limit(2 * size)


def kept_in_worker(key: object, make: Callable[[], object]) -> object:
    """What a job keeps in a Python worker from task to task, as a vocabulary.

    Workers outlive jobs, so what another job left there is dropped first.
    """
    if key not in _KEPT:
        release_worker_memory()
        _KEPT[key] = make()
    return _KEPT[key]


def release_worker_memory() -> None:
    """Drop what earlier jobs keep in this Python worker and give free memory back to the system."""
    _KEPT.clear()
    return_free_memory()


def return_free_memory() -> None:
    """Give memory that Python and Arrow have freed back to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):
        ctypes.CDLL(None).malloc_trim(0)


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library, if the environment doesn't already provide it.

    Unless the session says otherwise, workers get rows in batches of ``BATCH_BYTES`` at most.
    """
    if spark.conf.get(_BATCH, "1") == "1":
        spark.conf.set(_BATCH, str(BATCH_BYTES))
    folder = Path(guildledger.__file__).resolve().parents[1]
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    application = spark.sparkContext.applicationId
    if application in _SHARED or str(folder) in paths:
        return
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='library-')}/guildledger", "zip", folder, "guildledger"
    )
    spark.sparkContext.addPyFile(archive)
    _SHARED.add(application)
