"""State kept between micro-batches as Parquet files named by batch id.

A ``foreachBatch`` function can run again for the same batch after a failure.
Batch ``n`` therefore reads only what earlier batches wrote and writes its own
state and output under ``batch_id=n``, replacing whatever a failed attempt left
there. Every path goes through Hadoop's file systems, so one without a scheme
means the cluster's default storage for the reader and the writer alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.session import open_path, path_exists


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a folder in ``folder``, newest first."""
    fs, where = open_path(spark, folder)
    if not fs.exists(where):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(where))
    return sorted((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), reverse=True)


class BatchSnapshots:
    """Snapshots of one piece of state, or pieces of one output, one folder per batch id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _complete(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.folder}/batch_id={batch_id}/_SUCCESS")

    def latest_id(self, before: int | None = None) -> int | None:
        """The newest batch with a complete snapshot, or the newest before ``before``."""
        if before and self._complete(before - 1):
            return before - 1
        ids = (b for b in _batches(self.spark, self.folder) if before is None or b < before)
        return next((b for b in ids if self._complete(b)), None)

    def latest_before(self, batch_id: int) -> DataFrame | None:
        """The newest complete snapshot written by a batch before ``batch_id``."""
        latest = self.latest_id(batch_id)
        return None if latest is None else self.spark.read.parquet(f"{self.folder}/batch_id={latest}")

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write this batch's snapshot (replacing a failed attempt) and read it back."""
        path = f"{self.folder}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def of(self, batch_id: int) -> DataFrame | None:
        """What the batch wrote, if it wrote anything."""
        return self.spark.read.parquet(f"{self.folder}/batch_id={batch_id}") if self._complete(batch_id) else None

    def all_before(self, batch_id: int) -> DataFrame | None:
        """What all batches before ``batch_id`` wrote, with a ``batch_id`` column."""
        if self.latest_id(batch_id) is None:
            return None
        return self.spark.read.parquet(self.folder).where(F.col("batch_id") < batch_id)

    def read_all(self) -> DataFrame | None:
        """What all batches wrote, with a ``batch_id`` column."""
        return None if self.latest_id() is None else self.spark.read.parquet(self.folder)


class BucketedState:
    """State split by a whole-number column ``bucket``, of which a batch rewrites only some.

    Each bucket holds one folder per batch that changed it, with all of its rows.
    A batch reads the newest earlier version of the buckets it touches, so its
    work depends on those buckets and not on the stream's age. Versions that this
    object wrote are deleted once no batch can need them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._written: dict[int, list[int]] = {}

    def _version(self, bucket: int, batch_id: int) -> str:
        return f"{self.folder}/bucket={bucket}/batch_id={batch_id}"

    def read_before(self, batch_id: int, buckets: Iterable[int], clean: bool = True) -> DataFrame | None:
        """The rows of ``buckets`` as the batches before ``batch_id`` left them.

        Without ``clean`` no old version is deleted, as when a batch that can still run again reads its own state.
        """
        paths = []
        for bucket in buckets:
            versions = _batches(self.spark, f"{self.folder}/bucket={bucket}")
            latest = next((v for v in versions if v < batch_id), None)
            if latest is None:
                continue
            paths.append(self._version(bucket, latest))
            own = self._written.get(bucket, []) if clean else []
            for old in [v for v in own if v < latest]:
                fs, where = open_path(self.spark, self._version(bucket, old))
                fs.delete(where, True)
                own.remove(old)
        if not paths:
            return None
        return self.spark.read.option("basePath", self.folder).parquet(*paths).drop("batch_id")

    def write(self, batch_id: int, rows: DataFrame, buckets: Iterable[int]) -> DataFrame:
        """Write the new version of ``buckets``, all of whose rows are in ``rows``, and read it back."""
        (
            rows.withColumn("batch_id", F.lit(batch_id))
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id")
            .parquet(self.folder)
        )
        # A bucket without rows gets no folder.
        filled = [b for b in buckets if path_exists(self.spark, self._version(b, batch_id))]
        for bucket in filled:
            self._written.setdefault(bucket, []).append(batch_id)
        paths = [self._version(bucket, batch_id) for bucket in filled]
        return self.spark.read.option("basePath", self.folder).parquet(*paths).drop("batch_id")


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table under ``root`` read as a file stream with the table's own schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, where = open_path(spark, path)
    if fs.getFileStatus(where).isFile():
        # A table stored as a single file: stream its folder, keeping only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
