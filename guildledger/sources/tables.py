"""Parquet tables under a root folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildledger.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; column pruning and filters reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ensure_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
