"""Jobs that write the file formats other tools read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.operators import quality as q
from guildledger.plans.members import entries_snapshot, registry_snapshot
from guildledger.session import work_path
from guildledger.sources.files import (
    PIPE_OPTIONS,
    REGISTRY_FIELDS,
    is_saved,
    read_records,
    write_market_table,
    write_registry,
)
from guildledger.sources.tables import Tables

EXPORTED = ("clean_listings", "clean_transactions", "nft_mints")


def export_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write cleaned listings, cleaned sales and mints as pipe files per collection.

    Returns rows written per (table_name, token_id), counted from the files
    read back, so the figures describe what is on disk.
    """
    t = Tables(spark, root)
    tables = {
        "clean_listings": q.clean_listings(t.nft_listings),
        "clean_transactions": q.clean_transactions(t.nft_transactions),
        "nft_mints": t.nft_mints,
    }
    counts = []
    for name, df in tables.items():
        write_market_table(df, out_dir, name)
        back = (
            spark.read.options(header="true", multiLine="true", **PIPE_OPTIONS)
            .option("basePath", f"{out_dir}/{name}")
            .csv(f"{out_dir}/{name}")
        )
        counts.append(
            back.groupBy(F.col("token_id").cast("string").alias("token_id"))
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("table_name"), "token_id", "rows_written")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_market_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export the market tables into a new folder under the shared work folder."""
    return export_tables(spark, root, work_path(spark, "export"))


# Each store of the registry: what it holds, and its fields in order.
STORES = {
    "accounts": (registry_snapshot, REGISTRY_FIELDS),
    "entries": (entries_snapshot, ["wallet_id", "name", "serial_number"]),
}


def save_registry(spark: SparkSession, root: str, out_dir: str) -> None:
    """Save the wallet registry and the contest entries after all requests, as headerless pipe text.

    A store that ``out_dir`` already holds whole is left alone, so a retry stores nothing twice.
    """
    for store, (snapshot, columns) in STORES.items():
        if not is_saved(spark, f"{out_dir}/{store}"):
            write_registry(snapshot(spark, root), f"{out_dir}/{store}", columns)


def registry_stores(spark: SparkSession, root: str) -> DataFrame:
    """Every record of both stores as read back, after a save and a retry of it."""
    out_dir = work_path(spark, "registry")
    save_registry(spark, root, out_dir)
    save_registry(spark, root, out_dir)
    accounts, entries = (
        read_records(spark, f"{out_dir}/{store}", columns).select(
            F.lit(store).alias("store"), F.array(*[F.coalesce(c, F.lit("")) for c in columns]).alias("fields")
        )
        for store, (_, columns) in STORES.items()
    )
    return accounts.unionByName(entries)
