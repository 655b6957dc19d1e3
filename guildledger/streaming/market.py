"""The market feeds as a stream: each micro-batch is one poll.

Listings and sales arrive as two file streams merged into one, so a single
``foreachBatch`` owns the cursors. A poll writes its outbox under the batch
id first, then the advanced cursors; a replayed batch replaces both, so no
notice is posted twice and no cursor moves past an unwritten outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from guildledger.config import MarketConfig
from guildledger.operators import feeds as fd
from guildledger.streaming.state import BatchSnapshots

STATE_COLUMNS = [
    "token_id",
    "last_nft_listing_ts",
    "last_nft_transaction_ts",
    "last_discord_listings_ts",
    "last_discord_sales_ts",
]


def merge_feeds(listings: DataFrame, transactions: DataFrame) -> DataFrame:
    """Listing and sale rows in one schema, tagged with their feed."""
    lst = listings.select(
        F.lit(fd.LISTING).alias("feed"),
        "token_id",
        "serial_number",
        "txn_time",
        "txn_type",
        "account_id_seller",
        F.lit(None).cast("string").alias("account_id_buyer"),
        "market_name",
        F.col("amount").alias("listing_amount"),
        "old_amount",
        F.lit(None).cast("decimal(20,8)").alias("sale_amount"),
        "seq",
    )
    sal = transactions.select(
        F.lit(fd.SALE).alias("feed"),
        "token_id",
        "serial_number",
        "txn_time",
        F.lit(None).cast("string").alias("txn_type"),
        "account_id_seller",
        "account_id_buyer",
        "market_name",
        F.lit(None).cast("string").alias("listing_amount"),
        F.lit(None).cast("decimal(20,8)").alias("old_amount"),
        F.col("amount").alias("sale_amount"),
        "seq",
    )
    return lst.unionByName(sal)


class MarketFeedStream:
    """Polls both feeds on every trigger and advances the cursors after posting."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        collections: DataFrame,
        market: MarketConfig = MarketConfig(),
    ):
        self.spark = spark
        self.market = market
        self.collections = collections
        self.initial = collections.select(*STATE_COLUMNS)
        self.outbox = BatchSnapshots(spark, f"{state_dir}/outbox")
        self.cursors = BatchSnapshots(spark, f"{state_dir}/cursors")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.cursors.latest_before(batch_id)
        stored = self.initial
        if state is not None:
            # Collections configured since the last poll start from their own cursors.
            added = self.initial.join(state.select("token_id"), "token_id", "left_anti")
            stored = state.select(*STATE_COLUMNS).unionByName(added)
        cursors = fd.collection_cursors(stored, self.market)
        listings = batch.where(F.col("feed") == fd.LISTING).withColumn(
            "amount", F.col("listing_amount")
        )
        sales = batch.where(F.col("feed") == fd.SALE).withColumn("amount", F.col("sale_amount"))
        lst = fd.listing_feed(listings, cursors, self.collections, self.market)
        sal = fd.sales_feed(sales, cursors, self.collections, self.market)
        posted = self.outbox.write(batch_id, fd.market_outbox(lst, sal, self.collections))
        advanced = fd.advance_cursors(
            cursors,
            posted.where(F.col("feed") == fd.LISTING),
            posted.where(F.col("feed") == fd.SALE),
        )
        self.cursors.write(batch_id, advanced)

    def start(
        self,
        listings: DataFrame,
        transactions: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
    ) -> StreamingQuery:
        merged = merge_feeds(listings, transactions)
        writer = merged.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 minutes"})).start()

    def posted(self) -> DataFrame | None:
        """Every outbox row posted so far, with the poll (batch) id."""
        out = self.outbox.read_all()
        if out is None:
            return None
        return out.withColumn("poll_id", F.col("batch_id").cast("long")).drop("batch_id")
