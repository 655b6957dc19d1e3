"""Feed jobs over a root folder of tables, and the poll job that moves cursors.

The cursor of each collection comes from a join, which the Parquet scan cannot
use; each job therefore also filters on the cursors as literals, so files and row
groups that are entirely older than their collection's cursor are skipped.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.config import MarketConfig
from guildledger.functions.columns import MAX_SETTINGS_ROWS
from guildledger.operators import feeds as fd
from guildledger.session import cut_lineage
from guildledger.sources.tables import Tables, read_table


# Conditions in a scan filter. Beyond as many collections, those with close cursors share the earliest one.
MAX_BOUNDS = 50


def _since(events: DataFrame, cursors: DataFrame, column: str) -> DataFrame:
    """Events after their collection's cursor, or after one somewhat earlier where there are many collections."""
    # Epoch microseconds, so no local time zone is involved on the way back.
    rows = cursors.select("token_id", F.unix_micros(column).alias("after")).where("after is not null")
    known = rows.orderBy("after", "token_id").limit(MAX_SETTINGS_ROWS + 1).collect()
    if not known:
        return events.where(F.lit(False))
    # Constant-folded to timestamp literals, which reach the Parquet scan.
    newer = lambda micros: F.col("txn_time") > F.timestamp_micros(F.lit(micros))
    if len(known) > MAX_SETTINGS_ROWS:
        return events.where(newer(known[0]["after"]))
    size = -(-len(known) // MAX_BOUNDS)
    groups = [known[i : i + size] for i in range(0, len(known), size)]
    bounds = [F.col("token_id").isin([r["token_id"] for r in g]) & newer(g[0]["after"]) for g in groups]
    return events.where(reduce(or_, bounds))


def collection_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Current feed state of every configured collection, defaults applied."""
    return fd.collection_cursors(Tables(spark, root).collections)


def invalid_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Configured collections whose stored cursor text is not a readable time."""
    return fd.invalid_cursors(Tables(spark, root).collections)


def events_since_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Listing and sale events after their collection's cursor, before collapsing."""
    t = Tables(spark, root)
    cursors = fd.collection_cursors(t.collections)
    return fd.events_since_cursor(
        _since(t.nft_listings, cursors, "listings_after"),
        _since(t.nft_transactions, cursors, "sales_after"),
        cursors,
    )


def _listing_feed(t: Tables, cursors: DataFrame, market: MarketConfig) -> DataFrame:
    return fd.listing_feed(
        _since(t.nft_listings, cursors, "listings_after"), cursors, t.collections, market
    )


def _sales_feed(t: Tables, cursors: DataFrame, market: MarketConfig) -> DataFrame:
    return fd.sales_feed(
        _since(t.nft_transactions, cursors, "sales_after"), cursors, t.collections, market
    )


def listing_feed(spark: SparkSession, root: str, market: MarketConfig = MarketConfig()) -> DataFrame:
    """One poll's newest listing per item since each collection's cursor."""
    t = Tables(spark, root)
    return _listing_feed(t, fd.collection_cursors(t.collections), market)


def sales_feed(spark: SparkSession, root: str, market: MarketConfig = MarketConfig()) -> DataFrame:
    """One poll's newest sale per item since each collection's cursor, newest first."""
    t = Tables(spark, root)
    return _sales_feed(t, fd.collection_cursors(t.collections), market)


def missed_market_events(spark: SparkSession, root: str) -> DataFrame:
    """Listings and sales that the feeds may never have posted, as they arrived behind newer ones."""
    t = Tables(spark, root)
    return fd.missed_events(t.nft_listings, t.nft_transactions, t.collections)


def advance_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Feed state after one listings poll and one sales poll.

    The newest posted time of a collection is the newest time among its
    events after the cursor (the feed keeps each item's newest event), so
    the cursors move without building the feeds themselves.
    """
    t = Tables(spark, root)
    cursors = fd.collection_cursors(t.collections)
    listings = _since(t.nft_listings, cursors, "listings_after")
    sales = _since(t.nft_transactions, cursors, "sales_after")
    return fd.advance_cursors(
        cursors,
        fd.after_cursor(listings, cursors, "listings_after"),
        fd.after_cursor(sales, cursors, "sales_after"),
    )


def market_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds of one poll as a single delivery queue.

    Each feed is read twice (block sizes, then rows), so both are written
    once rather than recomputed from the event tables.
    """
    t = Tables(spark, root)
    cursors = fd.collection_cursors(t.collections)
    market = MarketConfig()
    return fd.market_outbox(
        cut_lineage(_listing_feed(t, cursors, market)),
        cut_lineage(_sales_feed(t, cursors, market)),
        t.collections,
    )


def notification_cards(spark: SparkSession, root: str) -> DataFrame:
    """The card posted for every outbox row."""
    return fd.notification_cards(market_outbox(spark, root))


def run_feed_poll(
    spark: SparkSession,
    listings: DataFrame,
    transactions: DataFrame,
    collections: DataFrame,
    cursors: DataFrame,
    state_dir: str,
    poll_id: int,
    market: MarketConfig = MarketConfig(),
) -> DataFrame:
    """One poll: write the outbox, then the advanced cursors, both under ``poll_id``.

    The outbox is written first and in full, so a failure before the cursor
    snapshot only repeats the same poll, whose outbox folder is replaced rather
    than appended to. Cursors go to a new snapshot folder; the snapshot being
    read is never overwritten. Returns the new cursor snapshot.
    """
    lst = fd.listing_feed(_since(listings, cursors, "listings_after"), cursors, collections, market)
    sal = fd.sales_feed(_since(transactions, cursors, "sales_after"), cursors, collections, market)
    outbox_path = f"{state_dir}/outbox/poll_id={poll_id}"
    fd.market_outbox(lst, sal, collections).write.mode("overwrite").parquet(outbox_path)
    posted = spark.read.parquet(outbox_path)
    posted_lst = posted.where(F.col("feed") == fd.LISTING)
    posted_sal = posted.where(F.col("feed") == fd.SALE)
    new_state = fd.advance_cursors(cursors, posted_lst, posted_sal)
    cursor_path = f"{state_dir}/cursors/poll_id={poll_id}"
    new_state.write.mode("overwrite").parquet(cursor_path)
    return spark.read.parquet(cursor_path)


def cursors_from_state(spark: SparkSession, state: DataFrame, market: MarketConfig = MarketConfig()):
    """Cursor rows (with parsed instants) from a stored five-column state snapshot."""
    return fd.collection_cursors(state, market)


def initial_state(spark: SparkSession, root: str) -> DataFrame:
    """The stored feed state of the settings table, as a five-column snapshot."""
    return read_table(spark, root, "collections").select(
        "token_id",
        "last_nft_listing_ts",
        "last_nft_transaction_ts",
        "last_discord_listings_ts",
        "last_discord_sales_ts",
    )
