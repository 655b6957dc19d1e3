"""Market feeds: the newest listing or sale of each item since the last poll.

A poll cuts each collection's events at its cursor (an instant with no allowed
lateness), keeps the newest event per item, adds names and links, and numbers
the rows in the order they are posted. The cursor then moves to the latest
posted time. Collections are few and skewed, so nothing here uses the
collection alone as a window key over event rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.config import MarketConfig
from guildledger.functions.columns import (
    MAX_SETTINGS_ROWS,
    MICROS_PER_HOUR,
    bounded_broadcast,
    latest_row,
    parse_cursor_text,
    positions_within,
    ts_text,
)
from guildledger.session import cut_lineage

LISTING = "Listing"
SALE = "Sale"
# Serial numbers per numbering bucket of a collection's listing feed.
SERIAL_BUCKET = 4096


def _cursor_columns(collections: DataFrame, market: MarketConfig) -> DataFrame:
    listings_text = F.coalesce(F.col("last_discord_listings_ts"), F.lit(""))
    sales_text = F.coalesce(F.col("last_discord_sales_ts"), F.lit(""))
    return collections.select(
        "token_id",
        F.coalesce(F.col("last_nft_listing_ts"), F.lit(0)).cast("long").alias("last_nft_listing_ts"),
        F.coalesce(F.col("last_nft_transaction_ts"), F.lit(0))
        .cast("long")
        .alias("last_nft_transaction_ts"),
        listings_text.alias("last_discord_listings_ts"),
        sales_text.alias("last_discord_sales_ts"),
        parse_cursor_text(listings_text, market.default_cursor).alias("listings_after"),
        parse_cursor_text(sales_text, market.default_cursor).alias("sales_after"),
    )


def collection_cursors(collections: DataFrame, market: MarketConfig = MarketConfig()) -> DataFrame:
    """Feed state of every configured collection with defaults for missing state.

    Rows whose cursor text does not parse are left out here and reported by
    :func:`invalid_cursors`.
    """
    cur = _cursor_columns(collections, market)
    return cur.where(F.col("listings_after").isNotNull() & F.col("sales_after").isNotNull())


def invalid_cursors(collections: DataFrame, market: MarketConfig = MarketConfig()) -> DataFrame:
    """Collections whose stored cursor text is not a readable time, with the reason."""
    cur = _cursor_columns(collections, market)
    reason = F.when(F.col("listings_after").isNull(), F.lit("bad_listings_cursor")).otherwise(
        F.lit("bad_sales_cursor")
    )
    return cur.where(F.col("listings_after").isNull() | F.col("sales_after").isNull()).select(
        "token_id", "last_discord_listings_ts", "last_discord_sales_ts", reason.alias("reason")
    )


def after_cursor(events: DataFrame, cursors: DataFrame, cursor_col: str) -> DataFrame:
    """Events of configured collections strictly after the collection's cursor column."""
    # One row per configured collection: broadcast once its size is checked.
    cut = bounded_broadcast(cursors.select("token_id", F.col(cursor_col).alias("_after")))
    return events.join(cut, "token_id").where(F.col("txn_time") > F.col("_after")).drop("_after")


def events_since_cursor(
    listings: DataFrame, transactions: DataFrame, cursors: DataFrame
) -> DataFrame:
    """All listing and sale events strictly after their collection's cursor."""
    cols = ["seq", "token_id", "serial_number", "txn_time", "account_id_seller"]
    lst = after_cursor(listings, cursors, "listings_after").select(F.lit(LISTING).alias("feed"), *cols)
    sal = after_cursor(transactions, cursors, "sales_after").select(F.lit(SALE).alias("feed"), *cols)
    return lst.unionByName(sal).dropDuplicates(["feed", "seq"])


def _links(market: MarketConfig) -> tuple[Column, Column]:
    token = F.col("token_id")
    serial = F.col("serial_number").cast("string")
    image = F.concat(F.lit(market.image_base + "/"), token, F.lit("/images/"), serial, F.lit(".webp"))
    item = F.concat(F.lit(market.market_base + "/"), token, F.lit("/"), serial)
    collection = F.concat(F.lit(market.market_base + "/"), token)
    link = F.when(F.col("market_name") == F.lit(market.item_link_market), item).otherwise(collection)
    return image, link


def _names(cursors: DataFrame, collections: DataFrame) -> DataFrame:
    return bounded_broadcast(
        collections.select("token_id", F.coalesce(F.col("name"), F.lit("")).alias("name")).join(
            cursors.select("token_id"), "token_id", "left_semi"
        ),
        bound=collections,
    )


def listing_feed(
    listings: DataFrame,
    cursors: DataFrame,
    collections: DataFrame,
    market: MarketConfig = MarketConfig(),
) -> DataFrame:
    """Each collection's newest listing per item since its listings cursor.

    Bulk listings and null amounts are included and amounts are untouched;
    ``feed_pos`` numbers a collection's rows by serial number.
    """
    # Numbering reads the newest rows twice (block sizes, then rows), so they are written once.
    newest = cut_lineage(latest_row(
        after_cursor(listings, cursors, "listings_after"),
        ["token_id", "serial_number"],
        ["txn_time", "seq"],
        ["txn_type", "account_id_seller", "market_name", "amount", "old_amount"],
    ))
    image, link = _links(market)
    enriched = newest.join(_names(cursors, collections), "token_id", "left").select(
        "token_id",
        "txn_time",
        "txn_type",
        "account_id_seller",
        "serial_number",
        "market_name",
        "amount",
        "old_amount",
        link.alias("market_link"),
        image.alias("image_url"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        "seq",
    )
    numbered = positions_within(
        enriched,
        ["token_id"],
        [F.col("serial_number").asc()],
        F.floor(F.col("serial_number") / SERIAL_BUCKET),
        name="feed_pos",
    )
    return numbered.select(
        "token_id",
        F.col("feed_pos").cast("int").alias("feed_pos"),
        *[c for c in enriched.columns if c != "token_id"],
    )


def sales_feed(
    transactions: DataFrame,
    cursors: DataFrame,
    collections: DataFrame,
    market: MarketConfig = MarketConfig(),
) -> DataFrame:
    """Each collection's newest sale per item since its sales cursor, newest first.

    ``amount`` is rounded up to a whole number.
    """
    # Numbering reads the newest rows twice (block sizes, then rows), so they are written once.
    newest = cut_lineage(latest_row(
        after_cursor(transactions, cursors, "sales_after"),
        ["token_id", "serial_number"],
        ["txn_time", "seq"],
        ["account_id_seller", "account_id_buyer", "market_name", "amount"],
    ))
    image, link = _links(market)
    enriched = newest.join(_names(cursors, collections), "token_id", "left").select(
        "token_id",
        "txn_time",
        "account_id_seller",
        "account_id_buyer",
        "serial_number",
        "market_name",
        F.ceil(F.col("amount")).cast("long").alias("amount"),
        link.alias("market_link"),
        image.alias("image_url"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        "seq",
    )
    numbered = positions_within(
        enriched,
        ["token_id"],
        [F.col("txn_time").desc(), F.col("seq").desc()],
        F.floor(F.unix_micros(F.col("txn_time")) / MICROS_PER_HOUR),
        name="feed_pos",
        descending_buckets=True,
    )
    return numbered.select(
        "token_id",
        F.col("feed_pos").cast("int").alias("feed_pos"),
        *[c for c in enriched.columns if c != "token_id"],
    )


def advance_cursors(cursors: DataFrame, listing_rows: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Feed state after one poll: each cursor moves to the latest posted time.

    A collection with nothing posted keeps its previous text. Times with a
    fraction of a second keep it, so the newest row is not posted again.
    """
    latest_listing = listing_rows.groupBy("token_id").agg(F.max("txn_time").alias("_l"))
    latest_sale = sale_rows.groupBy("token_id").agg(F.max("txn_time").alias("_s"))
    return (
        cursors.join(latest_listing, "token_id", "left")
        .join(latest_sale, "token_id", "left")
        .select(
            "token_id",
            "last_nft_listing_ts",
            "last_nft_transaction_ts",
            F.coalesce(ts_text(F.col("_l")), F.col("last_discord_listings_ts")).alias(
                "last_discord_listings_ts"
            ),
            F.coalesce(ts_text(F.col("_s")), F.col("last_discord_sales_ts")).alias(
                "last_discord_sales_ts"
            ),
        )
    )


OUTBOX_COLUMNS = [
    "delivery_pos",
    "feed",
    "token_id",
    "serial_number",
    "txn_time",
    "txn_type",
    "account_id_seller",
    "account_id_buyer",
    "market_name",
    "amount",
    "old_amount",
    "sale_amount",
    "market_link",
    "image_url",
    "name",
]


def market_outbox(listing_rows: DataFrame, sale_rows: DataFrame, collections: DataFrame) -> DataFrame:
    """Both feeds as one delivery queue: listings first, then collection order, then feed order.

    Each (feed, collection) block is shifted by the sizes of the blocks before
    it; the block table has two rows per collection, so it is broadcast.
    """
    lst = listing_rows.select(
        F.lit(LISTING).alias("feed"),
        F.lit(0).alias("_feed_order"),
        "token_id",
        "feed_pos",
        "serial_number",
        "txn_time",
        "txn_type",
        "account_id_seller",
        F.lit(None).cast("string").alias("account_id_buyer"),
        "market_name",
        "amount",
        "old_amount",
        F.lit(None).cast("long").alias("sale_amount"),
        "market_link",
        "image_url",
        "name",
    )
    sal = sale_rows.select(
        F.lit(SALE).alias("feed"),
        F.lit(1).alias("_feed_order"),
        "token_id",
        "feed_pos",
        "serial_number",
        "txn_time",
        F.lit(None).cast("string").alias("txn_type"),
        "account_id_seller",
        "account_id_buyer",
        "market_name",
        F.lit(None).cast("string").alias("amount"),
        F.lit(None).cast("decimal(20,8)").alias("old_amount"),
        F.col("amount").alias("sale_amount"),
        "market_link",
        "image_url",
        "name",
    )
    rows = lst.unionByName(sal)
    order = bounded_broadcast(collections.select("token_id", "pos"))
    blocks = rows.groupBy("feed", "_feed_order", "token_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_feed_order", "pos", "token_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Two rows per collection, so the configured collections bound its size.
    offsets = bounded_broadcast(
        blocks.join(order, "token_id", "left").select(
            "feed", "token_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
        ),
        MAX_SETTINGS_ROWS // 2,
        bound=collections,
    )
    return rows.join(offsets, ["feed", "token_id"]).select(
        (F.col("_offset") + F.col("feed_pos")).cast("long").alias("delivery_pos"),
        *OUTBOX_COLUMNS[1:],
    )


def _field(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))


def notification_cards(outbox: DataFrame) -> DataFrame:
    """The card posted for each outbox row: title, image and ordered fields."""
    is_sale = F.col("feed") == F.lit(SALE)
    updated = (~is_sale) & (F.col("txn_type") == F.lit("Updated Price"))
    headline = (
        F.when(is_sale, F.lit("New Sale!"))
        .when(updated, F.lit("Updated Listing Price!"))
        .otherwise(F.lit("New Listing!"))
    )
    title = F.concat(
        headline, F.lit("\n"), F.col("name"), F.lit(" #"), F.col("serial_number").cast("string")
    )
    old_amount = F.concat(F.bround(F.col("old_amount"), 0).cast("long").cast("string"), F.lit("ℏ"))
    market = _field(
        "Market",
        F.concat(
            F.lit("["),
            F.coalesce(F.col("market_name"), F.lit("")),
            F.lit("]("),
            F.col("market_link"),
            F.lit(")"),
        ),
    )
    when_posted = _field(
        "Transaction Time",
        F.concat(F.date_format(F.col("txn_time"), "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")),
    )
    seller = _field("Seller", F.col("account_id_seller"))
    fields = (
        F.when(
            is_sale,
            F.array(
                _field("Amount", F.concat(F.col("sale_amount").cast("string"), F.lit("h"))),
                seller,
                _field("Buyer", F.col("account_id_buyer")),
                market,
                when_posted,
            ),
        )
        .when(
            updated,
            F.array(
                _field("New Amount", F.concat(F.col("amount"), F.lit("ℏ"))),
                _field("Old Amount", old_amount),
                seller,
                market,
                when_posted,
            ),
        )
        .otherwise(
            F.array(
                _field("Amount", F.concat(F.col("amount"), F.lit("h"))),
                seller,
                market,
                when_posted,
            )
        )
    )
    return outbox.select(
        "delivery_pos", title.alias("title"), "image_url", fields.alias("fields")
    )


# Arrival numbers in one block of the running maximum, so that a busy collection is spread over tasks.
ARRIVALS = 100_000


def missed_events(listings: DataFrame, sales: DataFrame, collections: DataFrame) -> DataFrame:
    """Newest events of their items that arrived behind a newer event of their collection.

    A poll between the two moves the cursor past the late one, and feeds take only what comes after their
    cursor. ``passed_by`` is the latest time that had arrived before the event.
    """
    columns = ["seq", "token_id", "serial_number", "txn_time", "account_id_seller"]
    feed = lambda name, rows: rows.dropDuplicates(["seq"]).select(F.lit(name).alias("feed"), *columns)
    configured = bounded_broadcast(collections.select("token_id").distinct())
    events = (
        feed(LISTING, listings).unionByName(feed(SALE, sales))
        .where("txn_time is not null")
        .join(configured, "token_id", "left_semi")
        .withColumn("_block", F.floor(F.col("seq") / ARRIVALS))
    )
    key = ["feed", "token_id"]
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*key, "_block").agg(F.max("txn_time").alias("_newest"))
    earlier = blocks.select(*key, "_block", F.max("_newest").over(before(Window.partitionBy(*key).orderBy("_block"))).alias("_earlier"))
    within = F.max("txn_time").over(before(Window.partitionBy(*key, "_block").orderBy("seq")))
    arrived = events.withColumn("_within", within).join(earlier, [*key, "_block"])
    passed = arrived.withColumn("passed_by", F.greatest("_within", "_earlier"))
    newest = latest_row(passed, [*key, "serial_number"], ["txn_time", "seq"], ["account_id_seller", "passed_by"])
    return newest.where(F.col("passed_by") >= F.col("txn_time")).select("feed", *columns, "passed_by")
