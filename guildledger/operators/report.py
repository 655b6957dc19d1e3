"""Holder report: who has items listed, and what they sold, bought and minted.

All operators take whole tables and work on every collection at once. The
report is built as one union of per-account metric rows followed by a single
``groupBy``: the engine combines map-side, so a market-maker wallet that holds a
large share of one collection is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.functions.columns import AMOUNT, VOLUME, latest_row, parse_amount, strip_unicode

BULK = "Bulk Listing"

REPORT_COLUMNS = [
    "token_id",
    "account_id",
    "name",
    "nfts_listed",
    "lowest_list_price",
    "total_sale_volume",
    "total_buy_volume",
    "total_mint_volume",
]


def listed_items(holdings: DataFrame) -> DataFrame:
    """Ledger rows that carry a spender (a marketplace holds a listing), once each."""
    return (
        holdings.where(F.col("spender").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("token_id", "serial_number", "account_id", "spender")
        .agg(F.max("modified_at").alias("modified_at"))
    )


def latest_priced_listing(listings: DataFrame) -> DataFrame:
    """Newest non-bulk listing row per item over all history.

    Null times rank oldest and ties go to the higher ``seq``; null amounts stay.
    """
    kept = listings.where(~F.col("amount").eqNullSafe(F.lit(BULK)))
    latest = latest_row(
        kept,
        ["token_id", "serial_number"],
        ["txn_time", "seq"],
        ["txn_type", "account_id_seller", "market_name", "amount"],
    )
    return latest.select(
        "token_id",
        "serial_number",
        "txn_time",
        "txn_type",
        "account_id_seller",
        "market_name",
        "amount",
        parse_amount(F.col("amount")).alias("price"),
        "seq",
    )


def lowest_list_price(latest: DataFrame) -> DataFrame:
    """Per collection and seller: lowest price of its items' newest listings."""
    return (
        latest.where(F.col("account_id_seller").isNotNull())
        .groupBy("token_id", "account_id_seller")
        .agg(
            F.min("price").cast(AMOUNT).alias("lowest_price"),
            F.count(F.lit(1)).alias("items"),
        )
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``seq``: exact repeats of an event count once."""
    return events.dropDuplicates(["seq"])


def _volume(events: DataFrame, account: str, total: str, count: str) -> DataFrame:
    return (
        events.where(F.col(account).isNotNull())
        .groupBy("token_id", account)
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(VOLUME).alias(total),
            F.count(F.lit(1)).alias(count),
        )
    )


def sale_volume(transactions: DataFrame) -> DataFrame:
    """Total sale amount and number of sales per collection and seller."""
    return _volume(distinct_events(transactions), "account_id_seller", "total_sale_volume", "sales")


def buy_volume(transactions: DataFrame) -> DataFrame:
    """Total purchase amount and number of purchases per collection and buyer."""
    return _volume(distinct_events(transactions), "account_id_buyer", "total_buy_volume", "purchases")


def mint_volume(mints: DataFrame) -> DataFrame:
    """Total mint spend per collection and minting account; every mint row counts."""
    return _volume(mints, "account_id_buyer", "total_mint_volume", "mints")


def configured(collections: DataFrame) -> DataFrame:
    """The token id of each configured collection, once."""
    return collections.where(F.col("token_id").isNotNull()).select("token_id").distinct()


def standings(collections: DataFrame, holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per configured collection, each registered account and each owner of listed items.

    ``listed_count`` is the number of the account's listed items, ``name`` its newest
    registered name, null for accounts that aren't registered.
    """
    tokens = configured(collections)
    listed = (
        holdings.where(F.col("spender").isNotNull() & F.col("account_id").isNotNull())
        .join(tokens, "token_id", "left_semi")
        .select("token_id", "serial_number", "account_id")
        .dropDuplicates()
        .select("token_id", "account_id", F.lit(1).alias("listed"))
    )
    # The report has a row for every registered account in every configured collection.
    every_token = tokens.agg(F.collect_list("token_id")).scalar()
    registered = (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max_by("name", "seq").alias("name"))
        .select(F.explode(every_token).alias("token_id"), "account_id", "name")
    )
    return (
        listed.unionByName(registered, allowMissingColumns=True)
        .groupBy("token_id", "account_id")
        .agg(
            F.coalesce(F.sum("listed"), F.lit(0)).cast("long").alias("listed_count"),
            F.max("name").alias("name"),
        )
    )


def trades(listings: DataFrame, transactions: DataFrame, mints: DataFrame) -> DataFrame:
    """One row per price, sale, purchase and mint of an account, each in its own column."""
    prices = latest_priced_listing(listings).select(
        "token_id",
        F.col("account_id_seller").alias("account_id"),
        "price",
        strip_unicode(F.col("amount")).alias("price_text"),
    )
    nothing = F.lit(None).cast(AMOUNT)
    sides = F.array(
        F.struct(F.col("account_id_seller").alias("account_id"), F.col("amount").alias("sale"), nothing.alias("buy")),
        F.struct(F.col("account_id_buyer").alias("account_id"), nothing.alias("sale"), F.col("amount").alias("buy")),
    )
    traded = distinct_events(transactions).select("token_id", F.inline(sides))
    minted = mints.select("token_id", F.col("account_id_buyer").alias("account_id"), F.col("amount").alias("mint"))
    return (
        prices.unionByName(traded, allowMissingColumns=True)
        .unionByName(minted, allowMissingColumns=True)
        .where(F.col("account_id").isNotNull())
    )


def bulk_listed(listings: DataFrame) -> DataFrame:
    """The collections with any bulk listing."""
    return listings.where(F.col("amount") == BULK).select("token_id").distinct()


def holder_report(standing: DataFrame, traded: DataFrame, bulk: DataFrame | None = None) -> DataFrame:
    """Per collection and account of ``standing``: items listed, lowest price and volumes.

    ``standing`` holds :func:`standings` rows, all or some, and ``traded`` :func:`trades`
    rows of at least those accounts. With ``bulk``, from :func:`bulk_listed`, the report
    keeps the original tool's counting: an idle registered account counts one listed item,
    volumes are multiplied by that count, and in a collection with any bulk listing the
    lowest price is the smallest amount compared as text.
    """
    metrics = (
        traded.groupBy("token_id", "account_id")
        .agg(
            F.min("price").alias("min_price"),
            F.min("price_text").alias("min_price_text"),
            F.sum("sale").alias("sale"),
            F.sum("buy").alias("buy"),
            F.sum("mint").alias("mint"),
        )
    )
    per_account = standing.join(metrics, ["token_id", "account_id"], "left")

    name = F.coalesce(F.col("name"), F.lit("Unknown"))
    sale = F.coalesce(F.col("sale"), F.lit(0)).cast(VOLUME)
    buy = F.coalesce(F.col("buy"), F.lit(0)).cast(VOLUME)
    mint = F.coalesce(F.col("mint"), F.lit(0)).cast(VOLUME)
    numeric_price = F.coalesce(F.col("min_price"), F.lit(0)).cast(AMOUNT)

    if bulk is None:
        return per_account.select(
            "token_id",
            "account_id",
            name.alias("name"),
            F.col("listed_count").alias("nfts_listed"),
            numeric_price.alias("lowest_list_price"),
            sale.alias("total_sale_volume"),
            buy.alias("total_buy_volume"),
            mint.alias("total_mint_volume"),
        )

    count = F.when(F.col("listed_count") > 0, F.col("listed_count")).otherwise(F.lit(1))
    # decimal(27,8) x decimal(10,0) has 38 digits, so no scale is lost.
    factor = count.cast("decimal(10,0)")

    def scaled(total: Column) -> Column:
        return (total.cast("decimal(27,8)") * factor).cast(VOLUME)

    text_price = F.coalesce(F.col("min_price_text").try_cast(AMOUNT), F.lit(0)).cast(AMOUNT)
    return per_account.join(bulk.withColumn("has_bulk", F.lit(True)), "token_id", "left").select(
        "token_id",
        "account_id",
        name.alias("name"),
        count.cast("long").alias("nfts_listed"),
        F.when(F.col("has_bulk"), text_price).otherwise(numeric_price).alias("lowest_list_price"),
        scaled(sale).alias("total_sale_volume"),
        scaled(buy).alias("total_buy_volume"),
        scaled(mint).alias("total_mint_volume"),
    )


def most_listed(standing: DataFrame, k: int) -> DataFrame:
    """The ``k`` accounts with most items listed per collection, with their ``rank``.

    ``row_number() <= k`` plans as a group limit applied before and after the
    shuffle, so each task forwards at most ``k`` rows per collection.
    """
    order = Window.partitionBy("token_id").orderBy(F.desc("listed_count"), F.asc("account_id"))
    return standing.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
