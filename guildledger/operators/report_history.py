"""The holder report as it stood at the end of each month.

What changes an account's row is reduced to one row per month, added up along the months, and only
then written out for the months in between. No event is copied to later months except the prices of
listed items, whose minimum can't be carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.functions.columns import AMOUNT, VOLUME, parse_amount
from guildledger.operators.report import BULK, configured, distinct_events
from guildledger.session import cut_lineage

ITEM = ["token_id", "serial_number"]
ACCOUNT = ["token_id", "account_id"]


def _month(ts: str) -> Column:
    """The first day of the month; what has no time was always known."""
    return F.coalesce(F.trunc(F.col(ts), "month"), F.lit("0001-01-01").cast("date"))


def _next(keys: list[str]) -> Column:
    """The month from which the next row of ``keys`` holds."""
    return F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))


def _active_months(changes: DataFrame, *events: DataFrame) -> DataFrame:
    """Every month in which one of the tables has a time, written once."""
    found = changes.select(F.trunc("changed_at", "month").alias("month"))
    for table in events:
        found = found.union(table.select(F.trunc("txn_time", "month")))
    return cut_lineage(found.where("month is not null").distinct())


def _each_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """``rows``, which hold from ``month`` up to ``next``, once for each of ``months`` in between."""
    first, last = (months.agg(f("month")).scalar() for f in (F.min, F.max))
    begin, end = F.greatest("month", first), F.least(F.add_months("next", -1), last)
    spanned = rows.withColumn("_begin", begin).withColumn("_end", end).where("_begin <= _end")
    every = F.explode(F.sequence("_begin", "_end", F.expr("interval 1 month")))
    return spanned.withColumn("month", every).drop("next", "_begin", "_end").join(months, "month", "left_semi")


def _listed(changes: DataFrame) -> DataFrame:
    """By how many items an account's listings grow or shrink in a month."""
    states = (
        changes.groupBy(*ITEM, _month("changed_at").alias("month"))
        .agg(F.max(F.struct("changed_at", "seq", "account_id", "spender")).alias("s"))
        .withColumn("next", _next(ITEM))
        .where("s.spender is not null and s.account_id is not null")
    )
    begins = F.struct(F.col("month"), F.lit(1).alias("listed"))
    ends = F.struct(F.col("next").alias("month"), F.lit(-1).alias("listed"))
    return states.select("token_id", F.col("s.account_id").alias("account_id"), F.inline(F.array(begins, ends))).where(
        "month is not null"
    )


def _prices(listings: DataFrame, months: DataFrame) -> DataFrame:
    """The lowest price among each seller's items' newest listings, for every month."""
    newest = (
        listings.where(~F.col("amount").eqNullSafe(F.lit(BULK)))
        .groupBy(*ITEM, _month("txn_time").alias("month"))
        .agg(F.max(F.struct("txn_time", "seq", "account_id_seller", "amount")).alias("l"))
        .withColumn("next", _next(ITEM))
    )
    price = parse_amount(F.col("l.amount")).alias("price")
    priced = newest.select("token_id", F.col("l.account_id_seller").alias("account_id"), price, "month", "next")
    return _each_month(priced, months).groupBy(*ACCOUNT, "month").agg(F.min("price").alias("price"))


def holder_report_history(
    collections: DataFrame,
    changes: DataFrame,
    listings: DataFrame,
    transactions: DataFrame,
    mints: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """The holder report's rows for every month in which the market moved, known at its end.

    ``changes`` has every change of an item's holder or spender. Later events never change an
    earlier month, except listings without a time.
    """
    months = _active_months(changes, listings, transactions, mints)
    tokens = configured(collections)
    own = lambda table: table.join(tokens, "token_id", "left_semi")
    side = lambda account, amount: F.struct(F.col(account).alias("account_id"), *amount)
    nothing = F.lit(None).cast(AMOUNT)
    sold = side("account_id_seller", [F.col("amount").alias("sale"), nothing.alias("buy")])
    bought = side("account_id_buyer", [nothing.alias("sale"), F.col("amount").alias("buy")])
    traded = distinct_events(own(transactions)).select(
        "token_id", _month("txn_time").alias("month"), F.inline(F.array(sold, bought))
    )
    minted = own(mints).select(
        "token_id", _month("txn_time").alias("month"), F.col("account_id_buyer").alias("account_id"), F.col("amount").alias("mint")
    )
    names = (
        accounts.groupBy("account_id", _month("registered_at").alias("month"))
        .agg(F.max(F.struct("seq", "name")).alias("named"))
        .select(F.explode(tokens.agg(F.collect_list("token_id")).scalar()).alias("token_id"), "account_id", "month", "named")
    )
    moved = _listed(own(changes))
    for part in (traded, minted):
        moved = moved.unionByName(part, allowMissingColumns=True)
    sums = ("listed", "sale", "buy", "mint")
    rows = moved.groupBy(*ACCOUNT, "month").agg(*[F.sum(c).alias(c) for c in sums])
    for part in (names, _prices(own(listings), months)):
        rows = rows.unionByName(part, allowMissingColumns=True)
    # Of an account's rows for one month only the last holds for any time, and it knows what the others say.
    so_far = Window.partitionBy(*ACCOUNT).orderBy("month")
    in_month = so_far.rangeBetween(Window.currentRow, Window.currentRow)
    known = (
        rows.where("account_id is not null")
        .select(
            *ACCOUNT, "month", _next(ACCOUNT).alias("next"), F.max("named").over(so_far).alias("named"),
            *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums],
            F.struct(F.col("month"), F.min("price").over(in_month).alias("price")).alias("lowest"),
        )
        .where("named is not null or listed > 0")
    )
    price = F.when(F.col("lowest.month") == F.col("month"), F.col("lowest.price"))
    return _each_month(known, months).select(
        F.last_day("month").alias("month_end"),
        *ACCOUNT,
        F.coalesce("named.name", F.lit("Unknown")).alias("name"),
        F.col("listed").alias("nfts_listed"),
        F.coalesce(price, F.lit(0)).cast(AMOUNT).alias("lowest_list_price"),
        F.col("sale").cast(VOLUME).alias("total_sale_volume"),
        F.col("buy").cast(VOLUME).alias("total_buy_volume"),
        F.col("mint").cast(VOLUME).alias("total_mint_volume"),
    )
