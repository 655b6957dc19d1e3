"""Market jobs over a root folder of tables: holder reports and volumes.

Each function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.config import ServerConfig
from guildledger.operators import report as rep
from guildledger.operators import report_history, trading
from guildledger.operators.quality import clean_listings, clean_transactions
from guildledger.operators.routing import report_requests
from guildledger.session import cut_lineage
from guildledger.sources.tables import Tables


def _standings(t: Tables) -> DataFrame:
    return rep.standings(t.collections, t.nft_holdings, t.accounts)


def _trades(t: Tables) -> DataFrame:
    # Filtering first keeps other collections' trades out of the shuffles.
    tokens = rep.configured(t.collections)
    tables = (t.nft_listings, t.nft_transactions, t.nft_mints)
    return rep.trades(*(df.join(tokens, "token_id", "left_semi") for df in tables))


def holder_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and account: listed items, lowest price and trade volumes."""
    t = Tables(spark, root)
    return rep.holder_report(_standings(t), _trades(t))


def holder_report_compat(spark: SparkSession, root: str) -> DataFrame:
    """The holder report with the original tool's counting kept, for comparison."""
    t = Tables(spark, root)
    return rep.holder_report(_standings(t), _trades(t), rep.bulk_listed(t.nft_listings))


def top_listed_holders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most items listed per collection, with their report rows."""
    t = Tables(spark, root)
    # Written once: it picks the trades to add up, and then takes their sums.
    top = cut_lineage(rep.most_listed(_standings(t), k))
    accounts = ["token_id", "account_id"]
    report = rep.holder_report(top, _trades(t).join(top.select(accounts), accounts, "left_semi"))
    return report.join(top.select(*accounts, F.col("rank").cast("int").alias("rank")), accounts).select(
        "token_id", "rank", *rep.REPORT_COLUMNS[1:]
    )


def listed_report_replies(
    spark: SparkSession, root: str, server: ServerConfig = ServerConfig()
) -> DataFrame:
    """Every admin report request answered with the top holders of its collection."""
    t = Tables(spark, root)
    requests = report_requests(t.interactions, t.chat_messages, server)
    top = rep.most_listed(_standings(t), max(server.text_report_rows, server.slash_report_rows))
    return (
        requests.join(top, "token_id")
        .where(F.col("rank") <= F.col("k"))
        .select(
            "request_id",
            "source",
            "token_id",
            F.col("rank").cast("int").alias("rank"),
            "account_id",
            F.coalesce("name", F.lit("Unknown")).alias("name"),
            F.col("listed_count").alias("nfts_listed"),
        )
    )


def listed_items(spark: SparkSession, root: str) -> DataFrame:
    """Items currently listed for sale, from the ledger state."""
    return rep.listed_items(Tables(spark, root).nft_holdings)


def latest_priced_listing(spark: SparkSession, root: str) -> DataFrame:
    """Newest non-bulk listing of each item over all history."""
    return rep.latest_priced_listing(Tables(spark, root).nft_listings)


def lowest_list_price(spark: SparkSession, root: str) -> DataFrame:
    """Lowest price among each seller's items' newest non-bulk listings."""
    return rep.lowest_list_price(latest_priced_listing(spark, root))


def sale_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total sale amount per collection and seller."""
    return rep.sale_volume(Tables(spark, root).nft_transactions)


def buy_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total purchase amount per collection and buyer."""
    return rep.buy_volume(Tables(spark, root).nft_transactions)


def mint_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total mint spend per collection and minting account."""
    return rep.mint_volume(Tables(spark, root).nft_mints)


def trading_profits(spark: SparkSession, root: str) -> DataFrame:
    """What each account earned by reselling items."""
    t = Tables(spark, root)
    return trading.trading_profits(clean_transactions(t.nft_transactions), t.nft_mints)


def floor_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each collection's floor price and listed items on every day its market moved."""
    t = Tables(spark, root)
    priced = clean_listings(t.nft_listings).where("not is_bulk")
    return trading.floor_price_history(t.nft_holding_changes, t.nft_listings, priced)


def holder_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The holder report as of each month end."""
    t = Tables(spark, root)
    return report_history.holder_report_history(
        t.collections, t.nft_holding_changes, t.nft_listings, t.nft_transactions, t.nft_mints, t.accounts
    )


def round_trip_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales that return an item to an account that had sold it."""
    return trading.round_trip_sales(clean_transactions(Tables(spark, root).nft_transactions))
