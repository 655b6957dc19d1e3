"""Cleaning and summary jobs over a root folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildledger.config import ServerConfig
from guildledger.operators import quality as q
from guildledger.operators import stats
from guildledger.sources.tables import Tables


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed and deduplicated listing events."""
    return q.clean_listings(Tables(spark, root).nft_listings)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Complete, deduplicated sale events."""
    return q.clean_transactions(Tables(spark, root).nft_transactions)


def quarantined_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows that fail validation, as stored, each with its reason."""
    return q.quarantined_listings(Tables(spark, root).nft_listings)


def quarantined_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows that fail validation, as stored, each with its reason."""
    return q.quarantined_transactions(Tables(spark, root).nft_transactions)


def write_clean_market(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write cleaned listings and sales by collection, with their quarantines."""
    t = Tables(spark, root)
    q.write_clean(
        q.clean_listings(t.nft_listings), q.quarantined_listings(t.nft_listings), f"{out_dir}/listings"
    )
    q.write_clean(
        q.clean_transactions(t.nft_transactions),
        q.quarantined_transactions(t.nft_transactions),
        f"{out_dir}/transactions",
    )


def approx_sale_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate sale-price quantiles per collection and month."""
    return stats.sale_price_quantiles(clean_transactions(spark, root))


def approx_daily_active_chatters(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct human posters per channel and day (counted exactly)."""
    return stats.daily_active_chatters(Tables(spark, root).chat_messages, ServerConfig().bot_id)
