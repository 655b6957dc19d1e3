"""Summaries that merge partial results instead of sorting whole groups.

Quantiles use Spark's mergeable quantile sketch; distinct chatters are counted
exactly through two map-side-combined aggregates. Either way a collection-month
or channel-day holding a third of the rows is summarised before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketch, as a fraction of the group size.
QUANTILE_ACCURACY = 10_000


def sale_price_quantiles(clean_sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile sale amount per collection and UTC month."""
    q = F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        clean_sales.withColumn("month", F.trunc(F.to_date("txn_time"), "month"))
        .groupBy("token_id", "month")
        .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
        .select(
            "token_id",
            "month",
            "sales",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def daily_active_chatters(messages: DataFrame, bot_id: int) -> DataFrame:
    """Distinct messages and distinct human authors per channel and UTC day.

    Both counts are exact, which meets any error bound. A distinct-count sketch
    cannot: its registers are fixed per group (about 12 KB at 1% error), so
    thousands of small channel-days cost more than the exact count, and two
    authors sharing a register already put a nine-person day 11% off. Messages
    are first deduplicated by id, then counted per (channel, day, author) and
    summed per (channel, day); both aggregates combine map-side, so a channel
    or an author holding a third of the rows is reduced before any shuffle.
    """
    per_author = (
        messages.select("message_id", "channel_id", "author_id", F.to_date("ts").alias("day"))
        .dropDuplicates(["message_id"])
        .groupBy("channel_id", "day", "author_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_author.groupBy("channel_id", "day").agg(
        F.sum("_n").cast("long").alias("messages"),
        F.count_if(F.col("author_id") != F.lit(bot_id)).cast("double").alias("chatters"),
    )
