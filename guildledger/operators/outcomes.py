"""What became of the thread messages that the bot should answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.config import ModerationThresholds, ServerConfig
from guildledger.functions.columns import MICROS_PER_HOUR
from guildledger.operators.conversations import closure_points, debounce_messages, is_active
from guildledger.operators.moderation import verdict
from guildledger.operators.routing import distinct_messages


def with_last_message(messages: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments (channel_id, at, ...)`` with ``last_message``, the channel's last one up to ``at``.

    ``last_message`` is a struct ``ts, message_id, author_id``, null if there was none. A busy channel is
    split by hour, and each hour starts from the last message of the hours before it.
    """
    said = messages.select(
        "channel_id", F.col("ts").alias("at"), F.struct("ts", "message_id", "author_id").alias("_said")
    )
    hour = F.floor(F.unix_micros("at") / F.lit(MICROS_PER_HOUR))
    timeline = moments.withColumn("_asked", F.lit(True)).unionByName(said, allowMissingColumns=True).withColumn("_hour", hour)
    before = Window.partitionBy("channel_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        timeline.groupBy("channel_id", "_hour")
        .agg(F.max("_said").alias("_newest"))
        .select("channel_id", "_hour", F.max("_newest").over(before).alias("_carried"))
    )
    within = Window.partitionBy("channel_id", "_hour").orderBy("at")
    return (
        timeline.withColumn("_said", F.max("_said").over(within))
        .where("_asked")
        .join(carried, ["channel_id", "_hour"])
        .select(*moments.columns, F.coalesce("_said", "_carried").alias("last_message"))
    )


def is_late(message_id: Column, bot_id: int) -> Column:
    """Whether ``last_message`` shows that somebody else wrote after the message to answer."""
    last = F.col("last_message")
    return F.coalesce((last["message_id"] != message_id) & (last["author_id"] != F.lit(bot_id)), F.lit(False))


def late_answers(completions: DataFrame, messages: DataFrame, server: ServerConfig = ServerConfig()) -> DataFrame:
    """``completion_id`` of each answer in a bot thread that came after somebody else had written again.

    ``messages`` must hold the threads' channels whole.
    """
    active = messages.where(is_active(server)).select("message_id")
    moments = completions.join(active, "message_id", "left_semi").select(
        "completion_id", "message_id", "channel_id", F.col("created_at").alias("at")
    )
    return with_last_message(messages, moments).where(is_late(F.col("message_id"), server.bot_id)).select("completion_id")


def thread_message_outcomes(
    messages: DataFrame,
    closings: DataFrame,
    completions: DataFrame,
    classified: DataFrame,
    thresholds: ModerationThresholds = ModerationThresholds(),
    server: ServerConfig = ServerConfig(),
) -> DataFrame:
    """One row per message to answer: what became of it, and how long the model took.

    ``messages`` must hold the threads' channels whole, ``closings`` their :func:`close_threads` rows and
    ``classified`` the status of each completion. Of several completions the newest counts.
    """
    points = closure_points(messages, closings).join(closings.select("channel_id", "reason"), "channel_id")
    stale = debounce_messages(messages, server).select("message_id", "stale")
    newest = completions.groupBy("message_id").agg(F.max(F.struct("created_at", "completion_id")).alias("_c"))
    active = distinct_messages(messages.where(is_active(server))).select(
        "message_id", "channel_id", "ts", (verdict(F.col("moderation"), thresholds)["status"] == "blocked").alias("blocked")
    )
    answered = active.join(newest, "message_id").select(
        "message_id", "channel_id", F.col("_c.created_at").alias("at"), F.col("_c.completion_id").alias("completion_id")
    )
    answers = (
        with_last_message(messages, answered)
        .join(classified.select("completion_id", "status"), "completion_id")
        .select("message_id", "at", "completion_id", F.when(is_late(F.col("message_id"), server.bot_id), "late").otherwise(F.col("status")).alias("status"))
    )
    place, close = F.struct("ts", "message_id"), F.struct("close_ts", "close_id")
    closed = F.col("close_id").isNotNull() & (
        (place > close) | ((F.col("message_id") == F.col("close_id")) & (F.col("reason") == "cap"))
    )
    unsent = F.when(closed, "closed").when(F.col("blocked"), "blocked").when(F.col("stale"), "stale")
    sent = F.col("_unsent").isNull()
    wait = (F.unix_micros("at") - F.unix_micros("ts")) / F.lit(1_000_000)
    return (
        active.join(points, "channel_id", "left")
        .join(stale, "message_id", "left")
        .join(answers, "message_id", "left")
        .withColumn("_unsent", unsent)
        .select(
            "message_id",
            "channel_id",
            F.coalesce("_unsent", "status", F.lit("unanswered")).alias("outcome"),
            F.when(sent, F.col("completion_id")).alias("completion_id"),
            F.when(sent, wait).alias("wait_seconds"),
        )
    )
