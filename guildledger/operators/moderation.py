"""Moderation verdicts, alerts and what happens to stored model responses.

A verdict walks a message's ordered category scores with array functions, so it
is computed inside each row with no shuffle. Thresholds are a small literal
map; a category without one uses 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.config import ModerationThresholds, ServerConfig
from guildledger.functions.columns import MICROS_PER_HOUR, positions_within, strip_unicode
from guildledger.operators.conversations import (
    active_thread_messages,
    admit_messages,
    closure_points,
    is_active,
)
from guildledger.operators.routing import distinct_messages
from guildledger.session import cut_lineage

SCORES = "array<struct<category:string,score:double>>"


def _limits(values: dict[str, float]) -> Column:
    if not values:
        return F.create_map().cast("map<string,double>")
    items = []
    for k, v in values.items():
        items += [F.lit(k), F.lit(float(v))]
    return F.create_map(*items)


def verdict(scores: Column, thresholds: ModerationThresholds) -> Column:
    """struct(status, blocked_by, flags) for an ordered array of (category, score)."""
    flag_at = _limits(thresholds.flag_map())
    block_at = _limits(thresholds.block_map())
    arr = F.coalesce(scores, F.array().cast(SCORES))

    def above(limits: Column):
        def test(x: Column) -> Column:
            limit = F.coalesce(F.try_element_at(limits, x["category"]), F.lit(1.0))
            return F.coalesce(x["score"] > limit, F.lit(False))

        return test

    idx = F.array_position(F.transform(arr, above(block_at)), True)
    blocked_by = F.when(idx > 0, F.element_at(arr, idx.cast("int"))["category"])
    walked = F.when(idx > 0, F.slice(arr, F.lit(1), (idx - 1).cast("int"))).otherwise(arr)
    flags = F.transform(F.filter(walked, above(flag_at)), lambda x: x["category"])
    status = (
        F.when(idx > 0, F.lit("blocked"))
        .when(F.size(flags) > 0, F.lit("flagged"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(status.alias("status"), blocked_by.alias("blocked_by"), flags.alias("flags"))


def moderation_verdicts(
    messages: DataFrame, thresholds: ModerationThresholds = ModerationThresholds()
) -> DataFrame:
    """Blocked, flagged or ok for every chat message, from its stored scores."""
    return (
        distinct_messages(messages)
        .select("message_id", verdict(F.col("moderation"), thresholds).alias("v"))
        .select("message_id", "v.status", "v.blocked_by", "v.flags")
    )


def _route(server: ServerConfig) -> Column:
    if not server.moderation_routes:
        return F.lit(None).cast("long")
    items = []
    for guild, channel in server.moderation_routes:
        items += [F.lit(guild), F.lit(channel)]
    return F.try_element_at(F.create_map(*items), F.col("guild_id"))


def moderation_alerts(
    messages: DataFrame,
    thresholds: ModerationThresholds = ModerationThresholds(),
    server: ServerConfig = ServerConfig(),
) -> DataFrame:
    """One moderator alert per flagged or blocked admitted message with a route."""
    status = verdict(F.col("moderation"), thresholds)["status"]
    scored = messages.where((status != "ok") & _route(server).isNotNull())
    admitted = admit_messages(scored, server).select(
        "message_id",
        "guild_id",
        "channel_id",
        "author_id",
        "content",
        verdict(F.col("moderation"), thresholds).alias("v"),
    )
    blocked = F.col("v.status") == "blocked"
    url = F.concat(
        F.lit(server.chat_base_url + "/channels/"),
        F.col("guild_id").cast("string"),
        F.lit("/"),
        F.col("channel_id").cast("string"),
        F.lit("/"),
        F.col("message_id").cast("string"),
    )
    return (
        admitted.where(F.col("v.status") != "ok")
        .withColumn("alert_channel_id", _route(server))
        .where(F.col("alert_channel_id").isNotNull())
        .select(
            "message_id",
            F.col("alert_channel_id").cast("long").alias("alert_channel_id"),
            F.col("v.status").alias("status"),
            "author_id",
            F.when(blocked, F.substring("content", 1, server.blocked_excerpt))
            .otherwise(F.substring("content", 1, server.flagged_excerpt))
            .alias("excerpt"),
            F.when(~blocked, url).alias("message_url"),
            F.when(blocked, F.array_append(F.col("v.flags"), F.col("v.blocked_by")))
            .otherwise(F.col("v.flags"))
            .alias("reasons"),
        )
    )


def deleted_blocked_messages(
    messages: DataFrame,
    thresholds: ModerationThresholds = ModerationThresholds(),
    server: ServerConfig = ServerConfig(),
) -> DataFrame:
    """Blocked messages in active bot threads; they are deleted from later history."""
    active = active_thread_messages(messages, server).select("message_id", "channel_id")
    verdicts = moderation_verdicts(messages, thresholds).where(F.col("status") == "blocked")
    return active.join(verdicts, "message_id").select("message_id", "channel_id", "blocked_by")


def thread_notices(
    messages: DataFrame,
    closings: DataFrame,
    thresholds: ModerationThresholds = ModerationThresholds(),
    server: ServerConfig = ServerConfig(),
) -> DataFrame:
    """The notice, if any, that each message to answer in a bot thread causes at once.

    ``closings`` holds :func:`close_threads` rows. The message that fills a thread
    announces its closing; later ones cause nothing.
    """
    points = closure_points(messages, closings).join(closings.select("channel_id", "reason"), "channel_id")
    closes = F.col("message_id").eqNullSafe(F.col("close_id")) & (F.col("reason") == "cap")
    open_until = F.col("close_id").isNull() | (F.struct("ts", "message_id") <= F.struct("close_ts", "close_id"))
    kind = (
        F.when(closes, "closed")
        .when(F.col("status") == "blocked", "deleted")
        .when(F.col("status") == "flagged", "flagged")
    )

    def about(sign: str, what: str) -> Column:
        return F.concat(F.lit(f"{sign} **"), "author_name", F.lit(f"'s message has been {what} by moderation.**"))

    text = (
        F.when(F.col("kind") == "closed", "**Thread closed** - Context limit reached, closing...")
        .when(F.col("kind") == "deleted", about("❌", "deleted"))
        .when(F.col("kind") == "flagged", about("⚠️", "flagged"))
    )
    return (
        distinct_messages(messages.where(is_active(server)))
        .withColumn("status", verdict(F.col("moderation"), thresholds)["status"])
        .join(points, "channel_id", "left")
        .where(open_until)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("message_id", "channel_id", "kind", text.alias("text"))
    )


TOO_LONG_TEXT = "This model's maximum context length"


def thread_channels(messages: DataFrame) -> DataFrame:
    """Channels that are threads, from the thread columns of their messages."""
    return (
        messages.where(F.col("thread_name").isNotNull() | F.col("thread_owner_id").isNotNull())
        .select("channel_id")
        .distinct()
    )


def classify_completions(
    completions: DataFrame,
    messages: DataFrame,
    thresholds: ModerationThresholds = ModerationThresholds(),
) -> DataFrame:
    """One of six statuses and the bot's action for every stored model response."""
    threads = thread_channels(messages).withColumn("_thread", F.lit(True))
    c = completions.join(threads, "channel_id", "left").withColumn(
        "reply_clean", F.coalesce(strip_unicode(F.col("reply")), F.lit(""))
    ).withColumn("v", verdict(F.col("reply_moderation"), thresholds))
    err = F.col("error_type")
    invalid = err == "invalid_request"
    too_long = invalid & F.coalesce(F.col("error_message").contains(TOO_LONG_TEXT), F.lit(False))
    empty = F.col("reply_clean") == ""
    v_status = F.col("v.status")
    status = (
        F.when(too_long, F.lit("TOO_LONG"))
        .when(invalid, F.lit("INVALID_REQUEST"))
        .when(err.isNotNull(), F.lit("OTHER_ERROR"))
        .when(empty, F.lit("OK"))
        .when(v_status == "blocked", F.lit("MODERATION_BLOCKED"))
        .when(v_status == "flagged", F.lit("MODERATION_FLAGGED"))
        .otherwise(F.lit("OK"))
    )
    action = (
        F.when(too_long, F.when(F.col("_thread"), F.lit("close_thread")).otherwise(F.lit("none")))
        .when(err.isNotNull() | empty, F.lit("notice"))
        .when(v_status == "blocked", F.lit("withhold_and_alert"))
        .when(v_status == "flagged", F.lit("send_and_alert"))
        .otherwise(F.lit("send"))
    )
    categories = F.when(
        v_status == "blocked", F.array_append(F.col("v.flags"), F.col("v.blocked_by"))
    ).otherwise(F.col("v.flags"))
    moderated = err.isNull() & ~empty & (v_status != "ok")
    reasons = F.when(
        moderated, F.transform(categories, lambda x: F.concat(F.lit("from_response:"), x))
    ).otherwise(F.array().cast("array<string>"))
    return c.select(
        "completion_id",
        "message_id",
        status.alias("status"),
        action.alias("action"),
        "reply_clean",
        reasons.alias("reasons"),
    )


def chunk_text(df: DataFrame, column: str, size: int, keys: list[str]) -> DataFrame:
    """Cut ``column`` into numbered pieces of ``size`` code points; empty text gives none."""
    text = F.col(column)
    starts = F.when(
        F.length(text) > 0, F.sequence(F.lit(1), F.length(text), F.lit(size))
    ).otherwise(F.array().cast("array<int>"))
    return df.select(*keys, column, F.posexplode(starts).alias("_i", "_start")).select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("chunk_no"),
        F.substring(text, F.col("_start"), F.lit(size)).alias("chunk"),
    )


def chunk_replies(classified: DataFrame, size: int = ServerConfig().reply_chunk_size) -> DataFrame:
    """Pieces of every reply that is sent, each short enough for one chat message."""
    sent = classified.where(F.col("action").isin("send", "send_and_alert"))
    return chunk_text(sent, "reply_clean", size, ["completion_id"])


def sample_candidate(
    gif_requests: DataFrame, candidates: DataFrame, seed: int = 0, limit: int = 50
) -> DataFrame:
    """One image per request, picked repeatably at random among the term's first results.

    Each request computes the index of its pick from a hash of the seed and its
    id, then equi-joins on (term, index): no request meets all candidates.
    """
    ranked = (
        candidates.dropDuplicates(["term", "pos"])
        .withColumn("_k", F.row_number().over(Window.partitionBy("term").orderBy("pos")))
        .where(F.col("_k") <= limit)
    )
    counts = ranked.groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    picks = gif_requests.join(counts, "term", "left").withColumn(
        "_k", (F.pmod(F.xxhash64(F.lit(seed), F.col("message_id")), F.col("_n")) + 1).cast("int")
    )
    return picks.join(ranked.select("term", "_k", "url"), ["term", "_k"], "left").select(
        "message_id", "term", "url"
    )


# Notices posted in the channel, by status; {error} becomes the stored error message.
NOTICES = {
    "INVALID_REQUEST": "**Invalid request** - {error}",
    "OTHER_ERROR": "**Error** - {error}",
    "MODERATION_FLAGGED": "⚠️ **This conversation has been flagged by moderation.**",
    "MODERATION_BLOCKED": "❌ **The response has been blocked by moderation.**",
}
EMPTY_REPLY = "**Invalid response** - empty response"
KIND_ORDER = {"reply": 0, "alert": 1, "notice": 2, "close": 3}


def moderated_text(prompt: Column, reply: Column, length: int = ServerConfig().moderated_tail) -> Column:
    """The text to score for harm: the last ``length`` characters of prompt and reply; null without a reply."""
    said = strip_unicode(reply)
    return F.when(said != "", F.right(F.concat(F.coalesce(prompt, F.lit("")), said), F.lit(length)))


def _notice() -> Column:
    """The notice that a classified response causes in its channel, null for none."""
    text = F.when((F.col("status") == "OK") & (F.col("reply_clean") == ""), EMPTY_REPLY)
    for status, notice in NOTICES.items():
        filled = F.replace(F.lit(notice), F.lit("{error}"), F.coalesce("error_message", F.lit("")))
        text = text.when(F.col("status") == status, filled)
    return text


def reply_dispatch(
    completions: DataFrame,
    messages: DataFrame,
    thresholds: ModerationThresholds = ModerationThresholds(),
    server: ServerConfig = ServerConfig(),
) -> DataFrame:
    """Everything posted after the model answers, numbered in posting order per channel.

    Reply chunks, moderator alerts, notices and thread closures of each
    stored response follow its creation time; alerts go to the moderation
    channel of the server where the answered message was written, and name its author.
    Positions are per target channel.
    """
    # Every kind of post reads the classified responses, so they are written once.
    classified = cut_lineage(
        classify_completions(completions, messages, thresholds).join(
            completions.select("completion_id", "channel_id", "created_at", "error_message"), "completion_id"
        )
    )
    base = ["completion_id", "created_at"]
    replies = chunk_replies(classified, server.reply_chunk_size).join(
        classified.select("completion_id", "channel_id", "created_at"), "completion_id"
    ).select(
        *base,
        F.col("channel_id").alias("target_channel_id"),
        F.lit("reply").alias("kind"),
        F.col("chunk_no").alias("part"),
        F.col("chunk").alias("text"),
    )
    notices = classified.withColumn("text", _notice()).where("text is not null").select(
        *base,
        F.col("channel_id").alias("target_channel_id"),
        F.lit("notice").alias("kind"),
        F.lit(1).alias("part"),
        "text",
    )
    answered = messages.where(_route(server).isNotNull()).select("message_id", "guild_id", "author_name")
    blocked = F.col("status") == "MODERATION_BLOCKED"
    excerpt = F.when(blocked, F.substring("reply_clean", 1, server.blocked_excerpt)).otherwise(
        F.substring("reply_clean", 1, server.flagged_excerpt)
    )
    url = F.concat_ws("/", F.lit(server.chat_base_url), F.lit("channels"), "guild_id", "channel_id", "message_id")
    about = F.concat_ws(" - ", "author_name", F.array_join("reasons", ", "), excerpt, F.when(~blocked, url))
    alerts = (
        classified.where(F.col("action").isin("withhold_and_alert", "send_and_alert"))
        .join(answered, "message_id")
        .dropDuplicates(["completion_id"])
        .select(
            *base,
            _route(server).cast("long").alias("target_channel_id"),
            F.lit("alert").alias("kind"),
            F.lit(1).alias("part"),
            F.concat(F.when(blocked, "❌ ").otherwise("⚠️ "), about).alias("text"),
        )
    )
    closes = classified.where(F.col("action") == "close_thread").select(
        *base,
        F.col("channel_id").alias("target_channel_id"),
        F.lit("close").alias("kind"),
        F.lit(1).alias("part"),
        F.lit(server.closed_thread_name).alias("text"),
    )
    rank = F.lit(None).cast("int")
    for kind, r in KIND_ORDER.items():
        rank = F.when(F.col("kind") == kind, F.lit(r)).otherwise(rank)
    posts = replies.unionByName(alerts).unionByName(notices).unionByName(closes).withColumn(
        "_kind_rank", rank
    )
    numbered = positions_within(
        posts,
        ["target_channel_id"],
        [F.col("created_at"), F.col("completion_id"), F.col("_kind_rank"), F.col("part")],
        F.floor(F.unix_micros("created_at") / F.lit(MICROS_PER_HOUR)),
        name="dispatch_pos",
    )
    return numbered.select(
        "target_channel_id", "dispatch_pos", "completion_id", "kind",
        F.col("part").cast("int").alias("part"), "text",
    )
