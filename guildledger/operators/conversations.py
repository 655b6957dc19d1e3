"""Conversations: which messages get a reply, with what history and prompt.

Every channel is handled at once. Order inside a channel is (ts, message_id).
A channel can hold a large share of all messages, so positions are computed
per (channel, hour) and shifted by the earlier hours' counts, and time-range
windows run per (channel, hour) with a short look-ahead copy of the next hour's
first seconds. No step sends a whole channel to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.config import Persona, ServerConfig
from guildledger.functions.columns import (
    MICROS_PER_HOUR,
    first_option,
    positions_within,
    render_line,
)
from guildledger.operators.routing import distinct_interactions, distinct_messages
from guildledger.session import cut_lineage


def is_admitted(server: ServerConfig = ServerConfig()) -> Column:
    """True for messages the bot may react to; null counts as no."""
    # Plain comparisons, so that as a filter they reach the scan.
    return (
        F.col("guild_id").isNotNull()
        & F.col("guild_id").isin(list(server.allowed_guilds))
        & (F.col("author_id") != F.lit(server.bot_id))
    )


def is_active(server: ServerConfig = ServerConfig()) -> Column:
    """True for admitted messages in open threads that the bot started; null counts as no."""
    return (
        (F.col("thread_owner_id") == F.lit(server.bot_id))
        & (F.col("thread_archived") == F.lit(False))
        & (F.col("thread_locked") == F.lit(False))
        & F.col("thread_name").startswith(server.active_thread_prefix)
        & is_admitted(server)
    )


def admit_messages(messages: DataFrame, server: ServerConfig = ServerConfig()) -> DataFrame:
    """Messages the bot may react to: allowed servers, not direct, not its own."""
    return distinct_messages(messages.where(is_admitted(server)))


def spoken_line(server: ServerConfig = ServerConfig()) -> tuple[Column, Column, Column]:
    """Whether a message says anything in a prompt, its speaker and its text.

    A thread starter with a cached embed field speaks as that field; content
    starting with the greeting command becomes the fixed greeting; other
    non-empty content passes through unchanged.
    """
    starter = F.col("is_thread_starter") & F.col("starter_name").isNotNull()
    has_value = F.col("starter_value").isNotNull() & (F.col("starter_value") != "")
    content = F.col("content")
    has_content = content.isNotNull() & (content != "")
    speaks = F.when(starter, has_value).otherwise(has_content)
    user = F.when(starter, F.col("starter_name")).otherwise(F.col("author_name"))
    text = (
        F.when(starter, F.col("starter_value"))
        .when(content.startswith("!gm"), F.lit(server.greeting_text))
        .otherwise(content)
    )
    return speaks, user, text


def normalize_messages(messages: DataFrame, server: ServerConfig = ServerConfig()) -> DataFrame:
    """Speaker and text for prompts; messages that carry nothing give no row."""
    speaks, user, text = spoken_line(server)
    return (
        distinct_messages(messages)
        .where(speaks)
        .select("message_id", user.alias("user"), text.alias("text"))
    )


def active_thread_messages(messages: DataFrame, server: ServerConfig = ServerConfig()) -> DataFrame:
    """Admitted messages in open threads the bot started, which the bot answers."""
    return distinct_messages(messages.where(is_active(server))).select(
        "message_id", "channel_id", "author_id", "ts"
    )


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))


def channel_positions(messages: DataFrame, channels: DataFrame | None = None) -> DataFrame:
    """Position 1.. of every distinct message in its channel, by (ts, message_id).

    ``channels`` limits the work to channels that need it.
    """
    msgs = distinct_messages(messages).select("message_id", "channel_id", "ts", "author_id")
    if channels is not None:
        msgs = msgs.join(channels.select("channel_id").distinct(), "channel_id", "left_semi")
    return positions_within(
        msgs,
        ["channel_id"],
        [F.col("ts").asc(), F.col("message_id").asc()],
        _hour(F.col("ts")),
    )


def speaking_rows(positions: DataFrame, normalized: DataFrame) -> DataFrame:
    """The normalised messages at their place in their channel."""
    return positions.join(normalized, "message_id").select(
        "channel_id", "position", "message_id", "user", "text"
    )


def histories(speaking: DataFrame, triggers: DataFrame, keys: list[str], longest: int) -> DataFrame:
    """What is said in the last ``n`` channel messages up to each trigger, as one array ``history``.

    ``speaking`` is :func:`speaking_rows` output; ``triggers`` holds ``keys``
    plus channel_id, position and n, which is ``longest`` at most. Messages that
    say nothing still count towards ``n``; triggers without history give no row.

    A channel is cut into blocks of ``longest`` positions. A message goes to its
    own block and the next, where all histories that hold it are read, so it is
    moved twice however many they are.
    """
    block = F.floor((F.col("position") - 1) / F.lit(longest))
    said = (
        speaking.select("*", F.explode(F.array(block, block + 1)).alias("_block"))
        .groupBy("channel_id", "_block")
        .agg(F.sort_array(F.collect_list(F.struct("position", "message_id", "user", "text"))).alias("_said"))
    )
    asked = triggers.groupBy("channel_id", block.alias("_block")).agg(
        F.collect_list(F.struct(*keys, "position", "n")).alias("_asked")
    )
    each = asked.join(said, ["channel_id", "_block"]).select(F.explode("_asked").alias("_by"), "_said")
    last = F.col("_by.position")
    seen = F.filter("_said", lambda m: m["position"].between(last - F.col("_by.n") + 1, last))
    return each.select(*[F.col(f"_by.{k}").alias(k) for k in keys], seen.alias("history")).where(F.size("history") > 0)


def history_rows(found: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`histories` as rows; ``pos`` numbers those of a trigger from the oldest."""
    rows = found.select(*keys, F.posexplode("history").alias("_at", "_m"))
    return rows.select(*keys, (F.col("_at") + 1).alias("pos"), "_m.message_id", "_m.user", "_m.text")


def thread_histories(
    messages: DataFrame, server: ServerConfig = ServerConfig(), n: int | None = None
) -> DataFrame:
    """:func:`histories` of every thread message the bot answers."""
    n = server.thread_cap if n is None else n
    # Triggers and positions each feed several joins; written once, they are not recomputed.
    active = cut_lineage(active_thread_messages(messages, server))
    positions = cut_lineage(channel_positions(messages, active))
    triggers = active.select(F.col("message_id").alias("trigger_id"), "channel_id").join(
        positions.select(F.col("message_id").alias("trigger_id"), "position"), "trigger_id"
    ).withColumn("n", F.lit(n))
    speaking = speaking_rows(positions, normalize_messages(messages, server))
    return histories(speaking, triggers, ["trigger_id"], n)


def context_windows(
    messages: DataFrame, server: ServerConfig = ServerConfig(), n: int | None = None
) -> DataFrame:
    """History of every thread message the bot answers, oldest first."""
    return history_rows(thread_histories(messages, server, n), ["trigger_id"])


def command_triggers(
    messages: DataFrame, routes: DataFrame, server: ServerConfig = ServerConfig()
) -> DataFrame:
    """Admitted greeting and recap commands with their history length."""
    sizes = F.when(F.col("command") == "greeting", F.lit(server.greeting_window)).otherwise(
        F.lit(server.recap_window)
    )
    return (
        routes.where(F.col("command").isin("greeting", "recap"))
        .join(admit_messages(messages, server).select("message_id"), "message_id", "left_semi")
        .select(F.col("message_id").alias("trigger_id"), "command", "channel_id", sizes.alias("n"))
    )


def command_histories(
    messages: DataFrame,
    routes: DataFrame,
    server: ServerConfig = ServerConfig(),
    triggers: DataFrame | None = None,
) -> DataFrame:
    """:func:`histories` of greeting (the message alone) and recap (last fifty) commands.

    ``triggers`` is :func:`command_triggers` output when the caller already has it.
    """
    # Triggers and positions each feed several joins; written once, they are not recomputed.
    if triggers is None:
        triggers = cut_lineage(command_triggers(messages, routes, server))
    positions = cut_lineage(channel_positions(messages, triggers))
    placed = triggers.join(
        positions.select(F.col("message_id").alias("trigger_id"), "position"), "trigger_id"
    )
    speaking = speaking_rows(positions, normalize_messages(messages, server))
    longest = max(server.greeting_window, server.recap_window)
    return histories(speaking, placed, ["trigger_id", "command"], longest)


def command_contexts(messages: DataFrame, routes: DataFrame, server: ServerConfig = ServerConfig()) -> DataFrame:
    """History of greeting (the message alone) and recap (last fifty) commands, oldest first."""
    return history_rows(command_histories(messages, routes, server), ["trigger_id", "command"])


def last_within(msgs: DataFrame, delay_seconds: int) -> DataFrame:
    """For every message, the channel's last message up to ``delay`` seconds later.

    ``msgs`` holds distinct messages with at least (message_id, channel_id,
    author_id, ts). The frame is a range window per channel and block of an hour,
    or of the delay if that is longer; messages in the first ``delay`` seconds of
    a block are copied into the previous one as look-ahead only, so a busy
    channel is split by time. Adds ``_last`` = struct(tsu, message_id, author_id).
    """
    delay_us = int(delay_seconds) * 1_000_000
    width = max(MICROS_PER_HOUR, delay_us)
    micros = F.unix_micros("ts")
    block = F.floor(micros / F.lit(width))
    own = F.struct(block.alias("_block"), F.lit(True).alias("_own"))
    ahead = F.struct((block - 1).alias("_block"), F.lit(False).alias("_own"))
    is_ahead = micros - block * F.lit(width) < F.lit(delay_us)
    placed = msgs.select(
        "*", micros.alias("tsu"), F.inline(F.when(is_ahead, F.array(own, ahead)).otherwise(F.array(own)))
    )
    frame = Window.partitionBy("channel_id", "_block").orderBy("tsu").rangeBetween(0, delay_us)
    last = F.max(F.struct("tsu", "message_id", "author_id")).over(frame)
    return placed.withColumn("_last", last).where("_own").select(*msgs.columns, "_last")


def is_stale(bot_id: int) -> Column:
    """Whether ``_last`` of :func:`last_within` makes the answer to a message stale."""
    return (F.col("_last.message_id") != F.col("message_id")) & (
        F.col("_last.author_id") != F.lit(bot_id)
    )


def debounce_messages(
    messages: DataFrame, server: ServerConfig = ServerConfig(), delay_seconds: int | None = None
) -> DataFrame:
    """Whether a newer message makes each admitted message's answer stale.

    The answer to m is stale when the channel's last message up to ``delay``
    seconds after m is another message not written by the bot.
    """
    delay = server.reply_delay_seconds if delay_seconds is None else delay_seconds
    msgs = distinct_messages(
        messages.select("message_id", "channel_id", "author_id", "ts", is_admitted(server).alias("_admitted"))
    )
    return last_within(msgs, delay).where("_admitted").select(
        "message_id",
        "channel_id",
        is_stale(server.bot_id).alias("stale"),
        F.col("_last.message_id").alias("last_message_id"),
    )


TOO_LONG_HINT = "maximum context length"


def close_threads(
    messages: DataFrame,
    completions: DataFrame,
    server: ServerConfig = ServerConfig(),
    positions: DataFrame | None = None,
) -> DataFrame:
    """Where each bot thread closes: a message above the cap, or a reply too long.

    The earliest candidate by (ts, message_id) wins, and 'cap' wins a tie.
    ``positions`` is :func:`channel_positions` output covering at least the
    threads' channels, when the caller already has it.
    """
    active = active_thread_messages(messages, server)
    if positions is None:
        positions = channel_positions(messages, active)
    at = active.join(positions.select("message_id", "position"), "message_id")
    too_long = completions.where(
        (F.col("error_type") == "invalid_request") & F.col("error_message").contains(TOO_LONG_HINT)
    ).select("message_id").distinct()
    over_cap = at.where(F.col("position") > server.thread_cap).select(
        "channel_id", "ts", "message_id", F.lit(0).alias("_rank"), F.lit("cap").alias("reason")
    )
    long_reply = at.join(too_long, "message_id", "left_semi").select(
        "channel_id", "ts", "message_id", F.lit(1).alias("_rank"), F.lit("too_long").alias("reason")
    )
    first = (
        over_cap.unionByName(long_reply)
        .groupBy("channel_id")
        .agg(F.min(F.struct("ts", "message_id", "_rank", "reason")).alias("_c"))
    )
    return first.select(
        "channel_id",
        F.col("_c.message_id").alias("message_id"),
        F.col("_c.reason").alias("reason"),
        F.lit(server.closed_thread_name).alias("new_name"),
    )


def closure_points(messages: DataFrame, closures: DataFrame) -> DataFrame:
    """(channel_id, close_ts, close_id) of each closing message."""
    return closures.join(
        distinct_messages(messages).select("message_id", F.col("ts").alias("close_ts")), "message_id"
    ).select("channel_id", "close_ts", F.col("message_id").alias("close_id"))


def render_transcripts(found: DataFrame, keys: list[str], separator: str) -> DataFrame:
    """One transcript per row of :func:`histories`: ``user: text`` lines, oldest first."""
    lines = F.transform("history", lambda m: render_line(m["user"], m["text"]))
    return found.select(
        *keys,
        F.array_join(lines, "\n" + separator).alias("transcript"),
        F.size("history").alias("messages"),
    )


def prompt_text(conversation: Column, persona: Persona = Persona()) -> Column:
    """The model prompt around a rendered conversation (which may be empty)."""
    parts = [
        F.lit(f"System: Instructions for {persona.bot_name}: {persona.instructions}"),
        F.lit("System: Example conversations:"),
    ]
    if persona.examples:
        parts.append(F.lit(persona.examples))
    parts += [
        F.lit("System: Current conversation:"),
        conversation,
        F.lit(f"{persona.bot_name}:"),
    ]
    return F.concat_ws("\n" + persona.separator, *parts)


def welcome_prompts(members: DataFrame, persona: Persona = Persona()) -> DataFrame:
    """A greeting prompt for every member who joined, as a one-turn conversation."""
    mention = F.concat(F.lit("<@"), F.col("user_id").cast("string"), F.lit(">"))
    welcome = F.replace(F.lit(persona.welcome_text), F.lit("{mention}"), mention)
    line = F.concat(mention, F.lit(": "), welcome)
    return members.where(~F.col("is_bot")).select("user_id", prompt_text(line, persona).alias("prompt"))


def chat_command_prompts(interactions: DataFrame, persona: Persona = Persona()) -> DataFrame:
    """A prompt for every chat slash command with a non-empty message."""
    message = first_option(F.col("options"), "message")
    calls = distinct_interactions(interactions.where(F.col("command") == "chat")).select(
        "interaction_id", "user_id", "user_name", message.alias("_m")
    )
    line = F.concat(F.col("user_name"), F.lit(": "), F.col("_m"))
    return calls.where(F.col("_m").isNotNull() & (F.col("_m") != "")).select(
        "interaction_id", "user_id", prompt_text(line, persona).alias("prompt")
    )
