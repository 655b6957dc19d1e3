"""Chat jobs over a root folder of tables: routing, history, prompts and moderation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.config import REPORTING_THRESHOLDS, ModerationThresholds, Persona, ServerConfig
from guildledger.operators import conversations as cv
from guildledger.operators import moderation as md
from guildledger.operators import routing as rt
from guildledger.operators import outcomes, scoring
from guildledger.operators.routing import distinct_messages
from guildledger.session import cut_lineage
from guildledger.sources.files import is_saved
from guildledger.sources.tables import Tables

SERVER = ServerConfig()
PERSONA = Persona()


def thread_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message of the channels that hold an answered bot-thread message.

    Debounce, verdicts, closures, positions and history all look only within
    a channel, so the thread jobs read this subset, written once to the
    shared checkpoint folder, instead of scanning and deduplicating the whole
    chat table at every step.
    """
    channels = cv.active_thread_messages(messages, SERVER).select("channel_id").distinct()
    return cut_lineage(
        distinct_messages(messages.join(channels, "channel_id", "left_semi"))
    )


def spoken_thread_messages(spark: SparkSession, root: str) -> DataFrame:
    """:func:`thread_messages` without the moderation scores, which histories don't need."""
    return thread_messages(Tables(spark, root).chat_messages.drop("moderation"))


def admit_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages the bot may react to."""
    return cv.admit_messages(Tables(spark, root).chat_messages, SERVER).select(
        "message_id", "guild_id", "channel_id", "author_id", "ts"
    )


def normalize_messages(spark: SparkSession, root: str) -> DataFrame:
    """Speaker and text pairs for prompts."""
    return cv.normalize_messages(Tables(spark, root).chat_messages, SERVER)


def active_thread_messages(spark: SparkSession, root: str) -> DataFrame:
    """Admitted messages in open bot threads."""
    return cv.active_thread_messages(Tables(spark, root).chat_messages, SERVER)


def route_commands(spark: SparkSession, root: str) -> DataFrame:
    """Text commands each chat message triggers."""
    return rt.route_commands(Tables(spark, root).chat_messages, SERVER)


def slash_command_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every slash-command call as a typed request."""
    return rt.slash_command_requests(Tables(spark, root).interactions, SERVER)


def context_windows(spark: SparkSession, root: str) -> DataFrame:
    """History of every thread message the bot answers."""
    return cv.context_windows(spoken_thread_messages(spark, root), SERVER)


def command_contexts(spark: SparkSession, root: str) -> DataFrame:
    """History of greeting and recap commands."""
    msgs = Tables(spark, root).chat_messages
    return cv.command_contexts(msgs, rt.route_commands(msgs, SERVER), SERVER)


def debounce_messages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each admitted message's answer went stale."""
    return cv.debounce_messages(Tables(spark, root).chat_messages, SERVER)


def close_threads(spark: SparkSession, root: str) -> DataFrame:
    """Where each bot thread closes."""
    t = Tables(spark, root)
    return cv.close_threads(thread_messages(t.chat_messages), t.completions, SERVER)


def render_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Each context window as one transcript."""
    found = cv.thread_histories(spoken_thread_messages(spark, root), SERVER)
    return cv.render_transcripts(found, ["trigger_id"], PERSONA.separator)


def welcome_prompts(spark: SparkSession, root: str) -> DataFrame:
    """A greeting prompt for every member who joined."""
    return cv.welcome_prompts(Tables(spark, root).members, PERSONA)


def chat_command_prompts(spark: SparkSession, root: str) -> DataFrame:
    """A prompt for every chat slash command."""
    return cv.chat_command_prompts(Tables(spark, root).interactions, PERSONA)


def moderation_verdicts(
    spark: SparkSession, root: str, thresholds: ModerationThresholds = REPORTING_THRESHOLDS
) -> DataFrame:
    """Blocked, flagged or ok for every chat message."""
    return md.moderation_verdicts(Tables(spark, root).chat_messages, thresholds)


def moderation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Moderator alerts for flagged and blocked admitted messages."""
    return md.moderation_alerts(Tables(spark, root).chat_messages, REPORTING_THRESHOLDS, SERVER)


def deleted_blocked_messages(spark: SparkSession, root: str) -> DataFrame:
    """Blocked messages in active bot threads, removed from later history."""
    return md.deleted_blocked_messages(
        Tables(spark, root).chat_messages, REPORTING_THRESHOLDS, SERVER
    )


def thread_notices(spark: SparkSession, root: str) -> DataFrame:
    """What the bot tells a thread before any answer: moderated messages and full threads."""
    t = Tables(spark, root)
    msgs = thread_messages(t.chat_messages)
    closings = cv.close_threads(msgs, t.completions, SERVER)
    return md.thread_notices(msgs, closings, REPORTING_THRESHOLDS, SERVER)


def thread_message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of each thread message the bot should answer, and how long the answer took."""
    t = Tables(spark, root)
    msgs = thread_messages(t.chat_messages)
    closings = cut_lineage(cv.close_threads(msgs, t.completions, SERVER))
    classified = md.classify_completions(t.completions, msgs, REPORTING_THRESHOLDS)
    return outcomes.thread_message_outcomes(
        msgs, closings, t.completions, classified, REPORTING_THRESHOLDS, SERVER
    )


def classify_completions(spark: SparkSession, root: str) -> DataFrame:
    """Status and action for every stored model response."""
    t = Tables(spark, root)
    return md.classify_completions(t.completions, t.chat_messages, REPORTING_THRESHOLDS)


def chunk_replies(spark: SparkSession, root: str) -> DataFrame:
    """Sent replies cut into chat-sized pieces."""
    return md.chunk_replies(classify_completions(spark, root), SERVER.reply_chunk_size)


def sample_candidate(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """One image per gif command, from the search results for its term."""
    t = Tables(spark, root)
    gifs = (
        rt.route_commands(t.chat_messages, SERVER)
        .where(F.col("command") == "gif")
        .join(cv.admit_messages(t.chat_messages, SERVER).select("message_id"), "message_id", "left_semi")
        .select("message_id", F.col("argument").alias("term"))
    )
    return md.sample_candidate(gifs, t.media_candidates, seed, SERVER.gif_candidates)


def reply_triggers(
    messages: DataFrame, completions: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """Thread messages that get a prompt: fresh, not blocked, before their thread closes."""
    active = cv.active_thread_messages(messages, SERVER)
    fresh = cv.debounce_messages(messages, SERVER).where(~F.col("stale")).select("message_id")
    blocked = md.moderation_verdicts(messages, REPORTING_THRESHOLDS).where(
        F.col("status") == "blocked"
    )
    closes = cv.closure_points(
        messages, cv.close_threads(messages, completions, SERVER, positions)
    )
    before_close = F.col("close_ts").isNull() | (
        F.struct("ts", "message_id") < F.struct("close_ts", "close_id")
    )
    return (
        active.join(fresh, "message_id", "left_semi")
        .join(blocked.select("message_id"), "message_id", "left_anti")
        .join(closes, "channel_id", "left")
        .where(before_close)
        .select("message_id", "channel_id", "ts")
    )


def thread_reply_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The prompt for every thread message the bot answers, from its history."""
    t = Tables(spark, root)
    msgs = thread_messages(t.chat_messages)
    # Positions over every thread channel serve both the closures and the history.
    positions = cut_lineage(cv.channel_positions(msgs))
    triggers = cut_lineage(reply_triggers(msgs, t.completions, positions))
    placed = (
        triggers.select(F.col("message_id").alias("trigger_id"), "channel_id")
        .join(positions.select(F.col("message_id").alias("trigger_id"), "position"), "trigger_id")
        .withColumn("n", F.lit(SERVER.thread_cap))
    )
    deleted = md.deleted_blocked_messages(msgs, REPORTING_THRESHOLDS, SERVER).select("message_id")
    # Deleted messages go before the copy into up to 200 histories, not after it.
    said = cv.normalize_messages(msgs, SERVER).join(deleted, "message_id", "left_anti")
    history = cv.histories(cv.speaking_rows(positions, said), placed, ["trigger_id"], SERVER.thread_cap)
    transcripts = cv.render_transcripts(history, ["trigger_id"], PERSONA.separator)
    return placed.join(transcripts, "trigger_id", "left").select(
        "trigger_id",
        "channel_id",
        cv.prompt_text(F.coalesce(F.col("transcript"), F.lit("")), PERSONA).alias("prompt"),
    )


def save_thread_replies(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the prompts for the model and the threads to close, each to its own folder of ``out_dir``.

    Closed threads are to be renamed, archived and locked. What ``out_dir`` already
    holds whole is left alone, so a retry writes nothing twice.
    """
    if not is_saved(spark, f"{out_dir}/prompts"):
        thread_reply_prompts(spark, root).write.parquet(f"{out_dir}/prompts")
    if not is_saved(spark, f"{out_dir}/closures"):
        marks = {"archived": F.lit(True), "locked": F.lit(True)}
        close_threads(spark, root).withColumns(marks).write.parquet(f"{out_dir}/closures")


def command_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The prompt for every greeting and recap command."""
    msgs = Tables(spark, root).chat_messages
    routes = rt.route_commands(msgs, SERVER)
    triggers = cut_lineage(cv.command_triggers(msgs, routes, SERVER))
    contexts = cv.command_histories(msgs, routes, SERVER, triggers)
    transcripts = cv.render_transcripts(contexts, ["trigger_id", "command"], PERSONA.separator)
    return triggers.select("trigger_id", "command").join(transcripts, ["trigger_id", "command"], "left").select(
        "trigger_id",
        "command",
        cv.prompt_text(F.coalesce(F.col("transcript"), F.lit("")), PERSONA).alias("prompt"),
    )


def reply_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Everything posted after the model answers, in order per channel; late answers are withheld."""
    t = Tables(spark, root)
    late = outcomes.late_answers(t.completions, thread_messages(t.chat_messages), SERVER)
    in_time = t.completions.join(late, "completion_id", "left_anti")
    return md.reply_dispatch(in_time, t.chat_messages, REPORTING_THRESHOLDS, SERVER)


def moderation_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each kind of harm in every message and reply, learned from people's judgements.

    A reply is scored together with the end of its prompt.
    """
    t = Tables(spark, root)
    categories = scoring.categories_of(t.moderation_labels)
    model = scoring.train_scorer(scoring.labelled_examples(t.moderation_labels, categories))
    texts = (
        t.chat_messages.dropDuplicates(["message_id"])
        .select(F.lit("message").alias("source"), F.col("message_id").alias("id"), F.col("content").alias("text"))
        .unionByName(
            t.completions.select(
                F.lit("reply").alias("source"), F.col("completion_id").alias("id"),
                md.moderated_text(F.col("prompt"), F.col("reply"), SERVER.moderated_tail).alias("text"),
            )
        )
    )
    return scoring.score_texts(model, texts, categories)
