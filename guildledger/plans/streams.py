"""Streaming jobs run to the end of their input, for batch use and checks.

Each function reads a table as a file stream, processes everything available
(``availableNow``), closes the stream and returns what it emitted. State and
checkpoints go to a new folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.config import REPORTING_THRESHOLDS, Persona, ServerConfig
from guildledger.operators.conversations import TOO_LONG_HINT
from guildledger.session import ensure_utc, work_path
from guildledger.sources.tables import Tables
from guildledger.streaming.chat import DebounceStream, ThreadContextStream, ThreadPromptStream
from guildledger.streaming.market import MarketFeedStream
from guildledger.streaming.registry import EntryStream, RegistryStream
from guildledger.streaming.state import stream_table

UNTIL_DONE = {"availableNow": True}
# A whole table touches every bucket of the state, so one holds a month rather than a day.
MONTH = 24 * 30


def _run(query) -> None:
    query.awaitTermination()


def debounce_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Debounce decisions from the chat stream, once the stream is closed."""
    ensure_utc(spark)
    state = work_path(spark, "debounce-stream")
    job = DebounceStream(spark, f"{state}/state", ServerConfig(), bucket_hours=MONTH)
    _run(job.start(stream_table(spark, root, "chat_messages", max_files), f"{state}/checkpoint", UNTIL_DONE))
    job.finish()
    return job.results()


def _too_long(spark: SparkSession, root: str) -> DataFrame:
    """Model calls that failed for the length of the history."""
    return Tables(spark, root).completions.where(
        (F.col("error_type") == "invalid_request") & F.col("error_message").contains(TOO_LONG_HINT)
    )


def live_thread_prompts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The prompt for every thread message the bot answers, from the chat stream, once the stream is closed."""
    ensure_utc(spark)
    state = work_path(spark, "prompt-stream")
    job = ThreadPromptStream(
        spark, f"{state}/state", _too_long(spark, root), ServerConfig(), REPORTING_THRESHOLDS, Persona(), bucket_hours=MONTH
    )
    _run(job.start(stream_table(spark, root, "chat_messages", max_files), f"{state}/checkpoint", UNTIL_DONE))
    job.finish()
    return job.results()


def thread_context_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Thread contexts and closures from the chat stream."""
    ensure_utc(spark)
    state = work_path(spark, "thread-stream")
    job = ThreadContextStream(spark, f"{state}/state", _too_long(spark, root), ServerConfig())
    _run(job.start(stream_table(spark, root, "chat_messages", max_files), f"{state}/checkpoint", UNTIL_DONE))
    return job.results()


def registry_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Registration outcomes from the interaction stream."""
    ensure_utc(spark)
    state = work_path(spark, "registry-stream")
    job = RegistryStream(spark, f"{state}/state", Tables(spark, root).accounts, ServerConfig(), bucket_hours=MONTH)
    _run(job.start(stream_table(spark, root, "interactions", max_files), f"{state}/checkpoint", UNTIL_DONE))
    return job.results()


def entry_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Contest entry decisions from the interaction stream."""
    ensure_utc(spark)
    state = work_path(spark, "entry-stream")
    job = EntryStream(spark, f"{state}/state", Tables(spark, root).members, ServerConfig(), bucket_hours=MONTH)
    _run(job.start(stream_table(spark, root, "interactions", max_files), f"{state}/checkpoint", UNTIL_DONE))
    return job.results()


def market_feed_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Every notice posted by the streaming feeds, with its poll id."""
    ensure_utc(spark)
    state = work_path(spark, "market-stream")
    job = MarketFeedStream(spark, f"{state}/state", Tables(spark, root).collections)
    query = job.start(
        stream_table(spark, root, "nft_listings", max_files),
        stream_table(spark, root, "nft_transactions", max_files),
        f"{state}/checkpoint",
        UNTIL_DONE,
    )
    _run(query)
    posted = job.posted()
    if posted is None:
        return spark.createDataFrame([], "poll_id long")
    return posted
