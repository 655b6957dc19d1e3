"""Live chat streams: debounced answers and thread histories.

Messages may arrive in any order and at any delay. A batch computes again only
the stretches of time, or the channels, that its messages touch, and emits what
changed. Later output replaces earlier output for the same message or thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from guildledger.config import ModerationThresholds, Persona, ServerConfig
from guildledger.functions.columns import MICROS_PER_HOUR
from guildledger.operators import conversations as cv
from guildledger.operators.moderation import verdict
from guildledger.operators.routing import distinct_messages
from guildledger.streaming.state import BatchSnapshots, BucketedState

DEBOUNCE_STATE = (
    "message_id long, channel_id long, author_id long, ts timestamp, admitted boolean, "
    "stale boolean, last_message_id long, decided_in long, bucket long"
)
DEBOUNCE_SCHEMA = "message_id long, channel_id long, stale boolean, last_message_id long"


def with_ticks(messages: DataFrame) -> DataFrame:
    """A live stream of messages with one more row a second, which has a time but no message.

    Spark runs no batch without new rows. The ticks let time pass while nobody writes.
    """
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return messages.unionByName(ticks.select(F.col("timestamp").alias("ts")), allowMissingColumns=True)


def _start(messages: DataFrame, process, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


class DebounceStream:
    """Holds each admitted message until its delay has passed, then says if it went stale.

    The delay has passed once any message, or the clock of a live stream, is beyond the
    message's time plus the delay. So the last message before a channel goes quiet is decided
    without further input. :meth:`finish` decides the rest when the input is closed. A late
    message that changes an earlier decision makes the stream emit it again. For
    that the state keeps ids and times, not texts, of all messages, in buckets of
    ``bucket_hours``; a batch reads and rewrites only those it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        server: ServerConfig = ServerConfig(),
        bucket_hours: int = 24,
    ):
        self.spark = spark
        self.server = server
        self.delay_us = server.reply_delay_seconds * 1_000_000
        self.width = max(bucket_hours * MICROS_PER_HOUR, self.delay_us)
        self.messages = BucketedState(spark, f"{state_dir}/messages")
        self.clock = BatchSnapshots(spark, f"{state_dir}/clock")
        self.output = BatchSnapshots(spark, f"{state_dir}/output")

    def _bucket(self, micros: Column) -> Column:
        return F.floor(micros / F.lit(self.width))

    def _held(self, clock: int | None) -> set[int]:
        """Buckets of the messages whose delay had not passed at ``clock``."""
        if clock is None:
            return set()
        return set(range((clock - self.delay_us) // self.width, clock // self.width + 1))

    def _clock_before(self, batch_id: int) -> tuple[int | None, int | None]:
        """The clock that earlier batches have reached, and the time of their newest message."""
        clock = self.clock.latest_before(batch_id)
        return (None, None) if clock is None else tuple(clock.select("micros", "newest").first())

    def _decide(self, batch_id: int, new: DataFrame | None, touched: set[int], due: Column) -> DataFrame:
        """All messages of the touched buckets, with the decisions that are due brought up to date."""
        # Messages at the end of a bucket look ahead into the next one.
        rows = self.messages.read_before(batch_id, sorted(touched | {b + 1 for b in touched}))
        if rows is None:
            rows = self.spark.createDataFrame([], DEBOUNCE_STATE)
        if new is not None:
            fresh = new.join(rows.select("message_id"), "message_id", "left_anti")
            rows = rows.unionByName(fresh, allowMissingColumns=True)
        last = F.col("_last.message_id")
        changed = F.col("admitted") & due & ~last.eqNullSafe(F.col("last_message_id"))

        def updated(name: str, value: Column) -> Column:
            return F.when(changed, value).otherwise(F.col(name)).alias(name)

        return (
            cv.last_within(rows, self.server.reply_delay_seconds)
            .where(F.col("bucket").isin(sorted(touched)))
            .select(
                "message_id",
                "channel_id",
                "author_id",
                "ts",
                "admitted",
                updated("stale", cv.is_stale(self.server.bot_id)),
                updated("last_message_id", last),
                updated("decided_in", F.lit(batch_id).cast("long")),
                "bucket",
            )
        )

    def _emit(self, batch_id: int, rows: DataFrame) -> None:
        decided = rows.where(F.col("decided_in") == batch_id)
        self.output.write(batch_id, decided.select("message_id", "channel_id", "stale", "last_message_id"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take a batch of messages and ticks; rows without a message id are ticks."""
        micros = F.unix_micros("ts")
        new = distinct_messages(
            batch.where("message_id is not null").select(
                "message_id",
                "channel_id",
                "author_id",
                "ts",
                F.coalesce(cv.is_admitted(self.server), F.lit(False)).alias("admitted"),
                self._bucket(micros).alias("bucket"),
            )
        )
        # A message can change decisions up to the delay before it. One row per bucket.
        seen = batch.where("ts is not null").groupBy(
            F.col("message_id").isNull().alias("tick"),
            self._bucket(micros).alias("own"), self._bucket(micros - self.delay_us).alias("reached"),
        ).agg(F.max(micros).alias("newest")).collect()
        messages = [row for row in seen if not row["tick"]]
        before, newest = self._clock_before(batch_id)
        nothing_held = newest is None or newest + self.delay_us < before
        if not seen or not messages and nothing_held:
            return
        clock = max([row["newest"] for row in seen] + ([] if before is None else [before]))
        newest = max([row["newest"] for row in messages] + ([] if newest is None else [newest]))
        touched = {row[name] for row in messages for name in ("own", "reached")} | self._held(before)
        rows = self._decide(batch_id, new, touched, micros + self.delay_us < clock)
        self._emit(batch_id, self.messages.write(batch_id, rows, sorted(touched)))
        self.clock.write(batch_id, self.spark.createDataFrame([(clock, newest)], "micros long, newest long"))

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: dict | None = None, live: bool = False
    ) -> StreamingQuery:
        """Start the stream over a streaming DataFrame of chat messages.

        With ``live``, message times are those of the wall clock, and decisions fall due as it advances.
        """
        return _start(with_ticks(messages) if live else messages, self.process, checkpoint, trigger)

    def finish(self) -> None:
        """Decide every message still held, once the input is closed.

        This writes output only. If the stream goes on after all, its next batch
        replaces that output and decides the held messages in their turn.
        """
        latest = self.clock.latest_id()
        if latest is not None:
            held = self._held(self._clock_before(latest + 1)[0])
            self._emit(latest + 1, self._decide(latest + 1, None, held, F.lit(True)))

    def results(self) -> DataFrame:
        """The newest decision on each message."""
        out = self.output.read_all()
        if out is None:
            return self.spark.createDataFrame([], DEBOUNCE_SCHEMA)
        decision = F.struct("channel_id", "stale", "last_message_id")
        newest = out.groupBy("message_id").agg(F.max_by(decision, "batch_id").alias("_d"))
        return newest.select("message_id", "_d.*")


CONTEXT_SCHEMA = (
    "kind string, channel_id long, trigger_id long, pos int, message_id long, user string, "
    "text string"
)
THREAD_STATE = (
    "channel_id long, message_id long, ts timestamp, active boolean, speaks boolean, user string, "
    "text string, blocked boolean, position long, added_in long, bucket long"
)
PROMPT_SCHEMA = "trigger_id long, channel_id long, prompt string"


class ThreadContextStream:
    """Emits the history of each message the bot answers in its threads, and each thread's closing.

    A thread closes at the first message to answer beyond its ``cap`` first ones,
    or at an earlier one whose history was too long for the model. A message
    beyond the cap stays beyond it whatever arrives later. So the state needs only
    a channel's first ``cap`` messages and its first ``cap + 1`` to answer. It keeps
    them for every channel, as a thread can get its first message to answer late.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        too_long: DataFrame,
        server: ServerConfig = ServerConfig(),
        buckets: int = 16,
    ):
        self.spark = spark
        self.server = server
        self.cap = server.thread_cap
        self.buckets = buckets
        # Ids of the messages whose model call failed for the length of the history.
        self.too_long = too_long.select("message_id").distinct()
        self.channels = BucketedState(spark, f"{state_dir}/channels")
        self.output = BatchSnapshots(spark, f"{state_dir}/output")

    def _kept(self, rows: DataFrame) -> DataFrame:
        """The messages that can still matter, placed in their channel as far as the cap."""
        order = Window.partitionBy("channel_id").orderBy("ts", "message_id")
        # Spark applies such a limit on row_number before the shuffle, so a busy channel is no burden.
        first = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= self.cap)
        to_answer = (
            rows.where("active").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= self.cap + 1)
        )
        kept = first.unionByName(to_answer).drop("_n").dropDuplicates(["message_id"])
        return kept.withColumn("position", F.row_number().over(order).cast("long"))

    def _blocked(self) -> Column:
        """Whether moderation deletes a message; histories of this stream keep all."""
        return F.lit(False)

    def _closings(self, to_answer: DataFrame) -> DataFrame:
        """``channel_id, _close``: the message that closes each thread, by time and id."""
        failed = self.too_long.withColumn("_failed", F.lit(True))
        return (
            to_answer.join(failed, "message_id", "left")
            .where((F.col("position") > self.cap) | F.col("_failed"))
            .groupBy("channel_id")
            .agg(F.min(F.struct("ts", "message_id")).alias("_close"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        speaks, user, text = cv.spoken_line(self.server)
        bucket = F.pmod(F.hash("channel_id"), F.lit(self.buckets)).cast("long").alias("bucket")
        touched = sorted(row["bucket"] for row in batch.select(bucket).distinct().collect())
        if not touched:
            return
        new = distinct_messages(
            batch.select(
                "channel_id",
                "message_id",
                "ts",
                F.coalesce(cv.is_active(self.server), F.lit(False)).alias("active"),
                F.coalesce(speaks, F.lit(False)).alias("speaks"),
                user.alias("user"),
                text.alias("text"),
                self._blocked().alias("blocked"),
                F.lit(batch_id).cast("long").alias("added_in"),
                bucket,
            )
        )
        rows = self.channels.read_before(batch_id, touched)
        if rows is None:
            rows = self.spark.createDataFrame([], THREAD_STATE)
        new = new.join(rows.select("message_id"), "message_id", "left_anti")
        kept = self._kept(rows.drop("position").unionByName(new))
        self._emit(batch_id, self.channels.write(batch_id, kept, touched))

    def _emit(self, batch_id: int, kept: DataFrame) -> None:
        """Write closings and histories of the channels with new messages, from the first new one on."""
        at = F.struct("ts", "message_id")
        changed = kept.where(F.col("added_in") == batch_id).groupBy("channel_id").agg(F.min(at).alias("_from"))
        to_answer = kept.where("active").join(changed, "channel_id")
        closings = self._closings(to_answer)
        triggers = (
            to_answer.join(closings, "channel_id", "left")
            .where((at >= F.col("_from")) & (F.col("_close").isNull() | (at < F.col("_close"))))
            .select(
                "channel_id",
                "position",
                F.col("channel_id").alias("thread"),
                F.col("message_id").alias("trigger_id"),
                F.col("ts").alias("trigger_ts"),
                F.lit(self.cap).alias("n"),
            )
        )
        keys = ["thread", "trigger_id", "trigger_ts"]
        contexts = cv.history_rows(cv.histories(kept.where("speaks"), triggers, keys, self.cap), keys).select(
            F.lit("context").alias("kind"),
            F.col("thread").alias("channel_id"),
            "trigger_id",
            "pos",
            "message_id",
            "user",
            "text",
            "trigger_ts",
        )
        closed = closings.select(
            F.lit("close").alias("kind"),
            "channel_id",
            F.col("_close.message_id").alias("trigger_id"),
            F.lit(0).alias("pos"),
            F.col("_close.message_id").alias("message_id"),
            F.lit(None).cast("string").alias("user"),
            F.lit(None).cast("string").alias("text"),
            F.col("_close.ts").alias("trigger_ts"),
        )
        self.output.write(batch_id, contexts.unionByName(closed))

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream over a streaming DataFrame of chat messages."""
        return _start(messages, self.process, checkpoint, trigger)

    def results(self) -> DataFrame:
        """Each thread's newest closing, and the newest history of each message answered before it."""
        out = self.output.read_all()
        if out is None:
            return self.spark.createDataFrame([], CONTEXT_SCHEMA)
        # A closing only ever moves to an earlier message, and then withdraws the answers after it.
        answers = out.where(F.col("kind") == "context")
        newest = answers.groupBy("trigger_id").agg(F.max("batch_id").alias("batch_id"))
        closings = (
            out.where(F.col("kind") == "close")
            .groupBy("channel_id")
            .agg(F.min(F.struct("trigger_ts", "trigger_id")).alias("_close"))
        )
        contexts = (
            answers.join(newest, ["trigger_id", "batch_id"])
            .join(closings, "channel_id", "left")
            .where(F.col("_close").isNull() | (F.struct("trigger_ts", "trigger_id") < F.col("_close")))
        )
        closed = closings.select(
            F.lit("close").alias("kind"),
            "channel_id",
            F.col("_close.trigger_id").alias("trigger_id"),
            F.lit(0).alias("pos"),
            F.col("_close.trigger_id").alias("message_id"),
            F.lit(None).cast("string").alias("user"),
            F.lit(None).cast("string").alias("text"),
        )
        return contexts.select(*closed.columns).unionByName(closed)


class ThreadPromptStream(ThreadContextStream):
    """Emits the model prompt of each message the bot answers in its threads, once its delay has passed.

    A message gets a prompt unless a newer one has made it stale, moderation blocked it, or its thread had closed.
    Blocked messages are missing from later prompts. The history is read when the answer falls due, so a message that
    arrives late still counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        too_long: DataFrame,
        server: ServerConfig = ServerConfig(),
        thresholds: ModerationThresholds = ModerationThresholds(),
        persona: Persona = Persona(),
        buckets: int = 16,
        bucket_hours: int = 24,
    ):
        super().__init__(spark, state_dir, too_long, server, buckets)
        self.thresholds = thresholds
        self.persona = persona
        self.debounce = DebounceStream(spark, f"{state_dir}/debounce", server, bucket_hours)

    def _blocked(self) -> Column:
        return verdict(F.col("moderation"), self.thresholds)["status"] == "blocked"

    def _emit(self, batch_id: int, kept: DataFrame) -> None:
        """Nothing is due yet when messages arrive."""

    def _answer(self, batch_id: int) -> None:
        """Write the prompts of the messages that the debounce stream has decided in this batch."""
        decided = self.debounce.output.of(batch_id)
        if decided is None:
            return
        bucket = F.pmod(F.hash("channel_id"), F.lit(self.buckets)).cast("long").alias("bucket")
        fresh = decided.where("not stale")
        touched = sorted(row["bucket"] for row in fresh.select(bucket).distinct().collect())
        kept = self.channels.read_before(batch_id + 1, touched, clean=False)
        if kept is None:
            return
        to_answer = kept.where("active")
        triggers = (
            to_answer.where("not blocked")
            .join(fresh.select("message_id"), "message_id", "left_semi")
            .join(self._closings(to_answer), "channel_id", "left")
            .where(F.col("_close").isNull() | (F.struct("ts", "message_id") < F.col("_close")))
            .select(F.col("message_id").alias("trigger_id"), "channel_id", "position", F.lit(self.cap).alias("n"))
        )
        said = kept.where("speaks and not (active and blocked)")
        history = cv.histories(said, triggers, ["trigger_id"], self.cap)
        transcripts = cv.render_transcripts(history, ["trigger_id"], self.persona.separator)
        prompt = cv.prompt_text(F.coalesce(F.col("transcript"), F.lit("")), self.persona).alias("prompt")
        self.output.write(
            batch_id, triggers.join(transcripts, "trigger_id", "left").select("trigger_id", "channel_id", prompt)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take a batch of messages and ticks; rows without a message id are ticks."""
        self.debounce.process(batch, batch_id)
        super().process(batch.where("message_id is not null"), batch_id)
        self._answer(batch_id)

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: dict | None = None, live: bool = False
    ) -> StreamingQuery:
        """Start the stream; with ``live``, answers fall due as the wall clock advances."""
        return _start(with_ticks(messages) if live else messages, self.process, checkpoint, trigger)

    def finish(self) -> None:
        """Answer every message still held, once the input is closed."""
        latest = self.debounce.clock.latest_id()
        if latest is not None:
            self.debounce.finish()
            self._answer(latest + 1)

    def results(self) -> DataFrame:
        """The newest prompt for each answered message."""
        out = self.output.read_all()
        if out is None:
            return self.spark.createDataFrame([], PROMPT_SCHEMA)
        newest = out.groupBy("trigger_id").agg(F.max_by(F.struct("channel_id", "prompt"), "batch_id").alias("_p"))
        return newest.select("trigger_id", "_p.*")
