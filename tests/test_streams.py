"""Streams give the batch result, over several micro-batches and across a restart."""

import datetime as dt
import os
import tempfile
import time
from dataclasses import replace

import pytest
from table_compare import rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F

from guildledger.config import ServerConfig
from guildledger.operators import conversations as cv
from guildledger.plans import chat, feeds, members, streams
from guildledger.streaming.chat import DebounceStream, ThreadContextStream
from guildledger.streaming.market import MarketFeedStream, merge_feeds
from guildledger.streaming.state import stream_table

EVENT_TIME = {"chat_messages": "ts", "interactions": "created_at"}


def _split_root(spark, root, name, parts=3):
    """A copy of ``root`` where ``name`` is several files in event-time order."""
    out = tempfile.mkdtemp(prefix="run-")
    for t in ("collections", "accounts", "members", "completions", "interactions",
              "chat_messages", "nft_listings", "nft_transactions", "media_candidates"):
        if t != name:
            spark.read.parquet(f"{root}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    df = spark.read.parquet(f"{root}/{name}.parquet")
    col = EVENT_TIME[name]
    us = df.select(F.unix_micros(col).alias("u"))
    cuts = us.approxQuantile("u", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.unix_micros(col) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros(col) <= F.lit(edges[i + 1]))
        part.coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
    return out


def _until_done(query):
    query.awaitTermination()


def test_debounce_stream_restart_equals_batch(spark, root):
    split = _split_root(spark, root, "chat_messages")
    state = tempfile.mkdtemp(prefix="run-")
    folder = f"{split}/chat_messages.parquet"
    # Part names carry random ids, so order the parts by their earliest message.
    files = sorted(
        (f for f in os.listdir(folder) if f.endswith(".parquet")),
        key=lambda f: spark.read.parquet(f"{folder}/{f}").agg(F.min("ts")).first()[0],
    )
    # First run sees two files; the third arrives before the restart.
    staging = tempfile.mkdtemp(prefix="run-") + "/chat_messages.parquet"
    os.makedirs(staging)
    for f in files[:2]:
        os.link(f"{split}/chat_messages.parquet/{f}", f"{staging}/{f}")
    src_root = os.path.dirname(staging)
    job = DebounceStream(spark, f"{state}/state", ServerConfig())
    _until_done(job.start(stream_table(spark, src_root, "chat_messages", 1), f"{state}/ck", {"availableNow": True}))
    os.link(f"{split}/chat_messages.parquet/{files[2]}", f"{staging}/{files[2]}")
    job = DebounceStream(spark, f"{state}/state", ServerConfig())
    _until_done(job.start(stream_table(spark, src_root, "chat_messages", 1), f"{state}/ck", {"availableNow": True}))
    job.finish()
    got = rows_of_spark(job.results())
    assert job.clock.latest_id() >= 2
    assert got == rows_of_spark(chat.debounce_messages(spark, root))


def test_last_message_of_a_quiet_channel_is_decided_by_the_clock(spark):
    source, state = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    server = ServerConfig()
    now = dt.datetime.now(dt.timezone.utc)
    # Made-up messages: the second one makes the first stale, nothing follows it.
    rows = [(i, server.allowed_guilds[0], 5, 9, "ann", now + dt.timedelta(milliseconds=i), "hi", False) for i in (1, 2)]
    schema = "message_id long, guild_id long, channel_id long, author_id long, author_name string, ts timestamp, content string, is_thread_starter boolean"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    job = DebounceStream(spark, f"{state}/state", server)
    query = job.start(spark.readStream.schema(schema).parquet(source), f"{state}/ck", {"processingTime": "1 second"}, live=True)
    try:
        until = time.monotonic() + 90
        while job.results().count() < 2 and time.monotonic() < until:
            time.sleep(1)
        assert {(r.message_id, r.stale) for r in job.results().collect()} == {(1, True), (2, False)}
        written = job.clock.latest_id()
        time.sleep(5)
        assert job.clock.latest_id() <= written + 1  # time alone writes nothing more
    finally:
        query.stop()


def test_live_prompts_over_several_batches_equal_the_batch_job(spark, root):
    split = _split_root(spark, root, "chat_messages")
    wanted = rows_of_spark(chat.thread_reply_prompts(spark, root))
    assert wanted and rows_of_spark(streams.live_thread_prompts(spark, split, max_files=1)) == wanted


def _wanted_threads(msgs, completions, server):
    """What the thread stream must give in the end, from the batch operators."""
    closes = cv.close_threads(msgs, completions, server)
    points = cv.closure_points(msgs, closes)
    before_close = msgs.dropDuplicates(["message_id"]).join(points, "channel_id", "left").where(
        F.col("close_id").isNull() | (F.struct("ts", "message_id") < F.struct("close_ts", "close_id"))
    )
    contexts = cv.context_windows(msgs, server).join(
        before_close.select(F.col("message_id").alias("trigger_id")), "trigger_id", "left_semi"
    )
    return rows_of_spark(contexts), rows_of_spark(closes.select("channel_id", "message_id"))


def _got_threads(out):
    contexts = out.where(F.col("kind") == "context").select("trigger_id", "pos", "message_id", "user", "text")
    return rows_of_spark(contexts), rows_of_spark(
        out.where(F.col("kind") == "close").select("channel_id", "message_id")
    )


def test_thread_context_stream_equals_batch(spark, root):
    split = _split_root(spark, root, "chat_messages")
    got = streams.thread_context_stream(spark, split, max_files=1)
    msgs, completions = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("chat_messages", "completions"))
    assert _got_threads(got) == _wanted_threads(msgs, completions, ServerConfig())


def _late_parts(msgs):
    """Four parts of the messages: the earliest comes last, and every part repeats a few others."""
    part = F.ntile(4).over(Window.orderBy("ts", "message_id"))
    placed = msgs.withColumn("_part", part)
    repeats = F.col("message_id") % 10 == 0
    return [placed.where((F.col("_part") == i) | repeats).drop("_part") for i in (3, 2, 4)] + [
        placed.where(F.col("_part") == 1).drop("_part")
    ]


def test_debounce_stream_takes_late_messages(spark, odd_root):
    msgs = spark.read.parquet(f"{odd_root}/chat_messages.parquet")
    server = ServerConfig()
    state = tempfile.mkdtemp(prefix="run-")
    for batch_id, part in enumerate(_late_parts(msgs)):
        # A new object for each batch, as after a restart; the second batch runs twice.
        for _ in range(2 if batch_id == 1 else 1):
            DebounceStream(spark, state, server, bucket_hours=24 * 90).process(part, batch_id)
    job = DebounceStream(spark, state, server, bucket_hours=24 * 90)
    job.finish()
    assert rows_of_spark(job.results()) == rows_of_spark(cv.debounce_messages(msgs, server))


def test_thread_stream_takes_late_messages(spark, odd_root):
    msgs, completions = (spark.read.parquet(f"{odd_root}/{t}.parquet") for t in ("chat_messages", "completions"))
    server = replace(ServerConfig(), thread_cap=7)
    too_long = completions.where(
        (F.col("error_type") == "invalid_request") & F.col("error_message").contains(cv.TOO_LONG_HINT)
    )
    job = ThreadContextStream(spark, tempfile.mkdtemp(prefix="run-"), too_long, server, buckets=3)
    for batch_id, part in enumerate(_late_parts(msgs)):
        job.process(part, batch_id)
    wanted = _wanted_threads(msgs, completions, server)
    assert wanted[0] and wanted[1]
    assert _got_threads(job.results()) == wanted
    # Two lists of at most 7 and 8 messages a channel, however long it is.
    newest = job.channels.read_before(99, range(3))
    assert newest.groupBy("channel_id").count().agg(F.max("count")).first()[0] <= 15


@pytest.mark.parametrize("which", ["registry", "entry"])
def test_interaction_streams_equal_batch(spark, root, which):
    split = _split_root(spark, root, "interactions")
    if which == "registry":
        got = streams.registry_stream(spark, split, max_files=1)
        want = members.register_accounts(spark, root)
    else:
        got = streams.entry_stream(spark, split, max_files=1)
        want = members.enforce_entry_quota(spark, root).select("interaction_id", "user_name", "accepted")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_market_stream_posts_each_event_once(spark, root):
    posted = streams.market_feed_stream(spark, root)
    batch = feeds.market_outbox(spark, root)
    cols = ["feed", "token_id", "serial_number", "txn_time"]
    assert rows_of_spark(posted.select(*cols)) == rows_of_spark(batch.select(*cols))


def test_market_stream_polls_collections_added_later(spark, root):
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("collections", "nft_listings", "nft_transactions")}
    events = merge_feeds(tables["nft_listings"], tables["nft_transactions"])
    state = tempfile.mkdtemp(prefix="run-")
    everything = MarketFeedStream(spark, tempfile.mkdtemp(prefix="run-"), tables["collections"])
    everything.process(events, 0)
    wanted = everything.posted().drop("poll_id")
    late = wanted.groupBy("token_id").count().orderBy("token_id").first()["token_id"]
    first = MarketFeedStream(spark, state, tables["collections"].where(F.col("token_id") != late))
    first.process(events, 0)
    second = MarketFeedStream(spark, state, tables["collections"])
    second.process(events, 1)
    cols = ["feed", "token_id", "serial_number", "txn_time"]
    assert rows_of_spark(second.posted().select(*cols)) == rows_of_spark(wanted.select(*cols))
    assert {r["token_id"] for r in second.posted().where("poll_id = 1").select("token_id").collect()} == {late}
