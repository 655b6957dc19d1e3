"""Plan shape: checked broadcasts, filters at the scan, and one scan of the chat table."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from guildledger.functions.columns import bounded_broadcast
from guildledger.plans import chat, feeds, market


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bounded_broadcast_checks_the_size_first(spark, no_auto_broadcast):
    big = spark.range(1000).withColumn("k", F.col("id") % 5)
    small = spark.range(5).withColumnRenamed("id", "k")
    within = _plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
    above = _plan(big.join(bounded_broadcast(small, max_rows=2), "k"))
    bounded = _plan(big.join(bounded_broadcast(small, max_rows=10, bound=spark.range(20)), "k"))
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in above and "SortMergeJoin" in above
    assert "BroadcastHashJoin" not in bounded


def test_admission_filters_reach_the_scan(spark, root):
    plan = _plan(chat.admit_messages(spark, root))
    pushed = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters")]
    assert pushed and "guild_id" in pushed[0] and "author_id" in pushed[0]


def test_each_collection_has_its_own_time_bound_at_the_scan(spark, root):
    plan = _plan(feeds.events_since_cursor(spark, root))
    pushed = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters") and "txn_time" in line]
    bounds = {x for line in pushed for x in re.findall(r"GreaterThan\(txn_time,([^)]*)\)", line)}
    cursors = feeds.collection_cursors(spark, root).select("listings_after", "sales_after").collect()
    assert len(pushed) == 2 and len(bounds) == len({x for row in cursors for x in row})


def _parquet_scans(df) -> int:
    # Formatted plans list each node in the tree and again in its numbered details.
    return sum(1 for line in _plan(df).splitlines() if re.match(r"\(\d+\) Scan parquet", line))


def test_command_history_reads_the_chat_table_once(spark, root):
    assert _parquet_scans(chat.command_contexts(spark, root)) == 1


def test_thread_prompts_read_only_written_intermediates(spark, root):
    # Thread messages, positions and triggers are written once before the prompts are built.
    assert _parquet_scans(chat.thread_reply_prompts(spark, root)) == 0


def test_debounce_reads_the_chat_table_once(spark, root):
    assert _parquet_scans(chat.debounce_messages(spark, root)) == 1


def _scans_of(df, table: str) -> int:
    locations = [line for line in _plan(df).splitlines() if line.startswith("Location:")]
    return sum(f"/{table}.parquet" in line for line in locations)


def test_report_replies_read_no_trades(spark, root):
    replies = market.listed_report_replies(spark, root)
    assert _scans_of(replies, "nft_holdings") == 1
    assert [_scans_of(replies, f"nft_{t}") for t in ("listings", "transactions", "mints")] == [0, 0, 0]


def test_holder_report_reads_sales_once(spark, root):
    assert _scans_of(market.holder_report(spark, root), "nft_transactions") == 1
