"""Histories of thread messages: what they hold, and that they don't move a message once per history."""

import re

from guildledger.operators import conversations as cv

ROWS = "channel_id long, position long, message_id long, user string, text string"


def _inputs(spark):
    # Two made-up channels; every fifth message says nothing.
    said = [(c, p, 1000 * c + p, f"u{p % 3}", None if p % 7 == 0 else f"t{p}") for c in (1, 2) for p in range(1, 48) if p % 5]
    asked = [(1000 * c + p, c, p, n) for c in (1, 2) for p in range(1, 48, 2) for n in [10 if p % 3 else 4]]
    speaking = spark.createDataFrame(said, ROWS)
    return said, asked, speaking, spark.createDataFrame(asked, "trigger_id long, channel_id long, position long, n int")


def _moved_by(result):
    plan = result._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def _expected(said, channel, position, n):
    return [r for r in said if r[0] == channel and position - n < r[1] <= position]


def test_histories_hold_the_last_messages_of_the_channel(spark):
    said, asked, speaking, triggers = _inputs(spark)
    found = cv.history_rows(cv.histories(speaking, triggers, ["trigger_id"], 10), ["trigger_id"])
    want = {(t, i, *r[2:]) for t, c, p, n in asked for i, r in enumerate(_expected(said, c, p, n), 1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_messages_move_by_channel_and_not_by_trigger(spark):
    _, _, speaking, triggers = _inputs(spark)
    found = cv.histories(speaking, triggers, ["trigger_id"], 10)
    assert _moved_by(cv.history_rows(found, ["trigger_id"])) == {"channel_id"}


def test_transcripts_are_written_where_histories_are_read(spark):
    said, asked, speaking, triggers = _inputs(spark)
    found = cv.render_transcripts(cv.histories(speaking, triggers, ["trigger_id"], 10), ["trigger_id"], "|")
    assert _moved_by(found) == {"channel_id"}
    line = lambda r: f"{r[3]}:" if r[4] is None else f"{r[3]}: {r[4]}"
    windows = {t: _expected(said, c, p, n) for t, c, p, n in asked}
    want = {t: ("\n|".join(map(line, w)), len(w)) for t, w in windows.items() if w}
    assert {r.trigger_id: (r.transcript, r.messages) for r in found.collect()} == want
