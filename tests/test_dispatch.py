"""What is posted for each kind of model response. Chats and scores are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from guildledger.config import REPORTING_THRESHOLDS, ServerConfig
from guildledger.operators import moderation as md
from guildledger.operators import outcomes

SERVER = ServerConfig()
T0 = dt.datetime(2024, 3, 1, 12)
GUILD, ALERTS = SERVER.moderation_routes[0]
MESSAGES = (
    "message_id long, guild_id long, channel_id long, author_id long, author_name string, ts timestamp, content string, "
    "thread_owner_id long, thread_name string, thread_archived boolean, thread_locked boolean"
)
COMPLETIONS = (
    "completion_id long, message_id long, channel_id long, created_at timestamp, prompt string, reply string, "
    "error_type string, error_message string, reply_moderation array<struct<category:string,score:double>>"
)


def _message(message_id, channel, second, author=7):
    name = SERVER.active_thread_prefix + " talk"
    at = T0 + dt.timedelta(seconds=second)
    return (message_id, GUILD, channel, author, "ann", at, "hi", SERVER.bot_id, name, False, False)


def _completion(i, reply=None, error=None, text=None, scores=None):
    return (i, i, 50, T0 + dt.timedelta(seconds=i), "ask", reply, error, text, scores)


def test_posts_for_every_status(spark):
    messages = spark.createDataFrame([_message(i, 50, i) for i in range(1, 8)], MESSAGES)
    completions = spark.createDataFrame(
        [
            _completion(1, " fine "),
            _completion(2, "  "),
            _completion(3, "rude", scores=[("hate", 0.7)]),
            _completion(4, "awful", scores=[("hate", 0.95)]),
            _completion(5, error="invalid_request", text="bad value"),
            _completion(6, error="rate_limit", text="slow down"),
            _completion(7, error="invalid_request", text=md.TOO_LONG_TEXT + " is 4097 tokens"),
        ],
        COMPLETIONS,
    )
    posts = md.reply_dispatch(completions, messages, REPORTING_THRESHOLDS).orderBy("target_channel_id", "dispatch_pos").collect()
    assert [(r.completion_id, r.kind, r.text) for r in posts if r.target_channel_id == 50] == [
        (1, "reply", "fine"),
        (2, "notice", "**Invalid response** - empty response"),
        (3, "reply", "rude"),
        (3, "notice", "⚠️ **This conversation has been flagged by moderation.**"),
        (4, "notice", "❌ **The response has been blocked by moderation.**"),
        (5, "notice", "**Invalid request** - bad value"),
        (6, "notice", "**Error** - slow down"),
        (7, "close", SERVER.closed_thread_name),
    ]
    assert [(r.completion_id, r.text) for r in posts if r.target_channel_id == ALERTS] == [
        (3, f"⚠️ ann - from_response:hate - rude - {SERVER.chat_base_url}/channels/{GUILD}/50/3"),
        (4, "❌ ann - from_response:hate - awful"),
    ]


def test_answers_are_late_once_somebody_else_wrote(spark):
    # Thread 1 goes on before the answer, thread 2 after it, and in thread 3 only the bot writes.
    messages = [_message(1, 1, 0), _message(11, 1, 5), _message(2, 2, 0), _message(12, 2, 15)]
    messages += [_message(3, 3, 0), _message(13, 3, 5, SERVER.bot_id)]
    answers = [(i, i, i, T0 + dt.timedelta(seconds=10), "", "yes", None, None, None) for i in (1, 2, 3)]
    late = outcomes.late_answers(spark.createDataFrame(answers, COMPLETIONS), spark.createDataFrame(messages, MESSAGES))
    assert [r.completion_id for r in late.collect()] == [1]


def test_scored_text_is_the_end_of_prompt_and_reply(spark):
    rows = spark.createDataFrame([("a" * 600, " bc "), ("😀x", "y"), (None, "z"), ("ask", "  "), ("ask", None)], "prompt string, reply string")
    got = [r.t for r in rows.select(md.moderated_text(F.col("prompt"), F.col("reply"), 5).alias("t")).collect()]
    assert got == ["aaabc", "😀xy", "z", None, None]
