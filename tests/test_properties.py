"""Properties of the jobs that no SQL statement states: sequential equivalence,
idempotence, round trips, held-out accuracy and invariance to partitioning."""

import datetime as dt

import pytest
from table_compare import data_root, rows_of_spark
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from guildledger.config import DEFAULT_ROLE_RULES, ModerationThresholds, ServerConfig
from guildledger.operators import entitlements as ent
from guildledger.operators import moderation as md
from guildledger.operators import outcomes
from guildledger.operators import registry as reg
from guildledger.operators import report as rep
from guildledger.operators import scoring
from guildledger.plans import chat, market, members

SERVER = ServerConfig()
T0 = dt.datetime(2024, 1, 1)
INTERACTIONS = (
    "interaction_id long, command string, guild_id long, channel_id long, user_id long, "
    "user_name string, created_at timestamp, options array<struct<name:string,value:string>>"
)
ACCOUNTS = "account_id string, name string, user_id long, registered_at timestamp, seq long"


def sequential_registration(requests, stored):
    """The registration rules applied one request at a time, in order."""
    taken = {}
    for acc, name, _uid, _t, seq in sorted(stored, key=lambda r: r[4]):
        taken[acc] = name
    accounts, names = set(taken), set(taken.values())
    out = {}
    for iid, channel, uid, name, created, acc in sorted(requests, key=lambda r: (r[4], r[0])):
        if channel != SERVER.role_channel:
            out[iid] = "wrong_channel"
        elif acc is None or not reg_valid(acc):
            out[iid] = "invalid"
        elif acc in accounts:
            out[iid] = "account_exists"
        elif name in names:
            out[iid] = "username_exists"
        else:
            out[iid] = "added"
            accounts.add(acc)
            names.add(name)
    return out


def reg_valid(acc):
    import re

    return re.match(r"0\.0\.\d{5,}", acc) is not None


request_rows = st.lists(
    st.tuples(
        st.sampled_from(["0.0.10001", "0.0.10002", "0.0.10003", "0.0.123", "0.0.10001x"]),
        st.sampled_from(["ann", "bob", "cy", "Ann "]),
        st.integers(0, 5),
        st.booleans(),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(request_rows)
def test_registration_equals_sequential_processing(spark, rows):
    requests = []
    for i, (acc, name, minute, right_channel) in enumerate(rows):
        channel = SERVER.role_channel if right_channel or i % 3 else 1
        requests.append((1000 + i, channel, 50 + i, name, T0 + dt.timedelta(minutes=minute), acc))
    # A made-up stored registry with a wallet stored twice for different users.
    stored = [
        ("0.0.10002", "dee", 7, T0, 1),
        ("0.0.10002", "eve", 8, T0, 2),
        ("0.0.99999", "bob", 9, T0, 3),
    ]
    interactions = spark.createDataFrame(
        [
            (iid, "assignrole", 1, ch, uid, name, created, [("account_id", acc)])
            for iid, ch, uid, name, created, acc in requests
        ],
        INTERACTIONS,
    )
    got = {
        r.interaction_id: r.outcome
        for r in reg.register_accounts(interactions, spark.createDataFrame(stored, ACCOUNTS)).collect()
    }
    assert got == sequential_registration(requests, stored)


@pytest.mark.parametrize("length, group_step", [(8, 100_000), (60, 9), (5_000, 100_000)])
def test_registration_resolves_a_chain(spark, length, group_step):
    # Each request collides with the next one on wallet or name, alternately.
    requests = []
    for i in range(length):
        acc = f"0.0.{10000 + (i + 1) // 2}"
        name = f"user{i // 2}"
        requests.append((2000 + i, SERVER.role_channel, 90 + i, name, T0 + dt.timedelta(minutes=i), acc))
    interactions = spark.createDataFrame(
        [(iid, "assignrole", 1, ch, uid, name, c, [("account_id", acc)]) for iid, ch, uid, name, c, acc in requests],
        INTERACTIONS,
    )
    outcomes = reg.register_accounts(interactions, spark.createDataFrame([], ACCOUNTS), group_step=group_step)
    got = {r.interaction_id: r.outcome for r in outcomes.collect()}
    assert got == sequential_registration(requests, [])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["ann", "bob"]), st.integers(1, 2), st.integers(0, 9)), min_size=1, max_size=10))
def test_entry_quota_equals_sequential_processing(spark, rows):
    reqs = spark.createDataFrame(
        [
            (3000 + i, name, f"w{i}", str(i), limit, (T0 + dt.timedelta(minutes=m), 3000 + i))
            for i, (name, limit, m) in enumerate(rows)
        ],
        "interaction_id long, user_name string, wallet_id string, serial_number string, "
        "entry_limit int, ord struct<created_at:timestamp,interaction_id:long>",
    )
    got = {r.interaction_id: r.accepted for r in reg.enforce_entry_quota(reqs).collect()}
    want, counts = {}, {}
    for i, (name, limit, m) in sorted(enumerate(rows), key=lambda x: (x[1][2], 3000 + x[0])):
        c = counts.get(name, 0)
        want[3000 + i] = c < limit
        counts[name] = c + (1 if c < limit else 0)
    assert got == want


def test_role_refresh_applied_twice_changes_nothing(spark, root):
    accounts = spark.read.parquet(f"{root}/accounts.parquet")
    members_df = spark.read.parquet(f"{root}/members.parquet")
    roles = members.determine_roles(spark, root)
    managed = ent.managed_roles(DEFAULT_ROLE_RULES)

    def refresh(mem):
        due = ent.member_entitlements(accounts, mem, roles)
        return ent.role_refresh(
            ent.roles_to_add(due, mem),
            ent.roles_to_remove(ent.considered_users(accounts, mem), mem, due, managed),
        )

    changes = refresh(members_df)
    assert changes.count() > 0
    after = ent.apply_role_changes(members_df, changes)
    assert refresh(after).count() == 0
    both = changes.groupBy("user_id", "role").count().where("count > 1")
    assert both.count() == 0


def test_chunks_concatenate_to_the_reply(spark, root):
    classified = chat.classify_completions(spark, root)
    chunks = chat.chunk_replies(spark, root)
    joined = (
        chunks.groupBy("completion_id")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk_no", "chunk"))), lambda x: x["chunk"]), "").alias("whole"),
             F.max(F.length("chunk")).alias("longest"))
        .join(classified, "completion_id")
    )
    assert joined.where(F.col("whole") != F.col("reply_clean")).count() == 0
    assert joined.agg(F.max("longest")).first()[0] <= SERVER.reply_chunk_size
    sent = classified.where(F.col("action").isin("send", "send_and_alert") & (F.length("reply_clean") > 0))
    assert sent.count() == joined.count()


def test_long_reply_is_cut_at_code_points(spark):
    # Made-up text with characters outside the basic plane.
    text = "😀" * 3001 + "é"
    df = spark.createDataFrame([(1, text), (2, "")], "completion_id long, reply_clean string")
    rows = md.chunk_text(df, "reply_clean", 1500, ["completion_id"]).orderBy("chunk_no").collect()
    assert [len(r.chunk) for r in rows] == [1500, 1500, 2]
    assert "".join(r.chunk for r in rows) == text


def test_dispatch_positions_are_contiguous_per_channel(spark, root):
    d = chat.reply_dispatch(spark, root)
    per = d.groupBy("target_channel_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("dispatch_pos").alias("top"), F.countDistinct("dispatch_pos").alias("k")
    )
    assert per.where((F.col("n") != F.col("top")) | (F.col("n") != F.col("k"))).count() == 0
    completions, messages = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("completions", "chat_messages"))
    late = outcomes.late_answers(completions, messages)
    sent = chat.chunk_replies(spark, root).join(late, "completion_id", "left_anti")
    assert d.where(F.col("kind") == "reply").count() == sent.count() > 0


def test_gif_pick_is_a_leading_candidate_and_repeatable(spark, root):
    first = chat.sample_candidate(spark, root, seed=7)
    again = chat.sample_candidate(spark, root, seed=7)
    assert rows_of_spark(first) == rows_of_spark(again)
    cands = spark.read.parquet(f"{root}/media_candidates.parquet").dropDuplicates(["term", "pos"])
    ranked = cands.withColumn("k", F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("term").orderBy("pos")))
    leading = ranked.where("k <= 50").select("term", "url")
    picked = first.where(F.col("url").isNotNull())
    assert picked.join(leading, ["term", "url"], "left_anti").count() == 0
    missing = first.where(F.col("url").isNull()).join(cands.select("term").distinct(), "term", "left_semi")
    assert missing.count() == 0


def test_scorer_agrees_with_people_on_held_out_texts(spark):
    labels = spark.read.parquet(f"{data_root('sf0.01')}/moderation_labels.parquet")
    categories = scoring.categories_of(labels)
    held = F.pmod(F.xxhash64("text_id"), F.lit(5)) == 0
    model = scoring.train_scorer(scoring.labelled_examples(labels.where(~held), categories))
    texts = labels.where(held).select(F.lit("message").alias("source"), F.col("text_id").alias("id"), "text")
    truth = scoring.labelled_examples(labels.where(held), categories).withColumnRenamed("text_id", "id")
    errors = scoring.score_texts(model, texts.distinct(), categories).join(truth, ["id", "category"]).agg(
        F.avg(((F.col("score") > 0.5) != (F.col("label") == 1)).cast("int")).alias("model"),
        F.avg("label").alias("never"),
    ).first()
    # Calling every text harmless is wrong on the harmful ones; the model must do much better.
    assert errors.model < errors.never / 2


def test_verdict_walks_scores_in_order(spark):
    limits = ModerationThresholds(limits=(("a", 0.5, 0.9), ("b", 0.5, 0.9)))
    rows = [
        (1, [("a", 0.6), ("b", 0.95), ("a", 0.99)]),
        (2, [("b", 0.95), ("a", 0.6)]),
        (3, [("a", 0.6), ("c", 0.99)]),
        (4, [("c", 1.0)]),
        (5, None),
        (6, [("a", None)]),
    ]
    df = spark.createDataFrame(rows, "message_id long, moderation array<struct<category:string,score:double>>")
    got = {r.message_id: (r.status, r.blocked_by, list(r.flags)) for r in md.moderation_verdicts(df, limits).collect()}
    assert got == {
        1: ("blocked", "b", ["a"]),
        2: ("blocked", "b", []),
        3: ("flagged", None, ["a"]),
        4: ("ok", None, []),
        5: ("ok", None, []),
        6: ("ok", None, []),
    }


def test_report_does_not_depend_on_partitioning(spark, root):
    def report(n):
        collections, holdings, accounts, *events = (
            spark.read.parquet(f"{root}/{t}.parquet").repartition(n)
            for t in ("collections", "nft_holdings", "accounts", "nft_listings", "nft_transactions", "nft_mints")
        )
        return rep.holder_report(rep.standings(collections, holdings, accounts), rep.trades(*events))

    one = report(1)
    assert rows_of_spark(one) == rows_of_spark(report(13))
    assert one.count() == market.holder_report(spark, root).count()
