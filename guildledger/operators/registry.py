"""Wallet registry and contest entries: order-dependent rules run as set operations.

Registration must equal handling the requests one at a time, where a request
is added only if both its wallet and its user name are new. With two unique
keys this is a greedy matching in request order. It is computed in rounds:
each round accepts every request that is the earliest remaining one for both
its wallet and its name, then drops the requests that collide with those. Most
requests are accepted in the first round; lineage is cut after every round.
What is left after a few rounds are long chains of collisions. They are told
apart as connected groups, and each group's earliest requests are walked in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.config import DOUBLE_ENTRY_ROLES, ServerConfig
from guildledger.functions.columns import first_option
from guildledger.functions.graph import connected_components
from guildledger.operators.routing import distinct_interactions
from guildledger.session import cut_lineage

# Leading "0.0." and five or more decimal digits of any script.
WALLET_PREFIX = r"^0\.0\.\p{Nd}{5,}"


def _valid(account: Column, strict: bool) -> Column:
    pattern = WALLET_PREFIX + (r"\z" if strict else "")
    return F.coalesce(account.rlike(pattern), F.lit(False))


def validate_account_ids(interactions: DataFrame) -> DataFrame:
    """The wallet id of every registration request, checked against the id format."""
    account = first_option(F.col("options"), "account_id")
    return (
        distinct_interactions(interactions.where(F.col("command") == "assignrole"))
        .select("interaction_id", account.alias("account_id"))
        .select(
            "interaction_id",
            "account_id",
            _valid(F.col("account_id"), False).alias("valid"),
            _valid(F.col("account_id"), True).alias("strict_valid"),
        )
    )


def stored_registry(accounts: DataFrame) -> DataFrame:
    """The registry as stored: per wallet text, its highest-``seq`` row."""
    best = accounts.groupBy("account_id").agg(
        F.max(F.struct("seq", "name", "user_id", "registered_at")).alias("_r")
    )
    return best.select(
        "account_id", "_r.name", "_r.user_id", "_r.registered_at", F.col("_r.seq").alias("seq")
    )


def registration_requests(interactions: DataFrame) -> DataFrame:
    """Registration calls once each, with their wallet text and processing order."""
    return distinct_interactions(interactions.where(F.col("command") == "assignrole")).select(
        "interaction_id",
        "user_id",
        "user_name",
        "channel_id",
        "created_at",
        first_option(F.col("options"), "account_id").alias("account_id"),
        F.struct("created_at", "interaction_id").alias("ord"),
    )


# Rounds of set operations before the requests left over are settled group by group.
PLAIN_ROUNDS = 3
# Requests of one connected group that a task walks through at a time.
GROUP_STEP = 100_000


def _earliest_for_both(remaining: DataFrame) -> DataFrame:
    """``remaining`` with the first request for its wallet and its name, and whether it is both."""
    first_acc = remaining.groupBy("account_id").agg(F.min("ord").alias("_fa"))
    first_name = remaining.groupBy("user_name").agg(F.min("ord").alias("_fn"))
    return cut_lineage(
        remaining.join(first_acc, "account_id").join(first_name, "user_name").withColumn(
            "_win", (F.col("ord") == F.col("_fa")) & (F.col("ord") == F.col("_fn"))
        )
    )


def _walk_groups(ranked: DataFrame, step: int) -> DataFrame:
    """The requests accepted among the first ``step`` of each group that collisions connect.

    Whether a request is accepted depends only on earlier ones of its group, so the first
    ones can be decided without the rest.
    """
    own = F.col("interaction_id").alias("a")
    links = ranked.select(own, F.col("_fa.interaction_id").alias("b")).union(
        ranked.select(own, F.col("_fn.interaction_id").alias("b"))
    )
    groups = connected_components(links).withColumnRenamed("node", "interaction_id")
    place = F.row_number().over(Window.partitionBy("_group").orderBy("ord"))
    first = (
        ranked.join(groups, "interaction_id", "left")
        .select(
            "interaction_id", "account_id", "user_name", "ord",
            F.coalesce("component", "interaction_id").alias("_group"),
        )
        .withColumn("_place", place)
        .where(F.col("_place") <= step)
    )

    def accepted(requests):
        wallets, names, kept = set(), set(), []
        requests = requests.sort_values("_place")
        for wallet, name in zip(requests["account_id"], requests["user_name"]):
            kept.append(wallet not in wallets and name not in names)
            if kept[-1]:
                wallets.add(wallet)
                names.add(name)
        return requests.loc[kept, ["interaction_id"]]

    chosen = first.select("_group", "_place", "interaction_id", "account_id", "user_name")
    return chosen.groupBy("_group").applyInPandas(accepted, "interaction_id long")


def register_accounts(
    interactions: DataFrame,
    accounts: DataFrame,
    server: ServerConfig = ServerConfig(),
    group_step: int = GROUP_STEP,
) -> DataFrame:
    """Outcome of every registration request, equal to processing them in order.

    Outcomes by precedence: ``wrong_channel``, ``invalid``, ``account_exists``,
    ``username_exists``, ``added``. Rejected requests reserve nothing.

    Requests competing for a wallet or a name are settled in rounds: a request
    wins when it is the earliest open one for both its wallet and its name, and
    the losers to a winner drop out. After a few rounds, up to ``group_step`` requests
    of every connected group left are settled at once, so a long chain of collisions
    takes no more rounds than a short one. The loop ends with every request decided.
    """
    req = registration_requests(interactions)
    stored = stored_registry(accounts)
    stored_ids = stored.select("account_id").withColumn("_acc_taken", F.lit(True))
    stored_names = (
        stored.select(F.col("name").alias("user_name")).distinct().withColumn("_name_taken", F.lit(True))
    )
    req = req.join(stored_ids, "account_id", "left").join(stored_names, "user_name", "left")
    static = (
        F.when(F.col("channel_id") != F.lit(server.role_channel), F.lit("wrong_channel"))
        .when(~_valid(F.col("account_id"), False), F.lit("invalid"))
        .when(F.col("_acc_taken").isNotNull(), F.lit("account_exists"))
    )
    req = cut_lineage(req.withColumn("outcome", static))
    decided = req.where(F.col("outcome").isNotNull())
    open_requests = req.where(F.col("outcome").isNull())
    cols_open = ["interaction_id", "user_id", "account_id", "user_name", "ord"]
    # A stored name is never added, but whether it is refused for the wallet or the
    # name depends on what earlier requests added; it is labelled with the rest.
    name_blocked = open_requests.where(F.col("_name_taken").isNotNull()).select(*cols_open)
    candidates = open_requests.where(F.col("_name_taken").isNull()).select(*cols_open)

    accepted_parts: list[DataFrame] = []
    remaining = candidates
    while not remaining.isEmpty():
        ranked = _earliest_for_both(remaining)
        if len(accepted_parts) < PLAIN_ROUNDS:
            accepted = ranked.where("_win").select(*cols_open)
        else:
            chosen = _walk_groups(ranked, group_step)
            accepted = cut_lineage(ranked.join(chosen, "interaction_id", "left_semi").select(*cols_open))
        accepted_parts.append(accepted)
        remaining = cut_lineage(
            ranked.select(*cols_open)
            .join(accepted.select("account_id"), "account_id", "left_anti")
            .join(accepted.select("user_name"), "user_name", "left_anti")
        )

    if accepted_parts:
        accepted_all = accepted_parts[0]
        for part in accepted_parts[1:]:
            accepted_all = accepted_all.unionByName(part)
    else:
        accepted_all = candidates.limit(0)

    rejected = candidates.join(
        accepted_all.select("interaction_id"), "interaction_id", "left_anti"
    ).unionByName(name_blocked)
    by_acc = accepted_all.select("account_id", F.col("ord").alias("_acc_ord"))
    by_name = accepted_all.select("user_name", F.col("ord").alias("_name_ord"))
    labelled = (
        rejected.join(by_acc, "account_id", "left")
        .join(by_name, "user_name", "left")
        .withColumn(
            "outcome",
            F.when(F.col("_acc_ord") < F.col("ord"), F.lit("account_exists")).otherwise(
                F.lit("username_exists")
            ),
        )
    )
    cols = ["interaction_id", "user_id", "account_id", "outcome"]
    return (
        decided.select(*cols)
        .unionByName(labelled.select(*cols))
        .unionByName(accepted_all.withColumn("outcome", F.lit("added")).select(*cols))
    )


def registry_snapshot(
    accounts: DataFrame, interactions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """The registry after all requests: stored rows plus every added request."""
    stored = stored_registry(accounts).select(
        "account_id", "name", "user_id", "registered_at", F.lit("stored").alias("source")
    )
    added = (
        outcomes.where(F.col("outcome") == "added")
        .select("interaction_id")
        .join(registration_requests(interactions), "interaction_id")
        .select(
            "account_id",
            F.col("user_name").alias("name"),
            "user_id",
            F.col("created_at").alias("registered_at"),
            F.lit("added").alias("source"),
        )
    )
    return stored.unionByName(added)


def current_wallet_per_user(accounts: DataFrame) -> DataFrame:
    """Per registered user: the wallet and name of the latest row, and distinct counts."""
    return accounts.groupBy("user_id").agg(
        F.max_by("account_id", "seq").alias("account_id"),
        F.max_by("name", "seq").alias("name"),
        F.count_distinct("account_id").alias("wallets"),
        F.count_distinct("name").alias("names"),
    )


def entry_requests(
    interactions: DataFrame, members: DataFrame, server: ServerConfig = ServerConfig()
) -> DataFrame:
    """Contest submissions from the admin channel with each requester's entry limit."""
    opts = F.col("options")
    req = distinct_interactions(
        interactions.where(
            (F.col("command") == "submitmortal")
            & (F.col("channel_id") == F.lit(server.admin_channel))
        )
    ).select(
        "interaction_id",
        "user_id",
        "user_name",
        "created_at",
        first_option(opts, "wallet_id").alias("wallet_id"),
        first_option(opts, "serial_number").alias("serial_number"),
        F.struct("created_at", "interaction_id").alias("ord"),
    )
    double = F.array(*[F.lit(r) for r in DOUBLE_ENTRY_ROLES])
    limits = members.select(
        "user_id",
        F.when(F.arrays_overlap(F.col("roles"), double), F.lit(2)).otherwise(F.lit(1)).alias("_lim"),
    )
    return req.join(limits, "user_id", "left").withColumn(
        "entry_limit", F.coalesce(F.col("_lim"), F.lit(1)).cast("int")
    ).drop("_lim")


def enforce_entry_quota(
    requests: DataFrame, max_limit: int = 2, prior: DataFrame | None = None
) -> DataFrame:
    """Accept each name's entries in order while its accepted count is below the limit.

    The i-th entry accepted here for a name is its first request after the
    previous one whose own limit exceeds the name's earlier count by at least
    i, so each i is one aggregate per name. ``prior`` (user_name, accepted)
    holds counts from earlier runs; names without a row start from none.
    """
    if prior is None:
        req = requests.withColumn("_c0", F.lit(0))
    else:
        req = requests.join(
            prior.select("user_name", F.col("accepted").alias("_c0")), "user_name", "left"
        ).withColumn("_c0", F.coalesce(F.col("_c0"), F.lit(0)))
    marks = None
    mark_cols: list[str] = []
    for i in range(1, max_limit + 1):
        cand = req.where(F.col("entry_limit") >= F.col("_c0") + i)
        if marks is not None:
            prev = mark_cols[-1]
            cand = cand.join(marks.select("user_name", prev), "user_name").where(
                F.col("ord") > F.col(prev)
            )
        step = cand.groupBy("user_name").agg(F.min("ord").alias(f"_o{i}"))
        marks = step if marks is None else marks.join(step, "user_name", "left")
        mark_cols.append(f"_o{i}")
    hit = F.lit(False)
    for c in mark_cols:
        hit = hit | F.coalesce(F.col("ord") == F.col(c), F.lit(False))
    return req.join(marks, "user_name", "left").select(
        "interaction_id",
        "user_name",
        "wallet_id",
        "serial_number",
        "entry_limit",
        hit.alias("accepted"),
    )


def entries_snapshot(quota: DataFrame) -> DataFrame:
    """Accepted contest entries, each value kept whole as text."""
    return quota.where("accepted").select(
        "interaction_id", "wallet_id", F.col("user_name").alias("name"), "serial_number"
    )


def linked_members(accounts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each user who holds a wallet, with the group of users linked to them through shared wallets.

    ``registrations`` is :func:`register_accounts` output: a request for a taken wallet or name still shows
    who holds it. A checksum after the id doesn't make another wallet.
    """
    asked = registrations.where(~F.col("outcome").isin("wrong_channel", "invalid"))
    ledger_id = F.regexp_extract("account_id", r"^0\.0\.\p{Nd}+", 0)
    held = cut_lineage(
        accounts.select("user_id", "account_id")
        .union(asked.select("user_id", "account_id"))
        .where("user_id is not null and account_id is not null")
        .select("user_id", F.when(ledger_id != "", ledger_id).otherwise(F.col("account_id")).alias("wallet"))
        .distinct()
    )
    wallets = held.groupBy("wallet").agg(F.min("user_id").alias("first_user"))
    links = held.join(wallets, "wallet").select(F.col("user_id").alias("a"), F.col("first_user").alias("b"))
    groups = held.select("user_id").distinct().join(
        connected_components(links).withColumnRenamed("node", "user_id"), "user_id", "left"
    ).select("user_id", F.coalesce("component", "user_id").alias("group_id"))
    users = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("users"))
    counted = (
        wallets.join(groups, F.col("first_user") == F.col("user_id"))
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("wallets"))
    )
    return groups.join(users, "group_id").join(counted, "group_id").select("user_id", "group_id", "users", "wallets")
