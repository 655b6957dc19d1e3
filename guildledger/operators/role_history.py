"""Since when, and until when, each wallet has earned each role.

Every change of an item's holder adds one to a wallet's counts or takes one away. The counts are
added up along time, and a role's periods lie between the instants at which its rule starts and
stops being met. No holding is copied to instants at which it doesn't change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.config import DEFAULT_ROLE_RULES, RACES, MarketConfig, RoleRule
from guildledger.operators.entitlements import item_traits
from guildledger.session import cut_lineage

ITEM = ["token_id", "serial_number"]
METRICS = [*[column for _, column in RACES], "zombie_spirit"]


def holding_spans(changes: DataFrame) -> DataFrame:
    """Each stretch of time in which somebody holds an item: from ``since`` up to ``until``, null if still.

    Of several changes at one instant the highest ``seq`` counts; the others, and repeated rows, span no time.
    """
    later = Window.partitionBy(*ITEM).orderBy("changed_at", "seq")
    return changes.select(
        *ITEM, "account_id", F.col("changed_at").alias("since"), F.lead("changed_at").over(later).alias("until")
    ).where("account_id is not null and (until is null or until > since)")


def _count_steps(spans: DataFrame, traits: DataFrame) -> DataFrame:
    """By how much each wallet's counts change at each instant ``at``."""
    begins = F.struct(F.col("since").alias("at"), F.lit(1).alias("step"))
    ends = F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))
    steps = (
        spans.join(traits, ITEM)
        .select("account_id", "race", "is_zombie_spirit", F.inline(F.array(begins, ends)))
        .where("at is not null")
    )

    def total(counted: Column, name: str) -> Column:
        return F.sum(F.when(counted, F.col("step")).otherwise(0)).alias(name)

    races = [total(F.col("race") == race, column) for race, column in RACES]
    return steps.groupBy("account_id", "at").agg(*races, total(F.col("is_zombie_spirit") == 1, "zombie_spirit"))


def _running_counts(steps: DataFrame) -> DataFrame:
    """``steps`` with each wallet's counts from that instant on, as ``{metric}_now``.

    A busy wallet is split by day: each day starts from the sums of the days before it.
    """
    dated = steps.withColumn("_day", F.to_date("at"))
    earlier = Window.partitionBy("account_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        dated.groupBy("account_id", "_day")
        .agg(*[F.sum(m).alias(m) for m in METRICS])
        .select("account_id", "_day", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_{m}") for m in METRICS])
    )
    so_far = Window.partitionBy("account_id", "_day").orderBy("at")
    return (
        dated.withColumns({f"{m}_now": F.sum(m).over(so_far) for m in METRICS})
        .join(carried, ["account_id", "_day"])
        .withColumns({f"{m}_now": F.col(f"{m}_now") + F.col(f"_{m}") for m in METRICS})
    )


def role_periods(
    changes: DataFrame,
    parsed: DataFrame,
    role_collections: Sequence[str] = MarketConfig().role_collections,
    rules: Sequence[RoleRule] = DEFAULT_ROLE_RULES,
) -> DataFrame:
    """One row per wallet, role and unbroken period in which the wallet earns the role.

    ``changes`` holds every change of an item's holder, ``parsed`` today's traits, which count for
    all times. ``held_until`` is the first instant at which the role is no longer earned, null
    while it is. A wallet that loses one item and gains another at the same instant keeps its period.
    """
    spans = holding_spans(changes.where(F.col("token_id").isin(list(role_collections))))
    # The running counts read the steps twice, so they are written once.
    counts = _running_counts(cut_lineage(_count_steps(spans, item_traits(parsed, role_collections))))

    def turn(role: str) -> Column:
        """The role with whether it is earned from this instant on; null where nothing changes."""
        own = [r for r in rules if r.role == role]
        now = F.greatest(*[F.col(f"{r.metric}_now") >= r.min_count for r in own], F.lit(False))
        before = F.greatest(*[F.col(f"{r.metric}_now") - F.col(r.metric) >= r.min_count for r in own], F.lit(False))
        return F.when(now != before, F.struct(F.lit(role).alias("role"), now.alias("earned")))

    turns = counts.select(
        "account_id", "at", F.inline(F.array_compact(F.array(*[turn(r) for r in dict.fromkeys(r.role for r in rules)])))
    )
    following = F.lead("at").over(Window.partitionBy("account_id", "role").orderBy("at"))
    return (
        turns.withColumn("held_until", following)
        .where("earned")
        .select("account_id", "role", F.col("at").alias("held_from"), "held_until")
    )
