"""Role and registry jobs over a root folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.config import DEFAULT_ROLE_RULES, MarketConfig, ServerConfig
from guildledger.operators import entitlements as ent
from guildledger.operators import registry as reg
from guildledger.operators import role_history
from guildledger.session import cut_lineage
from guildledger.sources.files import parse_registry_lines
from guildledger.sources.tables import Tables


def parse_traits(spark: SparkSession, root: str) -> DataFrame:
    """Typed race and zombie-or-spirit flag for every catalogue row."""
    return ent.parse_traits(Tables(spark, root).traits)


def unparseable_traits(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows whose metadata text is not a JSON object."""
    return ent.unparseable_traits(Tables(spark, root).traits)


def current_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Items held per wallet, from the ledger state."""
    return ent.current_holdings(Tables(spark, root).nft_holdings)


def match_traits(spark: SparkSession, root: str, market: MarketConfig = MarketConfig()) -> DataFrame:
    """Each wallet's held role-bearing items with their traits."""
    t = Tables(spark, root)
    return ent.match_traits(
        ent.current_holdings(t.nft_holdings), ent.parse_traits(t.traits), market.role_collections
    )


def trait_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet, matched items per race and zombie-or-spirit items."""
    return ent.trait_counts(match_traits(spark, root))


def determine_roles(spark: SparkSession, root: str) -> DataFrame:
    """Roles each wallet earns under the threshold rules."""
    return ent.determine_roles(trait_counts(spark, root), DEFAULT_ROLE_RULES)


def role_periods(spark: SparkSession, root: str, market: MarketConfig = MarketConfig()) -> DataFrame:
    """Since when, and until when, each wallet has earned each role."""
    t = Tables(spark, root)
    return role_history.role_periods(t.nft_holding_changes, ent.parse_traits(t.traits), market.role_collections)


def member_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Roles due to every registered user still on the server."""
    t = Tables(spark, root)
    return ent.member_entitlements(t.accounts, t.members, determine_roles(spark, root))


def roles_to_add(spark: SparkSession, root: str) -> DataFrame:
    """Due roles members do not hold yet."""
    return ent.roles_to_add(member_entitlements(spark, root), Tables(spark, root).members)


def roles_to_remove(spark: SparkSession, root: str) -> DataFrame:
    """Managed roles members hold but no longer earn."""
    t = Tables(spark, root)
    return ent.roles_to_remove(
        ent.considered_users(t.accounts, t.members),
        t.members,
        member_entitlements(spark, root),
        ent.managed_roles(DEFAULT_ROLE_RULES),
    )


def role_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every grant and revocation of a full role refresh.

    Grants and revocations both compare against the due roles, which are
    written once instead of being derived twice from holdings and traits.
    """
    t = Tables(spark, root)
    due = cut_lineage(member_entitlements(spark, root))
    users = ent.considered_users(t.accounts, t.members)
    return ent.role_refresh(
        ent.roles_to_add(due, t.members),
        ent.roles_to_remove(users, t.members, due, ent.managed_roles(DEFAULT_ROLE_RULES)),
    )


def write_role_refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the change list and the member role state it leads to; return the changes."""
    t = Tables(spark, root)
    changes = role_refresh(spark, root)
    changes.write.mode("overwrite").parquet(f"{out_dir}/role_changes")
    written = spark.read.parquet(f"{out_dir}/role_changes")
    ent.apply_role_changes(t.members, written).write.mode("overwrite").parquet(f"{out_dir}/members")
    return written


def validate_account_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every registration request's wallet id checked against the id format."""
    return reg.validate_account_ids(Tables(spark, root).interactions)


def register_accounts(
    spark: SparkSession, root: str, server: ServerConfig = ServerConfig()
) -> DataFrame:
    """Outcome of every wallet registration request, applied in order."""
    t = Tables(spark, root)
    return reg.register_accounts(t.interactions, t.accounts, server)


def registry_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The stored registry after all registration requests."""
    t = Tables(spark, root)
    return reg.registry_snapshot(t.accounts, t.interactions, register_accounts(spark, root))


def assignrole_role_changes(spark: SparkSession, root: str) -> DataFrame:
    """Roles each accepted registration grants or revokes at once."""
    t = Tables(spark, root)
    added = (
        register_accounts(spark, root)
        .where(F.col("outcome") == "added")
        .select("interaction_id", "user_id", "account_id")
    )
    return ent.registration_role_changes(
        added, t.members, determine_roles(spark, root), ent.managed_roles(DEFAULT_ROLE_RULES)
    )


def current_wallet_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Which wallet each registered user is refreshed with, and how many they have."""
    return reg.current_wallet_per_user(Tables(spark, root).accounts)


def enforce_entry_quota(
    spark: SparkSession, root: str, server: ServerConfig = ServerConfig()
) -> DataFrame:
    """Contest entries accepted per name up to its limit, in arrival order."""
    t = Tables(spark, root)
    # Each quota step reads the requests again, so they are written once.
    return reg.enforce_entry_quota(cut_lineage(reg.entry_requests(t.interactions, t.members, server)))


def entries_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The stored contest entries after all submissions."""
    return reg.entries_snapshot(enforce_entry_quota(spark, root))


def linked_members(spark: SparkSession, root: str) -> DataFrame:
    """Groups of users linked through shared wallets."""
    return reg.linked_members(Tables(spark, root).accounts, register_accounts(spark, root))


def rejected_registry_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored registry lines that cannot be read, each with its text and the reason."""
    parsed = parse_registry_lines(Tables(spark, root).registry_lines)
    return parsed.where("reason is not null").select("line_id", "line", "reason")
