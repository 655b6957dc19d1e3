"""Entitlements: which roles a wallet's holdings earn, and what must change.

Holdings and traits are joined once on the item key for every wallet, counted
per wallet in one aggregate, and turned into roles by literal threshold rules,
so the whole role refresh is a handful of shuffles whatever the number of
wallets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildledger.config import DEFAULT_ROLE_RULES, RACES, MarketConfig, RoleRule
from guildledger.session import cut_lineage

ADD = "add"
REMOVE = "remove"


def _parsed(traits: DataFrame) -> DataFrame:
    meta = F.from_json(F.col("metadata"), "map<string,string>")
    return traits.withColumn("_meta", meta)


def parse_traits(traits: DataFrame) -> DataFrame:
    """Typed race and zombie-or-spirit flag per catalogue row, with the defaults.

    An absent ``race`` is ``Mortal`` and an absent flag 0; explicit nulls stay
    null; ``true``/``false`` are 1/0. Text that is not a JSON object gives nulls
    (see :func:`unparseable_traits`), and so
    does a flag beyond 32 bits.
    """
    m = F.col("_meta")

    def has(key: str) -> Column:
        return F.map_contains_key(m, F.lit(key))

    race = F.when(m.isNull(), F.lit(None)).when(has("race"), m["race"]).otherwise(F.lit("Mortal"))
    flag_text = m["isZombieSpirit"]
    flag = (
        F.when(m.isNull(), F.lit(None))
        .when(~has("isZombieSpirit"), F.lit(0))
        .when(F.lower(flag_text) == "true", F.lit(1))
        .when(F.lower(flag_text) == "false", F.lit(0))
        .otherwise(flag_text.try_cast("double").try_cast("int"))
    )
    return _parsed(traits).select(
        "seq",
        "token_id",
        "serial_number",
        race.cast("string").alias("race"),
        flag.cast("int").alias("is_zombie_spirit"),
    )


def catalogue_traits(items: DataFrame) -> DataFrame:
    """Typed traits of catalogue items (``seq``, ``metadata``), with the fields that can't be read.

    Values count only in their own JSON type: text for ``token_id`` and ``race``, whole
    numbers for ``serial_number``, and ``true``, ``false`` or a whole number within 32 bits
    for the flag. Defaults are those of :func:`parse_traits`. ``unreadable`` names ``race``
    or ``isZombieSpirit`` where its value is of another type; such a value gives null. Of a
    repeated key the last value counts.
    """
    items.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    item = F.try_parse_json("metadata")

    def kind(key: str) -> Column:
        # Null for an absent key, VOID for an explicit null.
        return F.schema_of_variant(F.try_variant_get(item, f"$.{key}", "variant"))

    def value(key: str, json_type: str, as_type: str) -> Column:
        return F.when(kind(key) == json_type, F.try_variant_get(item, f"$.{key}", as_type))

    flag_key = "isZombieSpirit"
    race = F.when(kind("race").isNull(), "Mortal").otherwise(value("race", "STRING", "string"))
    number = value(flag_key, "BIGINT", "long").try_cast("int")
    flag = F.when(kind(flag_key).isNull(), 0).otherwise(
        F.coalesce(value(flag_key, "BOOLEAN", "boolean").cast("int"), number)
    )
    bad_race = ~F.coalesce(kind("race"), F.lit("VOID")).isin("STRING", "VOID")
    bad_flag = (F.coalesce(kind(flag_key), F.lit("VOID")) != "VOID") & flag.isNull()
    return items.select(
        F.col("seq").alias("pos"),
        value("tokenId", "STRING", "string").alias("token_id"),
        value("serial_number", "BIGINT", "long").alias("serial_number"),
        race.alias("race"),
        flag.alias("is_zombie_spirit"),
        F.array_compact(F.array(F.when(bad_race, "race"), F.when(bad_flag, flag_key))).alias("unreadable"),
    )


def unparseable_traits(traits: DataFrame) -> DataFrame:
    """Catalogue rows whose metadata is not a JSON object."""
    return (
        _parsed(traits)
        .where(F.col("_meta").isNull())
        .select("seq", "token_id", "serial_number", "metadata")
    )


def current_holdings(holdings: DataFrame) -> DataFrame:
    """Items held per wallet, without page repeats or burned items."""
    return (
        holdings.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "token_id", "serial_number")
        .agg(F.max(F.col("spender").isNotNull()).alias("listed"))
    )


def item_traits(parsed: DataFrame, role_collections: Sequence[str]) -> DataFrame:
    """Traits of the role-bearing items, each from its catalogue row with the lowest ``seq``."""
    return (
        parsed.where(F.col("token_id").isin(list(role_collections)))
        .groupBy("token_id", "serial_number")
        .agg(F.min(F.struct("seq", "race", "is_zombie_spirit")).alias("_t"))
        .select("token_id", "serial_number", "_t.race", "_t.is_zombie_spirit")
    )


def match_traits(
    held: DataFrame,
    parsed: DataFrame,
    role_collections: Sequence[str] = MarketConfig().role_collections,
) -> DataFrame:
    """Each wallet's held items of the role-bearing collections, with their traits.

    An item with several catalogue rows takes the one with the lowest ``seq``;
    items without a catalogue row are dropped.
    """
    return held.where(F.col("token_id").isin(list(role_collections))).join(
        item_traits(parsed, role_collections), ["token_id", "serial_number"]
    ).select("account_id", "token_id", "serial_number", "race", "is_zombie_spirit")


def trait_counts(matched: DataFrame) -> DataFrame:
    """Per wallet: matched items of each race, and how many are zombie or spirit."""
    counts = [F.count_if(F.col("race") == F.lit(race)).alias(col) for race, col in RACES]
    return matched.groupBy("account_id").agg(
        *counts, F.count_if(F.col("is_zombie_spirit") == 1).alias("zombie_spirit")
    )


def _earned(rules: Sequence[RoleRule]) -> Column:
    return F.array_compact(
        F.array(*[F.when(F.col(r.metric) >= r.min_count, F.lit(r.role)) for r in rules])
    )


def determine_roles(counts: DataFrame, rules: Sequence[RoleRule] = DEFAULT_ROLE_RULES) -> DataFrame:
    """One row per wallet and earned role; every satisfied rule fires."""
    return counts.select("account_id", F.explode(_earned(rules)).alias("role"))


def managed_roles(rules: Sequence[RoleRule] = DEFAULT_ROLE_RULES) -> list[str]:
    """The role names the rules grant, which are the only ones ever revoked."""
    return list(dict.fromkeys(r.role for r in rules))


def current_wallets(accounts: DataFrame) -> DataFrame:
    """Per registered user: the wallet of their highest-``seq`` registry row."""
    return accounts.groupBy("user_id").agg(F.max_by("account_id", "seq").alias("account_id"))


def considered_users(accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Registered users still on the server, with the wallet they registered last."""
    return current_wallets(accounts).join(members.select("user_id"), "user_id", "left_semi")


def member_entitlements(
    accounts: DataFrame, members: DataFrame, roles: DataFrame
) -> DataFrame:
    """Roles due to every registered user still on the server."""
    return considered_users(accounts, members).join(roles, "account_id").select(
        "user_id", "account_id", "role"
    )


def roles_to_add(entitlements: DataFrame, members: DataFrame) -> DataFrame:
    """Due roles a member does not hold yet (exact names)."""
    held = members.select("user_id", F.col("roles").alias("_held"))
    return (
        entitlements.join(held, "user_id")
        .where(~F.array_contains(F.col("_held"), F.col("role")))
        .select("user_id", "role")
    )


def roles_to_remove(
    users: DataFrame,
    members: DataFrame,
    entitlements: DataFrame,
    managed: Sequence[str],
) -> DataFrame:
    """Managed roles held by considered users that are no longer due to them."""
    held = (
        members.join(users.select("user_id"), "user_id", "left_semi")
        .select("user_id", F.explode(F.array_distinct("roles")).alias("role"))
        .where(F.col("role").isin(list(managed)))
    )
    return held.join(entitlements.select("user_id", "role"), ["user_id", "role"], "left_anti")


def role_refresh(to_add: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Every grant and revocation to apply, as (user_id, role, action)."""
    return to_add.withColumn("action", F.lit(ADD)).unionByName(
        to_remove.withColumn("action", F.lit(REMOVE))
    )


def apply_role_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Members with their role lists after the changes; other columns unchanged."""
    per_user = changes.groupBy("user_id").agg(
        F.collect_set(F.when(F.col("action") == ADD, F.col("role"))).alias("_add"),
        F.collect_set(F.when(F.col("action") == REMOVE, F.col("role"))).alias("_remove"),
    )
    joined = members.join(per_user, "user_id", "left")
    kept = F.filter(
        F.col("roles"), lambda r: ~F.array_contains(F.coalesce(F.col("_remove"), F.array()), r)
    )
    new_roles = F.when(F.col("_add").isNull() & F.col("_remove").isNull(), F.col("roles")).otherwise(
        F.concat(kept, F.array_sort(F.coalesce(F.col("_add"), F.array().cast("array<string>"))))
    )
    return joined.select(*[new_roles.alias(c) if c == "roles" else F.col(c) for c in members.columns])


def registration_role_changes(
    added: DataFrame,
    members: DataFrame,
    roles: DataFrame,
    managed: Sequence[str],
) -> DataFrame:
    """Roles each accepted registration grants or revokes at once.

    ``added`` holds (interaction_id, user_id, account_id). Each request is
    judged against the member's roles as given.
    """
    req = added.join(members.select("user_id", F.col("roles").alias("_held")), "user_id")
    # Grants and revocations both read the due roles, so they are written once.
    due = cut_lineage(req.join(roles, "account_id"))
    grants = due.where(~F.array_contains("_held", F.col("role"))).select(
        "interaction_id", "user_id", "role", F.lit(ADD).alias("action")
    )
    held = req.select(
        "interaction_id", "user_id", "account_id", F.explode(F.array_distinct("_held")).alias("role")
    ).where(F.col("role").isin(list(managed)))
    revokes = held.join(
        due.select("interaction_id", "role"), ["interaction_id", "role"], "left_anti"
    ).select("interaction_id", "user_id", "role", F.lit(REMOVE).alias("action"))
    return grants.unionByName(revokes)
