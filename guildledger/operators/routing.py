"""Which commands a chat message or slash-command call triggers.

Commands become rows, so every later job is a join or filter on them rather
than a per-message branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildledger.config import ServerConfig
from guildledger.functions.columns import first_option


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``; rows sharing an id are exact repeats."""
    return messages.dropDuplicates(["message_id"])


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """One row per ``interaction_id``; calls delivered twice are exact repeats."""
    return interactions.dropDuplicates(["interaction_id"])


def _route(command: str, hit: Column, argument: Column, allowed: Column) -> Column:
    return F.when(
        hit,
        F.struct(
            F.lit(command).alias("command"),
            argument.cast("string").alias("argument"),
            allowed.alias("allowed"),
        ),
    )


def route_commands(messages: DataFrame, server: ServerConfig = ServerConfig()) -> DataFrame:
    """One row per message and text command it triggers; a message may trigger several.

    ``gif`` and ``recap`` test a case-sensitive prefix; the report commands and
    the greeting ignore case; report commands are allowed only in the admin
    channel.
    """
    content = F.col("content")
    lower = F.lower(content)
    in_admin = F.col("channel_id") == F.lit(server.admin_channel)
    gif_term = F.substring(content, 6, 1 << 30)
    routes = F.array(
        _route(
            "gif",
            content.startswith("!gif"),
            F.when(gif_term == "", F.lit(server.default_gif_term)).otherwise(gif_term),
            F.lit(True),
        ),
        _route("cfplist", lower.startswith("!cfplist"), F.lit(None), in_admin),
        _route("adlist", lower.startswith("!adlist"), F.lit(None), in_admin),
        _route(
            "greeting",
            lower.startswith("!gm") | lower.contains("bteam"),
            F.lit(None),
            F.lit(True),
        ),
        _route("recap", content.startswith("!recap"), F.lit(None), F.lit(True)),
    )
    routed = messages.where(content.isNotNull() & (F.size(F.array_compact(routes)) > 0))
    return (
        distinct_messages(routed)
        .select("message_id", "channel_id", F.explode(F.array_compact(routes)).alias("r"))
        .select(
            "message_id",
            F.col("r.command").alias("command"),
            "channel_id",
            F.col("r.argument").alias("argument"),
            F.col("r.allowed").alias("allowed"),
        )
    )


# Which channel each slash command may be used in; None means anywhere.
def _slash_channels(server: ServerConfig) -> dict[str, int | None]:
    return {
        "assignrole": server.role_channel,
        "submitmortal": server.admin_channel,
        "refreshroles": server.admin_channel,
        "nftslisted": server.admin_channel,
        "chat": None,
    }


def slash_command_requests(
    interactions: DataFrame, server: ServerConfig = ServerConfig()
) -> DataFrame:
    """Every slash-command call as a typed request, with whether its channel permits it."""
    command = F.col("command")
    opts = F.col("options")
    argument = (
        F.when(command == "assignrole", first_option(opts, "account_id"))
        .when(command == "chat", first_option(opts, "message"))
        .when(command == "nftslisted", first_option(opts, "collection"))
    )
    permitted = F.lit(False)
    for name, channel in _slash_channels(server).items():
        ok = F.lit(True) if channel is None else (F.col("channel_id") == F.lit(channel))
        permitted = F.when(command == name, ok).otherwise(permitted)
    submit = command == "submitmortal"
    return distinct_interactions(interactions).select(
        "interaction_id",
        "command",
        "user_id",
        "user_name",
        "channel_id",
        "created_at",
        argument.alias("argument"),
        F.when(submit, first_option(opts, "wallet_id")).alias("wallet_id"),
        F.when(submit, first_option(opts, "serial_number")).alias("serial_number"),
        permitted.alias("permitted"),
    )


def report_requests(
    interactions: DataFrame, messages: DataFrame, server: ServerConfig = ServerConfig()
) -> DataFrame:
    """Admin report requests from slash and text commands, with the rows each shows.

    Columns: request_id, source, token_id, k. Only requests made in the admin
    channel are answered.
    """
    slash = (
        distinct_interactions(
            interactions.where(
                (F.col("command") == "nftslisted")
                & (F.col("channel_id") == F.lit(server.admin_channel))
            )
        )
        .select(
            F.col("interaction_id").alias("request_id"),
            F.lit("slash").alias("source"),
            first_option(F.col("options"), "collection").alias("token_id"),
            F.lit(server.slash_report_rows).alias("k"),
        )
    )
    lower = F.lower(F.col("content"))
    token = F.lit(None).cast("string")
    for prefix, target in reversed(server.report_commands):
        token = F.when(lower.startswith(prefix), F.lit(target)).otherwise(token)
    text = (
        distinct_messages(messages.where(F.col("channel_id") == F.lit(server.admin_channel)))
        .select(
            F.col("message_id").alias("request_id"),
            F.lit("text").alias("source"),
            token.alias("token_id"),
            F.lit(server.text_report_rows).alias("k"),
        )
        .where(F.col("token_id").isNotNull())
    )
    return slash.unionByName(text)
