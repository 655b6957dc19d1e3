"""Spark jobs for a community server built around digital collectibles.

The package turns ledger state, marketplace events, a wallet registry, slash
commands, chat logs and stored model responses into reports, feeds, role
changes, prompts and moderation decisions, for every collection, wallet and
channel at once.

Layout:

* ``sources``   - readers and writers for Parquet tables and pipe-delimited,
  JSON and paged files.
* ``functions`` - column expressions shared by several jobs.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - whole jobs that read the tables under a root folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from guildledger.config import (
    MarketConfig,
    ModerationThresholds,
    Persona,
    RoleRule,
    ServerConfig,
)

__all__ = [
    "MarketConfig",
    "ModerationThresholds",
    "Persona",
    "RoleRule",
    "ServerConfig",
]
