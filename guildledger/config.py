"""Parameters of the jobs.

Every id, threshold, link base and persona text is an argument with a default
here, so a deployment overrides them without touching job code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ServerConfig:
    """Ids of the chat server the bot serves."""

    # Servers the bot answers in; everything else (and direct messages) is ignored.
    allowed_guilds: tuple[int, ...] = (1018000000000000011, 1018000000000000022)
    # The bot's own user id.
    bot_id: int = 1100000000000000001
    # Channel where admin reports, role refreshes and contest entries are allowed.
    admin_channel: int = 1119000000000000002
    # Channel where wallets are registered.
    role_channel: int = 1119000000000000003
    # Server id -> channel that receives moderation alerts.
    moderation_routes: tuple[tuple[int, int], ...] = (
        (1018000000000000011, 1119000000000000005),
    )
    # Base of message links in moderation alerts.
    chat_base_url: str = "https://chat.invalid"
    # Prefix of the names of threads the bot still answers in, and the name of a closed one.
    active_thread_prefix: str = "💬✅"
    closed_thread_name: str = "💬❌"
    # Text command -> collection it reports on.
    report_commands: tuple[tuple[str, str], ...] = (
        ("!adlist", "0.0.1480377"),
        ("!cfplist", "0.0.1480010"),
    )
    # Rows shown for a text report and for a slash-command report.
    text_report_rows: int = 15
    slash_report_rows: int = 10
    # Search term used when a gif command names none.
    default_gif_term: str = "WWF Wrestling"
    # Seconds the bot waits before answering, to catch follow-up messages.
    reply_delay_seconds: int = 3
    # Messages a thread may hold before it is closed; history length of a reply.
    thread_cap: int = 200
    # History length of a recap and of a greeting.
    recap_window: int = 50
    greeting_window: int = 1
    # Greeting text that replaces a message starting with the greeting command.
    greeting_text: str = "Good Morning Chairman!"
    # Longest chat message the bot posts, in characters.
    reply_chunk_size: int = 1500
    # Excerpt lengths of moderation alerts.
    flagged_excerpt: int = 100
    blocked_excerpt: int = 500
    # How much of the end of prompt and reply is scored for harm, in characters.
    moderated_tail: int = 500
    # Candidates considered per gif search.
    gif_candidates: int = 50


@dataclass(frozen=True)
class MarketConfig:
    """Where item images and marketplace pages live."""

    image_base: str = "https://img.invalid"
    market_base: str = "https://market.invalid"
    # The marketplace whose links point at the item rather than the collection.
    item_link_market: str = "SentX"
    # Where an empty feed cursor starts.
    default_cursor: str = "2023-01-01 00:00:00"
    # Collections whose holdings earn roles.
    role_collections: tuple[str, ...] = ("0.0.1480010", "0.0.1480377")


@dataclass(frozen=True)
class RoleRule:
    """A role granted when a wallet's count of ``metric`` reaches ``min_count``."""

    metric: str
    min_count: int
    role: str


# The ten role rules, as (count column, at least, role). Every satisfied rule fires.
DEFAULT_ROLE_RULES: tuple[RoleRule, ...] = (
    RoleRule("zombie_spirit", 1, "Zombie/Spirit"),
    RoleRule("mortal", 30, "Hbarbarian GOD"),
    RoleRule("mortal", 20, "Hbarbarian Chieftain"),
    RoleRule("mortal", 10, "Hbarbarian Berserker"),
    RoleRule("mortal", 1, "Hbarbarian"),
    RoleRule("gaian", 10, "Gaian Treelord"),
    RoleRule("runekin", 10, "Runekin High Council"),
    RoleRule("soulweaver", 10, "Soulweaver Seer"),
    RoleRule("zephyr", 10, "Zephyr Ace"),
    RoleRule("archangel", 3, "ArchAngel Guardian"),
)

# Races counted per wallet, as (trait value, count column).
RACES: tuple[tuple[str, str], ...] = (
    ("Mortal", "mortal"),
    ("Gaian", "gaian"),
    ("Runekin", "runekin"),
    ("Soulweaver", "soulweaver"),
    ("Zephyr", "zephyr"),
    ("ArchAngel", "archangel"),
)

# Roles that allow two contest entries instead of one.
DOUBLE_ENTRY_ROLES: tuple[str, ...] = (
    "Hbarbarian Berserker",
    "Hbarbarian Chieftain",
    "Hbarbarian GOD",
)


@dataclass(frozen=True)
class ModerationThresholds:
    """Per-category score limits; a category without a limit uses 1.0."""

    # (category, flag above, block above)
    limits: tuple[tuple[str, float, float], ...] = ()

    def flag_map(self) -> dict[str, float]:
        return {c: f for c, f, _ in self.limits}

    def block_map(self) -> dict[str, float]:
        return {c: b for c, _, b in self.limits}


# Limits used by the reporting jobs; an empty table flags nothing.
REPORTING_THRESHOLDS = ModerationThresholds(
    limits=(
        ("harassment", 0.5, 0.9),
        ("hate", 0.5, 0.9),
        ("violence", 0.6, 0.95),
    )
)


@dataclass(frozen=True)
class Persona:
    """How prompts introduce the bot."""

    bot_name: str = "Keeper Bot"
    instructions: str = (
        "You are Keeper Bot, the friendly steward of a collectibles community. "
        "Answer questions about the collections, the marketplace and the server "
        "briefly and kindly."
    )
    # Already rendered example conversations; empty means none.
    examples: str = ""
    # Welcome line for new members; {mention} becomes the member's mention.
    welcome_text: str = "Welcome to the server, {mention}! Please greet our new member."
    separator: str = "<|endoftext|>"


@dataclass(frozen=True)
class JobConfig:
    """All parameters together, for jobs that need several groups."""

    server: ServerConfig = field(default_factory=ServerConfig)
    market: MarketConfig = field(default_factory=MarketConfig)
    persona: Persona = field(default_factory=Persona)
    thresholds: ModerationThresholds = field(default_factory=lambda: REPORTING_THRESHOLDS)
    role_rules: tuple[RoleRule, ...] = DEFAULT_ROLE_RULES
