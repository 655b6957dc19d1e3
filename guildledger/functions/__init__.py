"""Column expressions shared by several jobs."""

from guildledger.functions.columns import (
    bounded_broadcast,
    first_option,
    latest_row,
    parse_amount,
    parse_cursor_text,
    positions_within,
    render_line,
    strip_unicode,
    ts_text,
)

__all__ = [
    "bounded_broadcast",
    "first_option",
    "latest_row",
    "parse_amount",
    "parse_cursor_text",
    "positions_within",
    "render_line",
    "strip_unicode",
    "ts_text",
]
