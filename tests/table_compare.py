"""Table access and row comparison shared by the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "collections",
    "media_candidates",
    "nft_holdings",
    "nft_holding_changes",
    "nft_listings",
    "nft_transactions",
    "nft_mints",
    "traits",
    "accounts",
    "members",
    "interactions",
    "chat_messages",
    "completions",
    "registry_lines",
]


def data_root(sf: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted(
        (tuple(_norm(x) for x in r) for r in df.collect()), key=lambda t: repr(t)
    )


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    cols = con.execute(sql).description
    assert [c[0] for c in cols] == spark_df.columns, (spark_df.columns, [c[0] for c in cols])
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
