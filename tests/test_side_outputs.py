"""Rows the validating jobs reject: quarantines, unreadable cursors, unparseable metadata.

The tables carry few or none of these rows, so the cursor and metadata tests
write small made-up tables with the odd cases and compare each job with its
SQL and with the expected reasons.
"""

import os

from guildledger.operators.entitlements import parse_traits
from table_compare import assert_same, duck
from pyspark.sql import functions as F

from guildledger.plans import feeds, members, quality
from guildledger.plans.sql import statement


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_unreadable_cursors_are_reported_with_the_first_bad_feed(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up feed state: readable, empty, missing and unreadable cursor texts.
    rows = [
        ("0.0.1", "B", 1, 1, 2, "2024-01-01 00:00:00", "2024-01-02 00:00:00.5"),
        ("0.0.2", "C", 2, None, None, "", None),
        ("0.0.3", "D", 3, 0, 0, "2024-13-01 00:00:00", ""),
        ("0.0.4", "E", 4, 0, 0, "", "yesterday"),
        ("0.0.5", None, 5, 0, 0, "2024-01-01T00:00:00", "2024-01-01 00:00:00.1234567"),
        ("0.0.6", "F", 6, 0, 0, "2024-02-30 10:00:00", "2024-01-01 00:00:00"),
    ]
    schema = (
        "token_id string, name string, pos int, last_nft_listing_ts bigint, "
        "last_nft_transaction_ts bigint, last_discord_listings_ts string, last_discord_sales_ts string"
    )
    _write(spark, folder, "collections", rows, schema)
    got = feeds.invalid_cursors(spark, folder)
    assert_same(got, duck(folder), statement("invalid_cursors"))
    assert {r.token_id: r.reason for r in got.collect()} == {
        "0.0.3": "bad_listings_cursor",
        "0.0.4": "bad_sales_cursor",
        "0.0.5": "bad_listings_cursor",
        "0.0.6": "bad_listings_cursor",
    }
    readable = {r.token_id for r in feeds.collection_cursors(spark, folder).collect()}
    assert readable == {"0.0.1", "0.0.2"}


def test_metadata_that_is_not_an_object_is_reported(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up catalogue rows: two objects and several texts that are not objects.
    rows = [
        ("0.0.1", 1, '{"race": "Gaian", "isZombieSpirit": 1}', 1),
        ("0.0.1", 2, "{}", 2),
        ("0.0.1", 3, "not json", 3),
        ("0.0.1", 4, "[1, 2]", 4),
        ("0.0.1", 5, '"Gaian"', 5),
        ("0.0.1", 6, '{"race": ', 6),
        ("0.0.1", 7, "null", 7),
    ]
    _write(spark, folder, "traits", rows, "token_id string, serial_number bigint, metadata string, seq bigint")
    got = members.unparseable_traits(spark, folder)
    assert_same(got, duck(folder), statement("unparseable_traits"))
    assert sorted(r.seq for r in got.collect()) == [3, 4, 5, 6, 7]
    parsed = {r.seq: (r.race, r.is_zombie_spirit) for r in members.parse_traits(spark, folder).collect()}
    assert parsed[1] == ("Gaian", 1) and parsed[2] == ("Mortal", 0)
    assert all(parsed[s] == (None, None) for s in [3, 4, 5, 6, 7])


def test_every_listing_row_is_kept_or_quarantined(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/nft_listings.parquet")
    kept = quality.clean_listings(spark, odd_root).select("seq")
    rejected = quality.quarantined_listings(spark, odd_root)
    assert rejected.join(kept, "seq", "left_semi").count() == 0
    covered = raw.join(kept, "seq", "left_anti").join(rejected.select("seq").distinct(), "seq", "left_anti")
    assert covered.count() == 0
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "missing_key",
        "missing_time",
        "bad_amount",
    }


def test_every_sale_row_is_kept_or_quarantined(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/nft_transactions.parquet")
    kept = quality.clean_transactions(spark, odd_root).select("seq")
    rejected = quality.quarantined_transactions(spark, odd_root)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.join(kept, "seq", "left_semi").count() == 0
    covered = raw.join(kept, "seq", "left_anti").join(rejected.select("seq").distinct(), "seq", "left_anti")
    assert covered.count() == 0


def test_an_oversized_trait_flag_is_null(spark):
    rows = [(1, "0.0.1", 1, '{"isZombieSpirit": 99999999999}'), (2, "0.0.1", 2, '{"isZombieSpirit": 1}')]
    traits = spark.createDataFrame(rows, "seq long, token_id string, serial_number long, metadata string")
    flags = {r.seq: r.is_zombie_spirit for r in parse_traits(traits).collect()}
    assert flags == {1: None, 2: 1}
