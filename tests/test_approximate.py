"""Approximate reports stay within their promised error of the exact answer."""

import math
import os

import pytest

from table_compare import duck

from guildledger.plans import quality


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_sale_price_quantiles_ranks_within_one_percent(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.token_id, r.month): r for r in quality.approx_sale_price_quantiles(spark, root).collect()}
    con = duck(root)
    groups = con.execute(
        """
        SELECT token_id, CAST(date_trunc('month', txn_time AT TIME ZONE 'UTC') AS DATE) AS month,
               list(CAST(amount AS DOUBLE) ORDER BY amount) AS amounts
        FROM (SELECT DISTINCT * FROM nft_transactions
              WHERE token_id IS NOT NULL AND serial_number IS NOT NULL
                AND account_id_seller IS NOT NULL AND account_id_buyer IS NOT NULL
                AND txn_time IS NOT NULL AND amount >= 0)
        GROUP BY ALL
        """
    ).fetchall()
    assert len(got) == len(groups)
    for token, month, amounts in groups:
        row = got[(token, month)]
        n = len(amounts)
        assert row.sales == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, "quantile must be an amount of the group"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_active_chatters_within_five_percent(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {
        (r.channel_id, r.day): r
        for r in quality.approx_daily_active_chatters(spark, root).collect()
    }
    exact = duck(root).execute(
        """
        SELECT channel_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
               count(DISTINCT message_id),
               count(DISTINCT author_id) FILTER (WHERE author_id <> 1100000000000000001)
        FROM chat_messages GROUP BY ALL
        """
    ).fetchall()
    assert len(got) == len(exact)
    for channel, day, messages, chatters in exact:
        row = got[(channel, day)]
        assert row.messages == messages
        assert abs(row.chatters - chatters) <= 0.05 * chatters
