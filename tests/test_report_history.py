"""The monthly holder report: prices of each month, attached without a join of all accounts and months."""

import re
from datetime import date, datetime
from decimal import Decimal

from guildledger.operators.report_history import holder_report_history

EVENTS = "token_id string, serial_number long, txn_time timestamp, seq long, account_id_seller string, "


def test_each_month_has_its_own_price(spark):
    at = lambda month: datetime(2024, month, 5)
    # Made-up market: one account lists two items; the cheaper one is listed anew at a higher price in April.
    listings = [("c", 1, at(1), 1, "a", "5"), ("c", 2, at(2), 2, "a", "3"), ("c", 2, at(4), 3, "a", "9"), ("c", 3, at(4), 4, None, "1")]
    sales = [("c", 9, at(3), 1, "a", "b", Decimal(7)), ("c", 9, at(3), 1, "a", "b", Decimal(7)), ("c", 8, at(5), 2, "b", "a", Decimal(2))]
    report = holder_report_history(
        spark.createDataFrame([("c", 1)], "token_id string, pos int"),
        spark.createDataFrame(
            [("c", 1, "a", "m", at(2), 1), ("c", 1, "b", None, at(4), 2)],
            "token_id string, serial_number long, account_id string, spender string, changed_at timestamp, seq long",
        ),
        spark.createDataFrame(listings, EVENTS + "amount string"),
        spark.createDataFrame(sales, EVENTS + "account_id_buyer string, amount decimal(20,8)"),
        spark.createDataFrame([], "token_id string, account_id_buyer string, amount decimal(20,8), txn_time timestamp"),
        spark.createDataFrame([("a", "Ann", at(3), 1)], "account_id string, name string, registered_at timestamp, seq long"),
    )
    rows = {(r.month_end, r.account_id): tuple(r)[3:8] for r in report.collect()}
    assert rows == {
        (date(2024, 2, 29), "a"): ("Unknown", 1, 3, 0, 0),
        (date(2024, 3, 31), "a"): ("Ann", 1, 3, 7, 0),
        (date(2024, 4, 30), "a"): ("Ann", 0, 5, 7, 0),
        (date(2024, 5, 31), "a"): ("Ann", 0, 5, 7, 2),
    }
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Join \[token_id#\d+, account_id", plan)
