"""Secrets next to the identifiers of different services. All of them are made up for the test."""

from guildledger.llm import credentials
from guildledger.llm.storage import share_library

RANDOM = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLE1"
OWNERS = ["client_id = shop-7", '"accountId": "4711"', "user: bob", "aws_access_key_id=x12", "LTAI4FexampleExample12", "AC" + "0a1b" * 8]


def test_other_identifiers_link_secrets(spark):
    share_library(spark)
    texts = [f"{owner} {RANDOM} db.example.com" for owner in OWNERS] + [f"the user said {RANDOM} db.example.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {s.kind: texts[r.doc_id][s.start : s.end] for s in r.spans} for r in credentials.find_credentials(docs).collect()}
    for i in range(len(OWNERS)):
        assert found[i]["secret"] == RANDOM and found[i]["endpoint"] == "db.example.com" and "access" not in found[i]
    assert found[len(OWNERS)] == {}
