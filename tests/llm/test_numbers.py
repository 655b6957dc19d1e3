"""Phone numbers without a country code. All numbers are made up for the test."""

from guildledger.llm import personal_data


def test_long_and_unbroken_groups_are_found(spark):
    numbers = ["0171 1234567", "030 1234567", "5551234567", "(030) 123456", "(030)1234567", "555-123-4567"]
    texts = [f"{before} {n} now" for n in numbers for before in ("tel", "phone")] * 3
    plain = ["sold 12 345 pieces", "from 1990-2001 on", "at 10.30 today", "id=1234567 x", "part 20240105 of it"] * 8
    docs = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.personal] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [[n] for n in numbers for _ in range(2)] * 3
    assert not any(found[i] for i in range(len(texts), len(found)))
    left = personal_data.redact(docs).where("doc_id < 12").collect()
    assert {r.text for r in left} == {"tel <NUMBER> now", "phone <NUMBER> now"}
