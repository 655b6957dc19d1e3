"""Documents with repeated, shared and missing ids. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(4)
    a, b, c, d = (" ".join(f"w{draw.randrange(999)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "x"), (2, b, "x"), (None, c, "x"), (None, c, "x"), (3, c, "x"), (None, d, "x"), (None, d + " end", "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert len(kept) == 5
    assert {(1, a, "x"), (2, b, "x"), (3, c, "x"), (5, None, "x")} < set(kept)
    assert {t for _, t, _ in kept} & {d, d + " end"}


def test_all_stages_in_turn(spark, root):
    """Every stage keeps clean documents and passes on what it changed; the last one packs all that is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    draw = random.Random(5)
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 80").first().text
    words = [w for r in docs.where("lang = 'en'").limit(20).collect() for w in r.text.split() if w.isalpha()]
    clean = " ".join(draw.choice(words) for _ in range(80))
    # Made-up documents, one for each stage to act on.
    added = {
        900001: clean, 900002: clean + " end", 900003: "0 1 2 3 -- 4 5", 900004: f"{clean[:200]} {item} {clean[:100]}",
        900005: " ".join(draw.choice(words) for _ in range(60)) + " mail ann@b.example now",
    }
    kind = {f.name: f.dataType for f in docs.schema}
    values = {"lang": "en", "source": "made.example.org"}
    rows = [tuple({"doc_id": i, "text": t, "n_chars": len(t), **values}[c] for c in docs.columns) for i, t in added.items()]
    table = docs.union(spark.createDataFrame(rows, docs.schema))
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, root).cache()
        assert {f.name: f.dataType for f in table.schema} == kind, name
        sizes.append(table.count())
    assert docs.count() + len(added) > sizes[0] > sizes[1] > sizes[2] == sizes[3] > docs.count() / 2
    left = {r.doc_id: r.text for r in table.where("doc_id > 900000").collect()}
    assert set(left) == {900001, 900005} and "<EMAIL>" in left[900005] and "ann@" not in left[900005]
    packed = corpus_pipeline.STAGES[-1][1](spark, table, root)
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("total"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    assert ends.where("total > 2048 or total <> end").count() == 0
