"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. Its result is written to the shared work folder
and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.llm import decontamination, language, ngram_join, packing, personal_data
from guildledger.llm.queries import vocabulary
from guildledger.llm.storage import share_library, small_side, staged
from guildledger.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    share_library(spark)
    return language.identify_language(docs).where("accepted").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents are told apart by id and text together, as ids may be missing or used twice.
    """
    share_library(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    classes = ngram_join.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), threshold=0.8)
    linked = staged(
        classes.where("n_links > 0").groupBy(F.col("doc_id").alias("_key"), "class_id").agg(F.count(F.lit(1)).alias("rows")),
        "linked",
    )
    ids = keyed.select("_key", "doc_id").distinct().join(linked, "_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"].alias("_key")
    chosen = staged(ids.groupBy("class_id").agg(first).select("_key"), "chosen")
    repeated = linked.where("rows > 1").select("_key")
    others = small_side(linked.select("_key").join(chosen, "_key", "left_anti").union(repeated))
    once = keyed.join(small_side(repeated.join(chosen, "_key", "left_semi")), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(others, "_key", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, as it is or with other values."""
    share_library(spark)
    return decontamination.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    share_library(spark)
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
