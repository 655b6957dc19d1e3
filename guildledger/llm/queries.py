"""The training-data jobs over a folder of tables, each with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.llm import (
    credentials,
    decontamination,
    language,
    ngram_join,
    packing,
    passage_dedup,
    personal_data,
    token_alignment,
    token_files,
    vector_dedup,
    web_archive,
)
from guildledger.llm.storage import share_library
from guildledger.session import work_path
from guildledger.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_library(spark)
    return read_table(spark, root, name)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def _span_digest(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the exact kinds, a hash of their spans, and all spans, for each document."""

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    counts = [count(kind) for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(exact), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in every document."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return _span_digest(personal_data.find_personal_data(docs), "personal", personal_data.KINDS)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share at least 80% of their five-word shingles."""
    return ngram_join.near_duplicates(_read(spark, root, "documents"), threshold=0.8)


def write_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids and read back a checksum of each."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(
        _read(spark, root, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1
    )
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    docs = _read(spark, root, "documents")
    packed = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return packed.drop("ids")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, and whether it is certain enough to keep the document."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return language.identify_language(docs).drop("text")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its text, its html tag, its address and its host."""
    pages = _read(spark, root, "pages")
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    tagged = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang=[\"']?([A-Za-z-]+)", 1)
    found = pages.select("page_id", "url", tagged.alias("declared"), body.alias("text"))
    return language.identify_language(found, declared="declared", address="url").drop("text")


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in every document."""
    found = credentials.find_credentials(_read(spark, root, "documents"))
    return _span_digest(found, "spans", credentials.BASE_KINDS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, also with other numbers, names or units."""
    return decontamination.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 13 words or more that earlier documents have."""
    return passage_dedup.remove_repeated_passages(_read(spark, root, "documents")).drop("kept_text")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(_read(spark, root, "embeddings"), threshold=0.9)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all web pages to archives and read back the size and digest of each payload."""
    path = work_path(spark, "archives")
    web_archive.write_archives(_read(spark, root, "pages"), path)
    return web_archive.page_payloads(web_archive.read_pages(spark, path))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    docs = _read(spark, root, "documents")
    return token_alignment.align_tokenizers(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
