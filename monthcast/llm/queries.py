"""Ready-to-run corpus jobs: functions of (spark, tables_dir) over whole tables.

Each reads ``documents`` or ``pages`` from the folder, applies one operator of
this package with the parameters a production run uses, and returns one row
per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import (
    block_labeller, bpe, licenses, multiset_hash, ngram_join, quality_rules, repeated_passages, secrets, source_mix, url_rules, warc,
)
from monthcast.llm.url_rules import ALLOW, BLOCK, SiteRule
from monthcast.llm.words import text_of, words_of
from monthcast.sources.outputs import fresh_folder

MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
SITE_RULES = [
    SiteRule("com", "/", ALLOW),
    SiteRule("example.com", "/en/", BLOCK),
    SiteRule("www.example.com", "/en/", ALLOW),
    SiteRule("net", "/es/", BLOCK),
    SiteRule("net", "/fr/", BLOCK),
]
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: The pages table has no capture times; all its pages count as one crawl.
CRAWLED_AT = "2024-01-01T00:00:00Z"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def judged_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judged(docs).select("doc_id", "quality.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half corpora takes."""
    size = F.size(words_of(text_of("text"))).cast("long")
    sizes = read(spark, tables_dir, "documents").select("doc_id", "source", size.alias("size")).checkpoint()
    found = source_mix.mixed(sizes, "doc_id", "source", "size", MIX_WEIGHTS, MIX_SHARE)
    return found.select("doc_id", "size", "mix.*")


def encoded_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.coded(spark, file, F.col("text"), decode=True)
    docs = read(spark, tables_dir, "documents").select("doc_id", coded.alias("code"))
    return docs.select(
        "doc_id",
        (F.length("code.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("code.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("code.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def fingerprinted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return multiset_hash.compared_with_edits(docs)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url: an editorial rule's, or that of mined token combinations."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judged(pages, SITE_RULES).select("page_id", "judged.*")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, and return the capture history read back from them."""
    captures = read(spark, tables_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.lit(CRAWLED_AT).alias("captured_at"), F.col("html").alias("payload")
    )
    folder = fresh_folder(spark, "captures")
    warc.write_archives(captures, f"{folder}/archives")
    warc.read_archives(spark, f"{folder}/archives").write.parquet(f"{folder}/index")
    history = warc.capture_history(spark.read.parquet(f"{folder}/index"))
    return history.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, with the size of its shingle set."""
    groups = ngram_join.near_duplicate_groups(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.withColumnRenamed("id", "doc_id")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    left = repeated_passages.without_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept"
    )


def scanned_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many, and a digest and score of each to look it up by."""
    forest = secrets.SecretForest(secrets.example_findings(spark))
    docs = secrets.scanned(read(spark, tables_dir, "documents").select("doc_id", "source", "text"), forest, path="source")
    found = F.filter("scan.found", lambda c: c["score"] >= 0.5)
    digests = F.transform(found, lambda c: F.struct(F.sha2(c["value"].cast("binary"), 256).alias("sha256"), F.length(c["value"]).alias("length"), c["score"].alias("score")))
    return docs.select(
        "doc_id", F.size("scan.found").alias("n_candidates"), F.size(digests).alias("n_secrets"), digests.alias("secrets")
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    text = block_labeller.main_text(F.col("html"), block_labeller.trained_labeller())
    pages = read(spark, tables_dir, "pages").select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def scanned_for_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where the plainest phrases stand."""
    found = licenses.scanned(read(spark, tables_dir, "documents").select("doc_id", "text"), LICENSE_PHRASES)
    starts = F.transform("licenses.phrases", lambda hit: hit["start"].cast("long"))
    base = F.sort_array(F.array_distinct(F.transform("licenses.phrases", lambda hit: hit["label"])))
    return found.select(
        "doc_id",
        "licenses.n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"),
        "licenses.score",
    )
