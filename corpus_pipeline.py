"""A training corpus from raw documents, in five stages.

Each stage takes the documents that its predecessor kept and returns the next
ones; the last returns token ids. ``run`` writes every stage's result as Parquet
in the cluster's shared scratch folder and reads it again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import bpe, ngram_join, quality_rules, secrets, source_mix
from monthcast.llm.queries import MIX_SHARE, MIX_WEIGHTS, read
from monthcast.sources.outputs import fresh_folder


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return quality_rules.rejected_removed(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates one document stays."""
    return ngram_join.one_of_each_group(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets are masked in the texts."""
    return secrets.masked(docs, secrets.SecretForest(secrets.example_findings(spark)), path="source")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are brought to their target weights; documents may repeat, or be cut at a budget's end."""
    return source_mix.mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, four bytes each."""
    coded = bpe.coded(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), F.col("text"))
    return docs.select("doc_id", "source", coded["ids"].alias("ids")).select(
        "doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{fresh_folder(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
