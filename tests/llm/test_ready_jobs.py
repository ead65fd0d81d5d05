"""Every ready-to-run corpus job and the pipeline, on a small folder with odd rows and on an empty one."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from monthcast.llm import queries

PAGE_JOBS = ("main_texts", "judged_urls", "archived_pages")
DOCUMENT_JOBS = (
    "judged_quality", "mixed_sources", "encoded_texts", "fingerprinted", "near_duplicates", "without_repeated_passages",
    "scanned_for_secrets", "scanned_for_licenses",
)


def write_tables(spark, folder, texts):
    """Made-up documents and pages, with nulls in every column but the ids, and a column too many."""
    odd = lambda n, value: None if n % 7 == 3 else value
    docs = [(n, t, odd(n + 1, "en"), odd(n, f"s{n % 3}"), odd(n + 2, len(t or "")), "x") for n, t in enumerate(texts)]
    pages = [(n, odd(n, f"https://a{n % 2}.com/en/{n}"), None if t is None else f"<article><p>{t}</article>", 1) for n, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, quality string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string, judged int").write.parquet(f"{folder}/pages.parquet")


@pytest.fixture(scope="module")
def texts():
    """Prose of made-up words with stop words in it, some of it copied; one holds a made-up token."""
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choice(["the", "of", "and"]) if draw.random() < 0.2 else f"w{draw.randrange(900)}" for _ in range(80)) + "."
    found = [prose() for _ in range(12)]
    return found + [found[0], found[1] + " End.", None, "", "short", found[2] + ' token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"']


def test_jobs_return_every_row(spark, texts, tmp_path):
    write_tables(spark, str(tmp_path), texts)
    for name in (*PAGE_JOBS, *DOCUMENT_JOBS):
        rows = getattr(queries, name)(spark, str(tmp_path)).collect()
        assert sorted(r[0] for r in rows) == list(range(len(texts))), name


def test_pipeline_keeps_clean_text_once(spark, texts, tmp_path):
    write_tables(spark, str(tmp_path), texts)
    docs = queries.read(spark, str(tmp_path), "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["quality rules"]) == {*range(14), 17}
    assert set(kept["near duplicates"]) == set(range(12))
    assert kept["secret scan"] == {n: texts[n] for n in range(12)}
    ids = corpus_pipeline.run(spark, str(tmp_path))
    assert ids.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert all(len(np.frombuffer(bytes(r["ids"]), "<u4")) == r["n_tokens"] for r in ids.collect())


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path / "full"), ["a"])
    for table in ("documents", "pages"):
        queries.read(spark, str(tmp_path / "full"), table).where(F.lit(False)).write.parquet(os.path.join(tmp_path, f"{table}.parquet"))
    for name in (*PAGE_JOBS, *DOCUMENT_JOBS):
        assert getattr(queries, name)(spark, str(tmp_path)).count() == 0, name
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
