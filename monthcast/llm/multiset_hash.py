"""Homomorphic multiset hashes of documents.

A document is a multiset of paragraphs (its lines). Each paragraph hashes to a
wide vector, and the document's fingerprint is the sum of these vectors modulo
powers of two. So paragraphs may come in any order, and one can be added or
taken away with ``plus`` and ``minus`` without reading the others.

A vector has two parts:

* *identity*: eight numbers modulo 2**64 from a cryptographic hash of the whole
  paragraph. Documents of the same paragraphs agree in them, others don't.
* *content*: 256 signed counts modulo 2**16, to which each run of sixteen bytes
  in the paragraph adds or takes one at a hashed place. The squared distance of
  two such vectors estimates how many runs two documents don't share, which
  ``likeness`` turns into a number from 0 to 1 with an error of about 0.06.

Defined results for unusual texts: null counts as empty, an empty text is one
empty paragraph, texts of any length are hashed whole, and equal fingerprints
have likeness 1. Runs that occur over 32,767 times in one text wrap around,
which bends the likeness but not the identity.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.words import text_of

IDENTITY, CONTENT, RUN = 8, 256, 16
_GAP = bytes(RUN)  # between paragraphs, so that no run touches two of them
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def fingerprint(text: str) -> bytes:
    """The sum of the vectors of the text's paragraphs, as bytes."""
    paragraphs = text.encode("utf-8", "surrogatepass").split(b"\n")
    hashes = b"".join(hashlib.blake2b(p).digest() for p in paragraphs)
    identity = np.frombuffer(hashes, "<u8").reshape(-1, IDENTITY).sum(axis=0, dtype=np.uint64)
    padded = _GAP + _GAP.join(paragraphs) + _GAP + bytes(8)
    counts = np.zeros(2 * CONTENT, np.int64)
    for start in range(8):
        words = np.frombuffer(padded, "<u8", (len(padded) - start) // 8, start)
        runs = words[:-1] * _ODD[0] + (words[1:] ^ (words[1:] >> np.uint64(29))) * _ODD[1]
        runs = (runs ^ (runs >> np.uint64(32))) * _ODD[2]
        counts += np.bincount((runs >> np.uint64(55)).view(np.int64), minlength=2 * CONTENT)
        counts[0] -= len(runs) - np.count_nonzero(runs)  # runs inside the gaps belong to no paragraph
    content = (counts[::2] - counts[1::2]).astype("<u2")
    return identity.astype("<u8").tobytes() + content.tobytes()


def _parts(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(value, "<u8", IDENTITY), np.frombuffer(value, "<u2", CONTENT, 8 * IDENTITY)


def plus(a: bytes, b: bytes) -> bytes:
    """Fingerprint of the paragraphs of both."""
    return b"".join((x + y).tobytes() for x, y in zip(_parts(a), _parts(b)))


def minus(a: bytes, b: bytes) -> bytes:
    """Fingerprint of ``a`` without the paragraphs of ``b``."""
    return b"".join((x - y).tobytes() for x, y in zip(_parts(a), _parts(b)))


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common content: 1 for the same, about 0 for unrelated texts."""
    if a == b:
        return 1.0
    one, other = (_parts(x)[1].view("<i2").astype(np.float64) for x in (a, b))
    apart = _parts(minus(a, b))[1].view("<i2").astype(np.float64)
    norm = one @ one + other @ other
    return float(min(1.0, max(0.0, 1.0 - apart @ apart / norm))) if norm else 0.0


def in_order_with_next(docs: DataFrame, id_column: str, text: str, rows_per_range: int = 2_000) -> DataFrame:
    """Rows (range, guest, id, text) so partitioned and sorted that each row's next one follows it.

    The order is by descending id, null last. Ids are cut into ranges of about
    as many rows; each range lies in one partition, and ends with a guest: a
    copy of the first row of the range that comes next, or of the very first
    after the last. Only the first row of each range meets in the driver.
    """
    count = docs.count()
    ranges = max(200, count // rows_per_range)
    value = F.col(f"`{id_column}`").cast("double")
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.select(F.percentile_approx(value, shares, 20 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted({*bounds} or {0.0}), float("inf")]
    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        text_of(F.col(f"`{text}`")).alias("text"),
        F.coalesce(value, F.lit(float("-inf"))).alias("value"),
    ).withColumn("tie", F.xxhash64("text"))
    rows = Bucketizer(splits=splits, inputCol="value", outputCol="bucket").transform(rows)
    rows = rows.withColumn("range", (-F.col("bucket")).cast("int"))
    # By the id itself: as doubles, neighbours above 2**53 are equal.
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), F.bitwise_not("id").alias("falling"), "tie", "id"))
    heads = sorted((r["range"], r["head"]) for r in rows.groupBy("range").agg(first.alias("head")).collect())
    # Where each range's first row is a guest: in the range before it.
    guests = [(head["id"], head["tie"], heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    spark = docs.sparkSession
    known = spark.createDataFrame(guests, "head_id long, head_tie long, host int").distinct()
    at_head = F.col("head_id").eqNullSafe(F.col("id")) & (F.col("head_tie") == F.col("tie"))
    home = F.struct(F.col("range"), F.lit(False).alias("guest"))
    away = F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    placed = rows.join(F.broadcast(known), at_head, "left").select(
        "id", "text", "tie", F.explode(F.when(F.col("host").isNull(), F.array(home)).otherwise(F.array(home, away))).alias("at")
    )
    return (
        placed.select("at.*", "id", "text", "tie")
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc_nulls_last("id"), "tie")
        .select("range", "guest", "id", "text")
    )


def _edited(text: str, following: str) -> str:
    """The last third of the text replaced by as much of the start of the next."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compared_with_edits(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, and how like they are.

    The edited form ends with the start of the next document by descending id.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for place, guest, key, value in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(value)
                if last and last[0] == place:
                    _, last_key, last_text, last_own = last
                    edited = _edited(last_text, value)
                    changed = fingerprint(edited)
                    found.append((
                        last_key,
                        len(last_text),
                        hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                        base64.b64encode(last_own).decode(),
                        base64.b64encode(changed).decode(),
                        likeness(last_own, changed),
                        likeness(last_own, own),
                    ))
                last = None if guest else (place, key, value, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 7, types)], names=names
            )

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return in_order_with_next(docs, id_column, text).mapInArrow(compare, schema).withColumnRenamed("id", id_column)
