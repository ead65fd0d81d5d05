"""Removal of passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of 400 bytes that also starts somewhere else,
in the same document or another. As in a suffix array built by bucket-pointer
refinement, all positions first fall into buckets by their next few bytes, and a
bucket's identifier is refined by that of a later offset: the identifiers of 25
bytes give those of 50, these those of 100, and so on to 400. Identifiers are
hashes, so each text is refined by itself, and only buckets that may hold
several positions meet in a shuffle:

1. Every string of 400 bytes is put under the smallest identifier of 200 bytes
   inside it. Neighbouring positions share it, and become one run. Runs under an
   identifier that occurs once are settled, unless they are periodic; that is
   most of the corpus.
2. Runs whose bytes are all equal are repeated as a whole.
3. The rest, the edges of repeated passages, are refined in the same way under
   identifiers of 375 bytes, which gives much shorter runs, and what is then
   left to single positions. One run stands for all that are equal to it.

Texts travel compressed. Counting combines before the shuffle, and what is joined back are single counts,
so a passage that a third of all documents share is split like any skewed join.

Defined results for unusual rows: null text is empty; texts below 400 bytes lose
nothing; repeated rows are each other's copies; ids must not be null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import bytes_of, cuts
from monthcast.sources.outputs import fresh_folder

FIRST = 25
PART = 250_000
_random = np.random.default_rng(11)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_ONE, _OTHER, _MIX = (int(x) * 2 + 1 for x in _random.integers(2**61, 2**62, 3))
_RUN = "bucket long, content long, copies long, id long, start int, n int, inside boolean"


def _refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of strings twice as long, from those here and at the later offset."""
    if len(buckets) <= offset:
        return buckets[:0]
    values = buckets[:-offset] * np.uint64(_ONE) + (buckets[offset:] ^ (buckets[offset:] >> np.uint64(32))) * np.uint64(_OTHER)
    return (values ^ (values >> np.uint64(31))) * np.uint64(_MIX)


def identifiers(data: np.ndarray, inner: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position the identifier of its next ``inner`` and of its next ``length`` bytes.

    ``length`` is 25 bytes doubled some times; ``inner`` is at least 25 and less than ``length``.
    """
    buckets = _BYTES[data]
    size, found = 1, None
    while size < FIRST:  # 5, then 25 bytes
        if len(buckets) <= 4 * size:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        stop = len(buckets) - 4 * size
        total = buckets[:stop].copy()
        for k in range(1, 5):
            total *= np.uint64(_OTHER)
            total += buckets[k * size : k * size + stop]
        buckets = (total ^ (total >> np.uint64(31))) * np.uint64(_MIX)
        size *= 5
    while size < length:
        if size <= inner < 2 * size:
            found = buckets if size == inner else _refined(buckets, inner - size)
        buckets = _refined(buckets, size)
        size *= 2
    return (found if found is not None else buckets), buckets


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` consecutive values."""
    size = 1
    while 2 * size <= window and len(values) > size:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = window - size
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values


def runs_of(data: np.ndarray, offsets: np.ndarray, inner: int, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring positions with one smallest inner identifier.

    Returns for each run: that identifier, the identifier of all its bytes, the
    number of its text, its start in the text, how many positions it has, and
    whether two of these have the same string, as in periodic text.
    """
    parts, whole = identifiers(data, inner, length)
    if not len(whole):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    anchors = _smallest(parts, length - inner + 1)[: len(whole)]
    places = np.arange(len(whole))
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(whole)]
    valid = places + length <= offsets[owners + 1]
    new = np.ones(len(whole), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1]) | ~valid[:-1]
    starts = np.flatnonzero(new & valid)
    stops = np.minimum(np.append(starts[1:], len(whole)), offsets[owners[starts] + 1] - length + 1)
    # The first and last string of a run hold all its bytes only up to so many positions.
    pieces = -(-(stops - starts) // length)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, stops = np.repeat(starts, pieces) + piece * length, np.repeat(stops, pieces)
    counts = np.minimum(stops - starts, length)
    content = whole[starts] * np.uint64(_ONE) + whole[starts + counts - 1] * np.uint64(_OTHER) + counts.astype(np.uint64)
    owner = owners[starts]
    return (
        anchors[starts], (content ^ (content >> np.uint64(31))) * np.uint64(_MIX), owner, starts - offsets[owner], counts,
        _twice_inside(whole, starts, counts),
    )


def _twice_inside(whole: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run whether one string starts at two of its positions."""
    found = np.zeros(len(starts), bool)
    ordered = np.sort(whole)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        places = _spread(starts, counts)
        strings = whole[places]
        at = np.searchsorted(twice, strings)
        hits = np.flatnonzero(twice[np.minimum(at, len(twice) - 1)] == strings)
        pairs = np.sort(np.repeat(np.arange(len(starts)), counts)[hits] * len(twice) + at[hits])
        found[pairs[1:][pairs[1:] == pairs[:-1]] // len(twice)] = True
    return found


def _run_rows(bucket, content, copies, ids, starts, counts, inside) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)), pa.array(copies, pa.int64()), pa.array(ids, pa.int64()),
         pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)), pa.array(inside)],
        names=["bucket", "content", "copies", "id", "start", "n", "inside"],
    )


def _find_runs(inner: int, length: int):
    """Whole texts to runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count in cuts(batch.column(1), PART):
                part = batch.slice(start, count)
                anchors, content, owners, starts, counts, inside = runs_of(*bytes_of(part.column(1)), inner, length)
                yield _run_rows(anchors, content, np.ones(len(owners), np.int64), np.asarray(part.column(0))[owners], starts, counts, inside)

    return find


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed UTF-8 bytes."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for start, count in cuts(batch.column(1)):
            part = batch.slice(start, count)
            texts = [pack(text.as_buffer() if text.is_valid else b"") for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], names=["id", "text"])


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of runs, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _refine(inner: int | None, length: int):
    """Some runs of each text to shorter ones under ``inner`` bytes, or without it to single positions."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start, count in cuts(batch.column(1), PART // 2):
                part = batch.slice(start, count)
                texts = [unpack(text.as_buffer()) for text in part.column(1)]
                begins = np.cumsum([0, *map(len, texts)])
                lists = part.column(2)
                owners = np.repeat(np.arange(count), np.asarray(lists.value_lengths()))
                copies, starts, counts = (np.asarray(lists.flatten().field(k), np.int64) for k in range(3))
                # The bytes of each run, one after the other, as texts of their own.
                sizes = counts + length - 1
                data = np.frombuffer(b"".join(texts), np.uint8)[_spread(starts + begins[owners], sizes)]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                if inner:
                    bucket, content, own, places, found, inside = runs_of(data, offsets, inner, length)
                else:
                    bucket, whole = identifiers(data, length // 2, length)
                    at = _spread(offsets[:-1], counts)
                    own = np.repeat(np.arange(len(counts)), counts)
                    bucket, content, places = bucket[at], whole[at], at - offsets[own]
                    found, inside = np.ones(len(at), np.int64), np.zeros(len(at), bool)
                yield _run_rows(bucket, content, copies[own], np.asarray(part.column(0))[owners][own], starts[own] + places, found, inside)

    return refine


def _cut_out(length: int):
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                whole = unpack(text.as_buffer())
                if runs.is_valid:
                    starts, counts = (np.asarray(runs.values.field(k), np.int64) for k in range(2))
                    edges = np.zeros(len(whole) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + counts - 1 + length, -1)
                    kept = np.cumsum(edges[:-1]) == 0
                    left = np.frombuffer(whole, np.uint8)[kept].tobytes()
                    spans = int((~kept[:1]).sum() + (kept[:-1] & ~kept[1:]).sum())
                else:
                    left, spans = whole, 0
                rows.append((key, len(whole), len(whole) - len(left), spans, left))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=names
            )

    return cut_out


def _settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole, and by text those that must be refined further.

    A run with several ``copies`` stands for others and is known to be repeated.
    """
    contents = runs.groupBy("bucket", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("id", "start", "n")).alias("run"), F.max("inside").alias("inside")
    )
    buckets = contents.groupBy(F.col("bucket").alias("b")).agg(
        F.sum("copies").alias("positions"), F.count("*").alias("kinds"), F.max("inside").alias("any_inside")
    )
    open_runs = contents.join(buckets.where("positions > 1 or any_inside"), F.col("b") == F.col("bucket")).select(
        "bucket", "content", "copies", "kinds", "run", "inside"
    ).checkpoint()
    repeated = open_runs.where("copies > 1").select("bucket", "content")
    whole = runs.where("copies = 1").join(repeated, ["bucket", "content"]).select("id", "start", "n")
    edges = open_runs.where("kinds > 1 or inside").groupBy("run.id").agg(
        F.collect_list(F.struct("copies", "run.start", "run.n")).alias("runs")
    )
    return whole, edges


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 400, inner: tuple[int, int] = (200, 375)
) -> DataFrame:
    """Rows (id, n_bytes, n_removed, n_spans, kept): sizes, and the bytes that are left.

    ``length`` must be 25 bytes doubled some times; both ``inner`` lengths lie between 25 and it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    packed = texts.mapInArrow(_packed, "id long, text binary")
    folder = fresh_folder(spark, "passages")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(_RUN).parquet(f"{folder}/{name}")

    def refined(edges: DataFrame, inner: int | None) -> DataFrame:
        return packed.join(edges, "id").select("id", "text", "runs").mapInArrow(_refine(inner, length), _RUN)

    whole, edges = _settled(written(texts.mapInArrow(_find_runs(inner[0], length), _RUN), "runs"))
    shorter, edges = _settled(written(refined(edges, inner[1]), "shorter-runs"))
    strings = written(refined(edges, None), "strings")
    repeated = strings.groupBy("bucket", "content").agg(F.sum("copies").alias("of")).where("of > 1").select("bucket", "content")
    single = strings.where("copies = 1").join(repeated, ["bucket", "content"]).select("id", "start", "n")
    found = whole.unionByName(shorter).unionByName(single).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return packed.join(found, "id", "left").select("id", "text", "runs").mapInArrow(
        _cut_out(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
