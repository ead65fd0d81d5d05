"""Jaccard join of documents on word n-grams, by vertical partitioning.

A document is the set of its distinct five-word shingles; two documents link
when the sets' intersection is at least 80 % of their union. The result names
each document's group: what links connect, directly or through others.

The global order of shingles, rare ones first, is cut into fragments by hash:

1. Each fragment counts in how many documents its shingles occur, apart from all
   other fragments, and sends the shared ones back. Most documents share too few
   shingles with any other to have a partner, and leave here.
2. A pair that links must share a shingle among the first fifth of each set.
   Where many documents have such a shingle in common, each is first compared
   with one of them only: the one with the fewest shingles of its own, which in
   a group of near copies is the text they stem from. This joins nearly all of
   the group, with as many comparisons as documents. Only what is then still in
   different groups is compared with each other, and there the places of the
   common shingle in both sets rule out nearly every pair.
3. Overlaps of the pairs left are counted for each fragment and summed per pair.

Sets that are equal are compared once. No pair is dropped for the size of its
group, so the groups are exact.

Defined results for unusual rows: a null or blank text has no shingles and no
links; a text of fewer than five words is one shingle; rows without an id are
left out, and rows with the same id are one document. Shingles are told apart by
a 64-bit hash, and in the comparisons by its fragment and 32 more bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import bytes_of, cuts
from monthcast.llm.components import smallest_reachable
from monthcast.sources.outputs import fresh_folder

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A number for each byte, the same for A-Z and a-z, and none for blanks.
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[_BLANK] = 0


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base, inverse = int(_FACTORS[0]), pow(int(_FACTORS[0]), -1, 2**64)
    return tuple(
        np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))]) for b in (base, inverse)
    )


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _FACTORS[1]
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, in order inside it; and how many each has."""
    data, offsets = bytes_of(texts)
    powers, inverses = _powers(1 << max(20, int(len(data)).bit_length()))
    solid = ~_BLANK[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers[: len(data)])])
    stops = np.append(starts[1:], len(data))
    hashes = _mixed((sums[stops] - sums[starts]) * inverses[starts])
    bounds = np.searchsorted(starts, offsets)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    grams = sum(padded[k : k + len(hashes)] * _FACTORS[2 + k] for k in range(words))
    grams = _mixed(grams) if len(hashes) else hashes
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        elif b > a:
            whole = (hashes[a:b] * _FACTORS[2 : 2 + b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(_mixed(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), sizes


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])) if len(keys) else keys[:0]
    return starts.astype(np.int64), np.append(starts[1:], len(keys)).astype(np.int64)


# Blocks carry the shingles of many documents in one row: their ids, their whole sizes, how many
# of a document's shingles are in this block, and the shingles.
_BLOCK = "place int, ids binary, sizes binary, counts binary, grams binary, ranks binary"


def _block(place: int, ids, sizes, counts, grams, ranks) -> tuple:
    kinds = ("<i8", "<i4", "<i4", "<u8", "u1")
    arrays = zip((ids, sizes, counts, grams, ranks), kinds)
    return (place, *(np.asarray(a).astype(k).tobytes() for a, k in arrays))


def _blocks(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32()] + [pa.binary()] * 5
    for start in range(0, len(rows), 64):
        columns = zip(*rows[start : start + 64])
        names = [f.split()[0] for f in _BLOCK.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _home(ids: np.ndarray, fragments: int) -> np.ndarray:
    """The place where a document's shingles are put together again."""
    return (_mixed(ids.astype(np.uint64)) % np.uint64(fragments)).astype(np.int64)


def _cut_up(fragments: int, words: int):
    """Documents to blocks, by fragment; a document also goes to its home, with or without shingles."""
    bits = fragments.bit_length() - 1

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count in cuts(batch.column(1), 1_000_000):
                part = batch.slice(start, count)
                ids = np.asarray(part.column(0))
                grams, sizes = shingle_sets(part.column(1), words)
                owners = np.repeat(np.arange(count), sizes)
                places = (grams >> np.uint64(64 - bits)).astype(np.int64)
                home = _home(ids, fragments)
                rows = []
                order = np.argsort(places.astype(np.uint32), kind="stable")
                bounds = np.searchsorted(places[order], np.arange(fragments + 1))
                at_home = np.argsort(home, kind="stable")
                home_bounds = np.searchsorted(home[at_home], np.arange(fragments + 1))
                for place in range(fragments):
                    own = order[bounds[place] : bounds[place + 1]]
                    counts = np.bincount(owners[own], minlength=count)
                    here = at_home[home_bounds[place] : home_bounds[place + 1]]
                    listed = counts > 0
                    listed[here] = True
                    listed = np.flatnonzero(listed)
                    if len(listed):
                        low = (grams[own] & np.uint64(0xFFFFFFFF)).astype("<u4")
                        row = _block(place, ids[listed], sizes[listed], counts[listed], [], [])
                        rows.append((*row[:4], low.tobytes(), b""))
                yield from _blocks(rows)

    return cut_up


def _fragments(batches: Iterator[pa.RecordBatch], gram: str) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Each place of a task with its blocks as arrays; rows come sorted by place, so one place is held at a time."""
    kinds = {"ids": "<i8", "sizes": "<i4", "counts": "<i4", "grams": gram, "ranks": "u1"}
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for place, own in groupby(rows, key=itemgetter(0)):
        columns = list(zip(*own))[1:]
        yield place, {name: np.frombuffer(b"".join(c), kind) for (name, kind), c in zip(kinds.items(), columns)}


def _count(fragments: int):
    """Blocks by fragment to blocks by home: the shingles that several documents have, ranked by how many."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, found in _fragments(batches, "<u4"):
            yield from _blocks(counted(place, found))

    def counted(place: int, found: dict[str, np.ndarray]) -> list[tuple]:
        counts = found["counts"].astype(np.int64)
        owners = np.repeat(np.arange(len(counts)), counts)
        grams = (np.uint64(place) << np.uint64(32)) | found["grams"].astype(np.uint64)
        order = np.argsort(grams, kind="stable")
        starts, stops = _groups(grams[order])
        often = np.zeros(len(grams), np.int64)
        often[order] = np.repeat(stops - starts, stops - starts)
        shared = often > 1
        owners, grams = owners[shared], grams[shared]
        ranks = np.floor(np.log2(often[shared])).astype(np.uint8)
        counts = np.bincount(owners, minlength=len(counts))
        home = _home(found["ids"], fragments)
        sizes = np.where(home == place, found["sizes"], -1)
        listed = np.flatnonzero((counts > 0) | (sizes >= 0))
        listed = listed[np.argsort(home[listed], kind="stable")]
        # Shingles in the order of the documents listed.
        position = np.empty(len(counts), np.int64)
        position[listed] = np.arange(len(listed))
        order = np.argsort(position[owners], kind="stable")
        grams, ranks = grams[order], ranks[order]
        ends = np.concatenate([[0], np.cumsum(counts[listed])])
        rows = []
        for a, b in zip(*_groups(home[listed])):
            own = listed[a:b]
            cut = slice(ends[a], ends[b])
            rows.append(_block(int(home[own[0]]), found["ids"][own], sizes[own], counts[own], grams[cut], ranks[cut]))
        return rows

    return count


_SET = "id long, size long, alone long, digest string, grams array<long>"


def _put_together(percent: int):
    """Blocks by home to one row per document; only those that may have a partner keep shingles."""

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _fragments(batches, "<u8"):
            yield from documents(found)

    def documents(found: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids, numbers = np.unique(found["ids"], return_inverse=True)
        sizes = np.zeros(len(ids), np.int64)
        np.maximum.at(sizes, numbers, found["sizes"])
        owners = np.repeat(numbers, found["counts"])
        order = np.lexsort((found["grams"], found["ranks"], owners))
        grams = found["grams"][order]
        ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(ids)))])
        for start in range(0, len(ids), 2_000):
            rows = []
            for n in range(start, min(start + 2_000, len(ids))):
                size, own = int(sizes[n]), grams[ends[n] : ends[n + 1]]
                if len(own) > size:  # an id that came twice
                    own = own[np.sort(np.unique(own, return_index=True)[1])][:size]
                if not size or 100 * len(own) < percent * size:
                    rows.append((ids[n], size, None, None, None))
                    continue
                alone = size - len(own)
                digest = None if alone else hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest()
                rows.append((ids[n], size, alone, digest, own.view("<i8")))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
            names = [f.split()[0] for f in _SET.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return put_together


def _may_link(common: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (size + other - common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, fragments: int = 8) -> DataFrame:
    """The pairs (a, b) that link: overlaps are counted in each fragment, then summed."""
    cut = F.transform(
        F.sequence(F.lit(0), F.lit(fragments - 1)),
        lambda f: F.struct(f.alias("fragment"), F.filter("grams", lambda g: F.pmod(g, F.lit(fragments)) == f).alias("grams")),
    )
    segments = sets.select("id", "size", F.inline(cut))
    one = segments.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "fragment", F.col("grams").alias("grams_a"))
    other = segments.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "fragment", F.col("grams").alias("grams_b"))
    partial = pairs.join(one, "a").join(other, ["b", "fragment"])
    common = partial.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("common")
    )
    return common.where(_may_link(F.col("common"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
    docs_per_fragment: int = 4_000,
) -> DataFrame:
    """Rows (id, n_shingles, component_id): the smallest id that links reach from each document."""
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    fragments = 1 << max(8, (docs.count() // docs_per_fragment).bit_length())
    folder = fresh_folder(spark, "shingles")
    (
        rows.mapInArrow(_cut_up(fragments, words), _BLOCK)
        .repartition(fragments, "place").sortWithinPartitions("place").mapInArrow(_count(fragments), _BLOCK)
        .repartition(fragments, "place").sortWithinPartitions("place").mapInArrow(_put_together(percent), _SET)
        .write.parquet(f"{folder}/sets")
    )
    sets = spark.read.schema(_SET).parquet(f"{folder}/sets")
    some = sets.where("grams is not null")
    # Equal sets are represented by their smallest id.
    copies = some.where("digest is not null").groupBy("digest").agg(F.min("id").alias("kept"))
    # Sets without a digest get keys of their own, or they would meet in one task.
    keyed = sets.select("id", "size", F.coalesce("digest", F.col("id").cast("string")).alias("digest"))
    stands_for = keyed.join(copies, "digest", "left").select(
        "id", "size", F.coalesce("kept", "id").alias("kept")
    )
    originals = some.join(copies.select(F.col("kept").alias("id"), F.lit(True).alias("first")), "id", "left").where(
        "first or digest is null"
    )
    # The first fifth of a set; shingles that no other document has come first and need no entry.
    reach = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - F.col("alone")
    entries = (
        originals.where(reach > 0)
        .select("id", "size", "alone", F.posexplode(F.slice("grams", F.lit(1), reach.cast("int"))).alias("at", "gram"))
        .select("gram", "id", "size", "alone", (F.col("size") - F.col("alone") - F.col("at")).alias("rest"))
        .checkpoint()
    )
    centre = entries.groupBy("gram").agg(
        F.min(F.struct("alone", "id", "size", "rest")).alias("hub"), F.count("*").alias("n")
    ).where("n > 1").select("gram", "hub.id", "hub.size", "hub.rest")
    first = _pairs(entries, centre, percent, F.col("x.id") != F.col("y.id"))
    links = _linked(first, originals, percent).checkpoint()
    groups = smallest_reachable(links)
    labelled = entries.join(groups, "id", "left").withColumn("group", F.coalesce("smallest", "id"))
    # Shingles whose documents are all in one group have nothing left to compare.
    open_grams = labelled.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    still = labelled.join(open_grams.select("gram"), "gram").select("gram", "id", "size", "rest", "group").checkpoint()
    apart = (F.col("x.id") < F.col("y.id")) & (F.col("x.group") != F.col("y.group"))
    more = _linked(_pairs(still, still, percent, apart), originals, percent)
    groups = smallest_reachable(links.unionByName(more).checkpoint()).withColumnRenamed("id", "kept")
    return stands_for.join(groups, "kept", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "kept").alias("component_id")
    )


def _pairs(entries: DataFrame, others: DataFrame, percent: int, condition: Column) -> DataFrame:
    """Distinct pairs with a common entry, where what follows it in both sets can be enough."""
    common = F.least("x.rest", "y.rest")
    fits = (F.col("x.gram") == F.col("y.gram")) & condition & _may_link(common, F.col("x.size"), F.col("y.size"), percent)
    found = entries.alias("x").join(others.alias("y"), fits)
    return found.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays."""
    groups = near_duplicate_groups(docs, id_column, text).where("id != component_id")
    extra = groups.select(F.col("id").alias(id_column))
    return docs.join(extra, id_column, "left_anti").select(*(f"`{c}`" for c in docs.columns))
