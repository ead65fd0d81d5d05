"""Runs: stretches of a text that repeat the same few words over and over.

A run has a smallest period q, lasts for at least four periods and six words, and
no neighbouring word continues it. Crawled pages and failed generations are full
of them; ``collapsed`` keeps each run's first period only.

The words of a text are ordered as in a suffix array. Its LCP intervals, each the
set of places that share so many words, are visited from the longest shared
string up, and a parent's places are its children's, merged smaller into larger.
Two places of different children share exactly the interval's words; if the words
to their left are of different classes too, they are a maximal pair. A maximal
pair whose distance is at most a third of what it shares is a run, from its first
place to the end of the shared words at the second, so nothing has to be extended.

As the distance is that small, the nearest place on either side is enough: the
places lie one period apart. So an interval's class lists are kept as one list in
text order, in which each place is compared with its neighbours' classes only,
and a text of one repeated word costs no more than another.

Only places whose next four words occur again in their text are ordered beyond
four words. Texts are worked on in parts of bounded size, each text whole.

Defined results for unusual rows: a null or blank text has no runs and collapses to
the empty text; repeated rows have equal results; an empty table stays empty.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.llm.batches import parts_of

LEAST_WORDS = 6
LEAST_PERIODS = 4
_FIRST = 4  # a run's two places share five words at least
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each group of equal neighbours."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's number of smaller keys; and the places of keys that occur again, in key order."""
    order = np.argsort(keys, kind="stable")
    starts, sizes = _groups(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(starts, sizes)
    return ranks, order[np.repeat(sizes > 1, sizes)]


def repeated_places(symbols: np.ndarray) -> np.ndarray:
    """Places whose next four symbols occur again, in suffix order."""
    size, step = len(symbols), 1
    ranks, again = _ranked(symbols)
    while step < _FIRST:
        later = np.append(ranks[step:] + 1, np.zeros(min(step, size), np.int64))[:size]
        ranks, again = _ranked(ranks * (size + 1) + later)
        step *= 2
    found = again
    while len(again):
        keys = ranks[again] * size + ranks[again + step]
        order = np.argsort(keys, kind="stable")
        again, keys = again[order], keys[order]
        starts, sizes = _groups(keys)
        before, in_group = _groups(ranks[again])
        ranks[again] += np.repeat(starts, sizes) - np.repeat(before, in_group)
        again = again[np.repeat(sizes > 1, sizes)]
        step *= 2
    return found[np.argsort(ranks[found])]


def shared_lengths(symbols: list[int], order: list[int]) -> list[int]:
    """How many symbols each place in suffix order shares with the one before it."""
    previous = dict(zip(order[1:], order))
    lengths = dict.fromkeys(order, 0)
    shared, last = 0, -2
    for place in sorted(order):
        # One place further, all but the first of the shared symbols are still shared.
        shared = shared - 1 if place == last + 1 and shared > _FIRST else 0
        last = place
        if (other := previous.get(place)) is not None:
            while symbols[place + shared] == symbols[other + shared]:
                shared += 1
            lengths[place] = shared
    return [lengths[place] for place in order]


def maximal_pairs(symbols: list[int], order: list[int], lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, distance, shared symbols) of the maximal pairs that are runs, and of some of their multiples."""

    def merged(one: list[int], other: list[int], shared: int) -> list[int]:
        large, small = (one, other) if len(one) >= len(other) else (other, one)
        furthest = shared // (LEAST_PERIODS - 1)
        for place in small:
            at = bisect(large, place)
            for near in large[max(at - 1, 0) : at + 1]:
                distance = abs(place - near)
                if distance <= furthest and distance + shared >= LEAST_WORDS and symbols[place - 1] != symbols[near - 1]:
                    found.append((min(place, near), distance, shared))
        if small[0] > large[-1]:
            large += small
        else:
            for place in small:
                insort(large, place)
        return large

    found: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, list[int]]] = []
    child = [order[0]] if order else []
    for place, shared in zip(chain(order[1:], [-1]), chain(lengths[1:], [0])):
        while open_intervals and open_intervals[-1][0] > shared:
            length, places = open_intervals.pop()
            child = merged(places, child, length)
        if shared > _FIRST:
            if open_intervals and open_intervals[-1][0] == shared:
                child = merged(open_intervals.pop()[1], child, shared)
            open_intervals.append((shared, child))
        child = [place]
        yield from found
        found.clear()


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each text's runs, by start and then period."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers) + 1)
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    ends = np.cumsum(sizes)
    flat = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    # Zeros stay between the texts.
    inside = np.ones(len(flat), bool)
    inside[ends - 1] = False
    flat[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(inside.sum()))
    # A word counts as another one in another text, so nothing is shared between texts.
    symbols = flat + np.repeat(np.arange(len(texts)), sizes) * (len(numbers) + 1)
    order = repeated_places(symbols).tolist()
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    if order:
        listed = symbols.tolist()
        pairs = list(maximal_pairs(listed, order, shared_lengths(listed, order)))
        owners = np.searchsorted(ends, [place for place, _, _ in pairs], "right").tolist()
        starts = (ends - sizes).tolist()
        for owner, (place, distance, shared) in zip(owners, pairs):
            run = place - starts[owner], distance + shared
            found[owner][run] = min(distance, found[owner].get(run, distance))
    return [sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, without those that a run repeats, joined by spaces."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        words = [words[at] for at in kept.tolist()]
    return b" ".join(words)


def _search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in parts_of(batches):
        texts = [(text or b"").split() for text in part.cast(pa.binary()).to_pylist()]
        found = runs_of(texts)
        rows = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
        collapsed = pa.array(map(without_repeats, texts, found), pa.binary()).cast(pa.string())
        yield pa.StructArray.from_arrays(
            [pa.array(map(len, texts), pa.int64()), pa.array(rows, _RUNS), collapsed], ["n_words", "runs", "collapsed"]
        )


def periodic_runs(text: Column) -> Column:
    """Struct with ``n_words``, the ``runs`` (counted in words from 0), and the ``collapsed`` text."""
    kind = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    return F.arrow_udf(_search, kind)(text)
