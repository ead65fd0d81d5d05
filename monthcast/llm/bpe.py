"""Byte-pair encoding and decoding with a pair occurrence index.

The vocabulary is a tokenizer file whose merges end words with a suffix. Texts
are cut at spaces and line feeds, and every distinct piece between them is
encoded once per task: all new pieces of a batch lie in one array, an index maps
each pair of neighbouring symbols to all its positions there, and the ranks that
occur are applied in ascending order, each at all its positions at once. A merge
only touches the index entries of the pairs beside it.

Ids are kept as binary, four bytes each and little-endian, which is the form
that training shards use; ``decoded`` text joins the symbols of the ids.

Defined results for unusual rows: a null or blank text has no ids and decodes to
the empty text; texts of any length are encoded whole; repeated rows are encoded
alike; an empty table stays empty.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthcast.llm.batches import parts_of

#: Distinct pieces that a task remembers before it starts afresh.
MOST_PIECES = 500_000


class PairIndexEncoder:
    """Encodes many words at once; words are strings in the vocabulary's alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        self.shift = max(vocabulary.values()).bit_length()
        self.first = {s: i for s, i in vocabulary.items() if len(s) == 1}
        self.last = {s.removesuffix(suffix): i for s, i in vocabulary.items() if len(s) == 1 + len(suffix)}
        self.by_rank = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        #: Rank of each pair of ids, the two put into one number.
        self.ranks = {(a << self.shift) + b: rank for rank, (a, b, _) in reversed(list(enumerate(self.by_rank)))}

    def encode(self, words: list[str]) -> list[list[int]]:
        symbols, bounds = [], [0]
        for word in words:
            symbols += map(self.first.__getitem__, word[:-1])
            symbols += (self.last[word[-1]], -1)  # no pair crosses a word's end
            bounds.append(len(symbols))
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        shift, rank_of = self.shift, self.ranks.get
        places: dict[int, list[int]] = defaultdict(list)
        for at, (left, right) in enumerate(zip(symbols, symbols[1:])):
            if left >= 0 <= right and (rank := rank_of((left << shift) + right)) is not None:
                places[rank].append(at)
        active = sorted(places)
        while active:
            rank = heapq.heappop(active)
            one, other, merged = self.by_rank[rank]
            for at in sorted(places.pop(rank)):
                right = after[at]
                if symbols[at] != one or symbols[right] != other:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[right] = merged, -2
                after[at] = following = after[right]
                before[following] = at
                if (symbol := symbols[following]) >= 0:
                    if (new := rank_of((merged << shift) + symbol)) is not None:
                        if new not in places:
                            heapq.heappush(active, new)
                        places[new].append(at)
                if (previous := before[at]) >= 0 and (symbol := symbols[previous]) >= 0:
                    if (new := rank_of((symbol << shift) + merged)) is not None:
                        if new not in places:
                            heapq.heappush(active, new)
                        places[new].append(previous)
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(bounds, bounds[1:])]


class _Pieces(dict):
    """Numbers the pieces in the order in which they turn up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class TextCoder:
    """Texts to ids and back, for one tokenizer file's content."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, added = parts["model"], parts.get("added_tokens") or []
        if model["type"] != "BPE" or parts.get("decoder") or not model.get("end_of_word_suffix"):
            raise ValueError("a BPE vocabulary with word ends and no decoder of its own is needed")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added):
            raise ValueError("added tokens must match plain text, without white space")
        self.rules = Tokenizer.from_str(definition)
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if self.added else r"(?!)()")
        self.encoder = PairIndexEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"])
        names = {i: s for s, i in (model["vocab"] | self.added).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.forget()

    def forget(self) -> None:
        self.pieces = _Pieces()
        self.words: dict[str, list[int]] = {}
        self.known = 0
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _split(self, piece: str) -> list[str]:
        normal = self.rules.normalizer.normalize_str(piece) if self.rules.normalizer else piece
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal) if w]

    def _split_all(self, pieces: list[str]) -> list[list[str | int]]:
        """Each piece's words in the vocabulary's alphabet; added tokens as their ids."""
        found: list[list[str | int]] = [[] for _ in pieces]
        plain = []
        for at, piece in enumerate(pieces):
            if piece.isalnum() or (piece and piece.isascii() and piece.isprintable() and not self.split_added.search(piece)):
                plain.append(at)
                continue
            for part in self.split_added.split(piece):
                found[at] += [self.added[part]] if part in self.added else self._split(part)
        # Plain pieces hold no white space, so all can be split in one call.
        lines = " ".join(pieces[at] for at in plain)
        normal = self.rules.normalizer.normalize_str(lines) if self.rules.normalizer else lines
        normal_pieces = normal.split(" ")
        owners = np.repeat(plain, [len(p) + 1 for p in normal_pieces]) if plain else []
        for word, (start, _) in self.rules.pre_tokenizer.pre_tokenize_str(normal):
            found[owners[start]].append(word)
        return found

    def _learn(self) -> None:
        """Encode the pieces that turned up since the last call."""
        new = list(islice(self.pieces, self.known, None))
        if not new:
            return
        split = self._split_all(new)
        words = list({w for found in split for w in found if isinstance(w, str) and w not in self.words})
        self.words.update(zip(words, self.encoder.encode(words)))
        encoded = [[i for w in found for i in (self.words[w] if isinstance(w, str) else [w])] for found in split]
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = self.starts[-1] + np.cumsum([len(e) for e in encoded])
        self.ids, self.starts = np.concatenate([self.ids, flat]), np.concatenate([self.starts, ends])
        self.known = len(self.pieces)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if self.known > MOST_PIECES:
            self.forget()
        number = self.pieces.__getitem__
        numbered = [
            np.fromiter(map(number, (text or "").replace("\n", " ").split(" ")), np.int32) for text in texts
        ]
        self._learn()
        return [self._gather(n) for n in numbered]

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        starts = self.starts[numbers]
        counts = self.starts[numbers + 1] - starts
        ends = np.cumsum(counts)
        return self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _coder(definition: str) -> TextCoder:
    """One per worker process; what it remembers of the texts goes when a task ends."""
    return TextCoder(definition)


def coded(spark: SparkSession, tokenizer_file: str, text: Column, decode: bool = False) -> Column:
    """Struct with ``ids`` of each text and, if asked for, ``decoded``: the text that the ids give.

    The file is read here and shipped to the tasks, which need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kind = "struct<ids: binary, decoded: string>" if decode else "struct<ids: binary>"

    @F.arrow_udf(kind)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(definition.value)
        try:
            for part in parts_of(batches):
                found = coder.encode(part.to_pylist())
                ids = [i.astype("<u4").tobytes() for i in found]
                decoded = [coder.decode(i) for i in found] if decode else []
                columns = [pa.array(ids, pa.binary())] + ([pa.array(decoded, pa.string())] if decode else [])
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"][: len(columns)])
        finally:
            # The worker process lives on and may next hold another stage's data.
            coder.forget()

    return code(text)
