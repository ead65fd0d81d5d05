"""Main text of web pages by a recurrent network that reads all blocks of a page.

A page is a sequence of text blocks. Each block is read as three vectors: its
path of tags and class names, hashed; its words, hashed; and a few numbers. A
bidirectional LSTM carries what it has seen from both ends of the page to every
block, and a last layer says whether the block belongs to the article. So a
block is judged by what surrounds it too, not by its own tags alone.

The network is small, written in numpy, and trained here in some seconds from
made-up pages whose blocks have known labels. Its weights go to every task;
pages are labelled in batches of like length where they lie, without a shuffle.

Defined results for unusual pages: null, empty or blank pages and pages without
an article give the empty text; pages of any length are read whole; repeated
pages give the same text.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.llm.batches import parts_of
from monthcast.llm.html_blocks import Block, blocks_of

PATH, WORDS, NUMBERS, HIDDEN = 256, 32, 5, 16
INPUT = PATH + WORDS + NUMBERS


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH, np.float32)
    for token in path:
        vector[zlib.crc32(token.encode()) % PATH] = 1
    return vector


def _vectors(blocks: list[Block]) -> np.ndarray:
    rows = np.zeros((len(blocks), INPUT), np.float32)
    for at, block in enumerate(blocks):
        words = block.text.lower().split()
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORDS for w in words], minlength=WORDS)
        rows[at, :PATH] = _path_vector(block.path)
        rows[at, PATH : PATH + WORDS] = hashed / math.sqrt(hashed @ hashed)
        rows[at, PATH + WORDS :] = (
            math.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?\"", at / len(blocks), 1,
        )
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        scale = lambda *shape: (draw.standard_normal(shape) / math.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "in0": scale(INPUT, 4 * HIDDEN), "in1": scale(INPUT, 4 * HIDDEN),
            "back0": scale(HIDDEN, 4 * HIDDEN), "back1": scale(HIDDEN, 4 * HIDDEN), "out": scale(2 * HIDDEN + INPUT, 1),
        }

    def _read(self, x: np.ndarray, mask: np.ndarray, side: int, steps: list | None) -> np.ndarray:
        """Hidden states of one direction; ``x`` is (pages, blocks, inputs), ``mask`` 0 past a page's end."""
        pages, length, _ = x.shape
        state = memory = np.zeros((pages, HIDDEN), np.float32)
        driven = x @ self.weights[f"in{side}"]
        states = np.zeros((pages, length, HIDDEN), np.float32)
        for t in range(length) if side == 0 else range(length - 1, -1, -1):
            gates = driven[:, t] + state @ self.weights[f"back{side}"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * memory + i * g
            on, bent = mask[:, t, None], np.tanh(new)
            if steps is not None:
                steps.append((t, i, f, o, g, memory, bent, state, on))
            state, memory = on * o * bent, on * new
            states[:, t] = state
        return states

    def scores(self, x: np.ndarray, mask: np.ndarray, steps: tuple[list, list] | None = None):
        both = [self._read(x, mask, side, steps and steps[side]) for side in (0, 1)]
        seen = np.concatenate([*both, x], axis=2)
        return _sigmoid(seen @ self.weights["out"])[:, :, 0], seen

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by going back through both directions."""
        steps: tuple[list, list] = ([], [])
        scores, seen = self.scores(x, mask, steps)
        error = ((scores - labels) * mask / mask.sum())[:, :, None]
        found = {"out": np.einsum("ptk,pto->ko", seen, error)}
        down = error @ self.weights["out"].T
        for side in (0, 1):
            from_above = down[:, :, side * HIDDEN : (side + 1) * HIDDEN]
            back = self.weights[f"back{side}"]
            d_in, d_back = np.zeros_like(self.weights[f"in{side}"]), np.zeros_like(back)
            d_state = d_memory = np.zeros((len(x), HIDDEN), np.float32)
            for t, i, f, o, g, memory, bent, state, on in reversed(steps[side]):
                d_state = (d_state + from_above[:, t]) * on
                d_new = d_memory * on + d_state * o * (1 - bent**2)
                gates = np.concatenate(
                    [d_new * g * i * (1 - i), d_new * memory * f * (1 - f), d_state * bent * o * (1 - o), d_new * i * (1 - g**2)], axis=1
                )
                d_in += x[:, t].T @ gates
                d_back += state.T @ gates
                d_state, d_memory = gates @ back.T, d_new * f
            found |= {f"in{side}": d_in, f"back{side}": d_back}
        return found

    def fit(self, pages: list[tuple[list[Block], list[int]]], rounds: int = 12, rate: float = 0.01, seed: int = 2) -> None:
        """Adam over batches of pages of like length."""
        order = random.Random(seed)
        data = sorted(((_vectors(blocks), np.array(labels)) for blocks, labels in pages), key=lambda p: len(p[1]))
        batches = [data[k : k + 32] for k in range(0, len(data), 32)]
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(rounds):
            order.shuffle(batches)
            for batch in batches:
                step += 1
                x, mask = _padded([v for v, _ in batch])
                labels = np.zeros(mask.shape, np.float32)
                for row, (_, known) in enumerate(batch):
                    labels[row, : len(known)] = known
                for name, slope in self.gradients(x, mask, labels).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.999 * square[name] + 0.001 * slope**2
                    move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] = (self.weights[name] - rate * move).astype(np.float32)

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The article's blocks of each page, one on a line."""
        blocks = [blocks_of(page) if page else [] for page in pages]
        texts = [""] * len(pages)
        order = sorted((n for n, b in enumerate(blocks) if b), key=lambda n: len(blocks[n]))
        while order:
            # A batch has up to 128 pages, but no more than some thousand blocks.
            size = max(1, min(128, 20_000 // len(blocks[order[-1]])))
            batch, order = order[-size:], order[:-size]
            x, mask = _padded([_vectors(blocks[n]) for n in batch])
            for n, scores in zip(batch, self.scores(x, mask)[0]):
                texts[n] = "\n".join(b.text for b, s in zip(blocks[n], scores) if s >= 0.5)
        return texts


def _padded(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(vectors), max(map(len, vectors)), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for row, vector in enumerate(vectors):
        x[row, : len(vector)] = vector
        mask[row, : len(vector)] = 1
    return x, mask


# How sites name the places of an article, and those of everything else.
ARTICLES = (
    "article", "main", "div.content", "div.post-body", "div.entry-content", "section.story", "div.article-text", "div#main", "td.text",
)
ASIDES = (
    "nav", "header", "footer", "aside", "form", "div.ad", "div.advert", "div.ads", "div.banner", "div.sponsored", "div.promo", "div.sidebar",
    "div.menu", "div.navigation", "div.cookie-notice", "div.notice", "div.alert", "div.comments", "section#comments", "div.comment",
    "div.related", "div.share", "div.breadcrumbs", "div.footer", "div.header", "div.newsletter", "ul.menu", "div.popup", "div.widget",
)
PHRASES = "home login search subscribe to our newsletter copyright all rights reserved comments share related cookies privacy".split()


def _element(place: str, inside: str) -> str:
    name, _, label = place.replace("#", ".").partition(".")
    kind = "id" if "#" in place else "class"
    return f'<{name} {kind}="{label}">{inside}</{name}>' if label else f"<{name}>{inside}</{name}>"


def example_pages(count: int = 1_500, seed: int = 4) -> list[tuple[list[Block], list[int]]]:
    """Made-up pages with labelled blocks: articles amid, before and after all that isn't text of theirs.

    Words are random, and the same kind of prose stands inside and outside of
    articles, so that the network has to learn from places and neighbours.
    """
    draw = random.Random(seed)

    def prose(least: int, most: int) -> str:
        words = ["".join(draw.choices("abcdefghilmnoprstuvéñü", k=draw.randint(1, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(words).capitalize() + draw.choice(("", ".", ".", ".", ".", "&amp;", "###"))

    def aside() -> str:
        place = draw.choice(ASIDES)
        short = lambda: " ".join(draw.choices(PHRASES, k=draw.randint(1, 4))) if draw.random() < 0.3 else prose(1, 6)
        shape = draw.random()
        if shape < 0.4 or place in ("nav", "ul.menu"):
            return _element(place, "<ul>" + "".join(f'<li><a href="/x">{short()}</a></li>' for _ in range(draw.randint(1, 8))) + "</ul>")
        if shape < 0.7:
            return _element(place, prose(2, 40))
        return _element(place, "".join(f"<p>{prose(1, 40)}</p>" for _ in range(draw.randint(1, 5))))

    def paragraph(mark: str) -> str:
        text = mark + prose(1, 80)
        shape = draw.random()
        if shape < 0.75:
            return f"<p>{text}</p>"
        return draw.choice((f"<p><b>{text}<br>", f"<h2>{text}</h2>", f"<ul><li>{text}</li></ul>", f"<blockquote>{text}</blockquote>", f"<div>{text}</div>"))

    def container() -> str:
        """Where an article stands: mostly in a place that says so, else in one of any name or none."""
        if draw.random() < 0.7:
            return draw.choice(ARTICLES)
        parts = ["".join(draw.choices("abcdefghilmnoprstuw", k=draw.randint(2, 9))) for _ in range(draw.randint(1, 3))]
        return draw.choice(("div", "section", "div." + "-".join(parts), "div#" + "-".join(parts), "div#content-" + parts[0]))

    pages = []
    for _ in range(count):
        mark = "\u2063"  # an invisible sign starts each block of the article; the labels come from it
        inside = [f"<h1>{mark}{prose(1, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.choice((1, 2, 3, 5, 8, 13, 25, 60))):
            inside.append(paragraph(mark))
            if draw.random() < 0.06:
                inside.append(aside())
        around = [aside() for _ in range(draw.randint(0, 4))], [aside() for _ in range(draw.randint(0, 4))]
        body = "".join(around[0]) + _element(container(), "".join(inside)) + "".join(around[1])
        if draw.random() < 0.3:
            body = _element(draw.choice(("div.wrapper", "div.page", "div#container", "table")), body)
        found = blocks_of(f"<html><head><title>x</title></head><body>{body}</body></html>")
        labels = [int(b.text.startswith(mark)) for b in found]
        pages.append(([Block(b.text.lstrip(mark) or "x", b.path, b.linked) for b in found], labels))
    return pages


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """One per process; the same each time."""
    labeller = BlockLabeller()
    labeller.fit(example_pages())
    return labeller


def main_text(page: Column, labeller: BlockLabeller) -> Column:
    """The article of each page as text."""

    @F.arrow_udf("string")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts_of(batches):
            yield pa.array(labeller.main_texts(part.to_pylist()), pa.string())

    return label(page)
