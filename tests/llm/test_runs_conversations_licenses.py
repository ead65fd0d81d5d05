"""Periodic runs, conversation repair and licence scans on small made-up rows, against plain Python."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from monthcast.llm import conversation_repair, html_blocks, licenses, periodic_runs, quality_rules
from monthcast.llm.license_rules import RULES

TURNS = "conv_id long, turn long, role string, text string, id string, fault int"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}


def all_runs(words):
    """Every stretch that keeps a period as long as it can, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if (length := at - start + period) >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_all_periods():
    draw = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            words = []
            while len(words) < draw.randint(0, 70):
                words += [b"%d" % draw.randrange(3) for _ in range(draw.randint(1, 6))] * draw.choice([1, 1, 3, 4, 5, 8])
            texts.append(words)
        assert periodic_runs.runs_of(texts) == [all_runs(words) for words in texts]


def test_runs_of_unusual_texts(spark):
    texts = [None, "", " \n", "a b c", "so  so so so\nso so ends", "x " * 50_000, "so  so so so\nso so ends"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = [r["f"] for r in rows.select("n", periodic_runs.periodic_runs(F.col("text")).alias("f")).orderBy("n").collect()]
    assert [f["collapsed"] for f in found] == ["", "", "", "a b c", "so ends", "x", "so ends"]
    assert [tuple(r) for r in found[4]["runs"]] == [(0, 6, 1)] and found[5]["runs"][0]["length"] == 50_000
    assert rows.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0


def cheapest(turns):
    """Cost and audit of the best repair, by trying all edits with up to two inserted turns at each place."""
    best = {"": (0, "")}

    def inserted(cells):
        for _ in range(2):
            for (state, (cost, audit)), role in itertools.product(list(cells.items()), "ua"):
                if (to := NEXT.get((state, role))) and (cost + 5, audit + "I") < cells.get(to, (1e9, "")):
                    cells[to] = cost + 5, audit + "I"
        return cells

    best, seen = inserted(best), set()
    for role, text in turns:
        lost = not text.strip() or (role, text) in seen
        extra = 0 if text.rstrip()[-1:] in tuple(".!?") else 5
        seen.add((role, text))
        cells = {}
        for state, (cost, audit) in best.items():
            options = [(state, cost + 2, "D")]
            if not lost:
                options += [(NEXT.get((state, role[:1])), cost + extra, "K")] + [(NEXT.get((state, r)), cost + 1 + extra, "R") for r in "ua"]
            for to, price, letter in options:
                if to is not None:
                    cells[to] = min(cells.get(to, (1e9, "")), (price, audit + letter))
        best = inserted(cells)
    return min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("settle", [2, 1_000])
def test_repairs_match_all_edits(spark, monkeypatch, settle):
    """Turns are made up for this test."""
    draw = random.Random(settle)
    rows, wanted = [], {}
    for conversation in range(60):
        turns = [
            (draw.choice(["system", "user", "assistant", "user", "assistant", "tool"]), draw.choice(["", " \n", "Cut", f"Line {k}.", f"Why {k}?", "Same."]))
            for k in range(draw.randint(1, 12))
        ]
        wanted[conversation] = cheapest(turns)
        rows += [(conversation, k, role, text, "x", 1) for k, (role, text) in enumerate(turns)]
    monkeypatch.setattr(conversation_repair, "SETTLE", settle)
    frame = spark.createDataFrame(rows, TURNS).repartition(3)
    found = {r["id"]: (r["cost"], r["audit"]) for r in conversation_repair.summaries(conversation_repair.repaired_parts(frame)).collect()}
    assert found == wanted
    for conversation in (3, 4):  # early settling in this process too
        own = conversation_repair.Conversation()
        audit, seen = "", set()
        for _, number, role, text, *_ in (r for r in rows if r[0] == conversation):
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text[-1] in ".!?" else "truncated"
            seen.add((role, text))
            own.add(number, role, text, fault)
            audit += (own.settled() or ("",))[0]
        cost, rest, _ = own.finished()
        assert (cost, audit + rest) == wanted[conversation]


def test_unusual_conversations(spark):
    """Turns are made up for this test."""
    rows = [(None, None, None, None, None, None), (1, None, "user", "Hi.", "", 0), (1, 4, "assistant", "Yes.", "", 0), (1, 4, "assistant", "Yes.", "", 0), (1, 7, "user", None, "", 0)]
    frame = spark.createDataFrame(rows, TURNS)
    found = {r["id"]: r for r in conversation_repair.summaries(conversation_repair.repaired_parts(frame)).collect()}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["duplicate"], found[1]["audit"]) == (2, 1, 1, "KKDD")
    assert (found[None]["cost"], found[None]["audit"]) == (2, "D")
    assert conversation_repair.repaired_parts(frame.limit(0)).count() == 0


def test_equal_hashes_are_checked_letter_by_letter():
    one, other = conversation_repair.Edits(), conversation_repair.Edits()
    for a, b in zip("KKDK", "KDKK"):
        one, other = conversation_repair.Edits(one, a), conversation_repair.Edits(other, b)
    assert other < one
    one.hash = other.hash
    assert other < one and not one < other


def test_licences(spark):
    texts = [
        "Used UNDER the MIT-License, under the mit license; see CC-BY_NC too.", "GNU General Public License, version 3 or later", "GPL v2, LGPL-2.1+ and GFDL",
        "Wir gehen mit der Lizenz", None, "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and more",
        "the general public licensed it", "cc by nc " * 3_000, "Ünder the mit license",
    ]
    rows = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, labels int")
    found = [r["licenses"] for r in licenses.scanned(rows, PHRASES).orderBy("doc_id").collect()]
    assert [f["labels"] for f in found] == [["cc-by-nc", "mit"], ["gpl-3"], ["fdl", "gpl-2", "lgpl-2.1"], [], [], [], ["mit"], [], ["cc-by-nc"], ["mit"]]
    assert [h["start"] for h in found[0]["phrases"]] == [1, 5, 10] and len(found[8]["phrases"]) == 3_000 and not found[9]["phrases"]
    for text, f in zip(texts, found):
        assert f["n_words"] == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    assert licenses.scanned(rows.limit(0), PHRASES).columns == ["doc_id", "text", "labels", "licenses"]
    assert len(RULES) > 200 and all(re.fullmatch("[a-z0-9]+", rule.keyword) for rule in RULES)


def test_clean_prose_in_other_languages_is_kept(spark):
    polish = "Tego dnia wyszliśmy z domu wcześnie rano i poszliśmy drogą nad rzekę, gdzie zebrali się już ludzie z sąsiednich wsi."
    russian = "В тот день мы вышли из дома рано утром и пошли по дороге к реке, где уже собрались люди из соседних деревень."
    noise = " ".join(f"x{n}yz" for n in range(40))
    rows = spark.createDataFrame([(1, polish, "pl"), (2, russian, "ru"), (3, russian, None), (4, noise, "en")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["quality"] for r in quality_rules.judged(rows).collect()}
    assert [found[n]["kept"] for n in (1, 2, 3, 4)] == [True, True, True, False]


def test_broken_tags_hide_no_text():
    page = "<article><p title=Don't>One.</p><p class=\"a\"\">Two.</p><p>Isn't it three?</p><p id=x/y='z'>Four.</p><p "
    assert [b.text for b in html_blocks.blocks_of(page)] == ["One.", "Two.", "Isn't it three?", "Four."]
    assert html_blocks.blocks_of("<b " * 300_000) == []
