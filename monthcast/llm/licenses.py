"""Licences that texts name or quote, found by ordered signature rules.

A few hundred patterns (see ``license_rules``) would be slow to try everywhere. So
each is gated by its plain beginning: texts that hold none are only counted, and at a
rule's first word, its keyword, only the patterns of that keyword are tried, in order;
the first that fits counts. A hit then goes if a hit of higher priority covers all its words, as in
``GNU General Public License, version 3``, where ``General Public License`` alone
says less. Hits are short, so only the places just before can cover one, and the
work grows with the text and not with its square.

``phrases`` are exact word sequences that always count, at every place.

All of it is one projection of built-in functions: nothing is shuffled and no
Python runs.

Defined results for unusual rows: null or empty text has no words and no hits; texts
of any length are scanned whole; repeated rows are scanned alike; columns of the
input keep their names, as results come back in one struct column.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.license_rules import RULES, LicenseRule
from monthcast.llm.words import text_of, with_value

#: A word is a run of ASCII letters and digits and of all characters beyond ASCII.
_IN_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
#: The most words that a pattern can span.
REACH = 40
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HIT = "struct<start: int, words: int, label: string, priority: int, score: double>"


def _may_hit(text: Column, patterns: Iterable[str]) -> Column:
    """Whether the text has the plain beginning of a pattern; these are grouped by first letter to fail fast."""
    plain = {re.match(r"[a-z0-9 ]+(?![?*{])|", pattern)[0].strip() for pattern in patterns}
    by_letter: dict[str, list[str]] = defaultdict(list)
    for beginning in sorted(plain):
        by_letter[beginning[0]].append(beginning[1:].replace(" ", f"[^{_IN_WORD}]++"))
    any_beginning = "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())
    return F.rlike(text, F.lit(rf"(?i)(?<![{_IN_WORD}])(?:{any_beginning})"))


def _hit_at(words: Column, at: Column, numbered: Mapping[str, list[tuple[int, LicenseRule]]], phrases: Sequence[str]) -> Column:
    """What starts at this word: the number of a phrase, and the number and text of the first rule that fits; or nulls."""

    def look(ahead: Column) -> Column:
        # ``ahead`` ends with a space, as every pattern and phrase does.
        phrase = F.coalesce(*(F.when(F.startswith(ahead, F.lit(text + " ")), n) for n, text in enumerate(phrases)), F.lit(None).cast("int"))
        rule = F.lit(None).cast("struct<number: int, text: string>")
        for keyword, own in numbered.items():
            tried = [
                F.when(F.rlike(ahead, F.lit(f"^{r.pattern} ")), F.struct(F.lit(n).alias("number"), F.regexp_extract(ahead, f"^{r.pattern} ", 0).alias("text")))
                for n, r in own
            ]
            rule = F.when(F.startswith(ahead, F.lit(keyword + " ")), F.coalesce(*tried)).otherwise(rule)
        return F.struct(at.alias("start"), phrase.alias("phrase"), rule.alias("rule"))

    ahead = F.concat(F.array_join(F.slice(words, at + 1, REACH), " "), F.lit(" "))
    return with_value(ahead, look)


def _as_hits(phrases: Mapping[str, str], rules: Sequence[LicenseRule]):
    """From numbers to hits with words, label, priority and score, which come from one constant table each."""
    kind = "array<struct<label: string, priority: int, score: double, words: int>>"
    listed = [dict(label=label, priority=0, score=0.9, words=len(text.split())) for text, label in phrases.items()]
    known_phrases = F.from_json(F.lit(json.dumps(listed)), kind)
    known_rules = F.from_json(F.lit(json.dumps([dict(label=r.label, priority=r.priority, score=r.score) for r in rules])), kind)

    def hit(start: Column, words: Column, known: Column) -> Column:
        fields = start.alias("start"), words.alias("words"), *(known[c].alias(c) for c in ("label", "priority", "score"))
        return F.struct(*fields)

    def as_hits(place: Column) -> Column:
        phrase, rule = F.get(known_phrases, place["phrase"]), F.get(known_rules, place["rule"]["number"])
        text = place["rule"]["text"]
        spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
        return F.struct(
            F.when(place["phrase"].isNotNull(), hit(place["start"], phrase["words"], phrase)).alias("phrase"),
            F.when(place["rule"].isNotNull(), hit(place["start"], spaces, rule)).alias("rule"),
        )

    return as_hits


def _uncovered(places: Column) -> Column:
    """The rules' hits that no hit of higher priority covers."""

    def keep(place: Column, k: Column) -> Column:
        own = place["rule"]
        near = F.slice(places, F.greatest(k - REACH + 2, F.lit(1)), F.least(k + 1, F.lit(REACH)))
        covers = lambda hit: F.coalesce(
            (hit["priority"] < own["priority"]) & (hit["start"] + hit["words"] >= own["start"] + own["words"]), F.lit(False)
        )
        return F.when(own.isNotNull() & ~F.exists(near, lambda p: covers(p["phrase"]) | covers(p["rule"])), own)

    return F.array_compact(F.transform(places, keep))


def scanned(
    docs: DataFrame, phrases: Mapping[str, str], text: str = "text", into: str = "licenses", rules: Sequence[LicenseRule] = tuple(RULES)
) -> DataFrame:
    """``docs`` with a struct of ``n_words``, hits of ``phrases`` and of ``rules``, ``labels`` and a ``score``.

    ``phrases`` maps lower-case words with one space between them to their label. Hits
    say where they start, counted in words from 0. The score is that of the surest hit.
    """
    by_keyword: dict[str, list[tuple[int, LicenseRule]]] = defaultdict(list)
    for number, rule in enumerate(rules):
        by_keyword[rule.keyword].append((number, rule))
    first = sorted({*by_keyword, *(phrase.split()[0] for phrase in phrases)})
    value = text_of(F.col(f"`{text}`"))
    no_hits = F.array().cast(f"array<{_HIT}>")

    def look(words: Column) -> Column:
        starts = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(first), i)))
        places = F.transform(starts, lambda at: _hit_at(words, at, by_keyword, list(phrases)))
        found = F.filter(places, lambda p: p["phrase"].isNotNull() | p["rule"].isNotNull())
        return F.transform(found, _as_hits(phrases, rules))

    def settle(places: Column) -> Column:
        return F.struct(
            F.array_compact(F.transform(places, lambda p: p["phrase"])).alias("phrases"), _uncovered(places).alias("rules")
        )

    words = F.filter(F.split(F.translate(value, _UPPER, _LOWER), f"[^{_IN_WORD}]++"), lambda w: w != "")
    hits = F.when(_may_hit(value, [*phrases, *(rule.pattern for rule in rules)]), with_value(with_value(words, look), settle)).otherwise(
        F.struct(no_hits.alias("phrases"), no_hits.alias("rules"))
    )

    def summed(hits: Column) -> Column:
        every = F.concat(hits["phrases"], hits["rules"])
        return F.struct(
            F.regexp_count(value, F.lit(f"[{_IN_WORD}]++")).cast("long").alias("n_words"),
            hits["phrases"].alias("phrases"),
            hits["rules"].alias("rules"),
            F.sort_array(F.array_distinct(F.transform(every, lambda h: h["label"]))).alias("labels"),
            F.coalesce(F.array_max(F.transform(every, lambda h: h["score"])), F.lit(0.0)).alias("score"),
        )

    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    return docs.select(*kept, F.explode(F.array(with_value(hits, summed))).alias(into))
