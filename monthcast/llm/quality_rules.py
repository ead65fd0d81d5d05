"""Rule-based document quality, as one projection without user functions.

``measures`` computes every count in one expression per document, and
``verdict`` compiles a table of thresholds into boolean columns over those
counts. Nothing is shuffled and no row leaves the JVM, so the cost is that of
one scan at any size.

Defined results for unusual rows: a null or blank text has zero words and is
rejected; documents of any length are measured whole; repeated rows are judged
row by row; columns of the input keep their names and values, since results
come back in one struct column whose name the caller chooses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.words import text_of, with_value, words_of

#: The most frequent function words of the languages that ``stop_words`` judges.
STOP_WORDS = {
    "en": "a an and are as at be by for from in is it of on or that the this to was with",
    "fr": "au avec dans de des du elle en est et la le les par pas pour que qui sur un une",
    "de": "auf das dem den der die ein eine für ist mit nicht sich sie und von zu",
    "es": "como con del el es los las no para por se su",
}
ALL_STOP_WORDS = " ".join(STOP_WORDS.values()).split()

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A measure divided by another (or by 1) must lie within [low, high]."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    #: Languages that it holds for; documents in another or an unknown one pass.
    languages: tuple[str, ...] | None = None


#: What every document must satisfy.
BASE_RULES = (
    Rule("enough_words", "n_words", low=20),
    Rule("few_repeats", "n_repeat_words", "n_words", high=0.30),
)

#: What a document of running text satisfies besides.
TEXT_RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=14.0),
    Rule("few_symbols", "n_symbols", "n_words", high=0.30),
    Rule("stop_words", "n_stop_words", "n_words", low=0.04, languages=tuple(STOP_WORDS)),
    Rule("few_stutters", "n_stutters", "n_words", high=0.20),
    Rule("few_dup_lines", "n_dup_lines", "n_lines", high=0.50),
)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        twins = F.filter(
            ordered,
            lambda e, k: F.coalesce(F.get(ordered, k + 1)["h"] == e["h"], F.lit(False))
            | (F.when(k > 0, F.get(ordered, k - 1)["h"]) == e["h"]),
        )
        return F.sort_array(F.transform(twins, lambda e: e["i"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        slow = with_value(with_value(ordered, repeated_starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(slow)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )
    return F.when(F.size(words) > WINDOW, with_value(windows, count)).otherwise(F.lit(0))


def measures(text: Column | str) -> Column:
    """Struct of counts of one text, all long; null text counts as empty."""
    value = text_of(text)
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")

    def from_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(ALL_STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.filter(words, lambda w, i: F.when(i > 0, F.get(words, i - 1)) == w)).cast("long").alias("n_stutters"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
        )

    def from_lines(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )

    def joined(parts: Column) -> Column:
        w, n = parts["w"], parts["l"]
        return F.struct(
            *(w[c].alias(c) for c in ("n_words", "word_chars", "n_stop_words", "n_stutters", "n_repeat_words")),
            *(n[c].alias(c) for c in ("n_lines", "n_dup_lines")),
            parts["s"].alias("n_symbols"),
        )

    parts = F.struct(
        with_value(words_of(value), from_words).alias("w"),
        with_value(lines, from_lines).alias("l"),
        F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("s"),
    )
    return with_value(parts, joined)


def verdict(counts: Column, rules: tuple[Rule, ...], language: Column) -> Column:
    """True where the counts satisfy every rule; 0 / 0 counts as 0."""
    met = F.lit(True)
    for rule in rules:
        per = counts[rule.per] if rule.per else F.lit(1)
        fits = F.lit(True)
        if rule.low is not None:
            fits = fits & (counts[rule.measure] >= F.lit(rule.low) * per)
        if rule.high is not None:
            fits = fits & (counts[rule.measure] <= F.lit(rule.high) * per)
        if rule.languages is not None:
            fits = fits | ~F.coalesce(language.isin(list(rule.languages)), F.lit(False))
        met = met & fits
    return met


def judged(
    docs: DataFrame,
    text: str = "text",
    into: str = "quality",
    base: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = TEXT_RULES,
    language: str = "lang",
) -> DataFrame:
    """``docs`` with a struct column of counts, ``base_failed`` and ``kept``.

    ``language`` names a column of codes like ``en`` or ``en-GB``; it may be missing.

    The generator keeps the struct from being computed again for each use.
    """

    code = F.lower(F.regexp_extract(F.col(f"`{language}`").cast("string"), "^[A-Za-z]+", 0)) if language in docs.columns else F.lit(None).cast("string")

    def compiled(counts: Column) -> Column:
        failed = ~verdict(counts, base, code)
        return counts.withField("base_failed", failed).withField("kept", ~failed & verdict(counts, rules, code))

    struct = with_value(measures(text), compiled)
    fields = [c for c in docs.columns if c != into]
    return docs.select(*(F.col(f"`{c}`") for c in fields), F.explode(F.array(struct)).alias(into))


def rejected_removed(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    into = "_quality"
    while into in docs.columns:
        into += "_"
    return judged(docs, text, into).where(F.col(into)["kept"]).select(*(f"`{c}`" for c in docs.columns))
