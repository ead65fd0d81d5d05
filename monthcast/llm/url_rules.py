"""URL filters from editorial rules and mined token combinations.

Editorial rules name a host and a path prefix and always win. Urls that none of
them fits are judged by association rules: frequent-pattern growth mines, from
urls with a known verdict, which combinations of url tokens go with which
verdict. Rules are pruned by support and confidence, and a rule goes if a more
general one is as sure. An inverted index from token to rules then finds the
rules that fit a url in one look at each of its tokens.

Tokens that always occur together are mined as one item, else each of their many
combinations would be counted. A url has the item if it has any of its tokens, which
is what rules for every single combination would say too.

How many rules there can be depends on the tokens of one url and the least
support, not on the number of urls: a url with t tokens supports 2**t
combinations, so at most 2**t / support are frequent. The index therefore goes
to every task.

Defined results for unusual rows: a null url, or one without ``://``, has an
empty host and path and no tokens, and gets the fallback verdict; repeated urls
are judged alike; without any labelled url all get the fallback verdict.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, below a path prefix that starts with ``/``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Between the tokens of one item. No token holds it, as it ends the part of a url that is read.
TOGETHER = "#"


@dataclass(frozen=True)
class TokenRule:
    """A verdict for urls with all of ``tokens``; of several joined by ``TOGETHER`` any one will do."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[SiteRule]) -> Column:
    """Struct (name, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        value = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def tokens_of(url: Column) -> Column:
    """Distinct tokens: labels of the host, parts of the path, names in the query; digits become 0."""
    text = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(host_of(url), r"\."), lambda t: F.concat(F.lit("host:"), t)),
        F.transform(F.split(path_of(url), r"[/.]"), lambda t: F.concat(F.lit("path:"), t)),
        F.transform(F.split(query, "&"), lambda t: F.concat(F.lit("query:"), F.substring_index(t, "=", 1))),
    )
    plain = F.transform(parts, lambda t: F.regexp_replace(t, "[0-9]+", "0"))
    return F.array_distinct(F.filter(plain, lambda t: ~F.endswith(t, F.lit(":"))))


def _items(labelled: DataFrame, least_support: float) -> Column:
    """``tokens``, with one item in place of frequent tokens that always occur together.

    Such tokens are in the same token arrays, so the hashes of these have equal sums.
    Only the frequent ones reach the driver: at most a url's tokens / ``least_support``.
    """
    arrays = F.xxhash64("tokens").cast("decimal(20,0)")
    seen = labelled.select(F.explode("tokens").alias("token"), arrays.alias("array")).groupBy("token")
    counts = seen.agg(F.count(F.lit(1)).alias("n"), F.sum("array").alias("arrays")).where(F.col("n") >= least_support * labelled.count())
    groups = counts.groupBy("n", "arrays").agg(F.sort_array(F.collect_list("token")).alias("together")).where(F.size("together") > 1)
    known: dict[str, str] = {}
    for group in groups.collect():
        known |= {token: "" for token in group["together"]} | {group["together"][0]: TOGETHER.join(group["together"])}
    if not known:
        return F.col("tokens")
    names = F.map_from_arrays(F.array(*map(F.lit, known)), F.array(*map(F.lit, known.values())))
    return F.filter(F.transform("tokens", lambda t: F.coalesce(F.try_element_at(names, t), t)), lambda t: t != "")


def mined_rules(labelled: DataFrame, least_support: float = 0.01, least_confidence: float = 0.6) -> list[TokenRule]:
    """Rules learnt from all rows of (tokens, verdict); equal rows are counted in trees, not kept."""
    verdicts = {f"is:{v}": v for v in (ALLOW, BLOCK)}
    items = labelled.select(F.array_append(_items(labelled, least_support), F.concat(F.lit("is:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    found = model.associationRules.where(F.get("consequent", F.lit(0)).isin(list(verdicts)))
    rules = [
        TokenRule(frozenset(r["antecedent"]), verdicts[r["consequent"][0]], r["confidence"], r["support"])
        for r in found.select("antecedent", "consequent", "confidence", "support").collect()
    ]
    kept: dict[frozenset[str], TokenRule] = {}
    for rule in sorted(rules, key=lambda r: (len(r.tokens), -r.confidence, r.verdict)):
        smaller = (kept.get(rule.tokens - {t}) for t in rule.tokens)
        if not any(s and s.confidence >= rule.confidence for s in smaller):
            kept.setdefault(rule.tokens, rule)
    return list(kept.values())


class RuleIndex:
    """Rules by item; a rule fits once all its items have been seen."""

    def __init__(self, rules: list[TokenRule], fallback: str):
        order = lambda r: (r.confidence, r.support, sorted(r.tokens), r.verdict)
        self.rules = sorted(rules, key=order, reverse=True)
        self.fallback = fallback
        self.by_item: dict[str, list[int]] = defaultdict(list)
        for number, rule in enumerate(self.rules):
            for item in rule.tokens:
                self.by_item[item].append(number)
        self.item_of = {token: item for item in self.by_item for token in item.split(TOGETHER)}

    def verdict(self, tokens: list[str]) -> str:
        """That of the surest rule that fits, or else the fallback."""
        seen: dict[int, int] = defaultdict(int)
        for item in {self.item_of[t] for t in tokens if t in self.item_of}:
            for number in self.by_item[item]:
                seen[number] += 1
        fits = [n for n, count in seen.items() if count == len(self.rules[n].tokens)]
        return self.rules[min(fits)].verdict if fits else self.fallback


def mined_verdict(tokens: Column, rules: list[TokenRule], fallback: str = ALLOW) -> Column:
    index = RuleIndex(rules, fallback)

    @F.arrow_udf("string")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([index.verdict(t or []) for t in batch.to_pylist()], pa.string())

    return judge(tokens)


def judged(pages: DataFrame, rules: list[SiteRule], url: str = "url", into: str = "judged") -> DataFrame:
    """``pages`` with a struct of host, path, the fitting rule's name, and the verdict.

    The urls that the editorial rules judge are the labelled ones to learn from.
    """
    link = F.col(f"`{url}`")
    host, path = host_of(link), path_of(link)
    rule = fitting_rule(host, path, rules)
    labelled = pages.select(tokens_of(link).alias("tokens"), rule["verdict"].alias("verdict"))
    learnt = mined_rules(labelled.where(F.col("verdict").isNotNull()))
    found = F.struct(
        host.alias("host"),
        path.alias("path"),
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], mined_verdict(tokens_of(link), learnt)).alias("verdict"),
    )
    return pages.withColumn(into, found)
