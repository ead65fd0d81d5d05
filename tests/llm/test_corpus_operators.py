"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

import gzip
import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthcast.llm import (
    block_labeller, bpe, html_blocks, multiset_hash, ngram_join, quality_rules, repeated_passages, secrets, source_mix, url_rules, warc,
)

DOCS = "doc_id long, text string, source string, n_chars long, id long, size long, taken string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def texts():
    """Made-up texts: copies, near copies, periodic, blank, missing, short and long ones."""
    base = prose(1, 300)
    changed = base.replace(" w7", " x7", 2)
    shared = prose(2, 150)
    found = [base, base, changed, None, "", " \n\t", "one", "One", "ab" * 600, prose(3, 30) + " " + shared, shared + "\n" + prose(4, 40)]
    return found + [prose(s, 60) for s in range(10, 20)] + [prose(30, 9000), "é\x85ß 'll <|endoftext|> %%%"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n * 7, t, None if n % 5 == 0 else f"s{n % 3}", len(t or ""), 1, 2, "x") for n, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_quality_counts(docs):
    found = by_id(quality_rules.judged(docs))
    for number, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        row = found[number * 7]["quality"]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.rejected_removed(docs).columns == docs.columns


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = {}
    for number, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[number * 7] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = by_id(ngram_join.near_duplicate_groups(docs), "id")
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == {d: (len(sets[d]), group[d]) for d in sets}
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_passages_match_all_positions(docs):
    found = by_id(repeated_passages.without_repeats(docs), "id")
    data = {n * 7: (t or "").encode() for n, t in enumerate(texts())}
    often = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    for key, whole in data.items():
        kept = np.ones(len(whole), bool)
        for i in range(len(whole) - 399):
            if often[whole[i : i + 400]] > 1:
                kept[i : i + 400] = False
        assert bytes(found[key]["kept"]) == np.frombuffer(whole, np.uint8)[kept].tobytes()
        assert found[key]["n_removed"] == int((~kept).sum())
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_coding_matches_the_tokenizers_library(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    found = by_id(docs.select("doc_id", bpe.coded(spark, file, F.col("text"), decode=True).alias("code")))
    for number, text in enumerate(texts()):
        ids = known.encode(text or "", add_special_tokens=False).ids
        code = found[number * 7]["code"]
        assert np.frombuffer(bytes(code["ids"]), "<u4").tolist() == ids
        assert code["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_fingerprints(docs):
    one, other = multiset_hash.fingerprint("a b c\nd e f"), multiset_hash.fingerprint("d e f\na b c")
    assert one == other != multiset_hash.fingerprint("a b c\nd e g")
    parts = [multiset_hash.fingerprint(p) for p in ("a b c", "d e f")]
    assert multiset_hash.minus(one, parts[0]) == parts[1]
    assert multiset_hash.minus(multiset_hash.plus(one, parts[0]), parts[0]) == one
    found = by_id(multiset_hash.compared_with_edits(docs))
    order = texts()[::-1]
    for at, text in enumerate(order):
        own, following = text or "", order[(at + 1) % len(order)] or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        row = found[(len(order) - 1 - at) * 7]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_next"] <= 1
    assert found[0]["fingerprint"] == found[7]["fingerprint"] and found[14]["near_next"] > 0.8
    assert multiset_hash.compared_with_edits(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(docs):
    mixed = source_mix.mixed(docs, "doc_id", "source", "n_chars", (3.0, 1.0, 2.0), 1.5).collect()
    taken, targets = defaultdict(int), {}
    for row in mixed:
        assert 0 <= row["mix"]["taken"] <= 2 * row["n_chars"]
        taken[row["source"]] += row["mix"]["taken"]
        targets[row["source"]] = row["mix"]["target"]
    assert len(mixed) == len(texts()) and all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(len(t or "") for t in texts()))
    whole = source_mix.mixed_documents(docs, (3.0, 1.0, 2.0), 1.5)
    assert whole.columns == docs.columns and whole.where("n_chars != length(text)").count() == 0
    assert source_mix.mixed_documents(docs.limit(0), (1.0,), 1.5).count() == 0


def test_edits_follow_ids_that_doubles_cannot_tell_apart(spark):
    ids = [2**62 + n for n in range(40)] + [-(2**63), 5, 2**63 - 1]
    texts = {n: f"text {n} " * 3 for n in ids}
    found = multiset_hash.compared_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    order = sorted(ids, reverse=True)
    for n, following in zip(order, order[1:] + order[:1]):
        third = len(texts[n]) // 3
        edited = texts[n][: len(texts[n]) - third] + texts[following][:third]
        assert [r["edited_sha256"] for r in found if r["doc_id"] == n] == [hashlib.sha256(edited.encode()).hexdigest()]


def test_url_rules(spark):
    rules = [url_rules.SiteRule("com", "/", "allow"), url_rules.SiteRule("a.com", "/x/", "block"), url_rules.SiteRule("net", "/", "block")]
    urls = ["http://A.com/x/1", "http://ba.com/x/1", "https://w.a.com/x/?q=1#f", "http://w.a.com/y", "s.net/", None, "http://b.net/1", "http://q.org/x"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [r["judged"] for r in url_rules.judged(rows, rules).orderBy("page_id").collect()]
    assert [r["rule"] for r in found] == ["a.com/x/", "com/", "a.com/x/", "com/", None, None, "net/", None]
    assert (found[0]["host"], found[2]["path"], found[5]["host"]) == ("a.com", "/x/", "")
    assert {r["verdict"] for r in found} <= {"allow", "block"}
    index = url_rules.RuleIndex([url_rules.TokenRule(frozenset("ab"), "block", 0.9, 0.1)], "allow")
    assert [index.verdict(t) for t in (["a"], ["b", "c", "a"], [])] == ["allow", "block", "allow"]


def test_url_rules_learn_from_every_row(spark):
    part = F.when(F.col("id") % 8 == 0, "a").when(F.col("id") % 8 < 3, "b").otherwise("c")
    rows = spark.range(800_000).select(F.array(part).alias("tokens"), F.when(part == "b", "allow").otherwise("block").alias("verdict"))
    found = {(*r.tokens, r.verdict): (r.confidence, round(r.support, 9)) for r in url_rules.mined_rules(rows)}
    assert {k: v for k, v in found.items() if len(k) == 2} == {("a", "block"): (1, 0.125), ("b", "allow"): (1, 0.25), ("c", "block"): (1, 0.625)}


def test_url_tokens_that_always_meet_count_as_one(spark):
    draw = random.Random(4)
    names = [f"query:{chr(97 + n)}" for n in range(25)]
    rows = []
    for _ in range(2_000):
        shop, old = draw.random() < 0.5, draw.random() < 0.3
        rows.append((names * shop + ["path:old"] * old + ["path:all"], "block" if shop and not old or draw.random() < 0.1 else "allow"))
    rules = url_rules.mined_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    assert len(rules) < 10
    few = [([t for t in tokens if t not in names[3:]], verdict) for tokens, verdict in rows]
    index = url_rules.RuleIndex(rules, "allow")
    # Every combination of the tokens left, counted by hand.
    sets = [set(c) for n in range(1, 6) for c in itertools.combinations(["path:all", "path:old", *names[:3]], n)]
    counted = []
    for tokens in sets:
        verdicts = [v for t, v in few if tokens <= set(t)]
        for verdict in ("allow", "block"):
            n = verdicts.count(verdict)
            if n >= 0.01 * len(rows) and n >= 0.6 * len(verdicts):
                counted.append((n / len(verdicts), verdict, tokens))
    for tokens in sets:
        best = max((c for c in counted if c[2] <= tokens), key=lambda c: c[0], default=(0, "allow"))
        assert index.verdict(sorted(tokens)) == best[1], tokens


def test_archives_read_back_in_global_order(spark, scratch):
    payloads = ["x" * 200, None, "x" * 200, "short", "short", "é\r\n\r\nWARC/1.1\r\n" * 20, "x" * 200]
    rows = [(9 - n, None if n == 3 else f"http://h{n % 3}.org/{n}\n", "2024-01-01T00:00:00Z", p) for n, p in enumerate(payloads)]
    captures = spark.createDataFrame(rows, "id long, url string, captured_at string, payload string").repartition(3)
    warc.write_archives(captures, f"{scratch}/warc", records_per_archive=2)
    history = warc.capture_history(warc.read_archives(spark, f"{scratch}/warc"), 4).collect()
    keys = [(r["url_key"], r["captured_at"], r["id"]) for r in history]
    assert keys == sorted(keys) and len(keys) == len(rows)
    for row in history:
        payload = (payloads[9 - row["id"]] or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = payload == b"x" * 200 and row["id"] != 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if again else ("response", None))
    files = spark.read.format("binaryFile").load(f"{scratch}/warc").collect()
    headers = [h for f in files for h, *_ in warc.parsed_records(gzip.decompress(f["content"]))]
    assert len(headers) == len(rows) and all(("WARC-Profile" in h) == (h["WARC-Type"] == "revisit") for h in headers)
    runs = [[1, 4, 9], [], [2, 2, 8], [3], [0, 10]]
    assert list(warc.merged(runs)) == sorted(sum(runs, []))


def test_secrets(spark):
    forest = secrets.SecretForest(secrets.example_findings(spark))
    key = hashlib.sha1(b"made up for this test").hexdigest()
    rows = [(1, f'the token = "{key}" is here'), (2, f"see commit {key} of main"), (3, None), (4, ""), (5, "=" * 50_000), (6, "mail me.12@mail5.example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("scan", F.lit(1)).withColumn("n_chars", F.length("text"))
    masked = by_id(secrets.masked(docs, forest))
    assert masked[1]["text"] == 'the token = "[secret]" is here' and masked[1]["n_chars"] == 30
    assert all(masked[n]["text"] == text for n, text in rows[1:])


def test_secrets_in_assignments_without_spaces(spark):
    """Keys are made up for this test."""
    forest = secrets.SecretForest(secrets.example_findings(spark))
    key = hashlib.sha1(b"made up for this test").hexdigest()
    shapes = ["token={}", "DB_PASSWORD={}\nDB_HOST=db", "see https://a.org/x?api_key={}&page=2", "AWS_SECRET_ACCESS_KEY_2={}", "auth={}==", "commit={}"]
    docs = spark.createDataFrame([(n, shape.format(key)) for n, shape in enumerate(shapes)], "doc_id long, text string")
    found = by_id(secrets.masked(docs, forest))
    wanted = [s.replace("{}==", "{}").format("[secret]") for s in shapes[:-1]] + [f"commit={key}"]
    assert [found[n]["text"] for n in range(len(shapes))] == wanted


def test_short_secrets_and_those_without_digits(spark):
    """Passwords and keys are made up for this test."""
    forest = secrets.SecretForest(secrets.example_findings(spark))
    cases = [
        ('password: "Tr0ub4dor3x"', 'password: "[secret]"'),
        ('password = "correcthorsebatterystaple"', 'password = "[secret]"'),
        ("api_key=" + "kqzvbnmwrtplkjhgfdsaqwertyuioplmnbvcx" + "&page=2", "api_key=[secret]&page=2"),
        ("DB_PASSWORD=hunter,two;x!\nDB_HOST=db", "DB_PASSWORD=[secret]\nDB_HOST=db"),
        ("{'secret': 'correct horse battery staple'}", "{'secret': '[secret]'}"),
        ("password: swordfish", "password: [secret]"),
        *((text, text) for text in (
            "password: required", "the secret: patience is all you need", "author: Smith", "token = get_token(user)", "password=${DB_PASSWORD}",
            "No assignment of a password here", "token: " + "," * 20_000,
        )),
        ("token=" + "a," * 20_000, None),
    ]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = by_id(secrets.masked(docs, forest))
    for n, (text, wanted) in enumerate(cases):
        assert wanted is None or found[n]["text"] == wanted


@pytest.mark.parametrize("start", ["<body>", "", "</head><body>", "<head><body>"])
def test_blocks_after_a_head(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><link rel=x>\n{start}<article><p>Some text.</p></article>"
    assert [(b.text, b.path[-2:]) for b in html_blocks.blocks_of(page)] == [("Some text.", ("article", "p"))]


def test_custom_and_self_closed_elements_hide_no_text():
    page = "<p>A<svg-icon></svg-icon><template-x>b</template-x><title-bar>c</title-bar><svg width='1'/><p>d<svg><text>no</text></svg>"
    assert [b.text for b in html_blocks.blocks_of(page)] == ["A", "b", "c", "d"]


def test_block_labeller_on_held_out_pages():
    labeller = block_labeller.trained_labeller()
    right = total = 0
    for blocks, labels in block_labeller.example_pages(150, seed=77):
        x, mask = block_labeller._padded([block_labeller._vectors(blocks)])
        right += int(((labeller.scores(x, mask)[0][0] >= 0.5) == np.array(labels)).sum())
        total += len(labels)
    assert right / total > 0.98
    page = "<title>t</title><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>A &amp; B</h1><p>Some  text\n<b>here</b><p>More.</article><div class=comments>no</div>"
    assert labeller.main_texts([page, None, "", " "]) == ["A & B\nSome text here\nMore.", "", "", ""]
