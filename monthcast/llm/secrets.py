"""Secrets in texts: keys, tokens and passwords that nobody meant to publish.

Any run of sixteen or more letters, digits and signs with a digit in it may be a
secret; the name and equals sign before it are not part of it. So may any value that
a name like ``password`` or ``api_key`` is given with ``:`` or ``=``, however short. A random forest then removes the false positives: hashes, addresses, file
names and other long words. It looks at the candidate's length, how often its
kind of character changes, how much of it a small dictionary covers, the path of
its document and the words beside it.

The forest is trained from labelled findings with Spark's own library and then
compiled into one column expression. So scanning is a single projection over the
documents: nothing is shuffled, no Python runs, and texts stay where they are.

Defined results for unusual rows: null or empty text has no candidates; texts of
any length are scanned whole; repeated rows are scanned alike; a null path counts
as an ordinary one. Columns of the input keep their names.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.words import text_of, with_value

_SIGNS = "A-Za-z_+/.-"
_RUN = f"[0-9{_SIGNS}]"
#: Starts only where a run starts, so that long runs are looked at once. An equals sign is
#: padding at the end; elsewhere it stands between a name and its value.
_LONG = (
    rf"(?<!{_RUN})(?=[{_SIGNS}]*[0-9])"
    rf"(?:(?={_RUN}{{14,15}}=|{_RUN}{{16}}){_RUN}{{14,}}+(?:(?<={_RUN}{{15}})=|==)(?![0-9={_SIGNS}])|{_RUN}{{16,}}+)"
)
SECRET_WORDS = r"(?i:token(?!i)|secret(?!ar)|passw|passphrase|pwd|api.?key|access.?key|private|credential|auth(?!or(?!i[sz]))|bearer)"
#: A name with a secret word in it, and the sign that gives it a value.
_GIVEN = rf"""{SECRET_WORDS}[\w-]{{0,20}}\\?["'`\]]{{0,2}}[ \t]{{0,20}}[:=]{{1,3}}>?[ \t]{{0,20}}"""
#: Quoted values go to the closing quote. Others go to white space, a quote, or a
#: separator that another name or white space follows. A look back at two
#: characters comes first, as it rules out nearly all places.
_QUOTED = "|".join(
    rf"(?<=[:=>][ \t]{{0,20}}\\?{q})(?<={_GIVEN}\\?{q})[^{q}\r\n]*[^{q}\r\n\\](?=\\?{q})" for q in "\"'`"
)
_BARE = r"""[^\s"'`<>&,;\\]"""
_PLAIN = (
    rf"""(?<=[:=>][ \t]{{0,20}}\\?["'`]?)(?<={_GIVEN}\\?["'`]?)(?![:=]){_BARE}+"""
    rf"""(?:[&,;](?!amp;|[\w.-]{{1,40}}[:=]){_BARE}+){{0,20}}(?<![.:)\]}}])"""
)
NAMED = rf"""{_GIVEN}\\?["'`]?$"""
CANDIDATE = rf"""(?<=[:=>]|[:=> \t\\]["'` \t])(?:{_QUOTED}|{_PLAIN})|{_LONG}"""
MASK = "[secret]"

# Parts of words that names and addresses are made of, and random strings are not.
DICTIONARY = (
    "the and for with from this that tion ment ing able file name page user image index main test data mail html "
    "http www com org net json example version release build config table report model video photo local remote"
).split()
PLAIN_WORDS = r"(?i)(commit|sha|md5|hash|digest|checksum|revision|uuid|version|build|file|image|page|order|isbn|phone)"
TEST_PATHS = r"(?i)(test|example|sample|fixture|mock)"
#: What stands for a value in code, forms and prose.
PLACEHOLDERS = (
    r"(?i)^(true|false|null|none|nil|undefined|yes|no|on|off|required|optional|missing|invalid|expired|wrong|string|str|text|bytes|int|bool"
    r"|the|an?|is|are|in|of|to|for|and|or|it|you|your|if|must|not|with|what|how|this|that|[*.x_-]+|\[\w*]*\]?|<.*|\$?\{.*|\$\(.*|%\(?\w+[)%]s?"
    r"|[a-z_][\w.]*\(.*|(os|process|self|this|config|settings|request|options|args)\.[\w.\[\]]+)$"
)
NEAR = 40

FEATURES = (
    "length", "changes", "letters", "covered", "distinct", "assigned", "secret_word", "plain_word", "address", "test_path",
    "named", "placeholder", "sentence",
)


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """What the forest sees of a candidate, as a struct of doubles."""
    size = F.length(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    unknown = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    yes = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    near = F.right(before, F.lit(NEAR))
    measured = (
        size,
        F.length(kinds) / size,
        F.length(F.regexp_replace(value, "[^A-Za-z]", "")) / size,
        1 - F.length(unknown) / size,
        F.size(F.array_distinct(F.split(value, ""))) / size,
        yes(F.rlike(before, F.lit(r"""[:=]\s*["']?$"""))),
        yes(F.rlike(near, F.lit(SECRET_WORDS))),
        yes(F.rlike(near, F.lit(PLAIN_WORDS))),
        yes(F.rlike(before, F.lit(r"(@|://[^\s?#]*)$")) | F.startswith(after, F.lit("@"))),
        yes(F.coalesce(F.rlike(path, F.lit(TEST_PATHS)), F.lit(False))),
        yes(F.rlike(before, F.lit(NAMED))),
        yes(F.rlike(value, F.lit(PLACEHOLDERS))),
        # A short word after a colon, with more words behind it.
        yes(F.rlike(before, F.lit(": $")) & F.rlike(value, F.lit(r"^\p{L}{1,14}$")) & F.rlike(after, F.lit(r"^,? \p{L}+ "))),
    )
    return F.struct(*(m.cast("double").alias(n) for n, m in zip(FEATURES, measured)))


def example_findings(spark: SparkSession, count: int = 4_000) -> DataFrame:
    """Made-up labelled findings (value, before, after, path, label) to train a first forest.

    Values are hashes of row numbers, cut and spelt as secrets and as harmless
    long words are, between the words that usually stand beside them.
    """
    number = F.col("id").cast("string")
    hexadecimal = F.sha2(number, 256)
    base64 = F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat(F.lit("b"), number), 512))), r"\s", "")
    pick = lambda salt, *options: F.element_at(
        F.array(*(o if isinstance(o, Column) else F.lit(o) for o in options)),
        (F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(len(options))) + 1).cast("int"),
    )
    word = lambda salt: pick(salt, *DICTIONARY)
    cut = lambda text, salt: F.substring(text, F.lit(1), pick(salt, *(F.lit(n) for n in (20, 24, 32, 36, 40, 48, 64))))
    letters = F.translate(hexadecimal, "0123456789", "ghijklmnop")
    short = lambda text: F.substring(text, F.lit(1), pick("m", *(F.lit(n) for n in (4, 6, 8, 10, 12, 15))))
    after = pick("a", '"', " ", ",", "\n").alias("after")
    secret = F.struct(
        pick(
            "v", cut(hexadecimal, "n"), cut(base64, "n"), F.concat(F.lit("AKIA"), F.upper(F.substring(hexadecimal, 1, 16))),
            short(base64), short(letters), cut(letters, "n"), F.concat(word("a"), word("b"), word("c")),
            F.concat(word("a"), F.lit(" "), short(letters), F.lit(" "), word("c")),
        ).alias("value"),
        F.concat(
            word("w"), F.lit(" "), pick("k", "token", "secret", "password", "api_key", "access key", "auth"),
            pick("s", ' = "', ": ", "=", " = ", ' "', " "),
        ).alias("before"),
        after,
    )
    harmless = F.struct(
        pick(
            "v", cut(hexadecimal, "n"),
            F.concat(word("a"), F.lit("-"), word("b"), F.lit("-"), word("c"), F.lit("-"), F.substring(number, -3, 3), F.lit(".html")),
            F.concat(F.lit("mail"), F.substring(number, -1, 1), F.lit(".example.com")),
            F.concat(word("a"), F.lit("."), word("b"), F.lit("_"), word("c"), F.lit("_"), word("d"), F.lit("2024")),
            F.concat(F.lit("2024-01-01/"), F.substring(F.regexp_replace(hexadecimal, "[a-f]", ""), 1, 12)),
        ).alias("value"),
        F.concat(
            word("w"), F.lit(" "),
            pick(
                "k", "commit ", "sha256: ", "md5 = ", "revision ", "see ", "file ", "user@", "https://", "order ", "the ",
                "commit=", "BUILD_HASH=", "https://example.com/?page=",
            ),
        ).alias("before"),
        after,
    )
    named = F.concat(word("w"), F.lit(" "), pick("k", "token", "secret", "password", "api_key", "auth"), F.lit(": "))
    stand_in = F.struct(
        pick(
            "v", "true", "null", "None", "required", "string", "the", "your", "********", "<token>", "${TOKEN}", "get_token()",
            "os.environ", "self.token",
        ).alias("value"),
        named.alias("before"), after,
    )
    # Only the sentence that goes on tells such a word from a password.
    in_sentence = F.struct(
        F.substring(letters, F.lit(1), pick("m", *map(F.lit, (4, 6, 8, 10)))).alias("value"),
        named.alias("before"), F.lit(" is what they ").alias("after"),
    )
    kind = F.pmod(F.xxhash64(F.lit("h"), "id"), F.lit(4))
    harmless = F.when(kind == 0, stand_in).when(kind == 1, in_sentence).otherwise(harmless)
    rows = spark.range(count).withColumn("label", F.pmod("id", F.lit(2)).cast("double"))
    return rows.select(
        F.explode(F.array(F.when(F.col("label") == 1, secret).otherwise(harmless))).alias("found"), "label",
        pick("p", "src/main", "docs", "crawl", "tests/unit").alias("path"),
    ).select("found.*", "path", "label").where(F.rlike("value", F.lit("^(?=.*[0-9]).{16}")) | F.rlike("before", F.lit(NAMED)))


def _tree(node, values: Column) -> Column:
    """A tree of the trained forest as nested conditions; leaves vote 0 or 1."""
    if not node.getClass().getSimpleName().startswith("Internal"):
        return F.lit(float(node.prediction()))
    split = node.split()
    goes_left = values[FEATURES[split.featureIndex()]] <= F.lit(float(split.threshold()))
    return F.when(goes_left, _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


class SecretForest:
    """A forest trained on findings, used as a column expression."""

    def __init__(self, findings: DataFrame, trees: int = 12, depth: int = 5, seed: int = 3):
        measured = findings.select(features(*map(F.col, ("value", "before", "after", "path"))).alias("f"), "label")
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured.select("f.*", "label"))
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)
        self.roots = [tree._call_java("rootNode") for tree in model.trees]

    def score(self, value: Column, before: Column, after: Column, path: Column) -> Column:
        """Share of trees that take the candidate for a secret."""
        votes = lambda values: sum((_tree(root, values) for root in self.roots), F.lit(0.0)) / len(self.roots)
        return with_value(features(value, before, after, path), votes)


def scanned(
    docs: DataFrame, forest: SecretForest, text: str = "text", path: str | None = None,
    into: str = "scan", least_score: float = 0.5,
) -> DataFrame:
    """``docs`` with a struct of ``found``, each candidate with its score, and the ``masked`` text.

    The candidates cut the text into the pieces between them, which give each
    candidate its neighbours, and the masked text when joined again.
    """
    place = F.col(f"`{path}`").cast("string") if path else F.lit(None).cast("string")

    def judge(cut: Column) -> Column:
        values, pieces = cut["values"], cut["pieces"]

        def look(value: Column, at: Column) -> Column:
            # A long name before an equals sign can be a candidate too, and still names the next one.
            before = F.right(F.concat(F.coalesce(F.get(values, at - 1), F.lit("")), F.get(pieces, at)), F.lit(100))
            score = forest.score(value, before, F.left(F.get(pieces, at + 1), F.lit(20)), place)
            return F.struct(value.alias("value"), score.alias("score"))

        def mask(found: Column) -> Column:
            shown = F.transform(
                pieces,
                lambda piece, at: F.concat(
                    piece,
                    F.coalesce(
                        F.when(F.get(found, at)["score"] >= least_score, F.lit(MASK)).otherwise(F.get(found, at)["value"]),
                        F.lit(""),
                    ),
                ),
            )
            return F.struct(found.alias("found"), F.array_join(shown, "").alias("masked"))

        return with_value(F.transform(values, look), mask)

    whole = text_of(F.col(f"`{text}`"))
    cut = F.struct(
        F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split(whole, CANDIDATE, -1).alias("pieces"),
    )
    nothing = F.struct(
        F.array().cast("array<struct<value: string, score: double>>").alias("found"), F.col(f"`{text}`").alias("masked")
    )
    result = F.when(F.rlike(whole, F.lit(CANDIDATE)), with_value(cut, judge)).otherwise(nothing)
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != into), F.explode(F.array(result)).alias(into))


def masked(
    docs: DataFrame, forest: SecretForest, text: str = "text", path: str | None = None, length_column: str = "n_chars"
) -> DataFrame:
    """The documents with their secrets masked, and ``length_column`` renewed if present."""
    into = "_scan"
    while into in docs.columns:
        into += "_"
    found = scanned(docs, forest, text, path, into)
    clean = F.col(into)["masked"]
    changed = {text: clean}
    if length_column in docs.columns:
        renewed = F.when(clean.eqNullSafe(F.col(f"`{text}`")), F.col(length_column)).otherwise(F.length(clean))
        changed[length_column] = renewed.cast(docs.schema[length_column].dataType)
    return found.select(*(changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))
