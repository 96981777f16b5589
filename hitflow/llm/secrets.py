"""Find credentials in texts, and blank them out.

Three rules find credentials of known shape:

- ``assign``: a value of six characters or more assigned to a name such as
  ``password`` or ``api_key``
- ``access``: cloud access key ids, ``AKIA`` and at least 16 capitals or digits
- ``hex``: at least 24 hexadecimal digits in a row

Random strings of other shapes (kind ``random``) are found by two character
Markov models, one of random strings and one of ordinary identifiers: a
string counts as a secret if it is much likelier under the first. All work is
done by built-in column expressions.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitflow.llm.spans import placed
from hitflow.llm.stores import stored

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
           r"([A-Za-z0-9+/_.=-]+)")
_PATTERNS = {"assign": _ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
_LEAST_VALUE = 6
_CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
_IDENTIFIER = "[A-Za-z][A-Za-z_]{7,}"

#: The models know the characters from "+" to "z".
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1

#: Share of an even distribution in the model of random strings, which so expects characters no sample has.
_EVEN = 0.5

#: Pairs of characters that labelled secrets of one rule and character set count as at most.
_GROUP_PAIRS = 2000

_SPAN = "struct<start:int,rank:int,end:int>"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Spans of all matches, leftmost first, in code points.

    The lengths of the matches and of the pieces between them add up to the
    positions.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.zip_with(between, found, lambda gap, match: F.struct(
        F.length(gap).alias("skipped"), F.length(match).alias("size")))
    # The piece after the last match has no match of its own.
    spans = F.transform(placed(F.filter(pieces, lambda piece: piece["size"].isNotNull())), lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), span["end"].alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _inside(text: Column, span: Column) -> Column:
    return F.substring(text, span["start"] + 1, span["end"] - span["start"])


def _rule_spans(text: Column) -> Column:
    """Spans of the three rules, by start and then kind."""
    assigned = F.filter(_spans(text, "assign", _ASSIGN), lambda span: F.length(
        F.regexp_extract(_inside(text, span), _ASSIGN, 1)) >= _LEAST_VALUE)
    return F.array_sort(F.concat(assigned, *[_spans(text, k, _PATTERNS[k]) for k in ("access", "hex")]))


def labelled_strings(docs: DataFrame, text_col: str = "text", most: int = 5000) -> DataFrame:
    """``string, is_secret, rule``: strings that the rules label.

    Secrets are the different strings that a rule finds, one of each text, with
    the rule's name. Ordinary identifiers are the different first long words of
    texts in which no rule finds any, at most ``most`` of them. Which ones are
    taken depends on the strings' hashes only.
    """
    text = F.col(f"`{text_col}`")
    any_rule = F.lit(False)
    for pattern in _PATTERNS.values():
        any_rule = any_rule | text.rlike(pattern)
    value = F.coalesce(*[F.when(F.regexp_extract(text, _PATTERNS[kind], group) != "", F.struct(
        F.regexp_extract(text, _PATTERNS[kind], group).alias("string"), F.lit(kind).alias("rule")))
        for kind, group in (("hex", 0), ("access", 0), ("assign", 1))])
    secret = docs.where(any_rule).select(value.alias("found")).select("found.string", F.lit(True).alias(
        "is_secret"), "found.rule").where("length(string) > 7").distinct()
    other = docs.where(~any_rule).select(F.regexp_extract(text, _IDENTIFIER, 0).alias("string"), F.lit(False).alias(
        "is_secret"), F.lit(None).cast("string").alias("rule")).where("length(string) > 7")
    return secret.unionByName(_lowest_hashes(stored(other.distinct(), "identifiers"), most))


def _lowest_hashes(strings: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows whose ``string`` has the lowest hash.

    Rows are first counted by the number of digits of their hashes, so that
    only about twice as many rows as asked for are sorted, however many there are.
    """
    digits = F.length(F.bin(F.xxhash64("string")))
    enough, total = 0, 0
    for row in sorted(strings.groupBy(digits.alias("digits")).count().collect()):
        if total < most:
            enough, total = row["digits"], total + row["count"]
    return strings.where(digits <= enough).orderBy(digits, F.xxhash64("string"), "string").limit(most)


def _code(char: Column) -> Column:
    return F.ascii(char) - _FIRST


def train_models(samples: DataFrame) -> DataFrame:
    """One row, ``ratios``: the log-likelihood ratio of each pair of adjacent characters.

    ``samples`` has ``string``, ``is_secret`` and ``rule``. With characters
    numbered from "+" to "z", entry ``80 * a + b`` is the logarithm of P(b after
    a) among secrets over that among the others.

    Secrets of one rule and character set, such as hexadecimal digests, have a
    bounded weight however many there are, and an even distribution always has
    the share ``_EVEN``. The others count as written and in capitals, as
    constants are, with one added to each count. Samples without a row of one
    label are harmless.
    """
    string = F.col("string")
    forms = F.when(F.col("is_secret"), F.array(string)).otherwise(F.array(string, F.upper(string)))
    written = samples.select("is_secret", "rule", F.explode(forms).alias("string"))
    kinds = F.concat(*[string.rlike(c).cast("string") for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")])
    group = F.when(F.col("is_secret"), F.concat(F.coalesce("rule", F.lit("")), kinds))
    chars = written.select(group.alias("group"), F.split("string", "").alias("c"), F.length("string").alias("n")).where(
        "n > 1")
    pairs = chars.select("group", F.explode(F.transform(F.sequence(F.lit(0), F.col("n") - 2), lambda i: F.struct(
        _code(F.get("c", i)).alias("a"), _code(F.get("c", i + 1)).alias("b")))).alias("p"))
    known = F.col("p.a").between(0, _CODES - 1) & F.col("p.b").between(0, _CODES - 1)
    grouped = pairs.where(known).groupBy("group", "p.a", "p.b").agg(F.count("*").alias("n"))
    weight = F.least(F.lit(1.0), _GROUP_PAIRS / F.sum("n").over(Window.partitionBy("group")))
    pairs = grouped.withColumn("weighted", F.col("n") * weight).groupBy("a", "b").agg(
        F.sum(F.when(F.col("group").isNotNull(), F.col("weighted"))).alias("secret"),
        F.sum(F.when(F.col("group").isNull(), F.col("n"))).alias("other"))
    codes = samples.sparkSession.range(_CODES * _CODES).select(
        F.floor(F.col("id") / _CODES).cast("int").alias("a"), (F.col("id") % _CODES).cast("int").alias("b"))
    counted = codes.join(pairs, ["a", "b"], "left").fillna(0, ["secret", "other"])
    totals = counted.groupBy("a").agg(F.sum("secret").alias("secrets"), F.sum("other").alias("others"))
    seen = F.when(F.col("secrets") > 0, F.col("secret") / F.col("secrets")).otherwise(1 / _CODES)
    ratio = F.log((1 - _EVEN) * seen + _EVEN / _CODES) - F.log((F.col("other") + 1) / (F.col("others") + _CODES))
    cells = counted.join(totals, "a").select((F.col("a") * _CODES + F.col("b")).alias("at"), ratio.alias("ratio"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "ratio")))
    return cells.agg(F.transform(ordered, lambda cell: cell["ratio"]).alias("ratios"))


def _likelier_random(string: Column, ratios: Column, margin: float) -> Column:
    chars = F.split(string, "")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(string) - 1), F.struct(F.lit(0.0).alias("sum"), _code(string).alias("last")),
        lambda state, i: F.struct(
            (state["sum"] + F.get(ratios, state["last"] * _CODES + _code(F.get(chars, i)))).alias("sum"),
            _code(F.get(chars, i)).alias("last")), lambda state: state["sum"])
    return total > margin


def find_secrets(docs: DataFrame, models: DataFrame, text_col: str = "text", margin: float = 12.0) -> DataFrame:
    """Add ``secrets``: an array of ``start, end, kind`` by start, then kind in the order of ``KINDS``.

    Positions count code points and the end is exclusive. ``models`` comes
    from :func:`train_models`; ``margin`` is the least log-likelihood ratio of
    a ``random`` span, which never overlaps a span of the rules. Null and
    empty texts have no spans. All rows and other columns are kept; a column
    called ``secrets`` is replaced.
    """
    text = F.col(f"`{text_col}`")
    ruled = docs.withColumn("secrets", _rule_spans(F.coalesce(text, F.lit(""))))
    rules = F.col("secrets")
    others = F.filter(_spans(F.coalesce(text, F.lit("")), "random", _CANDIDATE), lambda span: ~F.exists(
        rules, lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"])))
    ratios = F.lit(np.array(models.select("ratios").first()[0]))
    random = F.filter(others, lambda span: _likelier_random(_inside(text, span), ratios, margin))
    kinds = F.array(*map(F.lit, KINDS))
    return ruled.withColumn("secrets", F.transform(F.array_sort(F.concat(rules, random)), lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.get(kinds, span["rank"]).alias("kind"))))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mark`` and drop that column; overlapping spans get one mark."""
    text = F.col(f"`{text_col}`")

    def step(state: Column, span: Column) -> Column:
        more = F.concat(state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], more).otherwise(state["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("secrets", begin, step,
                        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of each rule, a digest of the rules' spans, and all spans as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_models(labelled_strings(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    rules = F.filter("secrets", lambda span: span["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_written(rules), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
