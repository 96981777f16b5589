"""Find passages of evaluation items in training documents.

A document is contaminated if some window of it, as many words long as an
item, shares the item's five-word shingles with a weighted Jaccard similarity
of 0.8 or more (a shingle weighs as often as it occurs).

1. A similar window has at least 0.8 times as many shingles of the item as the
   item itself. Looking up every shingle of every document among those of the
   items tells where such windows start, in whatever order the shingles come.
2. These windows and the items get two 64-bit SimHashes each: of all their words,
   and of their different words, which one word repeated over and over can't
   distort. Fingerprints are cut into seven blocks. Of two that differ in at most 20 bits, some block differs in at
   most two, so joining on blocks, with the items' neighbours up to two bits
   away, meets all pairs within that radius.
3. The exact similarity decides.

Upper and lower case count as equal. All work is done by built-in column
expressions.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.stores import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
#: First bit and width of each block.
_BLOCKS = ((0, 10), (10, 9), (19, 9), (28, 9), (37, 9), (46, 9), (55, 9))
_SPACE = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.lower(text), F.lit(_SPACE))
    return F.when(trimmed != "", F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def _shingles(words: Column) -> Column:
    """Hashes of the shingles; fewer than five words are one shingle."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))


def _simhash(words: Column) -> Column:
    """64-bit fingerprint: a bit is set if it is set in over half of the words' hashes.

    Each of 32 counters holds the counts of two bits, 32 places apart.
    """
    pair, names = F.lit((1 << 32) + 1), [f"n{bit}" for bit in range(32)]

    def add(counts: Column, word: Column) -> Column:
        return F.struct(*[(counts[n] + F.shiftrightunsigned(word, bit).bitwiseAND(pair)).alias(n)
                          for bit, n in enumerate(names)])

    def fingerprint(counts: Column) -> Column:
        numbers = [counts[n].bitwiseAND(F.lit((1 << 32) - 1)) for n in names] + [F.shiftrightunsigned(counts[n], 32) for n in names]
        set_bits = [F.when(2 * n > F.size(words), F.lit(1 << bit if bit < 63 else -1 << 63)).otherwise(F.lit(0).cast("long"))
                    for bit, n in enumerate(numbers)]
        return F.aggregate(F.array(*set_bits), F.lit(0).cast("long"), lambda state, bit: state.bitwiseOR(bit))

    start = F.struct(*[F.lit(0).cast("long").alias(n) for n in names])
    return F.aggregate(F.transform(words, lambda word: F.xxhash64(word)), start, add, fingerprint)


def _prints(words: Column) -> Column:
    """Fingerprints of all words and of the different words, as ``kind, print``."""
    both = [_simhash(words), _simhash(F.array_distinct(words))]
    return F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), p.alias("print")) for kind, p in enumerate(both)]))


def _blocks(fingerprint: Column, errors: int) -> Column:
    """The fingerprint's blocks as ``block, value``, with every value up to ``errors`` bits away."""
    out = []
    for block, (at, bits) in enumerate(_BLOCKS):
        value = F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << bits) - 1))
        changes = [sum(1 << bit for bit in some) for n in range(errors + 1) for some in combinations(range(bits), n)]
        values = F.transform(F.array(*map(F.lit, changes)), lambda change: value.bitwiseXOR(change.cast("long")))
        out.append(F.transform(values, lambda v: F.struct(F.lit(block).alias("block"), v.alias("value"))))
    return F.explode(F.flatten(F.array(*out)))


def _numbered(shingles: Column) -> Column:
    """The shingles as a set: each further occurrence of a shingle is an element of its own."""
    ordered = F.array_sort(shingles)
    apart = F.transform(ordered, lambda x, i: F.xxhash64(x, i - F.array_position(ordered, x)))
    return F.when(F.size(F.array_distinct(shingles)) == F.size(shingles), F.transform(
        shingles, lambda x: F.xxhash64(x, F.lit(-1).cast("long")))).otherwise(apart)


def contaminated_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: the best window of each document for each item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; further
    columns are ignored, and so are null and blank texts. ``first_word`` counts
    from 0; windows begin with a shingle of the item or end with the document,
    and of equally similar ones the first is given. An item of fewer than five
    words is found only in a document of just these words. Rows with equal ids
    count as one document or item, and an empty table on either side gives an
    empty result.
    """
    # Items are told apart by their words, so that those without an id are found too.
    known = stored(items.select("item_id", _words(F.col("text")).alias("words")).where("words is not null").select(
        "item_id", F.xxhash64("words").alias("item"), F.size("words").alias("n_words"),
        _shingles(F.col("words")).alias("item_shingles"), _prints(F.col("words")).alias("item_print")), "benchmark")
    places = stored(known.select("item", "n_words", F.size("item_shingles").alias("n_shingles"),
                                 F.explode("item_shingles").alias("shingle")).distinct(), "benchmark")

    worded = docs.select("doc_id", _words(F.col("text")).alias("words")).where("words is not null")
    looked_up = worded.select("doc_id", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    met = looked_up.join(places, "shingle").groupBy("doc_id", "item", "n_words", "n_shingles").agg(
        F.array_sort(F.collect_set("at")).alias("places"))
    # A window starts at a place if the last of the places it needs lies within it.
    needed = F.ceil(SIMILARITY * F.col("n_shingles")).cast("int")
    dense = F.filter("places", lambda at, i: F.get("places", i + needed - 1) < at + F.col("n_shingles"))
    starts = stored(met.select("doc_id", "n_words", F.explode(dense).alias("at")).distinct(), "windows")

    first = F.least("at", F.greatest(F.size("words") - F.col("n_words"), F.lit(0)))
    windows = worded.join(starts, "doc_id").select(
        "doc_id", "n_words", first.alias("first_word"), F.slice("words", first + 1, F.col("n_words")).alias("window"))
    printed = stored(windows.select("*", _prints(F.col("window")).alias("print")), "windows").select(
        "doc_id", "n_words", "first_word", "window", "print.kind", "print.print")
    blocks = known.select("item", "n_words", "item_print.kind", F.col("item_print.print").alias("known_print"),
                          _blocks(F.col("item_print.print"), errors=2).alias("key")).distinct()
    near = printed.select("*", _blocks(F.col("print"), errors=0).alias("key")).join(
        blocks, ["n_words", "kind", "key"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("known_print"))) <= RADIUS).select(
        "doc_id", "item", "first_word", "n_words", "window").distinct()

    a, b = _numbered(_shingles(F.col("window"))), _numbered(F.col("item_shingles"))
    judged = near.select("doc_id", "item", "first_word", "n_words", a.alias("a")).join(
        known.where("item_print.kind = 0").select("item_id", "item", b.alias("b")), "item").withColumn("shared", F.size(F.array_intersect("a", "b")))
    similarity = F.col("shared") / (F.size("a") + F.size("b") - F.col("shared"))
    best = F.max(F.struct(similarity.alias("similarity"), (-F.col("first_word")).alias("before"), "n_words"))
    return judged.where(similarity >= SIMILARITY).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item's passage is found, all columns kept; a null id stays."""
    found = contaminated_passages(docs, items).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return contaminated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                 spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
