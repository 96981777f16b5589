"""Spelling variants: rare words that are one letter away from a much more frequent one.

Words are near if one inserted, deleted or replaced letter turns one into the
other. Near words are found by asymmetric q-chunks. The shorter word is cut
into two disjoint chunks, its halves; the other word gives the grams that
stand where such a chunk can stand. One edit damages one chunk at most, and
the other one stays whole at the same place or one further on. Many words
share a half, so the half of the damaged chunk that the edit left whole is
part of the key too. Words that share a key are verified.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.llm.stores import stored

#: Different words that a task counts before it passes them on.
_COUNTED = 200_000


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: words of all texts in ``docs(text)``, with their number of occurrences.

    A word is a maximal run of the letters A to Z, a to z and U+00C0 to U+00FF;
    only A to Z are lower-cased. Shorter and rarer words are left out. Null and
    empty texts have no words; rows that repeat count again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile("[A-Za-zÀ-ÿ]{%d,}" % max(1, min_length)), Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                   ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes are lower-cased in A to Z alone.
                counts.update(words.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > _COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keys(word: str, length: Column, inserted: int) -> Column:
    """Keys of a word as one of ``length`` letters, or as one with a letter ``inserted``.

    The halves of both halves make four pieces. Each key leaves out the piece that
    an edit may have damaged, and the inserted letter with it.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[F.xxhash64(length, F.lit(piece), F.substring(word, F.lit(1), start),
                                F.substring(word, end + 1 + inserted, length))
                     for piece, (start, end) in enumerate(zip(cuts, cuts[1:]))])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each two words of ``words(word, n)`` that one edit turns into each other.

    Every pair is given in both directions. ``words`` holds each word once.
    """
    size = F.length("word")
    chunks = words.select(F.explode(_keys("word", size, 0)).alias("key"), "word", "n")
    longer = words.select(F.explode(_keys("word", size - 1, 1)).alias("key"), "word", "n")
    grams = chunks.unionByName(longer).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Of two words of equal length the smaller one gives the chunks.
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).drop("key").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                            F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms.

    Every round doubles the length of the chains followed. They are short,
    because each form is several times as frequent as the one before it.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = reached.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        followed = reached.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved"))
        followed = stored(followed, "spelling")
        reached = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words(word, n)``.

    A word's form is its most frequent near word (ties: the smallest in
    code-point order), if that is at least ``ratio`` times as frequent, else
    null. ``root`` is where the chain of forms ends, the word itself if it has
    none. ``n_near`` counts near words. ``words`` holds each word once.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(words.select("word", "n"), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n")), "spelling")
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
