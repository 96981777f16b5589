"""Spelling variants against a comparison of all words with each other, on made-up words."""

import random
from collections import Counter

from hitflow.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=5):
    out = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = others[0][1] if others and -others[0][0] >= ratio * n else None
        out[word] = (form, n, len(others), -others[0][0] if form else None)
    for word in out:
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word] = (out[word][0], root, *out[word][1:])
    return out


def invented_counts(seed):
    """Made-up words of few letters with their misspellings, some chained and some equally frequent."""
    rng = random.Random(seed)
    counts = {"aaaaaa": 700, "aaaaaaa": 140, "aaaaaaaa": 28, "aaaaaaaaa": 5, "ñandús": 60, "ñandúes": 5, "nandús": 60}
    for _ in range(150):
        word = "".join(rng.choices("abé", k=rng.randint(6, 11)))
        counts[word] = rng.choice([5, 6, 25, 30, 150, 800])
        for _ in range(4):
            at, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            counts.setdefault(word[:at] + ["", "b", "é"][kind] + word[at + (kind != 1):], rng.choice([1, 5, 30]))
    return counts


def test_forms_and_roots_match_a_comparison_of_all_words(spark):
    counts = invented_counts(3)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert found == expected(counts)
    assert sum(row[0] is not None for row in found.values()) > 50


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Señora senora×SENORA", None, "", "ÀÉÎÕÜß abc_defghi1jklmno", "wörter\nWörter " * 30_000, "日本語 abcdef"] * 2
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, 6, 2).collect()}
    assert found == Counter({"señora": 2, "senora×senora": 2, "ÀÉÎÕÜß": 2, "defghi": 2, "jklmno": 2, "wörter": 60_000,
                             "Wörter".encode().lower().decode(): 120_000, "abcdef": 2})


def test_no_words(spark):
    none = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert spelling.spelling_variants(none).collect() == []
