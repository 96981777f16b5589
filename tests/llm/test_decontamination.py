"""Benchmark passages against a comparison of every window with every item, on made-up texts."""

import random
from collections import Counter

from hitflow.llm import decontaminate


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    shared = sum((shingles(a) & shingles(b)).values())
    return shared / (max(1, len(a) - 4) + max(1, len(b) - 4) - shared)


def test_windows_match_a_comparison_of_all(spark):
    rng = random.Random(12)
    letters = [f"w{i}" for i in range(400)]
    items = [rng.choices(letters, k=n) for n in (4, 12, 40, 40, 75, 100, 100)] + [["again", "and"] * 30]
    docs = [["again", "and"] * 45, items[0], items[0] + ["x"]]
    for item in items[1:] * 8:
        at, changed = rng.randrange(1, len(item)), list(item)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(len(item))] = "changed"
        if rng.random() < 0.4:
            changed = changed[at:] + changed[:at]  # parts in another order
        docs.append(rng.choices(letters, k=rng.randrange(30)) + changed[rng.randrange(4):] + rng.choices(letters, k=rng.randrange(30)))
    swapped = items[5][50:] + items[5][:50]
    docs.append(["before", *swapped, "after"])

    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            if len(item) < 5 and len(doc) != len(item):
                continue  # too short to be told from its surroundings
            best = max(similarity(doc[s:s + len(item)], item) for s in range(max(1, len(doc) - len(item) + 1)))
            if best >= 0.8:
                expected[d, i] = round(best, 9)
    found = decontaminate.contaminated_passages(
        spark.createDataFrame([(d, "\n".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found}
    assert (len(docs) - 1, 5) in found
    assert found == {pair: expected[pair] for pair in found}
    assert len(found) >= 0.98 * len(expected) > 20
