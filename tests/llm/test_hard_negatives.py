"""Hard negatives against a ranking of all rows for each anchor, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitflow.llm import hard_negatives


def expected(rows, positives=5, negatives=3):
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and len(vector) == 4 \
                and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(row, usable.get(vec_id, row))
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id) for vec_id, (_, other) in usable.items()
                        if vec_id != anchor)
        for p, positive in [x for x in scored if usable[x[1]][0] == label][:positives]:
            fits = [(n, negative) for n, negative in scored
                    if usable[negative][0] != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out |= {(anchor, positive, rank, negative, -p, -n) for rank, (n, negative) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: many equal ones, repeated ids, and rows with missing or odd parts."""
    rng = np.random.Generator(np.random.PCG64(4))
    vectors = rng.normal(size=(400, 4)).round(1)
    vectors[100:180] = vectors[7]
    out = [(i, [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(vectors)]
    out += [(20, [0.5] * 4, 0), out[30], (500, None, 1), (510, [1.0, None, 1.0, 1.0], 1), (520, [float("nan")] * 4, 1),
            (530, [1.0] * 4, None), (540, [float("inf")] * 4, 1), (550, [1.0] * 3, 1), (560, [0.0] * 4, 1), (570, [], 1),
            (None, [1.0] * 4, 1)]
    return out


@pytest.mark.parametrize("block", [16384, 40])
def test_negatives_match_a_full_ranking(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "_BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "_BLOCK_ANCHORS", block // 4)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows)


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).collect() == []
