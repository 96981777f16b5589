"""Hard negatives for contrastive training: near vectors of another label.

An anchor's positives are its nearest rows of the same label. A hard negative
of a positive is a row of another label that is nearly as near to the anchor
as the positive, but not so near that it may be a positive without its label.

Scores are computed block by block, and each block keeps only what the final
ranking can need. The scored pairs are then sorted by (anchor, descending
score, id) with a secondary sort: they are dealt out by anchor and sorted
within the partitions. One pass over each partition opens a window at every
positive and hands out negatives as they come, so no anchor's rows are held in
memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitflow.llm.stores import stored

#: Rows and anchors that one task compares, and anchors compared in one go.
_BLOCK_ROWS, _BLOCK_ANCHORS, _AT_ONCE = 16384, 4096, 128

PAIRS = "anchor_id long, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with components in steps of ``1 / scale``."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    steps = F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")
    once = rows.select("vec_id", F.struct("label", steps).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return once.select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(score: np.ndarray, wanted: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest wanted scores; of equal ones the first. Scores stand in order of id."""
    some = np.flatnonzero(wanted)
    if len(some) > k:
        some = some[score[some] >= np.partition(score[some], -k)[-k]]
    return some[np.argsort(-score[some], kind="stable")][:k]


def _compared(anchors: DataFrame, rows: DataFrame, choose: Callable[..., list[np.ndarray]]) -> DataFrame:
    """Score all anchors with all rows in blocks; ``choose`` says which rows of a block each anchor keeps.

    It gets the anchor's row as a dictionary, the scores and whether the labels agree.
    """
    parts = rows.count() // _BLOCK_ROWS + 1
    groups = anchors.count() // _BLOCK_ANCHORS + 1
    dealt = rows.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)),
                              "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    asked = anchors.withColumns({"group": F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"),
                                 "part": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))})

    def compare(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(asked) and len(dealt):
            dealt = dealt.sort_by("vec_id")
            ids, points, labels = dealt["vec_id"].to_numpy(), _matrix(dealt["vector"]), dealt["label"].to_numpy()
            for start in range(0, len(asked), _AT_ONCE):
                some = asked.slice(start, _AT_ONCE)
                scores = _matrix(some["vector"]) @ points.T
                for anchor, score in zip(some.drop_columns("vector").to_pylist(), scores):
                    kept = choose(anchor, score, labels == anchor["label"], ids != anchor["vec_id"])
                    kept = np.unique(np.concatenate(kept)) if kept else np.empty(0, np.int64)
                    for column, values in zip(out, (np.full(len(kept), anchor["vec_id"]), ids[kept], score[kept])):
                        column.append(values.astype(np.int64))
        return pa.table([np.concatenate(c or [np.empty(0, np.int64)]) for c in out], ["anchor_id", "vec_id", "score"])

    return asked.groupBy("group", "part").cogroup(dealt.groupBy("group", "part")).applyInArrow(compare, PAIRS)


def _emit(batches: Iterator[pa.RecordBatch], negatives: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Walk through sorted pairs; ``open_windows`` holds the positives that still lack negatives."""
    anchor, open_windows, names = None, [], [field.split()[0] for field in NEGATIVES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        out = []
        for at, score, is_negative, vec_id in zip(*(column.to_pylist() for column in batch.columns)):
            if at != anchor:
                anchor, open_windows = at, []
            if not is_negative:
                open_windows.append([vec_id, score, 0])
                continue
            open_windows = [w for w in open_windows if w[2] < negatives and 100 * score >= low * w[1]]
            for window in open_windows:
                if 100 * score <= high * window[1]:
                    window[2] += 1
                    out.append((at, window[0], window[2], vec_id, window[1], score))
        columns = zip(*out) if out else [[]] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors(vec_id, embedding, label)`` that ``is_anchor`` selects by ``vec_id``.

    Each component ``x`` counts as ``floor(scale * x)``, so scores are integer
    inner products and ties are exact. An anchor has up to ``positives``
    nearest other rows of its label. For each, the first ``negatives`` rows of
    other labels are given whose score is ``low`` to ``high`` percent of the
    positive's. Higher scores come first, equal ones by smaller ``vec_id``.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part, and neither do vectors of another length than most.
    Rows that repeat an id count once, with their smallest label and vector.
    Anchors without positives or negatives give no rows. Further columns are ignored.
    """
    rows = stored(usable_rows(vectors, scale), "negatives")
    size = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = rows.where((F.size("vector") == size) & F.lit(size > 0))
    anchors = rows.where(is_anchor)

    near = _compared(anchors, rows, lambda anchor, score, same, other: [_best(score, same & other, positives)])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = stored(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives), "negatives")
    goals = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("goals"))

    def in_windows(anchor: dict, score: np.ndarray, same: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
        return [_best(score, ~same & (100 * score >= low * goal) & (100 * score <= high * goal), negatives)
                for goal in anchor["goals"]]

    far = _compared(stored(anchors.join(goals, "vec_id"), "negatives"), rows, in_windows)
    # A positive comes before negatives of the same score, so that its window is open when they arrive.
    pairs = near.drop("rank").withColumn("is_negative", F.lit(0)).unionByName(
        far.withColumn("is_negative", F.lit(1)))
    return pairs.select("anchor_id", "score", "is_negative", "vec_id").repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "is_negative", "vec_id").mapInArrow(
        lambda batches: _emit(batches, negatives, low, high), NEGATIVES)
