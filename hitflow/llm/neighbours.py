"""Approximate nearest neighbours by cross-polytope hashing.

Three rounds of random sign flips and a fast Hadamard transform rotate the
unit vectors. The signed axis nearest to a rotated vector is its cell; other
sign flips give other tables of cells. A query looks into its nearest few
cells of every table, and all vectors there are compared exactly.

Vectors that lie near each other share many cells, others few. How many cells
hold the true neighbours depends on the data: for vectors without any
structure, neighbours are hardly nearer than the rest and a large share of
all vectors has to be compared. A query whose cells hold too few vectors is
compared with all of them.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hitflow.llm.stores import stored

TABLES = 16
PROBES = 6

#: Vectors of a cell, or of all vectors, compared in one task; fuller cells are split.
_CELL_ROWS = 16384
#: Queries compared with them in one matrix product.
_QUERIES = 128


@cache
def _signs(tables: int, width: int) -> np.ndarray:
    """Sign flips of each table's three rounds, the same in every task."""
    return np.random.Generator(np.random.PCG64(20)).choice([-1.0, 1.0], (tables, 3, width))


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, width, half = *x.shape, 1
    while half < width:
        pairs = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_cells(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The ``probes`` cells nearest to each vector in every table: shape (vectors, tables, probes)."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    cells = np.empty((len(vectors), tables, min(probes, 2 * width)), np.int32)
    for table, rounds in enumerate(_signs(tables, width)):
        x = padded
        for flips in rounds:
            x = _hadamard(x * flips)
        signed = np.concatenate((-x, x), axis=1)  # the lowest is the nearest axis
        nearest = signed.argmin(axis=1)[:, None] if cells.shape[2] == 1 else \
            np.argsort(signed, axis=1, kind="stable")[:, :cells.shape[2]]
        cells[:, table] = nearest + table * 2 * width
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64, copy=False)


def _with_cells(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each vector with its ``cells``, the nearest ``probes`` of every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                cells = nearest_cells(_matrix(part.column(1)), tables, probes).reshape(part.num_rows, -1)
                column = pa.array(list(cells), pa.list_(pa.int32()))
                yield pa.record_batch([*part.columns, column], ["vec_id", "vector", "cells"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id long, vector {kind}, cells array<int>")


def _nearest(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ids of ``points`` for each query: query ids, ids and cosines. ``ids`` are in order.

    One matrix product finds the few points that can be among the best; only their cosines are computed exactly.
    """
    size, asked_size = np.sqrt(np.einsum("ij,ij->i", points, points)), np.sqrt(np.einsum("ij,ij->i", asked, asked))
    near = (asked / asked_size[:, None]) @ (points / size[:, None]).T
    near[queries[:, None] == ids] = -np.inf
    first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    best = np.maximum.reduceat(near, first, axis=1) if len(first) < len(ids) else near  # an id counts once
    worst = np.partition(best, -k, axis=1)[:, -k] - 1e-9 if len(first) > k else np.full(len(asked), -2.0)
    query, point = np.nonzero(near >= worst[:, None])
    score = np.einsum("ij,ij->i", asked[query], points[point]) / (asked_size[query] * size[point])
    order = np.lexsort((-score, ids[point], query))
    query, point, score = query[order], point[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[point[1:]] != ids[point[:-1]])
    query, found, score = query[new], ids[point[new]], score[new]
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return queries[query[top]], found[top], score[top]


def _nearest_in_cell(k: int):
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(vectors):
            ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, points = ids[order], _matrix(vectors["vector"].combine_chunks())[order]
            at = _matrix(queries["vector"].combine_chunks())
            out += [_nearest(asked[i:i + _QUERIES], at[i:i + _QUERIES], ids, points, k) for i in range(0, len(at), _QUERIES)]
        return pa.table([np.concatenate(column) for column in zip(*out)], names=["query_id", "vec_id", "score"])

    return compare


def _compared(queries: DataFrame, vectors: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best of the vectors that share a query's ``keys``, for each value of the keys."""
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(
        _nearest_in_cell(k), "query_id long, vec_id long, score double")


def _ranked(near: DataFrame, k: int) -> DataFrame:
    once = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors by cosine, itself left out.

    Both tables have ``vec_id, embedding``; further columns are ignored. Ranks
    start at 1 and equal cosines are ordered by ``vec_id``. Vectors that are
    null, zero, without an id, of another length than most, or that hold a null
    or non-finite component take no part. Repeated rows count once. A query gets fewer than
    ``k`` rows only if there are fewer other vectors.
    """
    size = vectors.agg(F.mode(F.size("embedding"))).first()[0] or 0
    # Single-precision components stay as they are until they are compared: half as much to shuffle.
    kind = "array<float>" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "array<double>"

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast(kind)
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
            F.col("vec_id").isNotNull() & (F.size("vector") == size) & F.lit(size > 0) & sound & F.exists("vector", lambda x: x != 0))

    found = stored(_with_cells(usable(vectors), tables, 1), "neighbours")
    placed = found.select("vec_id", "vector", F.explode("cells").alias("cell"))
    # At most two cells for each table and (padded) dimension, whatever the number of vectors.
    parts = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count("*") / _CELL_ROWS).cast("int").alias("parts")))
    dealt = placed.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector")
    asked = _with_cells(usable(queries), tables, probes)
    asked = asked.select("vec_id", "vector", F.explode("cells").alias("cell")).join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "vector")
    found = stored(_ranked(_compared(asked, dealt, k, "cell", "part"), k), "neighbours")

    numbers = found.groupBy("query_id").agg(F.count("*").alias("found"))
    short = usable(queries).join(numbers, F.col("vec_id") == F.col("query_id"), "left").where(
        F.coalesce("found", F.lit(0)) < k).select("vec_id", "vector")
    if short.isEmpty():
        return found
    everything = usable(vectors)
    blocks = everything.count() // _CELL_ROWS + 1
    dealt = everything.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = short.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rest = _compared(asked, dealt, k, "part")
    return _ranked(found.select("query_id", "vec_id", "score").unionByName(rest), k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
