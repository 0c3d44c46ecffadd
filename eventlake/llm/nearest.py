"""Exact top-k search by inner product, from histograms of the scores.

Vectors become whole numbers first, so scores are exact and ties are real.
Every query is scored against every candidate, block by block, but no score
is stored or sorted. Instead tasks count how many scores fall into each
range. The counts of all tasks say in which range a query's k-th highest
score lies; that range is divided again until it holds one value. A last
pass takes what scores above it, and of those equal to it the smallest ids.

A task's own k-th highest score can't lie above the one that is sought, so it
counts only from there up: at most k ranges for each query. Queries are taken
in blocks of bounded size, each sent to all tasks.

Vectors that are NULL, empty or hold a NULL, NaN or infinite component take
no part, neither as queries nor as candidates. A vector whose length differs
from a query's isn't compared with it. Rows with equal ids each stand for
themselves, but are no candidates for one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.versions import work_root
from eventlake.sources.tables import read_table

SCALE = 1024
NEIGHBOURS = 10
QUERY_STEP = 100

# Numbers of queries sent to all tasks at once, and of scores in memory.
QUERY_BLOCK = 2048
SCORE_BLOCK = 1 << 20
# Each histogram divides a range into this many parts.
PARTS_BITS = 16
# Products and sums up to this size are exact in double precision.
EXACT = float(1 << 53)


def whole_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) with each component x as floor(1024 * x), without the vectors that take no part."""
    v = F.col(vector).cast("array<double>")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * SCALE).cast("double")).alias("v"))


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of an Arrow list column, end to end, and their lengths."""
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def _product(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of two blocks of whole-numbered vectors."""
    most = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if most < EXACT:
        return (queries @ candidates.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in queries], object) @ np.array(
        [[int(x) for x in row] for row in candidates], object).T
    limit = np.iinfo(np.int64).max
    return np.clip(exact, -limit, limit).astype(np.int64)


class QueryBlock:
    """Queries by vector length: their numbers, ids and components."""

    def __init__(self, rows: list):
        self.ids = np.array([r.id for r in rows], np.int64)
        self.groups = {n: np.array([i for i, r in enumerate(rows) if len(r.v) == n]) for n in {len(r.v) for r in rows}}
        self.vectors = {n: np.array([rows[i].v for i in group]) for n, group in self.groups.items()}

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query numbers, candidate ids, scores with a row per query and the query itself lowest) by block."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            flat, lengths = _matrix(batch.column(1))
            starts = np.cumsum(lengths) - lengths
            for n, numbers in self.groups.items():
                rows = np.flatnonzero(lengths == n)
                step = max(1, SCORE_BLOCK // len(numbers))
                for low in range(0, len(rows), step):
                    some = rows[low:low + step]
                    found = _product(self.vectors[n], flat[starts[some][:, None] + np.arange(n)])
                    found[self.ids[numbers][:, None] == ids[some]] = LOWEST
                    yield numbers, ids[some], found


LOWEST = np.iinfo(np.int64).min


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    return scores if scores.shape[1] <= k else np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]


def _range_counts(candidates: DataFrame, queries, k: int, shift: int) -> DataFrame:
    """(query, part, n): scores per range of 2^shift values within each query's open range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, opened = queries.value
        best = {int(i): np.empty(0, np.int64) for i in range(len(block.ids))}
        for numbers, _, scores in block.scores(batches):
            if opened is not None:
                within = (scores >> (shift + PARTS_BITS)) == opened[numbers][:, None]
                scores = np.where(within, scores, LOWEST)
            for number, row in zip(numbers, _highest(scores, k), strict=True):
                best[int(number)] = _highest(np.concatenate([best[int(number)], row[row > LOWEST]])[None], k)[0]
        counts = [(number, part, n) for number, row in best.items()
                  for part, n in zip(*np.unique(row >> shift, return_counts=True), strict=True)]
        columns = zip(*counts, strict=True) if counts else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in columns], names=["query", "part", "n"])

    return candidates.mapInArrow(count, "query long, part long, n long").groupBy("query", "part").agg(
        F.sum("n").alias("n"))


def _kth_scores(candidates: DataFrame, spark: SparkSession, block: QueryBlock, k: int) -> np.ndarray:
    """Each query's k-th highest score, or the lowest number where there are fewer candidates."""
    wanted = np.full(len(block.ids), k)
    opened = None
    for shift in range(64 - PARTS_BITS, -1, -PARTS_BITS):
        queries = spark.sparkContext.broadcast((block, opened))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.col("part").desc()))
        wanted_now = spark.createDataFrame([(i, int(w)) for i, w in enumerate(wanted)], "query long, wanted long")
        found = (_range_counts(candidates, queries, k, shift).withColumn("upto", above).join(wanted_now, "query")
                 .where("upto >= wanted").groupBy("query")
                 .agg(F.max(F.struct("part", (F.col("upto") - F.col("n")).alias("above"))).alias("p"))
                 .select("query", "p.*").collect())
        queries.unpersist()
        opened = np.full(len(block.ids), LOWEST)
        for r in found:
            opened[r.query] = r.part
            wanted[r.query] -= r.above
    return opened


def _best(candidates: DataFrame, queries, k: int) -> DataFrame:
    """(query_id, vec_id, score): from each task the scores above the k-th, and the first k that equal it."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, limits = queries.value
        equal: dict[int, np.ndarray] = {}
        for numbers, ids, scores in block.scores(batches):
            row, at = np.nonzero((scores > limits[numbers][:, None]) & (scores > LOWEST))
            yield _result(block.ids[numbers[row]], ids[at], scores[row, at])
            row, at = np.nonzero((scores == limits[numbers][:, None]) & (scores > LOWEST))
            for i in np.unique(row):
                same = np.concatenate([equal.get(int(numbers[i]), np.empty(0, np.int64)), ids[at[row == i]]])
                equal[int(numbers[i])] = np.sort(same)[:k]
        for number, ids in equal.items():
            yield _result(np.full(len(ids), block.ids[number]), ids, np.full(len(ids), limits[number]))

    return candidates.mapInArrow(take, "query_id long, vec_id long, score long")


def _result(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products with other vectors.

    Ties go to the smaller id. Queries with fewer candidates get them all, and
    no queries give no rows.
    """
    spark = vectors.sparkSession
    work_root(spark)
    candidates = whole_vectors(vectors, key, vector).checkpoint()
    asked = whole_vectors(queries, key, vector).checkpoint()
    blocks = max(1, ceil(asked.count() / (QUERY_BLOCK // 2)))
    results = []
    for number in range(blocks):
        block = QueryBlock(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect())
        limits = _kth_scores(candidates, spark, block, k)
        results.append(_best(candidates, spark.sparkContext.broadcast((block, limits)), k))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding, by exact inner product."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
