"""Hard negatives: for an anchor and a positive, other-label vectors that score a set share of the positive's score.

Scores are inner products of whole-numbered vectors, so they are exact and
ties are real. Searches are threshold joins. Each one asks for the highest
scores in a window [low, high] and starts with a threshold under which the
window probably fills; where it doesn't, the threshold is lowered and the
search repeated, down to ``low`` at last. Tasks thus hand on few more rows
than are asked for.

In a task, dimensions are taken in order of their weight in the whole table.
Each dimension lists the vectors that it is indexed for: a vector leaves out
its last dimensions once what is left of it, multiplied by what is left of
any anchor, can't reach a threshold alone. Scores are summed list by list.
Pairs whose sum can't reach the threshold with all that remains go; the
others' omitted dimensions are added step by step, and they may go at every step.

Rows with a NULL id or label, or a vector that is NULL, empty or holds a
NULL, NaN or infinite component, take no part. Vectors are compared only with
those of their own length. Rows with equal ids each stand for themselves but
never meet; of anchors with equal ids the least (label, vector) counts.
Scores beyond 64 bits count as the nearest 64-bit number. An empty table
gives an empty result, and only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.versions import new_work_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these shares of the positive's score, in percent.
LEAST_PERCENT, MOST_PERCENT = 30, 90

# Anchors sent to all tasks at once, scores held at once, and dimensions added between two prunings.
ANCHOR_BLOCK = 2048
SCORE_BLOCK = 1 << 19
STEP = 8
# A first threshold should let this many times the rows asked for through; each lower one this many times more.
FIRST_SLACK, MORE_SLACK = 8, 16

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
EXACT = float(1 << 53)
HITS = "anchor long, place int, id long, score long, last boolean"


def usable_rows(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, v) with each component x as floor(scale * x), without the rows that take no part."""
    v = F.col(vector).cast("array<double>")
    usable = (F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(v) > 0)
              & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    return rows.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                     F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("v"))


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def dimension_sums(rows: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors of one length, and the sums of each dimension's values and squares."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros((2, size))
        for batch in batches:
            v = _vectors(batch.column(0), size)
            n, sums = n + len(v), sums + [v.sum(0), (v * v).sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(np.full(size, n)), *map(pa.array, sums)],
                                         names=["at", "n", "x", "xx"])

    found = (rows.select("v").mapInArrow(add, "at long, n long, x double, xx double")
             .groupBy("at").agg(F.sum("n"), F.sum("x"), F.sum("xx")).orderBy("at").collect())
    return found[0][1], np.array([r[2] for r in found]), np.array([r[3] for r in found])


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """Each vector's norm from dimension 0, STEP, 2 STEP, ... on; a little more, so that rounding prunes nothing."""
    squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], STEP), axis=1)
    rest = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.pad(rest, ((0, 0), (0, 1))) * (1 + 1e-9) + 1e-9


class AnchorBlock:
    """Anchors with their windows [low, high] and current thresholds; closed windows have a threshold above all scores."""

    def __init__(self, rows: list, order: np.ndarray, same_label: bool, k: int):
        self.ids = np.array([r.id for r in rows], np.int64)
        self.labels = np.array([r.label for r in rows], np.int64)
        self.vectors = np.array([r.v for r in rows])[:, order]
        places = max(len(r.windows) for r in rows)
        self.low = np.full((len(rows), places), HIGHEST)
        self.high = np.full((len(rows), places), LOWEST)
        for i, r in enumerate(rows):
            for place, w in enumerate(r.windows):
                self.low[i, place], self.high[i, place] = w.low, w.high
        self.order, self.same_label, self.k = order, same_label, k
        self.open = self.low <= self.high
        self.threshold = self.low

    def set_thresholds(self, wanted: int, n: int, sums: np.ndarray, squares: np.ndarray) -> None:
        """Thresholds that about ``wanted`` of ``n`` vectors reach within each window, if scores were normal."""
        self.threshold = np.where(self.open, self.low, HIGHEST)
        if wanted >= n:
            return
        means = self.vectors @ (sums / n)[self.order]
        spread = np.sqrt((self.vectors ** 2) @ np.maximum(squares / n - (sums / n) ** 2, 0)[self.order])
        for i, place in zip(*np.nonzero(self.open), strict=True):
            if spread[i] > 0:
                scores = NormalDist(means[i], spread[i])
                below = scores.cdf(float(self.high[i, place])) - wanted / n
                if below > 0:
                    guess = min(max(scores.inv_cdf(below), -EXACT), EXACT)
                    self.threshold[i, place] = max(self.low[i, place], int(guess))

    def reached(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchor numbers, row numbers, scores) of all pairs that reach the anchor's least open threshold."""
        least = self.threshold.min(1)
        asked = np.flatnonzero(self.open.any(1))
        step = max(1, SCORE_BLOCK // max(len(asked), 1))
        for low in range(0, len(vectors), step):
            some = vectors[low:low + step]
            size = np.abs(some).max(initial=0) * np.abs(self.vectors).max(initial=0) * some.shape[1]
            search = self._joined if size < EXACT else self._multiplied
            anchor, row, score = search(asked, some[:, self.order], least[asked])
            yield asked[anchor], row + low, score

    def _joined(self, asked: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        anchors = self.vectors[asked]
        left, rows_left = _remaining(anchors), _remaining(rows)
        # The steps for which each row is indexed; rows with more of them come first in every list.
        indexed = (rows_left * left.max(0) >= max(float(least.min()), 0.0)).sum(1).clip(1, rows_left.shape[1] - 1)
        if least.min() <= 0:
            indexed[:] = rows_left.shape[1] - 1
        by_steps = np.argsort(-indexed, kind="stable")
        rows, rows_left, indexed = rows[by_steps], rows_left[by_steps], indexed[by_steps]
        sums = np.zeros((len(anchors), len(rows)))
        for step in range(int(indexed.max(initial=0))):
            listed = int(np.searchsorted(-indexed, -step))
            at = slice(step * STEP, (step + 1) * STEP)
            sums[:, :listed] += anchors[:, at] @ rows[:listed, at].T
        anchor, row = np.nonzero(sums + left[:, indexed] * rows_left[np.arange(len(rows)), indexed] >= least[:, None])
        score = sums[anchor, row]
        for step in range(int(indexed.min(initial=0)), rows_left.shape[1] - 1):
            at, more = slice(step * STEP, (step + 1) * STEP), np.flatnonzero(indexed[row] <= step)
            score[more] += np.einsum("ij,ij->i", anchors[anchor[more], at], rows[row[more], at])
            kept = (indexed[row] > step) | (score + left[anchor, step + 1] * rows_left[row, step + 1] >= least[anchor])
            anchor, row, score = anchor[kept], row[kept], score[kept]
        return anchor, by_steps[row], score.astype(np.int64)

    def _multiplied(self, asked: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pairs in whole-number arithmetic, for components too large for exact sums in double precision."""
        whole = np.frompyfunc(int, 1, 1)
        scores = np.clip(whole(self.vectors[asked]) @ whole(rows).T, LOWEST, HIGHEST).astype(np.int64)
        anchor, row = np.nonzero(scores >= least[:, None])
        return anchor, row, scores[anchor, row]

    def hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first ``k`` rows of each open window in a partition of (id, label, v) rows."""
        best = np.empty((4, 0), np.int64)
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for anchor, row, score in self.reached(_vectors(batch.column(2), self.vectors.shape[1])):
                fits = ((labels[row] == self.labels[anchor]) == self.same_label) & (ids[row] != self.ids[anchor])
                anchor, row, score = anchor[fits], row[fits], score[fits]
                for place in range(self.low.shape[1]):
                    there = np.flatnonzero((score >= self.threshold[anchor, place]) & (score <= self.high[anchor, place])
                                           & self.open[anchor, place])
                    found = np.stack([anchor[there], np.full(len(there), place), ids[row[there]], score[there]])
                    best = np.concatenate([best, found], axis=1)
                if best.shape[1] > SCORE_BLOCK:
                    best = self._first(best)
        anchor, place, ids, score = self._first(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(place.astype(np.int32)), pa.array(ids), pa.array(score),
             pa.array(self.threshold[anchor, place] == self.low[anchor, place])],
            names=["anchor", "place", "id", "score", "last"])

    def _first(self, best: np.ndarray) -> np.ndarray:
        """The ``k`` highest scores of each anchor's windows, ties by id."""
        anchor, place, ids, score = best
        best = best[:, np.lexsort([ids, ~score, place, anchor])]
        starts = np.flatnonzero(np.append(True, (best[:2, 1:] != best[:2, :-1]).any(0)))[:best.shape[1]]
        rank = np.arange(best.shape[1]) - np.repeat(starts, np.diff(np.append(starts, best.shape[1])))
        return best[:, rank < self.k]


def best_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, path: str) -> DataFrame:
    """(anchor, place, rank, id, score): the ``k`` highest scores in each window of each anchor.

    ``rows`` are (id, label, v); ``anchors`` add ``windows``, a short array of
    (low, high). Each block's finished windows are written under ``path``.
    """
    spark = rows.sparkSession
    ranks = Window.partitionBy("anchor", "place").orderBy(F.col("score").desc(), "id")
    everyone = Window.partitionBy("anchor", "place")
    spark.createDataFrame([], "anchor long, place int, rank int, id long, score long").write.parquet(f"{path}/none")
    for size, asked in sorted(map(tuple, anchors.groupBy(F.size("v")).count().collect())):
        alike = rows.where(F.size("v") == size)
        n, sums, squares = dimension_sums(alike, size)
        blocks = ceil(asked / (ANCHOR_BLOCK // 2))
        for number in range(blocks):
            mine = anchors.where((F.size("v") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)).collect()
            if not mine:
                continue
            block = AnchorBlock(mine, np.argsort(-squares, kind="stable"), same_label, k)
            numbers, wanted = {int(i): at for at, i in enumerate(block.ids)}, FIRST_SLACK * k
            while block.open.any():
                block.set_thresholds(wanted, n, sums, squares)
                wanted *= MORE_SLACK
                sent = spark.sparkContext.broadcast(block)
                found = (alike.mapInArrow(lambda batches, sent=sent: sent.value.hits(batches), HITS)
                         .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
                         .withColumn("filled", F.max("rank").over(everyone))
                         .where(F.col("last") | (F.col("filled") == k)).drop("last", "filled"))
                part = f"{path}/{size}-{number}-{wanted}"
                found.select("anchor", "place", "rank", "id", "score").write.parquet(part)
                sent.unpersist()
                block.open &= block.threshold > block.low
                for r in spark.read.parquet(part).where("rank = 1").select("anchor", "place").collect():
                    block.open[numbers[r.anchor], r.place] = False
    return spark.read.parquet(f"{path}/*")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that are anchors.

    An anchor's positives are its ``positives`` highest-scoring other rows
    of the same label. For each one come the ``negatives`` highest-scoring rows of
    other labels whose score lies between the two shares of the positive's; ties go to the smaller id.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "negatives")
    usable_rows(rows, key, vector, label, scale).write.parquet(f"{path}/rows")
    usable_rows(rows.where(is_anchor), key, vector, label, scale).groupBy("id").agg(
        F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v").write.parquet(f"{path}/anchors")
    table, anchors = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/anchors")

    everything = F.array(F.struct(F.lit(int(LOWEST)).alias("low"), F.lit(int(HIGHEST)).alias("high")))
    found = best_in_windows(table, anchors.withColumn("windows", everything), positives, True, f"{path}/positives")
    found = found.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))

    # A negative score is never between shares of a negative positive's score, so such windows are empty.
    low = F.expr(f"cast((positive_score * {least_percent}BD + 99) div 100 as bigint)")
    high = F.expr(f"cast((positive_score * {most_percent}BD) div 100 as bigint)")
    empty = F.struct(F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    window = F.when(F.col("positive_score") >= 0, F.struct(low.alias("low"), high.alias("high"))).otherwise(empty)
    windows = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", window.alias("w")))).alias("w"))
    asked = anchors.join(windows, F.col("id") == F.col("anchor")).select(
        "id", "label", "v", F.transform("w", lambda x: x["w"]).alias("windows"))
    mined = best_in_windows(table, asked, negatives, False, f"{path}/negatives")
    return mined.join(found, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
