"""Near copies by SimHash: fingerprints that differ in a few bits are linked into groups.

A text's fingerprint has a bit set where more than half of its shingle
hashes have it set. Two fingerprints within ``distance`` bits of each other
must agree well on at least one part of their bits, however the bits are
divided, if each part may differ in its own number of bits and these
allowances are shared out right. The division follows the data: bits that go
together share a part, and a dynamic program gives each part the allowance
that makes for the least estimated work.

Fingerprints then meet in buckets, one per part and value, and visit those
within their part's allowance. Whoever meets there is compared in full. A
bucket reports links only until its members hang together, never all pairs,
and equal fingerprints count as one from the start.

A NULL, empty or blank text has fingerprint zero and is linked like any
other; one with fewer words than a shingle is a single shingle. Rows with
equal ids are told apart by nothing and get equal results. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from eventlake.llm.grouped import group_starts, whole_groups
from eventlake.operators.components import connected_components
from eventlake.operators.versions import work_root
from eventlake.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42

# Shuffling a row costs about as much as comparing this many pairs.
ROW_COST = 300


def simhash(text: bytes | None, words_each: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts, (ends[min(words_each, len(words)) - 1:] - 1).tolist(), strict=False)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        some = hashes[low:low + (1 << 16)]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> Column:
    @arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words_each) for t in texts], pa.int64())

    return fingerprints(F.col(text).cast("binary"))


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def common_bits(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, for all i and j."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(total.ravel())], names=["at", "n"])

    sums = prints.select("print").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    table = np.zeros(BITS * BITS, np.int64)
    for r in sums.collect():
        table[r["at"]] = r.n
    return table.reshape(BITS, BITS)


def _grouped_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of about equal size, each grown around its most correlated bits."""
    share = together / max(n, 1)
    single = np.diag(share)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-9))
    correlation = np.abs((share - np.outer(single, single)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = -(-len(left) // (parts - part))
        group = [max(left, key=lambda b: correlation[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_parts(together: np.ndarray, n: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """(bits, allowance) of each part, for the least estimated work over ``n`` fingerprints.

    Parts with allowances a, b, ... find all pairs within ``distance`` if
    (a + 1) + (b + 1) + ... = distance + 1; a part left out adds nothing.
    """
    single = np.diag(together) / max(n, 1)
    plans = []
    for parts in range(1, min(distance + 1, BITS) + 1):
        groups = _grouped_bits(together, n, parts)

        @cache
        def work(part: int, allowed: int, groups=groups) -> float:
            if allowed < 0:
                return 0.0
            # The chance that two fingerprints differ in 0, 1, ... bits of the part.
            chances = np.zeros(allowed + 1)
            chances[0] = 1.0
            for bit in groups[part]:
                differs = 2 * single[bit] * (1 - single[bit])
                chances = chances * (1 - differs) + np.concatenate([[0], chances[:-1]]) * differs
            visits = sum(comb(len(groups[part]), d) for d in range(allowed + 1))
            return n * n / 2 * chances.sum() + ROW_COST * n * visits

        best = {0: (0.0, [])}
        for part in range(parts):
            best = {used: min(((cost + work(part, used - before - 1), [*chosen, used - before - 1])
                               for before, (cost, chosen) in best.items() if before <= used))
                    for used in range(distance + 2)}
        cost, allowances = best[distance + 1]
        plans.append((cost, [(g, a) for g, a in zip(groups, allowances, strict=True) if a >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _visits(batches: Iterator[pa.RecordBatch], parts: list[tuple[list[int], int]]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint's own bucket in every part, and those it visits."""
    masks = [[sum(1 << b for b in bits) for d in range(allowed + 1) for bits in combinations(group, d)]
             for group, allowed in parts]
    for batch in batches:
        prints, firsts = batch.column(0).to_numpy().view(np.uint64), batch.column(1)
        for number, (group, _) in enumerate(parts):
            own = prints & np.uint64(sum(1 << b for b in group))
            for mask in masks[number]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), number, np.int32)), pa.array((own ^ np.uint64(mask)).view(np.int64)),
                     pa.array(np.full(len(own), mask > 0)), pa.array(prints.view(np.int64)), firsts],
                    names=["part", "bucket", "visitor", "print", "first"])


def _spanning_links(new_bucket: np.ndarray, visitor: np.ndarray, prints: np.ndarray,
                    distance: int) -> list[tuple[int, int]]:
    """Rows whose links connect all that lie within ``distance`` in a bucket; hosts stand before visitors.

    All buckets are compared at once, each host with the row 1, 2, ... places on.
    """
    n = len(prints)
    starts = np.flatnonzero(new_bucket)
    ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    node = np.unique(prints, return_inverse=True)[1]
    root = np.arange(node.max() + 1)
    host = np.flatnonzero(~visitor)
    links = []
    step = 0
    while True:
        step += 1
        host = host[host + step < ends[host]]
        if not len(host):
            return links
        near = host[np.bitwise_count(prints[host] ^ prints[host + step]) <= distance]
        near = near[root[node[near]] != root[node[near + step]]]
        for row in near.tolist():
            a, b = int(node[row]), int(node[row + step])
            while root[a] != a:
                a = int(root[a])
            while root[b] != b:
                b = int(root[b])
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((row, row + step))
        if len(near):
            while (root != (shorter := root[root])).any():
                root = shorter


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a sorted partition."""
    for table in whole_groups(batches, keys=2):
        visitor, prints, first = (c.to_numpy() for c in table.columns[2:])
        links = _spanning_links(group_starts(table, 2), visitor.astype(bool), prints.view(np.uint64), distance)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(first[a]), pa.array(first[b])], names=["a", "b"])


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b) ids that connect all fingerprints within ``distance``, from distinct rows of (print, first)."""
    n = prints.count()
    parts = plan_parts(common_bits(prints), n, distance)
    visits = prints.select("print", "first").mapInArrow(
        lambda batches: _visits(batches, parts), "part int, bucket long, visitor boolean, print long, first long")
    buckets = visits.repartition("part", "bucket").sortWithinPartitions("part", "bucket", "visitor")
    return buckets.mapInArrow(lambda batches: _links(batches, distance), "a long, b long")


def near_copy_groups(documents: DataFrame, words_each: int = SHINGLE_WORDS, distance: int = DISTANCE,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, print, component): each row's fingerprint and the smallest key it is linked to, itself included."""
    work_root(documents.sparkSession)
    prints = documents.select(F.col(key).alias("key"), fingerprint(text, words_each).alias("print")).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("key").alias("first")).checkpoint()
    components = connected_components(near_links(firsts, distance))
    groups = firsts.join(components, F.col("first") == F.col("id"), "left").select(
        "print", F.coalesce("component", "first").alias("component"))
    return prints.join(groups, "print").select(F.col("key").alias(key), "print", "component")


def one_of_each_group(documents: DataFrame, words_each: int = SHINGLE_WORDS, distance: int = DISTANCE,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of every group of near copies, with all its columns."""
    groups = near_copy_groups(documents, words_each, distance, key, text)
    kept = groups.where(F.col(key) == F.col("component")).select(F.col(key).alias("kept_key"))
    return documents.join(kept, documents[key] == kept.kept_key, "left_semi")


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = near_copy_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
