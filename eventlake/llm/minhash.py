"""Near copies by word overlap: compressed MinHash registers find them, full shingle sets confirm them.

A text is the set of its distinct word shingles, each hashed to 64 bits. The
hashes fall into ``REGISTERS`` buckets, and of each bucket's least value only
the number of leading zeros and the ten bits after them are kept: 16 bits a
register, whatever the size of the set. An empty bucket borrows from the one
that comes first in its own fixed order of all buckets, so that alike sets
borrow alike.

Four registers next to each other make a band. Texts with the same band meet
in a bucket of that band; at a similarity of 0.85 two texts miss each other
in all 24 bands about twice in a hundred million cases. Buckets with the same
members are kept once, and large ones are divided into cells, in which each
pair of members still meets. In a cell, registers give an estimate of the
similarity, less the agreement that chance alone brings to short registers;
whoever isn't clearly below the limit is compared by full sets. A cell
reports only links that join what wasn't joined yet, never all pairs.

Equal sets count as one from the start. A NULL, empty or blank text has an
empty set and is linked with nothing; one with fewer words than a shingle is
one shingle. Rows with a NULL id belong to no group. Rows with equal ids are
one text to the links, each with the size of its own set. Texts of any length
are taken whole. Only the named columns are read, so others may have any
name, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.bits import bit_table, marked
from eventlake.llm.grouped import group_starts, whole_groups
from eventlake.operators.components import connected_components
from eventlake.operators.versions import new_work_dir
from eventlake.sources.tables import read_table

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85

REGISTERS, BAND = 96, 4
MANTISSA_BITS = 10
# Estimates of a pair's similarity rarely lie this far below the true value (five standard deviations).
MARGIN = 0.25
# Shingles in one block of a divided bucket, and rows compared from one table.
BLOCK_SHINGLES = 100_000
TABLE_ROWS = 4_000

# Row i is the order in which an empty bucket i looks for a filled one.
_ORDER = np.random.default_rng(96).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)
_ZEROS = 2.0 ** -np.arange(34)


def shingle_set(text: bytes | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, lower-cased in A-Z."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in
                               zip(starts, (ends[min(words_each, len(words)) - 1:] - 1).tolist(), strict=False)],
                              np.uint64))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The leading-zero counts and mantissas of a non-empty sorted set of hashes, 16 bits a bucket."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    least = np.minimum.reduceat(hashes & np.uint64(0xFFFFFFFF), starts)
    fraction, exponent = np.frexp(np.maximum(least, 1).astype(np.float64))
    values = (32 - exponent) << MANTISSA_BITS | ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    filled = bucket[starts].astype(np.int64)
    out = np.empty(REGISTERS, np.uint16)
    out[filled] = values
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        out[empty] = values[_ORDER[empty][:, filled].argmin(1)]
    return out


def chance_agreement(sizes: np.ndarray) -> np.ndarray:
    """Per set, how likely a bucket's least value has 0, 1, ... leading zeros.

    Two sets agree by chance in a register as often as the product of their
    rows, summed and divided by the number of mantissas.
    """
    each = np.maximum(sizes / REGISTERS, 1)[:, None]
    return (1 - _ZEROS[1:]) ** each - (1 - _ZEROS[:-1]) ** each


def _sketches(batches: Iterator[pa.RecordBatch], words_each: int, wanted=None) -> Iterator[pa.RecordBatch]:
    """(key, n, same, bands, hashes) of (key, text) rows; equal sets have equal ``same``.

    The hashes themselves are given only of ``wanted`` keys, a bit table; the others then have no row.
    """
    for batch in batches:
        if wanted is not None:
            batch = batch.filter(pa.array(marked(wanted.value, batch.column(0).fill_null(0).to_numpy())))
        for low in range(0, batch.num_rows, 1000):
            some = batch.slice(low, 1000)
            sets = [shingle_set(t.as_py(), words_each) for t in some.column(1)]
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([registers(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                 pa.array([None if wanted is None else s.tobytes() for s in sets], pa.binary())],
                names=["key", "n", "same", "bands", "hashes"])


def _cell_links(sizes: np.ndarray, marks: np.ndarray, hashes: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Pairs of rows whose links join all alike members of one cell."""
    sets = [np.frombuffer(h, np.uint64) for h in hashes]
    starts = np.cumsum([0, *map(len, sets[:-1])])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    chances = chance_agreement(sizes)
    seen = np.zeros(codes.max() + 1, bool)
    group = np.arange(len(sets))
    links = []
    for row in range(len(sets) - 1):
        others = row + 1 + np.flatnonzero(group[row + 1:] != group[row])
        small, large = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
        others = others[100 * small >= percent * large]
        agree = (marks[others] == marks[row]).mean(1)
        chance = chances[others] @ chances[row] / (1 << MANTISSA_BITS)
        others = others[(agree - chance) / (1 - chance) >= percent / 100 - MARGIN]
        if not len(others):
            continue
        first = others[0]
        own = codes[starts[row]:starts[row] + sizes[row]]
        seen[own] = True
        common = np.add.reduceat(seen[codes[starts[first]:]], starts[first:] - starts[first], dtype=np.int64)[others - first]
        seen[own] = False
        for other in others[100 * common >= percent * (sizes[row] + sizes[others] - common)].tolist():
            if group[other] != group[row]:
                links.append((row, other))
                group[group == group[other]] = group[row]
    return links


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """(a, b): confirmed links within the cells of a sorted partition."""
    for table in whole_groups(batches, keys=3, rows=TABLE_ROWS):
        ids, sizes = table["first"].to_numpy(), table["n"].to_numpy()
        marks = table["bands"].combine_chunks().flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS)
        hashes = table["hashes"].to_pylist()
        bounds = np.append(np.flatnonzero(group_starts(table, 3)), table.num_rows).tolist()
        links = [(low + a, low + b) for low, high in zip(bounds, bounds[1:], strict=False)
                 for a, b in _cell_links(sizes[low:high], marks[low:high], hashes[low:high], percent)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])


def shared_cells(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(band, mark, cell, first, same): where distinct sets (first, same, n, bands) meet others that may be alike."""
    # A smaller set is at most n / (n + 1) like any other one.
    placed = (sets.where(F.col("n") * (100 - percent) >= percent)
              .select("first", "same", "n", F.posexplode("bands").alias("band", "mark")))
    who = F.xxhash64("first")
    buckets = (placed.groupBy("band", "mark")
               .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(who).alias("who"),
                    F.bit_xor(F.xxhash64("first", F.lit(1))).alias("who_else"), F.sum("n").alias("shingles"))
               .where("members > 1"))
    once = (buckets.groupBy("members", "who", "who_else", "shingles").agg(F.min(F.struct("band", "mark")).alias("b"))
            .select("b.band", "b.mark", F.ceil(F.col("shingles") / BLOCK_SHINGLES).alias("blocks")))
    # Each member joins its own block's cells with all other blocks; one or two blocks are one cell.
    block = F.pmod(who, F.col("blocks"))
    cells = F.when(F.col("blocks") <= 2, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != block),
        lambda other: F.least(other, block) * F.col("blocks") + F.greatest(other, block)))
    return placed.join(once, ["band", "mark"]).select("band", "mark", F.explode(cells).alias("cell"), "first", "same")


def overlap_groups(documents: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n, component): each row's number of shingles and the smallest key it is linked to, itself included.

    A first pass over the texts keeps their registers, a second one the full
    sets of those that share a band with another text.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "overlap")
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    columns = "key long, n long, same binary, bands array<long>, hashes binary"
    rows.mapInArrow(lambda batches: _sketches(batches, words_each), columns).drop("hashes").write.parquet(
        f"{path}/registers")
    sketches = spark.read.parquet(f"{path}/registers")
    firsts = (sketches.where(F.col("key").isNotNull() & F.col("same").isNotNull())
              .groupBy("same").agg(F.min("key").alias("first")))
    chosen = sketches.join(firsts.withColumnRenamed("same", "first_same"),
                           (F.col("key") == F.col("first")) & (F.col("same") == F.col("first_same")))
    shared_cells(chosen.select("first", "same", "n", "bands"), percent).write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")

    wanted = spark.sparkContext.broadcast(bit_table(cells.select("first"), "first"))
    sets = (rows.mapInArrow(lambda batches: _sketches(batches, words_each, wanted), columns)
            .withColumnsRenamed({"key": "first"}))
    meetings = (cells.join(sets, ["first", "same"]).select("band", "mark", "cell", "first", "n", "bands", "hashes")
                .repartition("band", "mark", "cell").sortWithinPartitions("band", "mark", "cell"))
    components = connected_components(meetings.mapInArrow(lambda batches: _links(batches, percent), "a long, b long"))
    groups = firsts.join(components, F.col("first") == F.col("id"), "left").select(
        F.col("same").alias("group_same"), F.coalesce("component", "first").alias("component"))
    return (sketches.select("key", "n", "same").join(groups, F.col("same") == F.col("group_same"), "left")
            .select(F.col("key").alias(key), "n",
                    F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component")))


def one_of_each_group(documents: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with the smallest key of every group, with all their columns."""
    groups = overlap_groups(documents, words_each, percent, key, text)
    kept = groups.where(F.col(key) == F.col("component")).select(F.col(key).alias("kept_key"))
    return documents.join(kept, documents[key] == kept.kept_key, "left_semi")


def overlap_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share at least 85 % of their three-word shingles."""
    return overlap_groups(read_table(spark, root, "documents")).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(False)).alias("kept"))
