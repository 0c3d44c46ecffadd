"""Repeated passages: stretches of words that occur again, here or in another text.

Texts are compared as sequences of lower-cased words, so line breaks and
spacing make no difference. Every twelve words in a row are a window; two
windows are equal if their words are. Windows meet by their anchor, the
five-word shingle with the least hash in them. Neighbouring windows mostly
share it and travel as one row; rows alone with their anchor are dropped
unread. Equal windows next to each other add up to exactly the words that two
texts have in common. Lines too short for a window are compared whole.

Edited copies are found as well. Paragraphs whose shingles overlap by 0.8 or
more after words were changed, added, dropped or moved still have twelve words
in a row in common, and the parts around a small edit form one passage.
Those too short to matter are left alone.

NULL, empty and blank texts have no passages, nor has an empty table. A
passage that a text repeats within itself counts as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

SHINGLE_WORDS = 5
WINDOW_WORDS = 12
# Passages of fewer words are left alone.
PASSAGE_WORDS = 20

STRETCHES = "anchor long, doc_id long, start int, words int, windows binary"
WINDOWS = "window long, doc_id long, start int, words int"
PARTS = "doc_id long, start int, words int, first_doc_id long, first_start int"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))) * MIX
    x ^= x >> np.uint64(32)
    x = x * MIX
    return x ^ (x >> np.uint64(29))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words that begin at each place."""
    n = len(words) - length + 1
    total = words[:n]
    for i in range(1, length):
        total = _mixed(total) + words[i:i + n]
    return _mixed(total)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchors, starts, words, counts, windows): neighbouring windows with one anchor, and short lines.

    ``words`` is the length of each window, ``counts`` how many of ``windows`` a stretch has.
    """
    digest = xxhash.xxh3_64_intdigest
    lines = [line.split() for line in text.lower().split(b"\n")]
    words = np.array([digest(w) for line in lines for w in line], np.uint64)
    lengths = np.array([len(line) for line in lines])
    short = (lengths >= SHINGLE_WORDS) & (lengths < WINDOW_WORDS)
    starts, sizes = (np.cumsum(lengths) - lengths)[short], lengths[short]
    anchors = np.array([_runs(words[a:a + n], n)[0] for a, n in zip(starts, sizes, strict=True)], np.uint64)
    counts, windows = np.ones(len(starts), np.int64), np.zeros(len(starts), np.uint32)
    if len(words) >= WINDOW_WORDS:
        shingles = _runs(words, SHINGLE_WORDS)
        inside = WINDOW_WORDS - SHINGLE_WORDS + 1
        n = len(shingles) - inside + 1
        least = np.lib.stride_tricks.sliding_window_view(shingles, inside).argmin(axis=1) + np.arange(n)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        # Three shingles cover all words of a window.
        whole = _mixed(_mixed(_mixed(shingles[:n]) + shingles[SHINGLE_WORDS:SHINGLE_WORDS + n]) + shingles[inside - 1:])
        anchors = np.append(anchors, shingles[least[first]])
        starts, sizes = np.append(starts, first), np.append(sizes, np.full(len(first), WINDOW_WORDS))
        counts = np.append(counts, np.diff(np.append(first, n)))
        windows = np.append(windows, (whole >> np.uint64(32)).astype(np.uint32))
    return anchors, starts, sizes, counts, windows


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            anchors, starts, words, counts, windows = stretches(text or b"")
            if not len(anchors):
                continue
            ends = np.append(0, np.cumsum(counts)).astype(np.int32) * np.int32(4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(np.full(len(anchors), key, np.int64)),
                 pa.array(starts.astype(np.int32)), pa.array(words.astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(anchors), [
                     None, pa.py_buffer(ends), pa.py_buffer(windows.astype("<u4").tobytes())])],
                names=["anchor", "doc_id", "start", "words", "windows"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by anchor: a row per window, without the stretches alone with their anchor."""
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        # The first and last of a batch may have company outside.
        changes = keys[1:] != keys[:-1]
        alone = np.append(True, changes) & np.append(changes, True)
        alone[[0, -1]] = False
        rows = batch.filter(pa.array(~alone))
        anchors, docs, starts, words = (rows.column(i).to_numpy() for i in range(4))
        windows = np.frombuffer(b"".join(rows.column(4).to_pylist()), "<u4").astype(np.uint64)
        counts = pc.binary_length(rows.column(4)).to_numpy() // 4
        row = np.repeat(np.arange(len(rows)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        window = _mixed(_mixed(anchors.view(np.uint64)[row]) + windows, 1) + words[row].astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(window.view(np.int64)), pa.array(docs[row]), pa.array((starts[row] + place).astype(np.int32)),
             pa.array(words[row])], names=["window", "doc_id", "start", "words"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by window and place: those that occur again, with the first place of each.

    Rows pass by; of a window only its first place is remembered.
    """
    names = ["doc_id", "start", "words", "first_doc_id", "first_start"]
    # The last row waits for the next batch, which shows whether it is alone.
    waiting = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [c.to_numpy() for c in batch.columns]
        if waiting is not None:
            columns = [np.append(w, c) for w, c in zip(waiting[0], columns, strict=True)]
        window, docs, starts, words = columns
        changes = window[1:] != window[:-1]
        begins = np.append(True, changes)
        first = np.maximum.accumulate(np.where(begins, np.arange(len(window)), 0))
        first_docs, first_starts, again = docs[first], starts[first], ~begins
        if waiting is not None:
            same = first == 0
            first_docs[same], first_starts[same], again[0] = waiting[1:]
        again[:-1] |= ~changes
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[:-1][again[:-1]]) for c in (docs, starts, words, first_docs, first_starts)], names=names)
        waiting = [c[-1:] for c in columns], first_docs[-1], first_starts[-1], again[-1]
    if waiting is not None and waiting[3]:
        (_, docs, starts, words), first_doc, first_start, _ = waiting
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (docs, starts, words, np.array([first_doc]), np.array([first_start]))], names=names)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From repeated windows sorted by place: neighbours that are neighbours in their first place too, as one part."""
    for batch in batches:
        if not len(batch):
            continue
        docs, starts, words, first_docs, first_starts = (c.to_numpy() for c in batch.columns)
        follows = ((np.diff(docs) == 0) & (np.diff(starts) == 1) & (np.diff(first_docs) == 0)
                   & (np.diff(first_starts) == 1) & (words[1:] == words[:-1]) & (words[1:] == WINDOW_WORDS))
        begins = np.flatnonzero(np.append(True, ~follows))
        lasts = np.append(begins[1:], len(docs)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (docs[begins], starts[begins], starts[lasts] + words[lasts] - starts[begins],
                                   first_docs[begins], first_starts[begins])], names=batch.schema.names)


def repeated_parts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, words, first_doc_id, first_start) of all words that occur again, and where they do so first.

    A part is as long as both places agree; the first place of all has itself as its first.
    """
    # Equal windows have equal anchors, so one exchange serves all three orders.
    parts = (documents.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(_stretches, STRETCHES)
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_windows, WINDOWS)
             .sortWithinPartitions("window", "doc_id", "start").mapInArrow(_repeats, PARTS)
             .sortWithinPartitions("doc_id", "start").mapInArrow(_joined, PARTS))
    source = ["doc_id", "first_doc_id", "shift"]
    by_source = Window.partitionBy(*source).orderBy("start")
    before = F.max("end").over(by_source.rowsBetween(Window.unboundedPreceding, -1))
    return (parts.repartition("doc_id")
            .withColumn("shift", F.col("start") - F.col("first_start")).withColumn("end", F.col("start") + F.col("words"))
            .withColumn("begins", F.when(F.col("start") <= before, 0).otherwise(1))
            .withColumn("part", F.sum("begins").over(by_source))
            .groupBy(*source, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("words"), "first_doc_id",
                    (F.col("start") - F.col("shift")).alias("first_start")))


def repeated_passages(documents: DataFrame, least_words: int = PASSAGE_WORDS, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(doc_id, start, words, n_removed, first_doc_id, parts) of every passage that occurs again.

    ``start`` and ``words`` count words, without those of small edits inside;
    ``n_removed`` are those that occur earlier, which go if one copy is to
    stay; ``first_doc_id`` is the smallest id that shares a part of it.
    ``parts`` has every part with the place where it occurs first, so texts
    that share a part name the same place.
    """
    by_place = Window.partitionBy("doc_id").orderBy("start", "first_doc_id", "first_start")
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    start, end = F.col("start"), F.col("start") + F.col("words")
    later = F.struct("doc_id", "start") > F.struct("first_doc_id", "first_start")
    # Where a text repeats itself at once, its first window stays.
    goes = F.when(F.col("doc_id") == F.col("first_doc_id"),
                  F.greatest(start, F.col("first_start") + WINDOW_WORDS)).otherwise(start)
    before, gone = F.max(end).over(earlier), F.max(F.when(later, end)).over(earlier)
    runs = (repeated_parts(documents, key, text)
            .withColumn("new", F.greatest(F.lit(0), end - F.greatest(start, before)))
            .withColumn("removed", F.when(later, F.greatest(F.lit(0), end - F.greatest(goes, gone))).otherwise(0))
            .withColumn("begins", F.when(start - before < SHINGLE_WORDS, 0).otherwise(1))
            .withColumn("run", F.sum("begins").over(by_place)))
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.sum("new").alias("words"), F.sum("removed").alias("n_removed"),
                 F.min("first_doc_id").alias("first_doc_id"),
                 F.sort_array(F.collect_list(F.struct("start", "words", "first_doc_id", "first_start"))).alias("parts"))
            .where(F.col("words") >= least_words).drop("run"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """The passages that documents share with others or repeat, and how much of each is a later copy."""
    return repeated_passages(read_table(spark, root, "documents"))
