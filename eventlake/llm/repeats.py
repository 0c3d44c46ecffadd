"""Removal of repeated byte strings, by sorting substrings with bucket refinement.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
earlier in the corpus. Sorting all substrings would decide it, but most occur
once. So each window of ``LENGTH`` bytes is first sent by the least hash of
the short strings in it, its anchor. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so they travel as one stretch.

Stretches equal as a whole are settled at once: all but the first go. Where
different stretches share an anchor, their windows are sorted: buckets of
equal first bytes are refined by the buckets of the positions further on,
which doubles the length compared each time, until windows share a bucket
exactly if they are equal.

A NULL or empty text has no bytes, and nothing shorter than ``LENGTH`` is
removed. Matches never cross documents. Ids are taken to be unique; rows
that share one, or have none, lose the same bytes. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.grouped import group_starts, whole_groups
from eventlake.operators.versions import new_work_dir
from eventlake.sources.tables import read_table

LENGTH = 100
# Bytes of an anchor, and how many of them begin in a window.
ANCHOR = 32
ANCHORS = LENGTH - ANCHOR + 1
# Texts are hashed together up to this size; positions in it take 24 bits.
BLOCK = 1 << 21
PLACE = np.uint64((1 << 24) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
# Stands for a missing document id.
NO_ID = -(1 << 63)

STRETCHES = "anchor long, stretch long, doc_id long, start long, windows int"
NAMES = ["anchor", "stretch", "doc_id", "start", "windows"]


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(data) - 7, 8), (1, 1)).copy().view("<u8").ravel()


def _anchor_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the anchor at each position, place of the least one in the window from each position on)."""
    words = _words_at(data)
    n = len(data) - ANCHOR + 1
    hashes = words[:n]
    for i in range(8, ANCHOR, 8):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX + words[i:i + n]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    hashes ^= hashes >> np.uint64(31)
    least = (hashes & ~PLACE) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= ANCHORS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = ANCHORS - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return hashes, (least & PLACE).astype(np.int64)


def stretches(texts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    """The ``STRETCHES`` columns of texts given as (id, offset of the text in its document, bytes)."""
    joined = b"".join(t for _, _, t in texts)
    sizes = np.array([len(t) for _, _, t in texts])
    if len(joined) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in NAMES)
    begins = np.cumsum(sizes) - sizes
    hashes, place = _anchor_places(np.frombuffer(joined, np.uint8))
    text_of = np.repeat(np.arange(len(texts)), sizes)[:len(place)]
    whole = np.arange(len(place)) + LENGTH <= (begins + sizes)[text_of]
    new = np.append(True, (place[1:] != place[:-1]) | (text_of[1:] != text_of[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(place)))
    first, windows = first[whole[first]], windows[whole[first]]
    digest = xxhash.xxh3_64_intdigest
    strings = np.array([digest(joined[a:b]) for a, b in
                        zip(first.tolist(), (first + windows + LENGTH - 1).tolist(), strict=True)], np.uint64)
    ids = np.array([i for i, _, _ in texts], np.int64)
    offsets = np.array([o for _, o, _ in texts], np.int64) - begins
    return (hashes[place[first]].view(np.int64), strings.view(np.int64), ids[text_of[first]],
            first + offsets[text_of[first]], windows)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts, hashed together in blocks; a text beyond a block is taken in overlapping parts."""
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        types = [pa.int64()] * 4 + [pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(stretches(held), types, strict=True)],
                                          names=NAMES)

    for batch in batches:
        for key, text in zip(*batch.columns, strict=True):
            key, text = key.as_py(), text.as_py() or b""
            for at in range(0, max(1, len(text) - LENGTH + 1), BLOCK):
                part = text[at:at + BLOCK + LENGTH - 1]
                held.append((key, at, part))
                size += len(part)
                if size >= BLOCK:
                    yield rows()
                    held, size = [], 0
    if held:
        yield rows()


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by anchor, string and place: those that go whole, and those to look at closely."""
    for table in whole_groups(batches):
        group = group_starts(table)
        distinct = group_starts(table, 2)
        different = np.add.reduceat(distinct.astype(np.int64), np.flatnonzero(group))[np.cumsum(group) - 1]
        told = ~distinct | (different > 1)
        kept = table.select(["anchor", "doc_id", "start", "windows"]).append_column("gone", pa.array(~distinct))
        yield from kept.filter(pa.array(told)).combine_chunks().to_batches()


def equal_windows(data: np.ndarray) -> np.ndarray:
    """A number for each position of ``data``, equal exactly where ``LENGTH`` equal bytes begin.

    Positions start in buckets by their first eight bytes. A bucket is
    refined by the bucket of the position that lies as far on as the bytes
    compared so far reach; the last step overlaps what is already compared.
    """
    bucket = np.unique(_words_at(data), return_inverse=True)[1]
    reach = 8
    while reach < LENGTH:
        step = min(reach, LENGTH - reach)
        pairs = bucket[:-step].astype(np.uint64) << np.uint64(32) | bucket[step:].astype(np.uint64)
        bucket = np.unique(pairs, return_inverse=True)[1]
        reach += step
    return bucket


def _refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, windows): windows that also start earlier, from rows of (anchor, doc_id, start, string)."""
    for table in whole_groups(batches, rows=20_000):
        docs, places = (table[c].to_numpy() for c in ("doc_id", "start"))
        strings = table["string"].to_pylist()
        sizes = np.array([len(s) for s in strings])
        bucket = equal_windows(np.frombuffer(b"".join(strings), np.uint8))
        row = np.repeat(np.arange(len(strings)), sizes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        window = np.flatnonzero(within + LENGTH <= sizes[row])
        row, within, bucket = row[window], within[window], bucket[window]
        start = places[row] + within
        order = np.lexsort((start, docs[row], bucket))
        again = np.append(False, bucket[order][1:] == bucket[order][:-1])
        gone = np.sort(order[again])
        if len(gone):
            apart = np.append(True, (np.diff(gone) > 1) | (row[gone][1:] != row[gone][:-1]))
            first = np.flatnonzero(apart)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[row[gone[first]]]), pa.array(start[gone[first]]),
                 pa.array(np.diff(np.append(first, len(gone))).astype(np.int32))], names=["doc_id", "start", "windows"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc_id, start, string) from rows of (doc_id, text, places)."""
    for batch in batches:
        for doc, text, places in zip(*batch.columns, strict=True):
            text, places = text.as_py(), places.as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["anchor"] for p in places]), pa.array([doc.as_py()] * len(places)),
                 pa.array([p["start"] for p in places]),
                 pa.array([text[p["start"]:p["start"] + p["windows"] + LENGTH - 1] for p in places], pa.binary())],
                names=["anchor", "doc_id", "start", "string"])


def removed_spans(places: list[dict] | None) -> list[tuple[int, int]]:
    """The maximal stretches of bytes that the windows at ``places`` cover."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((p["start"], p["start"] + p["windows"] + LENGTH - 1) for p in places or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, places) of all windows that also start earlier, from rows of (doc_id, text)."""
    spark = texts.sparkSession
    folder = new_work_dir(spark, "stretches")
    (texts.mapInArrow(_stretch_rows, STRETCHES)
     .repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc_id", "start")
     .mapInArrow(_settled, "anchor long, doc_id long, start long, windows int, gone boolean")
     .write.parquet(folder))
    told = spark.read.parquet(folder)
    unsettled = told.where("NOT gone").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows")).alias("places"))
    refined = (texts.join(unsettled, "doc_id").select("doc_id", "text", "places")
               .mapInArrow(_strings, "anchor long, doc_id long, start long, string binary")
               .repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_refined, "doc_id long, start long, windows int"))
    return (told.where("gone").select("doc_id", "start", "windows").unionAll(refined)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("places")))


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, kept, spans): each text as bytes, what is left of it, and the (start, end) of what went."""
    # With no NULL ids to filter out, both joins below read the same shuffled texts.
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                             F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for whole, places in zip(batch.column(1), batch.column(2), strict=True):
                whole, gone = whole.as_py(), removed_spans(places.as_py())
                ends = [0, *(end for _, end in gone)]
                starts = [*(start for start, _ in gone), len(whole)]
                kept.append(b"".join(whole[a:b] for a, b in zip(ends, starts, strict=True)))
                spans.append([{"start": a, "end": b} for a, b in gone])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "text", "kept", "spans"])

    stripped = (texts.join(repeated_windows(texts), "doc_id", "left").select("doc_id", "text", "places")
                .mapInArrow(strip, "doc_id long, text binary, kept binary, spans array<struct<start: long, end: long>>"))
    return stripped.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, in how many places, and the digest of the rest."""
    stripped = without_repeats(read_table(spark, root, "documents"))
    return stripped.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
