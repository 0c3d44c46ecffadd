"""Collocations: phrases whose words stand together more often than their parts let expect.

Counts are kept the way external-memory language-model estimation keeps them:
as two sorted streams of the same phrases, one in the order of their first
words and one in the order of their last words. A phrase's beginnings lie on
the way to it in the first stream, its endings in the second. Merge joins
that walk candidates and counts side by side therefore give the count of
each part, and of each phrase that is one word longer, without a hash table.

Every word position adds the one window of up to ``longest`` words that
starts there, and all shorter phrases are counted from the windows' beginnings.
A window ends where no frequent phrase can go on: pairs of words are counted
first, then phrases of three words whose pairs are both frequent, and so on.
These counts go by hash and only say, in bit tables of fixed size, which
phrases may be frequent; the phrases themselves are counted by their words.

Texts are lower-cased in A-Z and cut at punctuation and line ends; phrases
never cross a cut. A NULL or empty text has no words, a NULL language counts
as ``und``. Repeated rows count each time, texts of any length are taken
whole, and an empty table gives an empty result. Only the two named columns
are read, so others may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.bits import bit_table, marked
from eventlake.operators.versions import new_work_dir
from eventlake.sources.tables import read_table

LEAST_COUNT = 30
LONGEST = 4
KEPT_PER_LANGUAGE = 2000
# A phrase goes if a longer one around it occurs at least this often, in percent of its own count.
COVERED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"

# Bytes of text tokenised at once, and distinct phrases held before they are handed on.
TEXT_BLOCK = 8 << 20
HELD_KEYS = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP, _CUT = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _CUT
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(bytes, document starts, languages) of about TEXT_BLOCK bytes each, from (language, text) rows."""
    for batch in batches:
        texts = batch.column(1)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < len(ends):
            before = int(ends[low - 1]) if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + TEXT_BLOCK)))
            joined = np.frombuffer(b"".join(t for t in texts[low:high].to_pylist() if t), np.uint8)
            yield joined, np.append(0, ends[low:high - 1] - before), batch.column(0)[low:high]
            low = high


class Words:
    """The words of a block in order: their numbers in ``distinct``, languages, and whether the next one follows on."""

    def __init__(self, data: np.ndarray, doc_starts: np.ndarray, languages: pa.Array):
        kind = _KIND[data]
        word = kind == 0
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        begins[doc_starts[doc_starts < len(data)]] |= word[doc_starts[doc_starts < len(data)]]
        starts = np.flatnonzero(begins)
        # A word ends before a gap, a cut or the next document.
        stops = word.copy()
        stops[:-1] &= ~word[1:] | begins[1:]
        offsets = np.append(0, np.cumsum(np.flatnonzero(stops) + 1 - starts)).astype(np.int64)
        encoded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[word]])]
        ).dictionary_encode()
        self.ids, self.distinct = encoded.indices.to_numpy(), encoded.dictionary
        doc = np.searchsorted(doc_starts, starts, "right") - 1
        named = languages.dictionary_encode()
        self.languages, self.language = named.dictionary, named.indices.to_numpy()[doc]
        piece = np.searchsorted(np.flatnonzero(kind == _CUT), starts)
        self.follows = np.zeros(len(starts), bool)
        self.follows[:-1] = (piece[1:] == piece[:-1]) & (doc[1:] == doc[:-1])

    def open_phrases(self, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many words from each word on may be a frequent phrase, and where one more word is worth counting.

        ``tables`` hold the frequent phrases of 2, 3, ... words. Returns the
        lengths, then positions and hashes of the next longer phrases.
        """
        def hashes(values: pa.Array) -> np.ndarray:
            return np.array([xxhash.xxh64_intdigest(v) for v in values.to_pylist()], np.uint64)

        word = hashes(self.distinct)[self.ids]
        phrase = hashes(self.languages)[self.language] + word
        lengths = np.ones(len(word), np.int8)
        for size in range(2, len(tables) + 3):
            frequent = lengths == size - 1
            at = np.flatnonzero(self.follows[:-1] & frequent[:-1] & (lengths[1:] >= size - 1))
            mixed = (phrase[at] ^ (phrase[at] >> np.uint64(31))) * _MIX + word[at + size - 1]
            phrase[at] = mixed * _MIX
            if size < len(tables) + 2:
                lengths[at[marked(tables[size - 2], phrase[at])]] = size
        return lengths, at, phrase[at]


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _hash_counts(batches: Iterator[pa.RecordBatch], tables) -> Iterator[pa.RecordBatch]:
    """(phrase, n): how often each open phrase occurs in the partition, by hash, in parts of bounded size."""

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["phrase", "n"])

    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for block in _text_blocks(batches):
        words = Words(*block)
        if len(words.ids):
            found = words.open_phrases(tables.value)[2]
            keys, counts = _counted(np.append(keys, found), np.append(counts, np.ones(len(found), np.int64)))
        if len(keys) > HELD_KEYS:
            yield part()
            keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    yield part()


def frequent_tables(texts: DataFrame, least: int, longest: int) -> list[np.ndarray]:
    """Bit tables of the phrases of 2, 3, ... words, but for the longest, that occur ``least`` times or more."""
    tables: list[np.ndarray] = []
    while len(tables) < longest - 2:
        sent = texts.sparkSession.sparkContext.broadcast(tables)
        counts = texts.mapInArrow(lambda batches, sent=sent: _hash_counts(batches, sent), "phrase long, n long")
        tables = [*tables, bit_table(counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least),
                                     "phrase")]
        sent.unpersist()
    return tables


def _windows(words: Words, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(rows of language and word numbers, -1 beyond a window's end; their counts) of the distinct windows."""
    longest = len(tables) + 2
    lengths, at, _ = words.open_phrases(tables)
    lengths[at] = longest
    ids = np.append(words.ids, np.zeros(longest, words.ids.dtype))
    columns = [words.language.astype(np.int32)]
    columns += [np.where(lengths > step, ids[step:step + len(lengths)], -1).astype(np.int32) for step in range(longest)]
    order = np.lexsort(columns)
    rows = np.stack(columns, 1)[order]
    starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1)))
    return rows[starts], np.diff(np.append(starts, len(rows)))


def _window_counts(batches: Iterator[pa.RecordBatch], tables) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n): the distinct windows of each block of text."""
    for block in _text_blocks(batches):
        words = Words(*block)
        if not len(words.ids):
            continue
        rows, counts = _windows(words, tables.value)
        parts = [words.distinct.take(pa.array(c, mask=c < 0)) for c in rows.T[1:]]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        yield pa.RecordBatch.from_arrays(
            [words.languages.take(pa.array(rows[:, 0])), phrases.cast(pa.large_string()).cast(pa.string()),
             pa.array(counts)], names=["lang", "phrase", "n"])


def phrase_counts(documents: DataFrame, path: str, least: int = LEAST_COUNT, longest: int = LONGEST,
                  text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of all phrases that occur ``least`` times, and (lang, n) with all word occurrences.

    Windows are written under ``path`` once and counted from there.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                             F.col(text).cast("binary").alias("text"))
    tables = spark.sparkContext.broadcast(frequent_tables(texts, least, longest))
    texts.mapInArrow(lambda batches: _window_counts(batches, tables),
                     "lang string, phrase string, n long").write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    tables.unpersist()
    beginning = F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")))).alias("words")
    counts = (windows.select("lang", "phrase", "n", beginning)
              .groupBy("lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), "words")
              .agg(F.sum("n").alias("f")).where(F.col("f") >= least))
    return counts, windows.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST,
                 kept: int = KEPT_PER_LANGUAGE, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``kept`` best phrases of two words or more.

    ``longest`` is two or more. ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts at
    the cut that makes for the lowest score, 2,000,000 a / (l + r), and ``n``
    the number of words of the language.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "phrases")
    counts, totals = phrase_counts(documents, path, least, longest, text, lang)
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    # One row for each place where a phrase can be cut, walked along the stream of its
    # beginnings for l, then along the stream of its endings for r.
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), cut).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    cuts = cuts.join(firsts.hint("merge"), ["lang", "first"]).join(rests.hint("merge"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000BD) div cast(l + r as decimal(20, 0))")
    lowest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))

    # The most frequent phrase around another one is one word longer, before or after.
    longer = counts.where("words > 2")
    around = (longer.select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), "f")
              .unionByName(longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - words)").alias("phrase"), "f"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    covered = F.expr(f"100BD * longer >= {COVERED_PERCENT}BD * a")
    own = lowest.join(around.hint("merge"), ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
