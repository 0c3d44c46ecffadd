"""Token files: documents as bit-packed ids in document order, readable at any place.

Each id takes as many bits as the vocabulary needs and no more. Ids stand in
blocks of whole documents; a block records where each of its documents
begins, and because all ids have the same width, numpy unpacks any stretch of
one at once without what comes before it. A document longer than a block is
a block of its own.

Blocks are rows of a Parquet table, so Spark's writer commits them: a task
that dies leaves nothing behind, and the files can lie in any store that
Spark reaches. ``shard`` and ``block`` number the blocks in document order;
``before`` counts the ids of the shard's earlier blocks.

A NULL or empty text has no ids beside its end mark. Rows with equal ids
stand next to each other, and an empty table gives an empty one.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.versions import new_work_dir
from eventlake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2

BLOCK_IDS = 1 << 17
BLOCKS = """shard int, block long, before long, width int, n_ids long, packed binary,
            documents array<struct<key: long, start: long, n_tokens: long>>"""

# Distinct white-space-separated pieces whose ids a Python worker remembers.
REMEMBERED_PIECES = 600_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, highest bit first, one after another."""
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return np.packbits(bits).tobytes()


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, reading only the bytes that hold them."""
    first, last = start * width, (start + count) * width
    held = np.frombuffer(packed, np.uint8, count=(last + 7) // 8 - first // 8, offset=first // 8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(held)[first % 8:][:last - first].reshape(count, width)
    return np.packbits(bits, axis=1).view(">u4").ravel().astype("<u4")


class PieceEncoder:
    """The ``tokenizers`` library behind a memory of pieces that it has encoded.

    No word or special token of the vocabulary reaches across white space, so
    a text's ids are those of its pieces in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        # Whether a token is the last of its word.
        self.ends_word = np.zeros(1 << self.width, bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.ids: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}

    def _learn_words(self, words: list[str]) -> None:
        """Encode lower-case words as one text, and cut its ids where words end."""
        text = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(text.ids, "<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        ids = ids.tobytes()
        self.words.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends[:-1]], ends, strict=True))

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces not met before.

        Western European letters, alone or before ASCII marks, are one word
        to the tokenizer and the marks another, so many such pieces are
        encoded at once. All others are encoded each for itself.
        """
        plain, others = [], []
        for piece in pieces:
            text = piece.decode("utf-8", "replace")
            word = text.rstrip(string.punctuation)
            if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
                plain.append((piece, word.lower(), text[len(word):]))
            else:
                others.append((piece, text))
        if new := {w for _, *parts in plain for w in parts if w not in self.words}:
            self._learn_words(list(new))
        self.ids.update((piece, self.words[word] + self.words[marks]) for piece, word, marks in plain)
        encoded = self.tokenizer.encode_batch_fast([t for _, t in others], add_special_tokens=False)
        self.ids.update((p, np.array(e.ids, "<u4").tobytes()) for (p, _), e in zip(others, encoded, strict=True))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [(t or b"").split() for t in texts]
        if len(self.ids) > REMEMBERED_PIECES:
            self.ids.clear()
        if len(self.words) > REMEMBERED_PIECES:
            self.words = {"": b""}
        found = [list(map(self.ids.get, pieces)) for pieces in split]
        self._learn(list({p for pieces, ids in zip(split, found, strict=True) if None in ids
                          for p, i in zip(pieces, ids, strict=True) if i is None}))
        return [b"".join([self.ids[p] if i is None else i for p, i in zip(pieces, ids, strict=True)] if None in ids else ids)
                for pieces, ids in zip(split, found, strict=True)]


@lru_cache(maxsize=1)
def load_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, shard, number = load_encoder(path), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    held: list[bytes] = []
    documents: list[dict] = []
    before = start = 0

    def block() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        columns = [[shard], [number], [before], [encoder.width], [len(ids)], [pack(ids, encoder.width)], [documents]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, BLOCK_TYPES, strict=True)], names=BLOCK_NAMES)

    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            keys, texts = (c.to_pylist() for c in batch.slice(low, 500).columns)
            for key, ids in zip(keys, encoder.encode(texts), strict=True):
                ids += end
                if start and start + len(ids) // 4 > BLOCK_IDS:
                    yield block()
                    held, documents, before, start, number = [], [], before + start, 0, number + 1
                documents.append({"key": key, "start": start, "n_tokens": len(ids) // 4})
                held.append(ids)
                start += len(ids) // 4
    if documents:
        yield block()


BLOCK_NAMES = ["shard", "block", "before", "width", "n_ids", "packed", "documents"]
BLOCK_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(),
               pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]))]


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the blocks to the new folder ``folder``.

    The texts are dealt out by ranges of the key before they are encoded, so
    they are encoded once, and each range is written by the task that holds it.
    """
    ranges = (documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
              .repartitionByRange("key").sortWithinPartitions("key"))
    ranges.mapInArrow(lambda batches: _blocks(batches, vocabulary, end_id), BLOCKS).write.parquet(folder)


def document_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int, np.ndarray]]:
    """(document entry, its block's start in the corpus, its ids) for rows of (start, width, packed, documents)."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            start, width, packed, documents = (v.as_py() for v in row)
            for d in documents:
                yield d, start, unpack(packed, width, d["start"], d["n_tokens"])


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document in a token-file folder, from the stored ids.

    ``start`` counts the ids of all documents before it. Blocks are read where
    they lie: only the shards' sizes are summed up and sent to all tasks, one
    number for each task that wrote.
    """
    blocks = spark.read.parquet(folder)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("shard_start")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d["key"], start + d["start"], d["n_tokens"], zlib.crc32(ids.tobytes()))
                    for d, start, ids in document_tokens([batch])]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["key", "start", "n_tokens", "ids_crc32"])

    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("shard_start") + F.col("before")).alias("start"), "width", "packed", "documents")
            .mapInArrow(digest, "key long, start long, n_tokens long, ids_crc32 long"))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token files and report each one's place, length and checksum from them."""
    folder = new_work_dir(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_index(spark, folder).withColumnRenamed("key", "doc_id")
