"""Byte-pair encoding by automaton: merges compiled once, words encoded by table look-ups.

A byte-pair tokenizer splits a word by applying its merges in order. The
same splits are the paths of an automaton over tokens, built from one state
with an arc for every symbol by adding the merges one after another: the
merge of ``a`` and ``b`` sends all arcs of ``a`` to a new state, a copy of
their old target without its arc of ``b``, and gives every state with an
arc of ``a`` an arc for the merged token. What is left in the end are
exactly the token sequences that the merges produce, one path per word.

A state differs from the one it was copied from by one missing arc, so the
merges themselves, looked up by pair, hold all states: 49,000 merges need no
tables of 49,000 arcs each. Words are read one symbol at a time. The
automaton over symbols that this needs has a state for every set of token
paths still open after a prefix and the token that ended there; its
transitions are worked out when first met and looked up from then on.

Encoding equals that of the ``tokenizers`` library without added special
tokens, for files with the same parts as the published ``word_bpe``
vocabulary: NFC, lower case, a split pattern, byte-level symbols and a
word-end suffix. Special tokens written out in a text become their ids.
"""

from __future__ import annotations

import gc
import json
import os
import string
import unicodedata
from array import array
from collections.abc import Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventlake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

SYMBOLS, WORD_END, TOKEN = 512, 256, -1

# How many distinct white-space-separated pieces, and transitions, a Python
# worker remembers before it starts afresh. Only speed depends on them.
REMEMBERED_PIECES = 150_000
REMEMBERED_TRANSITIONS = 250_000
# Digests leave no ids in memory, which gives room to remember more.
DIGEST_MEMORY = 400_000, 600_000


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class MergeAutomaton:
    """The token automaton of an ordered list of merges, and the words it reads.

    Symbols are numbers: a byte within a word, or ``WORD_END`` more for the last one.
    """

    def __init__(self, symbols: dict[int, int], merges: list[tuple[int, int, int]],
                 remembered: int = REMEMBERED_TRANSITIONS):
        """``symbols``: the token of each symbol; ``merges``: (left, right, merged) tokens in order."""
        self.remembered = remembered
        self.born = dict.fromkeys(symbols.values(), 0)
        self.target = dict.fromkeys(symbols.values(), 0)
        # Of merged tokens: the first part, and the state their arcs led to at first.
        self.first: dict[int, int] = {}
        self.led_to = dict.fromkeys(symbols.values(), 0)
        # The state that each merge made, and the token whose arcs it redirected.
        self.made: dict[tuple[int, int], int] = {}
        self.redirected = [-1]
        self.spelling = {token: (symbol,) for symbol, token in symbols.items()}
        for left, right, merged in merges:
            self._add_merge(left, right, merged)
        self.starts: dict[int, dict] = {}
        for token, spelled in self.spelling.items():
            node = self.starts
            for s in spelled:
                node = node.setdefault(s, {})
            node[TOKEN] = token
        self.length = {token: len(spelled) for token, spelled in self.spelling.items()}
        self._forget()

    def _add_merge(self, a: int, b: int, merged: int) -> None:
        if merged in self.born:
            raise ValueError(f"token {merged} comes from two merges")
        state = len(self.redirected)
        after = self.target[b]
        self.first[merged] = a if self.has_arc(self.target[a], b) else -1
        self.born[merged], self.target[merged], self.led_to[merged] = state, after, after
        self.made[a, b] = self.target[a] = state
        self.redirected.append(a)
        self.spelling[merged] = self.spelling[a] + self.spelling[b]

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``.

        It may not if the state, or one it was copied from, lost that arc. A
        merged token got its arcs where its first part had one at that time.
        """
        latest = len(self.redirected)
        while token >= 0:
            s = state
            while s:
                owner = self.redirected[s]
                if self.made.get((owner, token), latest + 1) <= min(s, latest):
                    return False
                s = self.led_to[owner]
            if not self.born[token]:
                return True
            latest, token = self.born[token], self.first[token]
        return False

    def _forget(self) -> None:
        self.open_paths: list[tuple] = [((self.starts, 0),)]
        self.ended = array("i", [-1])
        self.numbers: dict[tuple, int] = {}
        self.steps: dict[int, int] = {}

    def _step(self, at: int, symbol: int) -> int:
        """The state after ``symbol``; ``ended`` has the token that ends there on the one path that stays whole."""
        paths, ended = [], -1
        for node, state in self.open_paths[at // SYMBOLS]:
            if (deeper := node.get(symbol)) is not None:
                paths.append((deeper, state))
                if ended < 0 and (token := deeper.get(TOKEN, -1)) >= 0 and self.has_arc(state, token):
                    ended = token
        if symbol >= WORD_END:
            paths = []
        elif ended >= 0:
            paths.append((self.starts, self.target[ended]))
        key = ended, *[part for node, state in paths for part in (id(node), state)]
        if (number := self.numbers.get(key)) is None:
            number = self.numbers[key] = len(self.open_paths) * SYMBOLS
            self.open_paths.append(tuple(paths))
            self.ended.append(ended)
        self.steps[at + symbol] = number
        return number

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        if len(self.steps) > self.remembered:
            self._forget()
        at, passed, known = 0, [], self.steps.get
        for byte in word[:-1]:
            at = known(at + byte) or self._step(at, byte)
            passed.append(at)
        last = word[-1] + WORD_END
        passed.append(known(at + last) or self._step(at, last))
        out, i = [], len(word)
        while i:
            out.append(token := self.ended[passed[i - 1] // SYMBOLS])
            i -= self.length[token]
        return out[::-1]


class WordTokenizer:
    """A tokenizer file compiled to an automaton; encodes texts piece by piece."""

    def __init__(self, path: str, pieces: int = REMEMBERED_PIECES, transitions: int = REMEMBERED_TRANSITIONS):
        self.remembered = pieces
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t.encode() for t, i in (ids | self.special).items()}
        self.numerals = {i: str(i).encode() for i in self.labels}
        symbols = {b + end: ids[s + mark] for b, s in enumerate(byte_symbols())
                   for end, mark in ((0, ""), (WORD_END, suffix))}
        self.automaton = MergeAutomaton(symbols, [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]],
                                        transitions)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known_words: dict[str, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        if (ids := self.known_words.get(word)) is None:
            ids = self.known_words[word] = array("i", self.automaton.encode(word.encode())).tobytes()
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a text without white space inside words to keep, as 32-bit integers.

        Western European letters, alone or before ASCII marks, are one word
        and the marks another; all else is normalised and split first.
        """
        word = piece.rstrip(string.punctuation)
        if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
            ids = self.encode_word(word.lower())
            return ids + self.encode_word(piece[len(word):]) if len(word) < len(piece) else ids
        out = []
        for part in self.specials.split(piece):
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            # Each character is lowered by itself: a final sigma stays an ordinary one.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += map(self.encode_word, self.words.findall(plain))
        return b"".join(out)

    def decode(self, ids: Sequence[int]) -> bytes:
        """The labels of the arcs in UTF-8, one space between them."""
        return b" ".join(map(self.labels.__getitem__, ids))

    def written(self, ids: Sequence[int]) -> bytes:
        """The ids as decimal numbers, one space between them."""
        return b" ".join(map(self.numerals.__getitem__, ids))

    def encode_text(self, text: bytes | None) -> bytes:
        """The ids of a whole text, as 32-bit integers.

        No word or special token reaches across ASCII white space, so they
        are those of the pieces between it in a row.
        """
        for memory in (self.pieces, self.known_words):
            if len(memory) > self.remembered:
                memory.clear()
        pieces, known = (text or b"").split(), self.pieces
        for piece in pieces:
            if piece not in known:
                known[piece] = self.encode_piece(piece.decode("utf-8", "replace"))
        return b"".join(map(known.__getitem__, pieces))


@lru_cache(maxsize=1)
def load_tokenizer(path: str, pieces: int = REMEMBERED_PIECES,
                   transitions: int = REMEMBERED_TRANSITIONS) -> WordTokenizer:
    """The compiled tokenizer, once per Python process.

    Its tables live as long as the process, so the garbage collector need not
    walk them again and again.
    """
    tokenizer = WordTokenizer(path, pieces, transitions)
    gc.collect()
    gc.freeze()
    return tokenizer


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids) per row; a NULL or empty text has no ids.

    Rows are encoded whole and each for itself, where they are stored.
    """
    @arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(path)
        ids = [tokenizer.encode_text(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    rows = documents.select(F.col(key), encoded(F.col(text).cast("binary")).alias("ids"))
    return rows.select(key, F.size("ids").cast("long").alias("n_tokens"), "ids")


def decoded(ids: str, path: str) -> Column:
    """The text that the ids in column ``ids`` decode to."""
    @arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(path)
        return pa.array([tokenizer.decode(r.as_py() or ()).decode() for r in rows], pa.string())

    return texts(F.col(ids))


def encoding_digests(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) per row, without moving ids or texts out of the worker.

    The digests are those of the decimal ids joined by spaces and of the
    decoded text.
    """
    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(path, *DIGEST_MEMORY)
        rows = []
        for t in texts:
            ids = memoryview(tokenizer.encode_text(t.as_py())).cast("i").tolist()
            rows.append((len(ids), sha256(tokenizer.written(ids)).hexdigest(), sha256(tokenizer.decode(ids)).hexdigest()))
        n, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col(key), digests(F.col(text).cast("binary")).alias("d")).select(key, "d.*")


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text decoded from them."""
    return encoding_digests(read_table(spark, root, "documents"), vocabulary_path())
