"""Secrets in texts: known patterns, and formats learnt from what they find.

Three patterns find credentials that give themselves away by a name beside
them, a fixed beginning or a long run of hexadecimal digits. Their finds are
labelled examples of what credentials look like here. From a bounded sample
of each kind an automaton is inferred, unless there are too few to tell states apart: the examples form a tree of
prefixes, and states whose endings and next characters are statistically
alike are merged, until the automaton says how likely any string is in that
format. Every other credential-like string of a text is then scored, and
added if it fits a format as well as nearly all of the examples do.

A NULL or empty text has no secrets. Where no pattern finds anything there is
nothing to learn from, and the patterns' finds are all there is. Texts are
read whole, each for itself; repeated rows give equal results.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from hashlib import sha256
from math import log, log2, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventlake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Holds every access and hex match, and what is scored beside them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")

# At most this many examples of a kind, each no longer than this, are learnt from.
EXAMPLES = 3000
EXAMPLE_LENGTH = 200
# How sure the statistics must be that two states differ, and the share of
# examples that may score below the threshold for a fit.
DOUBT = 0.01
OUTLIERS = 0.02
# With fewer examples the bound on the difference of two shares is 1 or more, and all states would seem alike.
LEAST_EXAMPLES = int(2 * log(2 / DOUBT)) + 1
# Hash buckets per kind when choosing its examples.
SAMPLE_BUCKETS = 64
MASK = "[secret]"


def character_class(c: str) -> str:
    """Digits, hexadecimal letters and other letters count as one character each, by case."""
    if c.isdigit():
        return "0"
    if c.isalpha():
        hexadecimal, other = ("a", "g") if c.islower() else ("A", "G")
        return hexadecimal if c.lower() <= "f" else other
    return c


class _State:
    __slots__ = ("passed", "ended", "next")

    def __init__(self):
        self.passed, self.ended, self.next = 0, 0, {}

    def frequencies(self) -> Counter:
        return Counter({c: s[1] for c, s in self.next.items()}) + Counter({"": self.ended})


def _alike(a: _State, b: _State) -> bool:
    """Whether both states, and all that follow, agree within the Hoeffding bound."""
    pending = [(a, b)]
    while pending:
        a, b = pending.pop()
        bound = sqrt(0.5 * log(2 / DOUBT)) * (1 / sqrt(a.passed) + 1 / sqrt(b.passed))
        x, y = a.frequencies(), b.frequencies()
        if any(abs(x[c] / a.passed - y[c] / b.passed) > bound for c in x.keys() | y.keys()):
            return False
        pending += [(a.next[c][0], b.next[c][0]) for c in a.next.keys() & b.next.keys()]
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add the counts of ``tree`` to ``into`` and whatever follows it."""
    pending = [(into, tree)]
    while pending:
        a, b = pending.pop()
        a.passed += b.passed
        a.ended += b.ended
        for c, (after, n) in b.next.items():
            if c in a.next:
                a.next[c][1] += n
                pending.append((a.next[c][0], after))
            else:
                a.next[c] = [after, n]


@dataclass
class Format:
    """A probabilistic automaton: log-probabilities by state, and the least mean that counts as a fit."""

    states: list[dict[str, tuple[int, float]]]
    least: float = 0.0

    def likelihood(self, text: str) -> float:
        """Mean log-probability of the characters and the end of ``text``."""
        at, total = 0, 0.0
        for c in [*map(character_class, text), ""]:
            if c not in self.states[at]:
                return float("-inf")
            at, p = self.states[at][c]
            total += p
        return total / (len(text) + 1)


def infer_format(examples: list[str]) -> Format:
    """The automaton of the examples' format, by merging compatible states of their prefix tree."""
    root = _State()
    for example in examples:
        state = root
        state.passed += 1
        for c in map(character_class, example):
            step = state.next.setdefault(c, [_State(), 0])
            step[1] += 1
            state = step[0]
            state.passed += 1
        state.ended += 1
    settled = [root]
    open_steps = deque(root.next.values())
    while open_steps:
        step = open_steps.popleft()
        if any(step[0] is s for s in settled):
            continue
        if (same := next((s for s in settled if _alike(s, step[0])), None)) is not None:
            tree, step[0] = step[0], same
            _fold(same, tree)
            open_steps.extend(s for state in settled for s in state.next.values()
                              if not any(s[0] is t for t in settled))
        else:
            settled.append(step[0])
            open_steps.extend(step[0].next.values())
    number = {id(s): i for i, s in enumerate(settled)}
    found = Format([{c: (number[id(s.next[c][0])] if c else 0, log2(n / s.frequencies().total()))
                     for c, n in s.frequencies().items()} for s in settled])
    scores = sorted(map(found.likelihood, examples))
    found.least = scores[int(OUTLIERS * len(scores))]
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three patterns find, in order."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for run in CANDIDATE.finditer(text):
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
    return sorted(spans)


def secret_spans(text: str, formats: list[Format]) -> list[tuple[int, int, int]]:
    """The patterns' finds and, outside them, the candidates that fit a format."""
    known = pattern_spans(text)
    found = list(known)
    if formats:
        for run in CANDIDATE.finditer(text):
            if (MIXED.match(run[0]) and not any(a < run.end() and run.start() < b for a, _, b in known)
                    and any(f.likelihood(run[0]) >= f.least for f in formats)):
                found.append((run.start(), 3, run.end()))
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def learn_formats(documents: DataFrame, text: str = "text", examples: int = EXAMPLES) -> list[Format]:
    """A format per kind of credential, from a repeatable sample of what the patterns find in all texts."""

    @arrow_udf("array<struct<kind: int, value: string>>")
    def credentials(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            t = t.as_py() or ""
            rows.append([{"kind": kind, "value": ASSIGN.match(t, start)[2] if kind == 0 else t[start:end]}
                         for start, kind, end in pattern_spans(t) if end - start <= EXAMPLE_LENGTH])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("value", pa.string())])))

    # The first of each bucket always include the first of the kind, so a frequent kind is not one task.
    order = ["hash", "value"]
    found = (documents.select(F.explode(credentials(F.col(text))).alias("c")).select("c.*").distinct()
             .withColumn("hash", F.xxhash64("value")).withColumn("bucket", F.pmod("hash", F.lit(SAMPLE_BUCKETS)))
             .withColumn("rank", F.row_number().over(Window.partitionBy("kind", "bucket").orderBy(*order)))
             .where(F.col("rank") <= examples)
             .withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(*order)))
             .where(F.col("rank") <= examples).orderBy("kind", "rank").select("kind", "value").collect())
    by_kind: dict[int, list[str]] = {}
    for r in found:
        by_kind.setdefault(r.kind, []).append(r.value)
    return [infer_format(values) for _, values in sorted(by_kind.items()) if len(values) >= LEAST_EXAMPLES]


def find_secrets(documents: DataFrame, formats: list[Format], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_assign, n_access, n_hex, base_sha256, spans) for every row.

    ``spans`` lists kind:start:end in characters, end exclusive, in order of
    start; ``base_sha256`` is the digest of the same list without the learnt kind.
    """
    @arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            spans = secret_spans(t.as_py() or "", formats)
            base = [s for s in spans if s[1] < 3]
            rows.append((*(sum(s[1] == kind for s in base) for kind in range(3)),
                         sha256(written(base).encode()).hexdigest(), written(spans)))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select(F.col(key), scanned(F.col(text)).alias("s")).select(key, "s.*")


def mask_secrets(text: str, formats: list[Format]) -> str:
    """``text`` with each stretch of secrets replaced by a mark."""
    out, at = [], 0
    for start, _, end in secret_spans(text, formats):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the secrets in their texts masked; every row and column stays."""
    formats = learn_formats(documents, text)

    @arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if (v := t.as_py()) is None else mask_secrets(v, formats) for t in texts], pa.string())

    return documents.withColumn(text, masked(F.col(text)))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by pattern, and the place of each."""
    documents = read_table(spark, root, "documents")
    return find_secrets(documents, learn_formats(documents))
