"""Quality rules kept as a ledger: measure once, judge by policy as often as wanted.

``rule_ledger`` evaluates every rule on every text a single time and stores
one failure bit per rule beside the measurements. A policy is a named set
of rules; applying one, or asking what each of its rules changes, is then
bit arithmetic on the ledger and never reads a text again.

Letters of all scripts count. Chinese, Japanese, Thai and other scripts put no
spaces between words: rules on word length don't apply to texts mostly in
them, and rules that ask how many words there are take two such characters as one.

A text that is NULL, empty or only white space has no words: its
measurements are 0 and it fails ``few_words``. Texts of any length are
measured whole, each row for itself, so repeated rows get equal results
and an empty table gives an empty ledger.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from eventlake.sources.tables import read_table

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\f"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER + UPPER.lower()
ASCII = bytes(range(128))
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
                      "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stuttered", "n_bangs", "n_letters", "n_capitals", "n_unspaced")

COUNTED_WORDS = "greatest(n_words, n_unspaced div 2)"
SPACED = "2 * n_unspaced <= word_chars"

# Each rule fails a text when its condition holds. Comparisons are between
# whole numbers, so a text on the limit is judged alike everywhere.
RULES = {
    "few_words": f"{COUNTED_WORDS} < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": f"100 * n_symbols > 10 * {COUNTED_WORDS}",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "stuttering": "100 * n_stuttered > 25 * n_words",
    "exclamations": f"100 * n_bangs > 30 * {COUNTED_WORDS}",
    "capitals": "100 * n_capitals > 60 * n_letters",
    "short_words": f"word_chars < 2 * n_words AND {SPACED}",
    "long_words": f"word_chars > 20 * n_words AND {SPACED}",
    "few_spaced_words": "n_words < 10",
}
BIT = {rule: 1 << i for i, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return reduce(int.__or__, (BIT[r] for r in self.rules), 0)


# The base takes words as white space divides them, whatever the script.
BASE = Policy("base", ("few_spaced_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(r for r in RULES if r != "few_spaced_words"))
STRICT = Policy("strict-1", tuple(RULES))


def _words_in_repeated_windows(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    key, kinds = ids[:n], len(number)
    for offset in range(1, WINDOW):
        if kinds * len(number) >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            kinds = int(key.max()) + 1
        key, kinds = key * len(number) + ids[offset:offset + n], kinds * len(number)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    starts[repeated] += 1
    np.subtract.at(starts, repeated + WINDOW, 1)
    return int((np.cumsum(starts)[:-1] > 0).sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one UTF-8 text; words are runs of anything but the six ASCII spaces."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    beyond = joined.translate(None, ASCII).decode("utf-8", "replace")
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _words_in_repeated_windows(words),
        sum(map(bytes.__eq__, words, words[1:])),
        joined.count(b"!"),
        len(joined) - len(joined.translate(None, LETTERS)) + sum(map(str.isalpha, beyond)),
        len(joined) - len(joined.translate(None, UPPER)) + sum(map(str.isupper, beyond)),
        len(UNSPACED.findall(beyond)),
    )


@arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(MEASURES))


def failure_bits() -> Column:
    """One long with a bit per failed rule, from the measurement columns."""
    return reduce(Column.bitwiseOR, (
        F.when(F.expr(condition), F.lit(BIT[rule])).otherwise(F.lit(0)).cast("long")
        for rule, condition in RULES.items()))


def rule_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, measurements, failures) for every row of ``documents``; other columns are not read."""
    measured = documents.select(F.col(key), measures(F.col(text).cast("binary")).alias("measured"))
    return measured.select(key, "measured.*").withColumn("failures", failure_bits())


def passes(policy: Policy) -> Column:
    """Whether a ledger row is kept under ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    ``only`` is what dropping the rule from the policy would let back in. An
    empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = ledger.agg(*(
        F.struct(F.count_if(failed.bitwiseAND(F.lit(BIT[r])) != 0).alias("failed"),
                 F.count_if(failed == BIT[r]).alias("only")).alias(r) for r in policy.rules))
    return counts.select(F.explode(F.array(*(
        F.struct(F.lit(policy.version).alias("policy"), F.lit(r).alias("rule"), f"{r}.failed", f"{r}.only")
        for r in policy.rules))).alias("row")).select("row.*")


def keep_good_documents(documents: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The rows of ``documents`` that pass ``policy``, with all their columns, unshuffled."""
    measured = documents.select(F.struct("*").alias("row"),
                                measures(F.col(text).cast("binary")).alias("measured"))
    judged = measured.select("row", "measured.*").withColumn("failures", failure_bits())
    return judged.where(passes(policy)).select("row.*")


def quality_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measurements, failed rules, and whether it passes the base and the standard policy."""
    ledger = rule_ledger(read_table(spark, root, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"), "failures")
