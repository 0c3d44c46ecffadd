"""Collocations, overlap groups and hard negatives against brute-force versions, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import floor, isfinite

from eventlake.llm import minhash, phrases
from eventlake.llm.negatives import hard_negatives

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
DOCUMENTS = "doc_id long, text string, lang string, rank string, n int, path string"
ODD_TEXTS = [None, "", "  \t\n", "one", "One  two", "É É É. é é", "a b c " * 40_000]


def _documents(spark, texts):
    """(text, language) pairs as documents, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", 7, None) for i, (t, lang) in enumerate(texts)], DOCUMENTS)


def _expected_phrases(texts, least, longest, kept):
    counts, totals = Counter(), Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    longer = Counter()
    for (lang, *words), a in candidates.items():
        for m in range(2, len(words)):
            for i in range(len(words) - m + 1):
                inner = (lang, *words[i:i + m])
                longer[inner] = max(longer[inner], a)
    found = defaultdict(list)
    for phrase, a in candidates.items():
        if 100 * longer[phrase] < 80 * a:
            lang, words = phrase[0], phrase[1:]
            score, _, left, right = min(
                (2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k,
                 counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words)))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:kept], 1))


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    common = ["storm surge warning", "New York city hall", "the", "of", "rain", "Ünwetter", "x.y", "hail,"]
    texts = [(" ".join(rng.choices(common, k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(300)]
    texts += [(t, "en") for t in ODD_TEXTS]
    for longest in (2, 4):
        found = phrases.collocations(_documents(spark, texts), least=20, longest=longest, kept=15)
        assert sorted(map(tuple, found.collect())) == _expected_phrases(texts, 20, longest, 15)


def test_collocations_of_no_documents(spark):
    assert phrases.collocations(_documents(spark, [])).collect() == []
    assert phrases.collocations(_documents(spark, [(None, None)])).collect() == []


def _expected_groups(texts, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return sorted((i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True)))


def _edited_copies(seed, copies):
    """Chains of copies, each with a few more words changed; many lie close to the limit."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [str(rng.randrange(5000)) for _ in range(rng.choice([8, 9, 20, 120, 400]))]
        for _ in range(copies):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = str(rng.randrange(5000))
    return texts


def test_overlap_groups_equal_all_pairs(spark):
    texts = _edited_copies(1, 12) + ODD_TEXTS + ["Seven words make up this short text", "seven WORDS make\nup this short text"]
    found = minhash.overlap_groups(_documents(spark, [(t, "en") for t in texts]))
    assert sorted(map(tuple, found.collect())) == _expected_groups(texts, 85)


def test_large_buckets_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 500)
    texts = _edited_copies(2, 20)
    found = minhash.overlap_groups(_documents(spark, [(t, "en") for t in texts]))
    assert sorted(map(tuple, found.collect())) == _expected_groups(texts, 85)


def test_overlap_groups_of_null_and_repeated_ids(spark):
    assert minhash.overlap_groups(_documents(spark, [])).collect() == []
    rows = [(None, "a b c d"), (2, "a b c d"), (2, "a b c d"), (3, "a b c d"), (4, None), (4, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, minhash.overlap_groups(docs).collect()), key=str)
    assert found == sorted([(None, 2, None), (2, 2, 2), (2, 2, 2), (3, 2, 2), (4, 0, 4), (4, 1, 4)], key=str)
    assert sorted(r.doc_id for r in minhash.one_of_each_group(docs).collect()) == [2, 2, 4, 4]


VECTORS = "vec_id long, embedding array<float>, label int, rank int, score string, anchor string"


def _expected_negatives(rows, step):
    usable = [(i, label, [floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and v and all(x is not None and isfinite(x) for x in v)]
    out = []
    for anchor, label, v in usable:
        if anchor % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, other, w in usable
                        if i != anchor and len(w) == len(v))
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out += [(anchor, positive_id, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(out)


def _vectors(count, spread):
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(19)] for _ in range(4)]
    rows = []
    for i in range(count):
        label = rng.randrange(4)
        rows.append((i, [float(round(c + rng.gauss(0, spread), 2)) for c in centres[label]], label))
    copies = [(count + i, rows[3][1], rows[3][2] + i % 2) for i in range(60)]
    odd = [(None, [1.0] * 19, 1), (7000, None, 1), (7001, [], 1), (7002, [float("nan")] * 19, 1), (7003, [None] * 19, 1),
           (7010, [1.0] * 19, None), (7020, [2.0, 3.0], 1), (7021, [2.0, 2.0], 1), (7022, [1.0, 1.0], 2),
           (7030, [0.0] * 19, 2)]
    return rows + copies + odd


def _exact(rows):
    """Components as 32-bit floats hold them."""
    import numpy as np
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label)
            for i, v, label in rows]


def test_hard_negatives_equal_a_full_search(spark):
    # Scores of the second table need more than the 53 bits of double precision.
    for rows in (_vectors(700, 0.4), _vectors(40, 1e6)):
        table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], VECTORS)
        found = hard_negatives(table, table.vec_id % 10 == 0)
        assert sorted(map(tuple, found.collect())) == _expected_negatives(_exact(rows), 10)


def test_hard_negatives_of_no_vectors(spark):
    table = spark.createDataFrame([], VECTORS)
    assert hard_negatives(table, table.vec_id % 10 == 0).collect() == []
