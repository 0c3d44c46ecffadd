"""Operators that compare texts or vectors with one another, against brute force on small rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlake.llm import mixing, nearest, passages, repeats, simhash


def invented_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def copies():
    """Invented texts with exact copies, edited copies, blanks and repeats inside a text."""
    rng = random.Random(7)
    texts = [invented_text(rng, 200) for _ in range(40)]
    for i in range(30):
        words = texts[i % 10].split()
        for _ in range(i % 4):
            words[rng.randrange(200)] = "edited"
        texts.append(" ".join(words))
    return list(enumerate([*texts, None, "", "a" * 700, "ab" * 200, "a" * 99, "a" * 100, "three words only"]))


def plain_simhash(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_within(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_near_copies_equal_all_pairs(spark, copies, distance):
    documents = spark.createDataFrame(copies, "doc_id long, text string")
    prints = {i: plain_simhash(t) for i, t in copies}
    expected = groups_within(prints, distance)
    found = simhash.near_copy_groups(documents, distance=distance).collect()
    assert {r.doc_id: (r["print"] % (1 << 64), r.component) for r in found} == {
        i: (prints[i], expected[i]) for i in prints}


def test_one_of_each_group_stays_with_all_columns(spark, copies):
    documents = spark.createDataFrame(copies, "doc_id long, text string").withColumn("component", F.lit("clash"))
    kept = simhash.one_of_each_group(documents)
    groups = groups_within({i: plain_simhash(t) for i, t in copies}, 4)
    assert {r.doc_id for r in kept.collect()} == set(groups.values()) and kept.columns == documents.columns
    assert simhash.one_of_each_group(documents.where("false")).count() == 0


def test_removed_bytes_equal_a_set_of_all_windows(spark, copies):
    seen, expected = set(), {}
    for i, text in copies:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - repeats.LENGTH + 1):
            window = data[p:p + repeats.LENGTH]
            if window in seen:
                gone[p:p + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(window)
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (sha256(left).hexdigest(), sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone)))
    found = repeats.without_repeats(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.doc_id: (sha256(r.kept).hexdigest(), len(r.spans)) for r in found} == expected


def test_texts_longer_than_a_block_are_matched_across_its_edge(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 300)
    rng = random.Random(3)
    texts = [(1, 0, invented_text(rng, 400).encode())]
    parts = [tuple(c) for c in zip(*repeats.stretches(texts), strict=True)]
    assert sum(p[4] for p in parts) == len(texts[0][2]) - repeats.LENGTH + 1


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        passage = invented_text(rng, 70)
        for copy in (2 * i, 2 * i + 1):
            before, after = invented_text(rng, rng.randint(0, 90)), invented_text(rng, 90)
            rows.append((copy, f"{before} {passage} {after}"))
    rows += [(1000 + i, invented_text(rng, 150)) for i in range(50)] + [(2000, None), (2001, ""), (2002, "a b")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found}) >= 114 and max(r.doc_id for r in found) < 120
    assert all(r.n_removed == 0 for r in found if r.doc_id == r.first_doc_id)


def test_passages_with_an_edited_end_are_linked(spark):
    rng = random.Random(13)
    pairs = []
    for i in range(40):
        line = invented_text(rng, 46).split()
        pairs += [(2 * i, " ".join(line)), (2 * i + 1, " ".join([*line[:45], "changed"]))]
    found = passages.repeated_passages(spark.createDataFrame(pairs, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found}) >= 76


def test_passages_are_found_whatever_their_line_breaks(spark):
    rng = random.Random(23)
    rows = []
    for i in range(40):
        passage = invented_text(rng, 24).split()
        for copy, width in ((2 * i, 3), (2 * i + 1, 4)):
            lines = "\n".join(" ".join(passage[k:k + width]) for k in range(0, 24, width))
            rows.append((copy, f"{invented_text(rng, 30)} {lines} {invented_text(rng, 30)}"))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.words, r.n_removed) for r in found) == [
        (i, 30, 24, 24 * (i % 2)) for i in range(80)]


def test_paragraphs_with_an_edited_middle_are_found(spark):
    rng = random.Random(29)
    rows = []
    for i in range(40):
        line = invented_text(rng, 50).split()
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join([*line[:25], "changed", *line[26:]]))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.words) for r in found) == [(i, 0, 49) for i in range(80)]


def test_neighbouring_passages_keep_each_source(spark):
    rng = random.Random(31)
    one, two = invented_text(rng, 30), invented_text(rng, 40)
    rows = [(1, one), (2, two), (3, f"{one} {two}"), (4, " ".join(["same"] * 100))]
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(p) for p in found[3].parts] == [(0, 30, 1, 0), (30, 40, 2, 0)]
    assert (found[3].words, found[3].n_removed, found[4].words, found[4].n_removed) == (70, 70, 100, 88)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(17)
    rows = [(i, rng.choice(["a", "b", "c", "é", None]), " ".join(["w"] * rng.randint(0, 60))) for i in range(4000)]
    rows += [(5000 + i, "tiny", "only few words") for i in range(3)] + [(6000, "void", None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = mixing.document_sizes(documents)
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    total = sum(len((t or "").split()) for _, _, t in rows)
    assert sum(r.target for r in targets.values()) == pytest.approx(total)
    assert targets["tiny"].target == 3 * targets["tiny"].source_size and targets["void"].target == 0
    open_sources = {"a": 5, "b": 2, "c": 1, "é": 1, None: 5}
    shares = [targets[s].target / w for s, w in open_sources.items() if targets[s].target < 3 * targets[s].source_size]
    assert max(shares) == pytest.approx(min(shares))
    taken = {}
    for r in mixing.mix_documents(documents).collect():
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    assert all(abs(taken.get(s, 0) - r.target) <= 30 for s, r in targets.items())
    assert mixing.mix_documents(documents.where("false")).count() == 0


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(19)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(300)]
    rows += [(400, None), (500, [float("nan"), 1.0, 1.0, 1.0]), (600, []), (700, [1.0, 2.0]), (800, [1e18, -1e18, 1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows if v and not np.isnan(v).any()}
    limit = (1 << 63) - 1

    def score(a, b):
        return max(-limit, min(limit, sum(x * y for x, y in zip(whole[a], whole[b], strict=True))))

    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        others = sorted((-score(q, i), i) for i in whole if i != q and len(whole[i]) == len(whole[q]))
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(others[:10], 1)}
    found = nearest.top_k(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert {tuple(r) for r in found} == expected
