"""Phrase search, term counts and near-copy groups on built narratives."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from eventlake.plans import narratives
from eventlake.plans.narratives import narrative_phrase_search, narrative_term_counts, similar_narrative_groups

SCHEMA = ("event_id long, state string, event_type string, begin_date_time timestamp_ntz, "
          "event_narrative string, episode_narrative string")


def test_phrase_search_ignores_case_and_spacing(spark):
    rows = [(1, "TX", "Hail", None, "Reports of QUARTER\r\nsized  hail near town.", None),
            (2, "TX", "Hail", None, None, "quarter sized hail fell"),
            (3, "TX", "Hail", None, "quarter-sized hail", "quarter sized"),
            (4, "TX", "Hail", None, None, None)]
    got = {r.event_id: (r.in_event, r.in_episode)
           for r in narrative_phrase_search(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (True, False), 2: (False, True)}


def test_term_counts_rank_by_count_then_term(spark):
    rows = [(1, "TX", "hail", None, "Hail hail HAIL ab abc, abc; zeta éclair", None),
            (2, "TX", "Hail", None, "zeta 123 éclair", None)]
    got = [(r.event_type, r.rank, r.term, r.occurrences)
           for r in narrative_term_counts(spark.createDataFrame(rows, SCHEMA), k=3).orderBy("rank").collect()]
    assert got == [("HAIL", 1, "hail", 3), ("HAIL", 2, "abc", 2), ("HAIL", 3, "zeta", 2)]


def test_near_copies_group_without_pairs(spark):
    base = "strong winds brought down trees and power lines across the northern part of the county"
    rows = [(1, "TX", "Wind", None, base, None),
            (2, "TX", "Wind", None, base + ".", None),
            (3, "TX", "Wind", None, base.upper(), None),
            (4, "TX", "Wind", None, "heavy rain flooded several roads near the river during the evening", None)]
    got = {r.event_id: (r.group_id, r.group_size)
           for r in similar_narrative_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == (1, got[1][1]) and got[3] == (1, got[1][1]) and got[1][1] >= 2
    assert 4 not in got


def test_texts_that_are_half_alike_stay_apart(spark):
    start = "strong winds brought down trees and power lines across the northern part of the county "
    rows = [(1, "TX", "Wind", None, start + "before dawn while a second storm stayed well to the south of town", None),
            (2, "TX", "Wind", None, start + "and a barn lost its roof near the lake late in the evening hours", None),
            (3, "TX", "Wind", None, "", None), (4, "TX", "Wind", None, " ", None)]
    got = {r.event_id: r.group_id for r in similar_narrative_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {3: 3, 4: 3}


def test_near_copies_are_found_behind_an_unlike_text_of_their_band(spark, monkeypatch):
    monkeypatch.setattr(narratives, "_bands", lambda shingles: F.array(F.lit(1).cast("long")))
    words = [f"word{i}" for i in range(60)]
    # 2 and 4 are alike only by way of 3.
    rows = [(1, "TX", "Wind", None, "heavy rain flooded several roads near the river during the evening", None),
            *((2 + i, "TX", "Wind", None, " ".join(words[4 * i:4 * i + 48]), None) for i in range(3))]
    got = {r.event_id: r.group_id for r in similar_narrative_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: 2, 3: 2, 4: 2}


def test_long_narratives_take_time_in_proportion_to_their_words(spark):
    words = [f"word{i}" for i in range(40_000)]
    events = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-9])), (3, "hail")],
                                   "event_id long, event_narrative string")
    start = time.monotonic()
    groups = similar_narrative_groups(events).collect()
    assert sorted(map(tuple, groups)) == [(1, 1, 2), (2, 1, 2)]
    # Work that grows with the square of the words takes minutes.
    assert time.monotonic() - start < 40
