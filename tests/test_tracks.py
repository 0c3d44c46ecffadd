"""Outbreaks and tornado tracks against brute-force versions on built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from eventlake.plans.tracks import storm_outbreaks, tornado_track_chains

EVENT_SCHEMA = ("event_id long, episode_id long, state string, event_type string, begin_date_time timestamp_ntz, "
                "end_date_time timestamp_ntz, wfo string, cz_fips int, tor_other_wfo string, tor_other_cz_fips int")


def _brute_outbreaks(rows):
    out = []
    by_state = {}
    for r in rows:
        if r[2] is None or r[4] is None:
            continue
        by_state.setdefault(r[2].upper(), []).append(r)
    for state, evs in by_state.items():
        evs.sort(key=lambda r: (r[4], r[0]))
        current, n = None, 0
        for r in evs:
            end = max(r[4], r[5] or r[4])
            if current is None or r[4] > current[2] + timedelta(hours=6):
                if current:
                    out.append(current)
                n += 1
                current = [state, n, end, r[4], 0]
            current[2] = max(current[2], end)
            current[4] += 1
        out.append(current)
    return sorted((s, n, first, last, cnt) for s, n, last, first, cnt in out)


def test_outbreaks_match_brute_force(spark):
    rnd = random.Random(3)
    base = datetime(1999, 12, 30)
    rows = []
    for i in range(400):
        begin = base + timedelta(hours=rnd.randint(0, 24 * 30))
        end = None if i % 7 == 0 else begin + timedelta(hours=rnd.randint(-2, 10))
        state = rnd.choice(["Texas", "TEXAS", "Ohio", None])
        rows.append((i, 1, state, "Hail", begin if i % 50 else None, end, None, None, None, None))
    got = storm_outbreaks(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == _brute_outbreaks(rows)


def test_track_chains_match_union_find(spark):
    rows = [
        (1, 10, "TX", "Tornado", None, None, "AAA", 1, "bbb ", 2),
        (2, 10, "TX", "TORNADO", None, None, "BBB", 2, "CCC", 3),
        (3, 10, "TX", "tornado", None, None, "CCC", 3, None, None),
        (4, 11, "TX", "Tornado", None, None, "BBB", 2, None, None),   # other episode
        (5, 10, "TX", "Tornado", None, None, "DDD", 9, "ZZZ", 9),     # points nowhere
        (6, 10, "TX", "Hail", None, None, "EEE", 5, "AAA", 1),        # not a tornado
        (7, None, "TX", "Tornado", None, None, "AAA", 1, "BBB", 2),   # no episode
        (8, 10, "TX", "Tornado", None, None, "AAA", 1, None, None),   # shares 1's zone
    ]
    got = {r.event_id: (r.track_id, r.segments) for r in
           tornado_track_chains(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    # 1 -> 2 -> 3 link directly; 8 lies in the zone 1 lies in, but nothing points there.
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 7: (7, 1), 8: (8, 1)}
