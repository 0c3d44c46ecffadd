"""Concurrent events and return periods against brute force on small built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from eventlake.plans.marts import magnitude_return_periods
from eventlake.plans.tracks import peak_concurrent_events


def test_peak_concurrent_events(spark):
    rng = random.Random(3)
    start = datetime(2019, 12, 30)
    rows = [("tx", None, start), (None, start, start), ("OK", start, None), ("ok", start, start - timedelta(days=1))]
    for _ in range(300):
        begin = start + timedelta(hours=rng.randrange(120))
        rows.append((rng.choice(["TX", "tx", "KS"]), begin, begin + timedelta(hours=rng.randrange(-2, 40))))
    spans: dict = {}
    for state, begin, end in rows:
        if state and begin:
            spans.setdefault(state.upper(), []).append((begin, max(begin, end or begin)))
    expected = {}
    for state, seen in spans.items():
        counts = {at: sum(b <= at <= e for b, e in seen) for at, _ in seen}
        top = max(counts.values())
        expected[state] = (top, min(at for at, n in counts.items() if n == top))
    events = spark.createDataFrame(rows, "state string, begin_date_time timestamp_ntz, end_date_time timestamp_ntz")
    assert {r.state: (r.peak_events, r.peak_at) for r in peak_concurrent_events(events).collect()} == expected


def test_return_periods(spark):
    rows = [("tx", "Hail", 201005, 1.0), ("TX", "hail", 201006, 2.0), ("TX", "Hail", 201106, 2.0),
            ("TX", "Hail", 201201, 1.5), ("TX", "Hail", 201301, float("nan")), ("TX", "Hail", None, 9.0),
            ("TX", "Hail", 201401, 0.0), (None, "Hail", 201001, 1.0)]
    events = spark.createDataFrame(rows, "state string, event_type string, begin_yearmonth int, magnitude double")
    got = {(r.year, r.max_magnitude): r.return_years for r in magnitude_return_periods(events).collect()}
    assert got == {(2010, 2.0): 2.0, (2011, 2.0): 2.0, (2012, 1.5): 4 / 3}
