"""Event paths against a brute-force great-circle sum, across index buckets."""

from __future__ import annotations

import math
import random

import pytest

from eventlake.plans.geo import EARTH_RADIUS_KM, event_location_paths

SCHEMA = "EVENT_ID string, LOCATION_INDEX string, LATITUDE string, LONGITUDE string"


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlon = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("bucket", [2, 3, 1024])
def test_paths_match_brute_force(spark, bucket):
    rnd = random.Random(9)
    rows = []
    for event in range(1, 6):
        for idx in rnd.sample(range(1, 40), 12):
            rows.append((str(event), str(idx), f"{rnd.uniform(30, 40):.4f}", f"{rnd.uniform(-100, -90):.4f}"))
    # Odd rows: a repeated point, placeholder and impossible coordinates, blank ids.
    rows += [rows[0], ("1", "50", "0", "0"), ("1", "51", "999.0", "10"), (None, "1", "1", "1"),
             ("2", " ", "1", "1"), ("3", "60", "n/a", "1")]
    got = {r.event_id: r for r in event_location_paths(spark.createDataFrame(rows, SCHEMA), bucket).collect()}
    points = {}
    for e, i, la, lo in rows:
        try:
            e_i, i_i, la_f, lo_f = int(e), int(i), float(la), float(lo)
        except (TypeError, ValueError):
            continue
        if (la_f == 0 and lo_f == 0) or not (-90 <= la_f <= 90 and -180 <= lo_f <= 180):
            continue
        points.setdefault(e_i, {})[i_i] = (la_f, lo_f)
    assert set(got) == set(points)
    for e, pts in points.items():
        seq = [pts[i] for i in sorted(pts)]
        expected = sum(_km(a, b) for a, b in zip(seq, seq[1:]))
        assert got[e].points == len(seq)
        assert got[e].path_km == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_event_ids_beyond_32_bits_keep_their_path(spark):
    points = [("3000000000", str(i), str(40 + i), "-90") for i in range(2)]
    raw = spark.createDataFrame(points, "EVENT_ID string, LOCATION_INDEX string, LATITUDE string, LONGITUDE string")
    assert [r.event_id for r in event_location_paths(raw).collect()] == [3_000_000_000]
