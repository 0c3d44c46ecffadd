"""Event history, zone pairs, forecasts and corridors against brute-force versions of what they promise."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from eventlake.operators.staging import DETAILS_COLUMNS
from eventlake.plans.corridors import storm_corridor_summary
from eventlake.plans.forecast import monthly_count_forecast
from eventlake.plans.history import as_known_at, event_revision_history
from eventlake.plans.inputs import curated_events, staged_details
from eventlake.plans.zones import zones_hit_together

START = datetime(2025, 1, 1)


def test_events_can_be_shown_as_known_at_any_time(spark, sf0001, tmp_path):
    """Made-up editions: each file repeats, drops, changes or doubles the records of a few events."""
    rng = random.Random(3)
    editions = []
    for number in range(9):
        at = START + timedelta(days=number // 2)
        for event in range(1, 12):
            for _ in range(rng.choice([0, 1, 1, 2])):
                azimuth, place = rng.choice([(None, "N"), ("N", None), ("N", "N")])
                editions.append((event if event < 11 else None, f"f{number}", at, azimuth, place,
                                 rng.choice([1.0, float("nan"), None])))
    named = {"event_id", "begin_azimuth", "begin_location", "magnitude"}
    blank = staged_details(spark, sf0001).limit(0)
    rows = spark.createDataFrame(editions, "event_id long, src_file string, created_at timestamp_ntz, "
                                           "begin_azimuth string, begin_location string, magnitude double")
    rows = rows.select("*", *[F.lit(None).cast(blank.schema[c].dataType).alias(c)
                              for c, _, _ in DETAILS_COLUMNS if c not in named])
    history = event_revision_history(rows, str(tmp_path / "records")).cache()

    def record(r):
        return r.begin_azimuth, r.begin_location, "nan" if r.magnitude is not None and math.isnan(r.magnitude) else r.magnitude

    files = defaultdict(set)
    for event, src, at, azimuth, place, magnitude in editions:
        if event is not None:
            value = "nan" if magnitude is not None and math.isnan(magnitude) else magnitude
            files[event, at, src].add((azimuth, place, value))
    expected = defaultdict(list)
    for (event, at, src), records in sorted(files.items()):
        if not expected[event] or expected[event][-1][2] != records:
            expected[event].append((at, src, records))
    found = defaultdict(list)
    for r in history.orderBy("event_id", "version").collect():
        found[r.event_id].append(r)
    assert found.keys() == expected.keys()
    for event, versions in expected.items():
        assert [(r.version, r.valid_from, r.src_file) for r in found[event]] == [
            (n, at, src) for n, (at, src, _) in enumerate(versions, 1)]
        assert all(record(r) in records for r, (_, _, records) in zip(found[event], versions, strict=True))
        assert [r.valid_to for r in found[event]] == [at for at, _, _ in versions[1:]] + [None]
    for day in range(-1, 6):
        time = START + timedelta(days=day, hours=1)
        known = {r.event_id: r.src_file for r in as_known_at(history, F.lit(time).cast("timestamp_ntz")).collect()}
        assert known == {e: max((at, src) for at, src, _ in v if at <= time)[1] for e, v in expected.items() if v[0][0] <= time}


def test_zone_pairs_equal_a_plain_count_in_small_and_large_blocks(spark, tmp_path):
    rng = random.Random(4)
    rows = [(1, rng.choice(["Texas", "TEXAS", "OHIO"]), rng.choice("CZ"), rng.randrange(60)) for _ in range(400)]
    rows += [(rng.randrange(2, 30), rng.choice(["TEXAS", "ÉTAT"]), "C", rng.randrange(9)) for _ in range(200)]
    rows += [(None, "OHIO", "C", 1), (1, None, "C", 1), (1, "OHIO", None, 1), (1, "OHIO", "C", None), (99, "OHIO", "C", 1)]
    episodes = defaultdict(set)
    for episode, *zone in rows:
        if None not in (episode, *zone):
            episodes[episode].add((zone[0].upper(), *zone[1:]))
    own = Counter(z for zones in episodes.values() for z in zones)
    pairs = Counter(p for zones in episodes.values() for p in combinations(sorted(zones), 2))
    expected = sorted((*a, *b, n, own[a], own[b]) for (a, b), n in pairs.items())
    events = spark.createDataFrame(rows, "episode_id long, state string, cz_type string, cz_fips int")
    for block in (7, 1000):
        found = zones_hit_together(events, str(tmp_path / str(block)), block)
        assert sorted(map(tuple, found.collect())) == expected


def _months(spark, counts):
    """One event per count, as (state, begin_yearmonth), for a made-up state of its own region."""
    table = spark.createDataFrame([(s, ym, n) for (s, ym), n in counts.items()], "state string, begin_yearmonth int, n int")
    return table.select("state", "begin_yearmonth", F.explode(F.sequence(F.lit(1), "n")).alias("_")).drop("_")


def test_forecast_uses_earlier_years_only_and_beats_the_law(spark):
    rng = random.Random(6)
    counts = {}
    for state, level in (("A", 30), ("B", 6)):
        for year in range(2000, 2026):
            for month in range(1, 13):
                season = 1 + 0.8 * math.sin(month / 2)
                counts[state, year * 100 + month] = max(0, round(rng.gauss(level * season, 2)))
    counts = {k: n for k, n in counts.items() if n}
    regions = spark.createDataFrame([("A", "East"), ("B", "West"), ("C", "Nowhere")], "state string, region string")
    found = {(r.region, r.month): r for r in monthly_count_forecast(_months(spark, counts), regions, 2024).collect()}
    assert len(found) == 36 and all(r.predicted >= 0 for r in found.values())
    assert all(r.actual == 0 and r.predicted == 0 for (region, _), r in found.items() if region == "Nowhere")
    error = plain = 0.0
    for (region, month), r in found.items():
        state = {"East": "A", "West": "B", "Nowhere": "C"}[region]
        assert r.actual == counts.get((state, 202400 + month), 0)
        error += (r.predicted - r.actual) ** 2
        plain += (sum(counts.get((state, y * 100 + month), 0) for y in range(2019, 2024)) / 5 - r.actual) ** 2
    assert error <= 1.1 ** 2 * plain
    # What happens in the forecast year and after it changes no prediction.
    changed = {k: (9 if k[1] >= 202400 else n) for k, n in counts.items()}
    again = monthly_count_forecast(_months(spark, changed), regions, 2024).collect()
    assert {(r.region, r.month): r.predicted for r in again} == {k: r.predicted for k, r in found.items()}


def _arc(a, b):
    """Great-circle distance in metres."""
    (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def _check_corridors(events, found, law=True):
    """All that follows from the centres, and that they lie well."""
    centres = {r.cluster_id: (r.centre_lat, r.centre_lon) for r in found}
    assert len(centres) == len(found)
    own, count, types, damage = 0.0, Counter(), defaultdict(Counter), Counter()
    for lat, lon, kind, prop in events:
        nearest = min(centres, key=lambda c: _arc(centres[c], (lat, lon)))
        own += _arc(centres[nearest], (lat, lon)) ** 2
        count[nearest] += 1
        damage[nearest] += prop
        types[nearest].update([kind.upper()] if kind else [])
    assert {r.cluster_id: r.events for r in found} == count
    assert {r.cluster_id: float(r.damage_property) for r in found} == {c: float(damage[c]) for c in count}
    assert {r.cluster_id: r.top_event_types for r in found} == {
        c: [t for t, _ in sorted(types[c].items(), key=lambda x: (-x[1], x[0]))[:3]] for c in count}
    if law:
        best = min(sum(_arc(c, e[:2]) ** 2 for e in events) for c in [*centres.values(), *[e[:2] for e in events[:50]]])
        assert own <= best / 4


SCHEMA = "begin_lat double, begin_lon double, event_type string, damage_property_raw string, damage_crops_raw string"


def test_corridors_cross_the_date_line(spark, tmp_path):
    rng = random.Random(8)
    spots = [(52, 179.9), (13, 145), (-14, -171), (40, -100), (30, -90), (61, -150), (45, -70), (33, -117), (89, 0)]
    events = []
    for i in range(600):
        lat, lon = spots[i % len(spots)]
        lon = (lon + rng.gauss(0, 1.5) + 180) % 360 - 180
        events.append((min(90.0, lat + rng.gauss(0, 1)), lon, rng.choice(["Hail", "HAIL", "Flood", "Tornado", "Wind", None]),
                       rng.randrange(9) * 1000))
    rows = [(la, lo, t, f"{p // 1000}K", None) for la, lo, t, p in events]
    odd = [(None, 1.0, "x", "1K", None), (0.0, 0.0, "x", "1K", None), (float("nan"), 2.0, "x", "1K", None), (95.0, 2.0, "x", "1K", None)]
    found = storm_corridor_summary(spark.createDataFrame(rows + odd, SCHEMA), str(tmp_path / "many"), 12).collect()
    assert 8 <= len(found) <= 12
    _check_corridors(events, found)

    few = storm_corridor_summary(spark.createDataFrame(rows[:5] * 3, SCHEMA), str(tmp_path / "few")).collect()
    assert len(few) == 5
    _check_corridors(events[:5] * 3, few, law=False)
    assert storm_corridor_summary(spark.createDataFrame(odd, SCHEMA), str(tmp_path / "none")).collect() == []


def test_corridors_of_the_stored_events(spark, sf0001, tmp_path):
    events = curated_events(spark, sf0001, "begin_lat", "begin_lon", "event_type").select(
        "begin_lat", "begin_lon", "event_type", F.lit("1K").alias("damage_property_raw"), F.lit("").alias("damage_crops_raw"))
    found = storm_corridor_summary(events, str(tmp_path / "points")).collect()
    usable = [(r.begin_lat, r.begin_lon, r.event_type, 1000) for r in events.collect()
              if r.begin_lat is not None and r.begin_lon is not None and abs(r.begin_lat) <= 90
              and abs(r.begin_lon) <= 180 and (r.begin_lat or r.begin_lon)]
    _check_corridors(usable, found)
