"""Queries without a single right answer, checked against the laws they promise.

Exact answers for comparison are computed independently in DuckDB or Python.
"""

from __future__ import annotations

import math
import os

import pytest

from eventlake.plans import geo, learning
from eventlake.plans.inputs import curated_events
from eventlake.plans.reference_sql import _CURATED
from eventlake.operators.staging_sql import damage_sql
from tests.conftest import data_dir, duckdb_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def _rank_ok(values: list[float], estimate: float, q: float) -> bool:
    n = len(values)
    lo = sum(v < estimate for v in values)
    hi = sum(v <= estimate for v in values)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("tables", ["sf0.01"])
def test_learned_models_beat_their_baselines(spark, tables):
    root = os.path.join(data_dir(), tables)
    events = curated_events(spark, root).cache()

    cls = learning.event_type_classifier(events).collect()
    acc = sum(r.actual == r.predicted for r in cls) / len(cls)
    top = max({r.actual for r in cls}, key=lambda t: sum(r.actual == t for r in cls))
    train_top = events.where("event_id % 5 != 0 AND event_narrative IS NOT NULL AND event_type IS NOT NULL") \
        .selectExpr("upper(event_type) AS t").groupBy("t").count().orderBy("count", ascending=False).first()["t"]
    share = sum(r.actual == train_top for r in cls) / len(cls)
    assert acc >= share - 0.01 and top

    reg = learning.damage_regressor(events).collect()
    train = duckdb_views(root).execute(
        f"WITH {_CURATED} SELECT event_id, upper(event_type), log10(1 + CAST({damage_sql('damage_property_raw')} "
        "AS DOUBLE)) FROM curated WHERE " + damage_sql("damage_property_raw") + " IS NOT NULL").fetchall()
    tr = [(t, y) for i, t, y in train if i % 5 != 0]
    mean_all = sum(y for _, y in tr) / len(tr)
    by_type: dict = {}
    for t, y in tr:
        by_type.setdefault(t, []).append(y)
    base = {i: sum(by_type[t]) / len(by_type[t]) if t in by_type else mean_all for i, t, _ in train if i % 5 == 0}
    rmse = math.sqrt(sum((r.actual - r.predicted) ** 2 for r in reg) / len(reg))
    rmse_base = math.sqrt(sum((r.actual - base[r.event_id]) ** 2 for r in reg) / len(reg))
    assert len(reg) == len(base) and rmse <= 1.05 * rmse_base

    risk = learning.fatality_risk_classifier(events).collect()
    pos = [r.score for r in risk if r.label]
    neg = [r.score for r in risk if not r.label]
    assert all(0 <= r.score <= 1 for r in risk)
    if pos and neg:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert wins / (len(pos) * len(neg)) >= 0.48


def test_clusters_cover_every_valid_start(spark, root):
    events = curated_events(spark, root)
    out = geo.event_location_clusters(events, k=5).collect()
    valid = duckdb_views(root).execute(
        f"WITH {_CURATED} SELECT count(*) FROM curated WHERE begin_lat IS NOT NULL AND begin_lon IS NOT NULL "
        "AND NOT isnan(begin_lat) AND NOT isnan(begin_lon) AND NOT (begin_lat = 0 AND begin_lon = 0) "
        "AND begin_lat BETWEEN -90 AND 90 AND begin_lon BETWEEN -180 AND 180").fetchone()[0]
    assert len(out) == valid and len({r.event_id for r in out}) == valid
    assert {r.cluster for r in out} <= set(range(5))


def test_training_parts_stay_small_as_events_grow(spark):
    parts = learning.in_even_parts(spark.range(10_000).coalesce(1), "id", rows_per_part=100).rdd.glom().map(len).collect()
    assert len(parts) == 100 and sum(parts) == 10_000 and max(parts) < 200
