"""Properties over generated inputs: staging never fails, upserts are idempotent,
loading does not depend on file or column order."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlake.operators import tracker as trk
from eventlake.operators.staging import DETAILS_COLUMNS, stage_details
from eventlake.sources.csv_source import load_csv

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Field texts mixing numerals, dates, spaces of several kinds, signs and junk.
FIELD = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789.-+eEKMBJANfeb :/\t ")), max_size=24),
    st.sampled_from(["1e9999", "1e2147483647", "9" * 40, "nan", "-inf", "31-FEB-99 00:00:00", "0x1p3", ""]),
)


@SLOW
@given(rows=st.lists(st.tuples(*[FIELD] * 6), min_size=1, max_size=20))
def test_staging_never_raises_and_keeps_rows(spark, rows):
    raws = ["EVENT_ID", "BEGIN_YEARMONTH", "MAGNITUDE", "BEGIN_DATE_TIME", "DAMAGE_PROPERTY", "BEGIN_TIME"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in raws))
    staged = stage_details(df)
    assert staged.count() == len(rows)
    assert len(staged.collect()) == len(rows)
    assert staged.columns[:len(DETAILS_COLUMNS)] == [c for c, _, _ in DETAILS_COLUMNS]


LISTED = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["s1", "s2"]),
                            st.integers(1, 28), st.integers(0, 3)), max_size=8)


@SLOW
@given(stored=LISTED, listed=LISTED, change=st.sampled_from(["both", "any"]))
def test_upsert_is_idempotent(spark, stored, listed, change):
    now = datetime(2026, 1, 1)
    t = spark.createDataFrame(
        [(n, "u", datetime(2025, 1, d).date(), s, size, now, True, None) for n, s, d, size in stored],
        trk.TRACKER_SCHEMA)
    seen = {}
    for n, s, d, size in listed:
        seen[(n, s)] = (n, s, "u" + n, datetime(2025, 2, d, 10, 30), size)
    files = spark.createDataFrame(list(seen.values()),
                                  "file_name string, source string, url string, modified timestamp_ntz, size_bytes long")
    once = spark.createDataFrame(trk.upsert(t, files, now, change).collect(), trk.TRACKER_SCHEMA)
    twice = trk.upsert(once, files, now, change)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SLOW
@given(order=st.permutations([0, 1, 2]), columns=st.permutations(["A", "B", "C"]))
def test_load_ignores_file_and_column_order(spark, order, columns):
    records = [{"A": "1", "B": "x", "C": None}, {"A": "2", "B": "y", "C": "z"}, {"A": "3", "B": None, "C": "w"}]
    d = tempfile.mkdtemp(prefix="perm-")
    for i, idx in enumerate(order):
        cols = columns if i % 2 == 0 else list(reversed(columns))
        text = ",".join(cols) + "\n" + ",".join(records[idx][c] or "" for c in cols) + "\n"
        with gzip.open(os.path.join(d, f"f{i}.csv.gz"), "wb") as f:
            f.write(text.encode())
    got = sorted(tuple(r[c] for c in "ABC") for r in load_csv(spark, f"{d}/*.csv.gz").rows.collect())
    assert got == sorted(tuple(r[c] for c in "ABC") for r in records)
