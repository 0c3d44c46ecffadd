"""Plans and stops: staging stays one codegen stage; partial writes are never read."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import date, datetime

import pytest

from eventlake.operators import tracker as trk
from eventlake.operators.staging import stage_details
from eventlake.operators.versions import COMPILED_BYTES, METHOD_LIMIT, VersionedStore, short_methods
from eventlake.plans.build import incremental_table, load_incremental
from eventlake.plans.fetching import fetch_pending, pending_versions
from eventlake.sources.fetch import fetch_files, fetch_one


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_no_exchange_and_no_python(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "storm_details_raw.parquet"))
    plan = _plan(stage_details(raw))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "*(" in plan  # whole-stage code generation


def test_partial_version_is_ignored(spark):
    store = VersionedStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "t"))
    store.write_version({"x": spark.range(3)})
    # A stopped writer leaves a version folder without its completion marker.
    spark.range(10).write.parquet(os.path.join(store.path, "v=2", "x"))
    assert store.versions() == [1]
    assert store.read("x").count() == 3
    assert store.write_version({"x": spark.range(5)}) == 3
    assert store.read("x").count() == 5


def test_failed_refetch_keeps_older_copy(spark):
    work = tempfile.mkdtemp(prefix="refetch-")
    dest = os.path.join(work, "raw")
    os.makedirs(os.path.join(dest, "s"))
    with open(os.path.join(dest, "s", "f.csv.gz"), "wb") as f:
        f.write(b"old copy")
    url = "https://archive.example/data/"
    store = VersionedStore(spark, os.path.join(work, "tracker"))
    store.write_version({trk.TABLE: spark.createDataFrame(
        [("f.csv.gz", url + "f.csv.gz", date(2025, 1, 1), "s", 8, datetime(2025, 1, 1), False, None)],
        trk.TRACKER_SCHEMA)})
    empty_remote = tempfile.mkdtemp(prefix="remote-")
    receipts = fetch_pending(spark, store, dest, datetime(2026, 1, 1), {url: "file://" + empty_remote + "/"}).collect()
    assert [r.ok for r in receipts] == [False]
    with open(os.path.join(dest, "s", "f.csv.gz"), "rb") as f:
        assert f.read() == b"old copy"
    assert os.listdir(os.path.join(dest, "s")) == ["f.csv.gz"]
    assert store.read(trk.TABLE).first().downloaded is False


def test_incremental_load_redoes_a_stopped_run(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    for name, body in [("a.csv.gz", "A,B\n1,x\n2,y\n"), ("b.csv.gz", "B,A\nz,3\n")]:
        with gzip.open(os.path.join(landing, name), "wb") as f:
            f.write(body.encode())
    store = VersionedStore(spark, os.path.join(tempfile.mkdtemp(prefix="inc-"), "t"))
    load_incremental(spark, f"{landing}/a.csv.gz", store, datetime(2026, 1, 1))
    # A stopped second run: rows written, but the increment never marked complete.
    spark.createDataFrame([("3", "z", "b.csv.gz")], "A string, B string, src_file string") \
        .write.parquet(os.path.join(store.path, "v=2", "rows"))
    load_incremental(spark, f"{landing}/*.csv.gz", store, datetime(2026, 1, 2))
    load_incremental(spark, f"{landing}/*.csv.gz", store, datetime(2026, 1, 3))
    rows = sorted((r.A, r.B, r.src_file, r.etl_inserted_at.day) for r in incremental_table(spark, store).collect())
    assert rows == [("1", "x", "a.csv.gz", 1), ("2", "y", "a.csv.gz", 1), ("3", "z", "b.csv.gz", 2)]


URL = "https://archive.example/data/"


def _pending_store(spark, work, modified=date(2025, 1, 1), size=8):
    store = VersionedStore(spark, os.path.join(work, "tracker"))
    store.write_version({trk.TABLE: spark.createDataFrame(
        [("f.csv.gz", URL + "f.csv.gz", modified, "s", size, datetime(2025, 1, 1), False, None)],
        trk.TRACKER_SCHEMA)})
    return store


def _remote(body: bytes) -> dict[str, str]:
    remote = tempfile.mkdtemp(prefix="remote-")
    with open(os.path.join(remote, "f.csv.gz"), "wb") as f:
        f.write(body)
    return {URL: f"file://{remote}/"}


def _stored(dest) -> bytes:
    with open(os.path.join(dest, "s", "f.csv.gz"), "rb") as f:
        return f.read()


def test_files_finished_before_a_stop_are_not_fetched_again(spark):
    work = tempfile.mkdtemp(prefix="stop-")
    store, dest = _pending_store(spark, work), os.path.join(work, "raw")
    # The first run stops after its downloads: its receipts never reach the tracker's folder.
    wanted = pending_versions(store.read(trk.TABLE))
    fetch_files(spark, wanted, dest, os.path.join(work, "lost-receipts"), _remote(b"first"))
    receipts = fetch_pending(spark, store, dest, datetime(2026, 1, 1), _remote(b"never read")).collect()
    assert [(r.ok, r.bytes) for r in receipts] == [(True, 5)]
    assert _stored(dest) == b"first" and store.read(trk.TABLE).first().downloaded


def test_file_republished_between_stop_and_resume_is_fetched_anew(spark):
    work = tempfile.mkdtemp(prefix="republished-")
    store, dest = _pending_store(spark, work), os.path.join(work, "raw")
    # The first run stops between its receipts and the tracker's next version.
    wanted = pending_versions(store.read(trk.TABLE))
    fetch_files(spark, wanted, dest, os.path.join(store.path, "receipts", "run-1"), _remote(b"old"))
    _pending_store(spark, work, date(2025, 6, 1), 9)
    fetch_pending(spark, store, dest, datetime(2026, 1, 1), _remote(b"new one"))
    assert _stored(dest) == b"new one" and store.read(trk.TABLE).first().downloaded


def test_destination_of_an_unknown_kind_is_never_taken_for_a_local_folder(spark):
    with pytest.raises(ValueError):
        fetch_one("file:///dev/null", "nostore://bucket/raw", "f.csv.gz")
    assert not os.path.exists("nostore:")


def test_incremental_load_opens_only_new_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = VersionedStore(spark, str(tmp_path / "store"))
    with gzip.open(landing / "a.csv.gz", "wt") as f:
        f.write("A\n1\n")
    load_incremental(spark, f"{landing}/*.csv.gz", store, datetime(2026, 1, 1))
    # Made up for the test: the loaded file can't be read any more.
    (landing / "a.csv.gz").write_bytes(b"no gzip file")
    with gzip.open(landing / "b.csv.gz", "wt") as f:
        f.write("A\n2\n")
    load_incremental(spark, f"{landing}/*.csv.gz", store, datetime(2026, 1, 2))
    assert load_incremental(spark, f"{landing}/*.csv.gz", store, datetime(2026, 1, 3)) is None
    assert sorted((r.A, r.src_file) for r in incremental_table(spark, store).collect()) == [("1", "a.csv.gz"), ("2", "b.csv.gz")]


def test_wide_rows_are_written_by_methods_that_the_jvm_compiles(spark):
    assert spark.conf.get(METHOD_LIMIT, None) is None
    with pytest.raises(ValueError), short_methods(spark):
        assert int(spark.conf.get(METHOD_LIMIT)) == COMPILED_BYTES
        raise ValueError
    assert spark.conf.get(METHOD_LIMIT, None) is None
    spark.conf.set(METHOD_LIMIT, 5000)
    try:
        with short_methods(spark):
            assert spark.conf.get(METHOD_LIMIT) == "5000"
        assert spark.conf.get(METHOD_LIMIT) == "5000"
    finally:
        spark.conf.unset(METHOD_LIMIT)
