"""A table kept per source file: changed files replace their rows, all others stay as written."""

from __future__ import annotations

import gzip
import os
from collections import Counter
from datetime import datetime

from eventlake.operators.file_table import FILES, file_table, load_changed_files
from eventlake.operators.versions import VersionedStore

RUNS = [datetime(2026, 1, day) for day in range(1, 8)]


def _write(folder, name, header, *records):
    with gzip.open(folder / name, "wt", encoding="utf-8", newline="") as f:
        f.write("\n".join([header, *records]) + "\n")


def _rows(store):
    return Counter((r.A, r.B, r.src_file, r.etl_inserted_at.day) for r in file_table(store, ["A", "B"]).collect())


def _part_files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files}


def test_only_changed_files_are_loaded_again(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = VersionedStore(spark, str(tmp_path / "store"))
    paths = f"{landing}/*.csv.gz"
    _write(landing, "2001.csv.gz", "A,B", "1,x", "1,x")
    _write(landing, "2002.csv.gz", "B,A", "y,2", "y,2", "z,3")
    _write(landing, "empty.csv.gz", "A,B")
    assert load_changed_files(spark, paths, store, RUNS[0]) == 3
    first = {("1", "x", "2001.csv.gz", 1): 2}
    assert _rows(store) == {**first, ("2", "y", "2002.csv.gz", 1): 2, ("3", "z", "2002.csv.gz", 1): 1}

    written = _part_files(tmp_path / "store")
    assert load_changed_files(spark, paths, store, RUNS[1]) == 0
    assert _part_files(tmp_path / "store") == written

    _write(landing, "2002.csv.gz", "C,A", "c,4")
    assert load_changed_files(spark, paths, store, RUNS[2]) == 1
    assert _rows(store) == {**first, ("4", None, "2002.csv.gz", 3): 1}
    assert file_table(store, ["A", "B"]).columns == ["A", "B", "C", "src_file", "etl_inserted_at"]
    now = _part_files(tmp_path / "store")
    assert {f: now[f] for f in written} == written
    assert not any("2001" in f for f in now.keys() - written.keys())
    # The version before is still there as it was.
    assert file_table(store, ["A", "B"], 1).count() == 5


def test_a_file_whose_records_are_all_gone_has_no_rows(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    assert file_table(store, ["A"]).collect() == []
    _write(tmp_path, "a.csv.gz", "A,B", "1,x")
    load_changed_files(spark, f"{tmp_path}/*.csv.gz", store, RUNS[0])
    _write(tmp_path, "a.csv.gz", "A,B")
    load_changed_files(spark, f"{tmp_path}/*.csv.gz", store, RUNS[1])
    assert _rows(store) == {}


def test_a_stopped_run_is_repeated_without_loss_or_doubles(spark, tmp_path, monkeypatch):
    store = VersionedStore(spark, str(tmp_path / "store"))
    _write(tmp_path, "a.csv.gz", "A,B", "1,x")
    load_changed_files(spark, f"{tmp_path}/*.csv.gz", store, RUNS[0])
    _write(tmp_path, "a.csv.gz", "A,B", "2,x")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedStore, "write_version", stop)
        try:
            load_changed_files(spark, f"{tmp_path}/*.csv.gz", store, RUNS[1])
        except KeyboardInterrupt:
            pass
    assert _rows(store) == {("1", "x", "a.csv.gz", 1): 1}
    load_changed_files(spark, f"{tmp_path}/*.csv.gz", store, RUNS[2])
    assert _rows(store) == {("2", "x", "a.csv.gz", 3): 1} and store.read(FILES).count() == 1


def test_a_load_of_many_small_files_stores_few(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(12):
        _write(landing, f"{i}.csv.gz", "A,B", f"{i},x")
    store = VersionedStore(spark, str(tmp_path / "store"))
    assert load_changed_files(spark, f"{landing}/*.csv.gz", store, RUNS[0]) == 12
    assert len([f for f in _part_files(tmp_path / "store" / "data") if f.endswith(".parquet")]) < 12
    assert _rows(store) == {(str(i), "x", f"{i}.csv.gz", 1): 1 for i in range(12)}
