"""CSV loading with drifting headers and bad records; fetching over file:// URLs."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import date, datetime

import pytest

from eventlake.operators import tracker as trk
from eventlake.operators.versions import VersionedStore
from eventlake.plans.fetching import fetch_pending
from eventlake.sources.csv_source import load_csv, read_loaded, read_rejects, read_undecodable, write_load


def _gz(path: str, text: str) -> None:
    with gzip.open(path, "wb") as f:
        f.write(text.encode("utf-8"))


@pytest.fixture()
def csv_dir():
    d = tempfile.mkdtemp(prefix="csv-")
    _gz(os.path.join(d, "a.csv.gz"), 'A,B,C\n1,"x,y",\n2,"say ""hi""",z\n3,"two\r\nlines",q\n4,5\n')
    # Byte-order mark, CRLF line ends, other column order and case, an extra column.
    _gz(os.path.join(d, "b.csv.gz"), "﻿b,a,D\r\n7, pad ,d1\r\n8,\"\",d2\r\n9,9,9,9\r\n")
    _gz(os.path.join(d, "c.csv.gz"), 'A,B,C\n2,"say ""hi""",z\n')
    return d


def test_columns_align_by_name_and_bad_records_are_set_aside(spark, csv_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="load-"), "base")
    write_load(load_csv(spark, f"{csv_dir}/*.csv.gz", datetime(2026, 1, 1)), out)
    base = read_loaded(spark, out, keep_src_file=True)
    assert sorted(base.columns) == ["A", "B", "C", "D", "etl_inserted_at", "src_file"]
    rows = sorted(((r.src_file, r.A, r.B, r.C, r.D) for r in base.collect()), key=repr)
    assert rows == sorted([
        ("a.csv.gz", "1", "x,y", None, None),
        ("a.csv.gz", "2", 'say "hi"', "z", None),
        ("a.csv.gz", "3", "two\r\nlines", "q", None),
        ("b.csv.gz", " pad ", "7", None, "d1"),
        ("b.csv.gz", None, "8", None, "d2"),
        ("c.csv.gz", "2", 'say "hi"', "z", None),
    ], key=repr)
    assert base.count() == 6
    assert sorted(r.src_file for r in read_rejects(spark, out).collect()) == ["a.csv.gz", "b.csv.gz"]


def test_records_that_are_not_utf8_are_kept_as_bytes_and_their_neighbours_stay(spark, tmp_path):
    """Made-up corruption: single bytes of Latin-1 inside UTF-8 files."""
    files = {
        "a b.csv.gz": b'A,B\n1,"x, \xe9 ""q"""\n2,\xc3\xa9\xef\xbf\xbd\n3,"l1\nl2\xe9"\n4,ok\n\xc3,\xa9\n',
        "crlf+1.csv.gz": b'\xef\xbb\xbfB,A\r\n"two\r\nlines",5\r\n\xff,6\r\n\xff,6\r\n7\r\n',
    }
    for name, data in files.items():
        with gzip.open(tmp_path / name, "wb") as f:
            f.write(data)
    out = str(tmp_path / "out")
    write_load(load_csv(spark, f"{tmp_path}/*.csv.gz"), out)
    rows = {(r.src_file, r.A, r.B) for r in read_loaded(spark, out, keep_src_file=True).collect()}
    assert rows == {("a b.csv.gz", "2", "é\ufffd"), ("a b.csv.gz", "4", "ok"), ("crlf+1.csv.gz", "5", "two\r\nlines")}
    assert sorted((r.src_file, bytes(r.record)) for r in read_undecodable(spark, out).collect()) == [
        ("a b.csv.gz", b'1,"x, \xe9 ""q"""'), ("a b.csv.gz", b'3,"l1\nl2\xe9"'), ("a b.csv.gz", b"\xc3,\xa9"),
        ("crlf+1.csv.gz", b"\xff,6"), ("crlf+1.csv.gz", b"\xff,6")]
    assert [tuple(r) for r in read_rejects(spark, out).collect()] == [("crlf+1.csv.gz", "7")]
    # Nothing is left of them once the files are sound.
    for name in files:
        _gz(str(tmp_path / name), "A,B\n1,2\n")
    write_load(load_csv(spark, f"{tmp_path}/*.csv.gz"), out)
    assert read_undecodable(spark, out).count() == 0 and read_loaded(spark, out).count() == 2


def test_plan_converts_text_once_whatever_the_number_of_columns(spark, tmp_path, capsys):
    def conversions(width: int) -> int:
        path = str(tmp_path / f"{width}.csv.gz")
        _gz(path, ",".join(f"C{i}" for i in range(width)) + "\n" + ",".join(["é"] * width) + "\n")
        load = load_csv(spark, path)
        assert [tuple(r)[:width] for r in load.rows.collect()] == [("é",) * width]
        capsys.readouterr()
        load.records.explain(extended=True)
        return capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].lower().count("encode(")

    assert 0 < conversions(12) == conversions(3)


def test_column_orders_share_one_scan(spark, tmp_path):
    names = list("ABCDEFGH")
    for i in range(12):
        order = names[i % 8:] + names[:i % 8]
        _gz(str(tmp_path / f"{i}.csv.gz"), ",".join(order) + "\n" + ",".join(f"{n}{i}" for n in order) + "\n")
    load = load_csv(spark, f"{tmp_path}/*.csv.gz")
    assert load.records._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted(tuple(r)[:8] for r in load.rows.collect()) == sorted(tuple(f"{n}{i}" for n in names) for i in range(12))


def test_empty_glob_and_broken_gzip_raise(spark, csv_dir):
    with pytest.raises(Exception):
        load_csv(spark, f"{csv_dir}/nothing*.csv.gz")
    broken = tempfile.mkdtemp(prefix="broken-")
    with open(os.path.join(csv_dir, "a.csv.gz"), "rb") as f:
        data = f.read()
    with open(os.path.join(broken, "x.csv.gz"), "wb") as f:
        f.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        load_csv(spark, f"{broken}/*.csv.gz").rows.collect()


def test_fetch_marks_only_fetched_files_and_reruns_fetch_nothing(spark):
    remote = tempfile.mkdtemp(prefix="remote-")
    with open(os.path.join(remote, "f1.csv.gz"), "wb") as f:
        f.write(b"abc")
    url = "https://archive.example/data/"
    rows = [("f1.csv.gz", url + "f1.csv.gz", date(2025, 1, 1), "s", 3, datetime(2025, 1, 1), False, None),
            ("missing.csv.gz", url + "missing.csv.gz", date(2025, 1, 1), "s", 3, datetime(2025, 1, 1), False, None),
            ("../evil", url + "../evil", date(2025, 1, 1), "s", 3, datetime(2025, 1, 1), False, None)]
    work = tempfile.mkdtemp(prefix="fetch-")
    store = VersionedStore(spark, os.path.join(work, "tracker"))
    store.write_version({trk.TABLE: spark.createDataFrame(rows, trk.TRACKER_SCHEMA)})
    dest = os.path.join(work, "raw")
    now = datetime(2026, 1, 1)
    receipts = {r.file_name: r for r in fetch_pending(spark, store, dest, now, {url: "file://" + remote + "/"}).collect()}
    assert receipts["f1.csv.gz"].ok and receipts["f1.csv.gz"].bytes == 3
    assert not receipts["missing.csv.gz"].ok and receipts["missing.csv.gz"].error
    assert not receipts["../evil"].ok
    assert sorted(os.listdir(os.path.join(dest, "s"))) == ["f1.csv.gz"]
    tracker = {r.file_name: r for r in store.read(trk.TABLE).collect()}
    assert tracker["f1.csv.gz"].downloaded and tracker["f1.csv.gz"].date_downloaded == now
    assert tracker["missing.csv.gz"].downloaded is False
    again = fetch_pending(spark, store, dest, now, {url: "file://" + remote + "/"}).collect()
    assert sorted(r.file_name for r in again) == ["../evil", "missing.csv.gz"]


class _Response:
    """A made-up HTTP response body for the stubbed transport."""

    def __init__(self, body: bytes, fail_after: int | None = None):
        self.body, self.pos, self.fail_after = body, 0, fail_after

    def read(self, n: int = -1) -> bytes:
        if self.fail_after is not None and self.pos >= self.fail_after:
            raise ConnectionError("connection reset")
        chunk = self.body[self.pos:] if n < 0 else self.body[self.pos:self.pos + n]
        self.pos += len(chunk)
        return chunk

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_download_through_stubbed_transport(monkeypatch):
    from eventlake.sources import fetch

    dest = tempfile.mkdtemp(prefix="http-")
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return _Response(b"x" * 200_000)

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    assert fetch.fetch_one("https://archive.example/f.csv.gz", dest, "f.csv.gz") == 200_000
    assert calls == [("https://archive.example/f.csv.gz", fetch.TIMEOUT_SECONDS)]
    assert os.listdir(dest) == ["f.csv.gz"]

    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: _Response(b"y" * 200_000, 70_000))
    with pytest.raises(ConnectionError):
        fetch.fetch_one("https://archive.example/f.csv.gz", dest, "f.csv.gz")
    assert os.listdir(dest) == ["f.csv.gz"]
    with open(os.path.join(dest, "f.csv.gz"), "rb") as f:
        assert f.read(1) == b"x"


def test_listing_pages_fetched_once_per_directory_url(spark):
    from eventlake.sources.fetch import fetch_listing_pages

    d = tempfile.mkdtemp(prefix="pages-")
    with open(os.path.join(d, "index.html"), "w", encoding="utf-8") as f:
        f.write("<table></table>")
    url = "https://archive.example/data/"
    sources = spark.createDataFrame(
        [("a", url, "A", ["csv.gz"], None, "directory"), ("b", url, "B", ["csv.gz"], None, "directory"),
         ("doc", "https://archive.example/doc.pdf", "doc", ["pdf"], None, "file"),
         ("gone", "https://other.example/", "G", ["csv.gz"], None, "directory")],
        "name string, url string, prefix string, suffixes array<string>, description string, type string")
    url_map = {url: "file://" + os.path.join(d, "index.html"),
               "https://other.example/": "file://" + os.path.join(d, "missing.html")}
    got = {r.url: r for r in fetch_listing_pages(sources, url_map).collect()}
    assert set(got) == {url, "https://other.example/"}
    assert got[url].html == "<table></table>" and got[url].error is None
    assert got["https://other.example/"].html is None and got["https://other.example/"].error


def test_file_without_bytes_raises_instead_of_being_skipped(spark, csv_dir):
    open(os.path.join(csv_dir, "empty.csv.gz"), "wb").close()
    with pytest.raises(ValueError, match="1 of the CSV files"):
        load_csv(spark, f"{csv_dir}/*.csv.gz")


def test_files_with_headers_only_load_as_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="headers-")
    _gz(os.path.join(folder, "a.csv.gz"), "A,B\n")
    write_load(load_csv(spark, f"{folder}/*.csv.gz"), f"{folder}/base")
    base = read_loaded(spark, f"{folder}/base")
    assert base.count() == 0 and {"A", "B"} <= set(base.columns)


def test_writing_a_load_neither_moves_nor_sorts_records(spark, tmp_path, capsys):
    for name, text in {"a": "A,B\n1,x\n", "b": "B,A\ny,2\n", "c": "A\n3\n"}.items():
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt") as f:
            f.write(text)
    load_csv(spark, f"{tmp_path}/*.csv.gz").records.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "Sort " not in plan


def test_a_second_load_leaves_nothing_of_the_first(spark, tmp_path):
    out = str(tmp_path / "base")
    # Made up for the test: a record with a byte that isn't valid UTF-8, and one with a field too many.
    for text, found in ((b"A,B\n1,\xe9\n2,y\n3,z,z\n", (1, 1, 1)), (b"A,B\n4,x\n", (1, 0, 0))):
        with gzip.open(tmp_path / "a.csv.gz", "wb") as f:
            f.write(text)
        write_load(load_csv(spark, f"{tmp_path}/*.csv.gz"), out)
        assert (read_loaded(spark, out).count(), read_rejects(spark, out).count(),
                read_undecodable(spark, out).count()) == found
