"""The whole archive run over file:// on one lasting tracker, and builds that are checked apart."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import datetime

from eventlake.operators import tracker as trk
from eventlake.operators.versions import VersionedStore
from eventlake.plans.build import build_without_checks, check_build, latest_published_version, store_build
from eventlake.plans.refresh import refresh_archive
from eventlake.sources.datasets import RAW_COLUMNS
from eventlake.sources.fetch import fetch_pages

URL = "https://archive.example/data/"
SOURCES = ("name string, url string, prefix string, suffixes array<string>, description string, type string")


def _csv(folder: str, dataset: str, name: str, **values: str) -> None:
    names = RAW_COLUMNS[dataset]
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
        f.write(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")


def _archive(begin: str) -> str:
    folder = tempfile.mkdtemp(prefix="remote-")
    _csv(folder, "details", "details_1.csv.gz", EVENT_ID="1", BEGIN_DATE_TIME=begin, EVENT_TYPE="Hail")
    _csv(folder, "fatalities", "fatalities_1.csv.gz", EVENT_ID="1", FATALITY_ID="7")
    _csv(folder, "locations", "locations_1.csv.gz", EVENT_ID="1")
    return folder


def test_refresh_follows_all_pages_and_then_fetches_nothing(spark):
    remote = _archive("01-MAY-20 10:00:00")
    pages = tempfile.mkdtemp(prefix="pages-")
    names = sorted(os.listdir(remote))

    def serve(*listings):
        """One page for each list of names, linked in a row."""
        for number, files in enumerate(listings, 1):
            rows = "".join(f'<tr><td><a href="{f}">{f}</a></td><td>2025-01-02 10:30</td><td>12</td><td></td></tr>'
                           for f in files)
            link = f'<a class="nav" rel="next" href="?a=1&amp;page={number + 1}">more</a>' if number < len(listings) else ""
            with open(os.path.join(pages, f"{number}.html"), "w", encoding="utf-8") as f:
                f.write(f"<table>{rows}</table>{link}")

    # Every file is served below the URL; the URL itself is the first listing page.
    url_map = {URL: f"file://{pages}/1.html", **{f"{URL}?a=1&page={n}": f"file://{pages}/{n}.html" for n in (2, 3)},
               **{URL + f: f"file://{remote}/{f}" for f in names}}
    sources = spark.createDataFrame(
        [(f"storm_event_{d}", URL, d, ["csv.gz"], None, "directory") for d in ("details", "fatalities", "locations")],
        SOURCES)
    archive = tempfile.mkdtemp(prefix="archive-")

    serve(names[:1])
    run = refresh_archive(spark, sources, archive, datetime(2026, 1, 1), url_map)
    assert (run.listed, run.pending, run.fetched, run.version) == (1, 1, 1, None)
    assert run.records == {"details": 1, "fatalities": 0, "locations": 0}
    serve(names[:1], names[1:2], names[2:])
    run = refresh_archive(spark, sources, archive, datetime(2026, 1, 2), url_map)
    assert (run.listed, run.pending, run.fetched, run.version) == (3, 2, 2, 1)
    run = refresh_archive(spark, sources, archive, datetime(2026, 1, 3), url_map)
    assert (run.listed, run.pending, run.fetched, run.version) == (3, 0, 0, 2)
    tracker = VersionedStore(spark, f"{archive}/tracker").read(trk.TABLE)
    assert sorted(r.date_downloaded.day for r in tracker.collect()) == [1, 2, 2]


def test_pages_that_link_in_a_circle_or_break_off_end_a_listing(tmp_path):
    (tmp_path / "1.html").write_text("<link rel=next href=2.html>")
    (tmp_path / "2.html").write_text("<a href='1.html' rel='next'>first</a>")
    (tmp_path / "3.html").write_text('<a rel="next" href="missing.html">')
    url_map = {URL: f"file://{tmp_path}/"}
    assert [(n, e) for n, _, e in fetch_pages(URL + "1.html", url_map)] == [(1, None), (2, None)]
    (first, page, _), (second, nothing, error) = fetch_pages(URL + "3.html", url_map)
    assert (first, second, nothing) == (1, 2, None) and "missing" in page and "FileNotFoundError" in error


def test_stored_build_is_checked_alone_and_published_without_checks(spark):
    folder = _archive("no date")
    paths = {d: f"{folder}/{d}_*.csv.gz" for d in RAW_COLUMNS}
    build = os.path.join(tempfile.mkdtemp(prefix="build-"), "b")
    store_build(spark, paths, build, datetime(2026, 1, 1))
    failed = [(r.column_name, r.failures) for r in check_build(spark, build).collect() if not r.passed]
    assert failed == [("begin_date_time", 1)]
    publish = VersionedStore(spark, tempfile.mkdtemp(prefix="published-"))
    assert build_without_checks(spark, paths, publish, datetime(2026, 1, 1)) == 1
    assert {r.rows for r in latest_published_version(spark, publish).collect()} == {1}
