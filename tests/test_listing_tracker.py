"""Listing extraction and the tracker's upsert, mark and pending rules on built rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from eventlake.operators import tracker as trk
from eventlake.sources.listing import listing_manifest, one_per_file

URL = "https://archive.example/data/"
# Made-up index page: a header row, a parent link with a blank date, short
# rows, a linkless row, wrong prefix, case and suffix, an entity in a name,
# shortened link text and a non-matching row with a bad date.
PAGE = """<html><table>
<tr><th>Name</th><th>Last modified</th><th>Size</th><th>Description</th></tr>
<tr><td><a href="/data/">Parent Directory</a></td><td>&nbsp;</td><td>  - </td><td>&nbsp;</td></tr>
<tr><td><a href="old/">old/</a></td><td>yesterday</td><td>-</td><td>&nbsp;</td></tr>
<tr><td><a href="Ev_details_1.csv.gz">Ev_details_1.csv.gz</a></td><td>2024-06-01 19:39</td><td>12</td></tr>
<tr><td><a href="Ev_details_2.csv.gz">Ev_details_2..&gt;</a></td><td align="right">2025-01-02 10:30  </td><td>10508</td><td>&nbsp;</td></tr>
<tr><td><a href="Ev_details_3.csv.gz">x</a></td><td>2025-1-2 3:4</td><td>12K</td><td>&nbsp;</td></tr>
<tr><td><a href="ev_details_4.csv.gz">x</a></td><td>2025-01-02 10:30</td><td>1</td><td></td></tr>
<tr><td><a href="Ev_details_5.csv">x</a></td><td>2025-01-02 10:30</td><td>1</td><td></td></tr>
<tr><td><a href="Ev_details&amp;6.csv.gz">x</a></td><td>2025-01-02 10:30</td><td>7</td><td></td></tr>
<tr><td>no link</td><td>2025-01-02 10:30</td><td>7</td><td></td></tr>
<tr><td><a href="Ev_details_2.csv.gz">again</a></td><td>2025-01-03 10:30</td><td>-</td><td></td></tr>
</table></html>"""


@pytest.fixture()
def sources(spark):
    return spark.createDataFrame(
        [("details", URL, "Ev_details", ["csv.gz"], None, "directory"),
         ("nothing", URL, "Ev_details", [], None, "directory"),
         ("doc", URL + "doc.pdf", "doc", ["pdf"], None, "file")],
        "name string, url string, prefix string, suffixes array<string>, description string, type string")


def test_listing_manifest(spark, sources):
    pages = spark.createDataFrame([(1, URL, 1, datetime(2025, 2, 1), PAGE)],
                                  "crawl_id long, url string, page_no int, crawled_at timestamp_ntz, html string")
    rows = sorted(listing_manifest(pages, sources).collect(), key=lambda r: (r.file_name, r.modified))
    assert [(r.file_name, r.source, r.modified, r.size_bytes) for r in rows] == [
        ("Ev_details&6.csv.gz", "details", datetime(2025, 1, 2, 10, 30), 7),
        ("Ev_details_2.csv.gz", "details", datetime(2025, 1, 2, 10, 30), 10508),
        ("Ev_details_2.csv.gz", "details", datetime(2025, 1, 3, 10, 30), 0),
        ("Ev_details_3.csv.gz", "details", datetime(2025, 1, 2, 3, 4), 0),
    ]
    assert rows[1].url == URL + "Ev_details_2.csv.gz"
    cut = {r.file_name: (r.modified, r.size_bytes) for r in one_per_file(listing_manifest(pages, sources)).collect()}
    assert cut["Ev_details_2.csv.gz"] == (datetime(2025, 1, 3, 10, 30), 0)


def test_bad_date_on_matching_row_raises(spark, sources):
    page = '<table><tr><td><a href="Ev_details_9.csv.gz">x</a></td><td>yesterday</td><td>1</td><td></td></tr></table>'
    pages = spark.createDataFrame([(1, URL, 1, datetime(2025, 2, 1), page)],
                                  "crawl_id long, url string, page_no int, crawled_at timestamp_ntz, html string")
    with pytest.raises(Exception):
        listing_manifest(pages, sources).collect()


def _tracker(spark, rows):
    return spark.createDataFrame(rows, trk.TRACKER_SCHEMA)


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, source string, url string, modified timestamp_ntz, "
                                       "size_bytes long")


STORED_AT = datetime(2025, 1, 5, 8, 0)
NOW = datetime(2026, 1, 1)
CASES = {  # name: (incoming modified, incoming size, stored size)
    "f0": (datetime(2025, 1, 2, 10, 30), 10, 10),
    "f1": (datetime(2025, 2, 2, 10, 30), 10, 10),
    "f2": (datetime(2025, 1, 2, 10, 30), 11, 10),
    "f3": (datetime(2025, 1, 2, 0, 0), 11, 10),
    "f4": (datetime(2025, 2, 2, 10, 30), 11, 10),
    "f5": (datetime(2025, 2, 2, 10, 30), 11, None),
}
EXPECTED_UPDATED = {"both": {"f2", "f4"}, "any": {"f1", "f2", "f3", "f4", "f5"}}


@pytest.mark.parametrize("change", ["both", "any"])
def test_upsert_cases(spark, change):
    stored = [(n, URL + n, date(2025, 1, 2), "src", size, STORED_AT, True, STORED_AT)
              for n, (_, _, size) in CASES.items()]
    stored.append(("f6", URL + "f6", date(2025, 1, 2), "src", 10, STORED_AT, True, STORED_AT))
    listing = [(n, "src", "NEW" + n, mod, size) for n, (mod, size, _) in CASES.items()]
    listing.append(("f7", "src", URL + "f7", datetime(2025, 3, 3, 3, 3), 5))
    out = {r.file_name: r for r in trk.upsert(_tracker(spark, stored), _files(spark, listing), NOW, change).collect()}
    assert len(out) == 8
    for n in ["f0", "f1", "f2", "f3", "f4", "f5", "f6"]:
        r = out[n]
        assert r.url == URL + n and r.date_discovered == STORED_AT and r.date_downloaded == STORED_AT
        updated = n in EXPECTED_UPDATED[change]
        assert r.downloaded is (not updated), n
        if updated:
            assert (r.last_modified, r.size_bytes) == (CASES[n][0].date(), CASES[n][1])
    new = out["f7"]
    assert (new.url, new.last_modified, new.size_bytes, new.date_discovered, new.downloaded,
            new.date_downloaded) == (URL + "f7", date(2025, 3, 3), 5, NOW, False, None)


def test_upsert_keeps_duplicates_and_other_sources(spark):
    stored = [("a", "u1", date(2025, 1, 2), "s1", 1, STORED_AT, True, None),
              ("a", "u1", date(2025, 1, 2), "s1", 1, STORED_AT, None, None),
              ("a", "u2", date(2025, 1, 2), "s2", 1, STORED_AT, True, None)]
    listing = [("a", "s1", "x", datetime(2025, 5, 5, 5, 5), 2)]
    out = trk.upsert(_tracker(spark, stored), _files(spark, listing), NOW).collect()
    assert sorted((r.source_name, r.downloaded, r.size_bytes) for r in out) == [
        ("s1", False, 2), ("s1", False, 2), ("s2", True, 1)]
    empty = trk.upsert(_tracker(spark, stored), _files(spark, []), NOW).collect()
    assert len(empty) == 3


def test_mark_fetched_and_pending(spark):
    stored = [("a", "u1", date(2025, 1, 2), "s1", 1, STORED_AT, False, None),
              ("a", "u2", date(2025, 1, 2), "s2", 1, STORED_AT, False, None),
              ("b", "u3", date(2025, 1, 2), "s1", 1, STORED_AT, None, None)]
    t = _tracker(spark, stored)
    assert sorted(tuple(r) for r in trk.pending(t).collect()) == [("a", "u1", "s1"), ("a", "u2", "s2")]
    receipts = spark.createDataFrame([("a", "s1", True), ("a", "s2", False)],
                                     "file_name string, source_name string, ok boolean")
    out = {(r.file_name, r.source_name): r for r in trk.mark_fetched(t, receipts, NOW).collect()}
    assert out[("a", "s1")].downloaded is True and out[("a", "s1")].date_downloaded == NOW
    assert out[("a", "s2")].downloaded is False and out[("b", "s1")].downloaded is None
    assert trk.reset(t).count() == 0 and trk.reset(t).columns == trk.TRACKER_COLUMNS


def test_bad_date_raises_without_ansi_mode(spark, sources):
    page = '<table><tr><td><a href="Ev_details_9.csv.gz">x</a></td><td>2025-13-45 99:99</td><td>1</td><td></td></tr></table>'
    pages = spark.createDataFrame([(1, URL, 1, datetime(2025, 2, 1), page)],
                                  "crawl_id long, url string, page_no int, crawled_at timestamp_ntz, html string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            listing_manifest(pages, sources).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
