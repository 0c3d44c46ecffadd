"""The per-key fold of many crawls equals applying the crawls one discovery run at a time."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest

from eventlake.operators import tracker as trk
from eventlake.operators.versions import VersionedStore
from eventlake.sources.listing import listing_manifest, one_per_file
from eventlake.streaming.tracker import apply_crawls, crawl_sightings, tracker_stream
from tests.conftest import data_dir, rows_bag

URL = "https://archive.example/data/"
PAGE_SCHEMA = "crawl_id long, url string, page_no int, crawled_at timestamp_ntz, html string"


def _row(name: str, modified: str, size: str) -> str:
    return f'<tr><td><a href="{name}">{name}</a></td><td>{modified}</td><td>{size}</td><td></td></tr>'


def _sequential(spark, tracker, pages, sources, change):
    """Apply each crawl as its own discovery run, in crawl order."""
    current = tracker
    for crawl in sorted(pages.collect(), key=lambda r: (r.crawled_at, r.crawl_id)):
        one = spark.createDataFrame([crawl], pages.schema)
        files = one_per_file(listing_manifest(one, sources))
        current = spark.createDataFrame(trk.upsert(current, files, crawl.crawled_at, change).collect(),
                                        trk.TRACKER_SCHEMA)
    return current


@pytest.mark.parametrize("change", ["both", "any"])
def test_fold_equals_sequential_runs(spark, change):
    sources = spark.createDataFrame(
        [("a", URL, "Ev_", ["csv.gz"], None, "directory"), ("b", URL, "Ev_d", ["csv.gz"], None, "directory")],
        "name string, url string, prefix string, suffixes array<string>, description string, type string")
    t0 = datetime(2025, 1, 1)
    crawls = [
        [_row("Ev_d1.csv.gz", "2025-01-02 10:00", "10"), _row("Ev_x.csv.gz", "2025-01-02 00:00", "5")],
        [_row("Ev_d1.csv.gz", "2025-01-03 10:00", "11"), _row("Ev_x.csv.gz", "2025-01-02 00:00", "6")],
        [_row("Ev_d1.csv.gz", "2025-01-03 10:00", "12K"), _row("Ev_d2.csv.gz", "2025-01-05 01:00", "3"),
         _row("Ev_d2.csv.gz", "2025-01-05 02:00", "3")],
        [_row("Ev_x.csv.gz", "2025-02-02 00:00", "6")],
        [_row("Ev_d1.csv.gz", "2025-04-03 10:00", "13")],
    ]
    pages = spark.createDataFrame(
        [(100 + i, URL, 1, t0 + timedelta(days=i if i != 3 else 2), "<table>" + "".join(rows) + "</table>")
         for i, rows in enumerate(crawls)], PAGE_SCHEMA)
    tracker = spark.createDataFrame(
        [("Ev_x.csv.gz", URL + "Ev_x.csv.gz", date(2024, 12, 1), "a", 5, t0, True, t0),
         ("Ev_x.csv.gz", URL + "Ev_x.csv.gz", date(2024, 12, 1), "a", None, t0, None, None),
         ("gone.csv.gz", URL + "gone.csv.gz", date(2024, 12, 1), "a", 1, t0, True, t0)], trk.TRACKER_SCHEMA)
    folded = apply_crawls(tracker, crawl_sightings(pages, sources), change).collect()
    expected = _sequential(spark, tracker, pages, sources, change).collect()
    assert rows_bag(folded) == rows_bag(expected)


def test_fold_equals_sequential_runs_on_stored_tables(spark):
    root = os.path.join(data_dir(), "sf0.01")
    sources = spark.read.parquet(os.path.join(root, "feed_sources.parquet"))
    pages = spark.read.parquet(os.path.join(root, "listing_pages.parquet"))
    tracker = spark.read.parquet(os.path.join(root, "file_tracker_state.parquet"))
    folded = apply_crawls(tracker, crawl_sightings(pages, sources)).collect()
    expected = _sequential(spark, trk.conform(tracker), pages, sources, "both").collect()
    assert rows_bag(folded) == rows_bag(expected)


def test_a_backlog_of_crawls_writes_the_tracker_once(spark, tmp_path):
    root = os.path.join(data_dir(), "sf0.01")
    sources = spark.read.parquet(os.path.join(root, "feed_sources.parquet"))
    pages = spark.read.parquet(os.path.join(root, "listing_pages.parquet")).limit(3).localCheckpoint()
    for crawl in pages.collect():
        spark.createDataFrame([crawl], pages.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    store = VersionedStore(spark, f"{tmp_path}/tracker")
    tracker_stream(spark, f"{tmp_path}/landing", pages.schema, sources, store, f"{tmp_path}/ck").awaitTermination()
    # The first version is the empty tracker.
    assert pages.count() > 1 and store.versions() == [1, 2]
    expected = _sequential(spark, trk.empty_tracker(spark), pages, sources, "both").collect()
    assert rows_bag(store.read(trk.TABLE, schema=trk.TRACKER_SCHEMA).collect()) == rows_bag(expected)
