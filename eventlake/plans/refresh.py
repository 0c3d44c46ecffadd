"""Bringing the archive up to date: listing pages, discovery, downloads, build and publishing in one run.

Runs share one tracker, one raw folder and one readers' store under the
archive folder, so each run continues where the last one got to.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import tracker as trk
from eventlake.operators.versions import VersionedStore, _list_dirs, new_work_dir
from eventlake.plans.build import publish_if_sound, store_build
from eventlake.plans.fetching import fetch_pending
from eventlake.plans.ingest import discover
from eventlake.sources.csv_source import read_loaded
from eventlake.sources.fetch import fetch_listing_pages
from eventlake.sources.listing import latest_manifest

# The source whose files make up each dataset; other sources are downloaded only.
DATASET_SOURCES = {"details": "storm_event_details", "fatalities": "storm_event_fatalities",
                   "locations": "storm_event_locations"}


@dataclass
class RefreshRun:
    """What one run found and did: files by (name, source), records by dataset, and the published version, if any."""

    listed: int
    pending: int
    fetched: int
    records: dict[str, int]
    version: int | None
    receipts: DataFrame


def refresh_archive(spark: SparkSession, sources: DataFrame, archive: str, now: datetime,
                    url_map: dict[str, str] | None = None,
                    dataset_sources: dict[str, str] = DATASET_SOURCES) -> RefreshRun:
    """Fetch all listing pages, discover and download files, then build, check and publish what is there.

    Datasets without a file yet are left out of the build, which is then not
    published, nor is one that fails a check. A page or file that cannot be
    fetched stays for the next run.
    """
    tracker, raw = VersionedStore(spark, f"{archive}/tracker"), f"{archive}/raw"
    pages_path = new_work_dir(spark, "listing-pages")
    fetch_listing_pages(sources, url_map).write.parquet(pages_path)
    pages = spark.read.parquet(pages_path).where(F.col("html").isNotNull()).select(
        F.concat_ws("#", "page_no", "url").alias("crawl_id"), "url", "page_no",
        F.lit(now).cast("timestamp_ntz").alias("crawled_at"), "html")
    found, _ = discover(spark, sources, pages, tracker, now)
    listed = latest_manifest(pages, sources).select("file_name", "source").distinct().count()
    pending = trk.pending(found).select(*trk.KEY).distinct().count()
    receipts = fetch_pending(spark, tracker, raw, now, url_map)
    fetched = receipts.where("ok").select(*trk.KEY).distinct().count()

    paths = {dataset: f"{raw}/{source}/*.csv.gz" for dataset, source in dataset_sources.items()
             if any(f.endswith(".csv.gz") and not f.startswith(".") for f in _list_dirs(spark, f"{raw}/{source}"))}
    build_dir = new_work_dir(spark, "build")
    store_build(spark, paths, build_dir, now)
    records = {d: read_loaded(spark, f"{build_dir}/{d}").count() if d in paths else 0 for d in dataset_sources}
    version = None
    if len(paths) == len(dataset_sources):
        _, version = publish_if_sound(spark, build_dir, VersionedStore(spark, f"{archive}/published"))
    return RefreshRun(listed, pending, fetched, records, version, receipts)
