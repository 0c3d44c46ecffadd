"""Discovery and tracker jobs: listings in, next tracker version out.

``discover`` is the whole discovery run: keep directory sources, take the
latest crawl of each listing page, extract and filter the file rows, cut
them to one per file, upsert them into the tracker and write the result as
the tracker's next version. The old version stays readable throughout.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import tracker as trk
from eventlake.operators.versions import VersionedStore, new_work_dir
from eventlake.plans.inputs import RUN_TIME
from eventlake.sources.listing import (
    directory_sources,
    latest_manifest,
    latest_pages,
    listing_manifest,
    one_per_file,
)
from eventlake.sources.tables import read_table


def discover(spark: SparkSession, sources: DataFrame, pages: DataFrame, store: VersionedStore,
             now: datetime, change: str = "both") -> tuple[DataFrame, DataFrame]:
    """Run one discovery over ``pages`` and write the tracker's next version.

    Returns ``(tracker, discovered)``: the new tracker version as read back
    from the store, and files discovered per source.
    """
    current = trk.init_tracker(spark, store)
    manifest = latest_manifest(pages, sources)
    new_tracker = trk.upsert(current, one_per_file(manifest), now, change)
    version = store.write_version({trk.TABLE: new_tracker})
    discovered = manifest.groupBy("source").agg(F.count(F.lit(1)).alias("files_discovered"))
    return store.read(trk.TABLE, version, trk.TRACKER_SCHEMA), discovered


def tracker_store_from(spark: SparkSession, tracker: DataFrame, name: str = "tracker") -> VersionedStore:
    """A new tracker store in the work folder whose first version is ``tracker``."""
    store = VersionedStore(spark, new_work_dir(spark, name))
    store.write_version({trk.TABLE: trk.conform(tracker)})
    return store


def _run_discovery(spark: SparkSession, root: str, change: str, now: datetime) -> DataFrame:
    store = tracker_store_from(spark, read_table(spark, root, "file_tracker_state"))
    tracker, _ = discover(spark, read_table(spark, root, "feed_sources"),
                          read_table(spark, root, "listing_pages"), store, now, change)
    return tracker


def discover_files_job(spark: SparkSession, root: str, now: datetime = RUN_TIME) -> DataFrame:
    """One discovery run over the latest listing pages, upserted into the stored tracker as its next version."""
    return _run_discovery(spark, root, "both", now)


def tracker_upsert_any_job(spark: SparkSession, root: str, now: datetime = RUN_TIME) -> DataFrame:
    """Discovery with the 'any change' rule: a new date or a new size marks a file for refetch."""
    return _run_discovery(spark, root, "any", now)


def listing_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed file rows of every crawled listing page that match a directory source."""
    return listing_manifest(read_table(spark, root, "listing_pages"), read_table(spark, root, "feed_sources"))


def tracker_pending_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracker files still to download."""
    return trk.pending(read_table(spark, root, "file_tracker_state"))


def init_tracker_job(spark: SparkSession, root: str) -> DataFrame:
    """Open the stored tracker; an absent one would be created empty."""
    store = tracker_store_from(spark, read_table(spark, root, "file_tracker_state"))
    return trk.init_tracker(spark, store)


def reset_tracker_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the emptied tracker as the next version of the same store and return it."""
    store = tracker_store_from(spark, read_table(spark, root, "file_tracker_state"))
    version = store.write_version({trk.TABLE: trk.reset(store.read(trk.TABLE, schema=trk.TRACKER_SCHEMA))})
    return store.read(trk.TABLE, version, trk.TRACKER_SCHEMA)


def ingest_counts(sources: DataFrame, pages: DataFrame, tracker: DataFrame) -> DataFrame:
    """Per directory source: files its latest listing pages show, and tracker files pending."""
    discovered = (latest_manifest(pages, sources).groupBy("source")
                  .agg(F.count(F.lit(1)).alias("files_discovered")))
    waiting = (tracker.where(F.col("downloaded") == F.lit(False)).groupBy(F.col("source_name").alias("source"))
               .agg(F.count(F.lit(1)).alias("files_pending")))
    return (directory_sources(sources).select("source")
            .join(discovered, "source", "left").join(waiting, "source", "left")
            .select("source", F.coalesce("files_discovered", F.lit(0)).cast("bigint").alias("files_discovered"),
                    F.coalesce("files_pending", F.lit(0)).cast("bigint").alias("files_pending")))


def ingest_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Files the latest listings show and tracker files pending, per directory source."""
    return ingest_counts(read_table(spark, root, "feed_sources"), read_table(spark, root, "listing_pages"),
                         read_table(spark, root, "file_tracker_state"))


def tracker_status_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracker rows, files, downloaded, pending, unknown and last download, per source."""
    return trk.status_summary(read_table(spark, root, "file_tracker_state"))


def tracker_duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracker keys stored more than once, and whether the copies disagree."""
    return trk.duplicate_keys(read_table(spark, root, "file_tracker_state"))


def vanished_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracked files the latest listing of their source no longer shows."""
    listed = latest_manifest(read_table(spark, root, "listing_pages"), read_table(spark, root, "feed_sources"))
    return trk.vanished(read_table(spark, root, "file_tracker_state"), listed)


def listing_version_history(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Each listed file across all crawls: first and last seen, crawls, versions, latest state."""
    m = listing_manifest(pages, sources, keep_crawled_at=True)
    last = F.max(F.struct("crawled_at", "crawl_id", "modified", "size_bytes"))
    return (m.groupBy("source", "file_name")
            .agg(F.countDistinct("crawl_id").alias("crawls"),
                 F.min("crawled_at").cast("timestamp_ntz").alias("first_seen"),
                 F.max("crawled_at").cast("timestamp_ntz").alias("last_seen"),
                 F.countDistinct(F.struct("modified", "size_bytes")).alias("versions"),
                 last.alias("_last"))
            .select("source", "file_name", "crawls", "first_seen", "last_seen", "versions",
                    F.col("_last.modified").alias("latest_modified"),
                    F.col("_last.size_bytes").alias("latest_size")))


def listing_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Each listed file across all crawls: first and last seen, crawls and versions."""
    return listing_version_history(read_table(spark, root, "listing_pages"), read_table(spark, root, "feed_sources"))


__all__ = ["discover", "tracker_store_from", "latest_pages", "ingest_counts", "listing_version_history"]
