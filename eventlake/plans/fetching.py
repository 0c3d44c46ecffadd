"""The download run: pending tracker files in, raw files and next tracker version out.

Order of effects, chosen so that a stop at any point is safe to resume:

1. receipts of an earlier run that stopped before updating the tracker are
   applied first, so finished files are not fetched again; a receipt counts
   only while the tracker still asks for the version that was fetched;
2. pending files are downloaded in parallel, but for those that a stopped run
   finished, and their receipts written once;
3. the tracker's next version marks the fetched files, keyed by file name
   and source together;
4. only then is the receipt folder marked as applied.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import tracker as trk
from eventlake.operators.versions import VersionedStore, _exists, _list_dirs, _touch
from eventlake.sources.fetch import RECEIPT_SCHEMA, fetch_files

APPLIED_MARKER = "_APPLIED"


def _receipt_dirs(store: VersionedStore) -> list[str]:
    base = f"{store.path}/receipts"
    return [f"{base}/{d}" for d in _list_dirs(store.spark, base) if d.startswith("run-")]


def pending_versions(tracker: DataFrame) -> DataFrame:
    """Files still to download, with a text that differs for every state of the file worth a new download.

    It covers when the file was discovered, changed and last downloaded, so a
    reset tracker or a republished file asks for a version not fetched before.
    """
    state = [F.coalesce(F.col(c).cast("string"), F.lit("-"))
             for c in ("last_modified", "size_bytes", "date_discovered", "date_downloaded")]
    return (tracker.where(F.col("downloaded") == F.lit(False))
            .groupBy("file_name", "source_name", "url").agg(F.max(F.concat_ws(" ", "url", *state)).alias("version")))


def apply_receipts(spark: SparkSession, store: VersionedStore, receipt_dirs: list[str], now: datetime) -> None:
    """Mark the ok receipts of ``receipt_dirs`` in a new tracker version, then flag them applied."""
    if not receipt_dirs:
        return
    receipts = spark.read.schema(RECEIPT_SCHEMA).parquet(*receipt_dirs)
    current = store.read(trk.TABLE, schema=trk.TRACKER_SCHEMA)
    receipts = receipts.join(pending_versions(current), ["file_name", "source_name", "url", "version"], "left_semi")
    store.write_version({trk.TABLE: trk.mark_fetched(current, receipts, now)})
    for d in receipt_dirs:
        _touch(spark, f"{d}/{APPLIED_MARKER}")


def fetch_pending(spark: SparkSession, store: VersionedStore, dest_root: str, now: datetime,
                  url_map: dict[str, str] | None = None) -> DataFrame:
    """Fetch every pending tracker file and record the result; returns the run's receipts."""
    trk.init_tracker(spark, store)
    unapplied = [d for d in _receipt_dirs(store)
                 if _exists(spark, f"{d}/_SUCCESS") and not _exists(spark, f"{d}/{APPLIED_MARKER}")]
    apply_receipts(spark, store, unapplied, now)
    tracker = store.read(trk.TABLE, schema=trk.TRACKER_SCHEMA)
    run_dir = f"{store.path}/receipts/run-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    receipts = fetch_files(spark, pending_versions(tracker), dest_root, run_dir, url_map)
    apply_receipts(spark, store, [run_dir], now)
    return receipts.drop("version")


def receipt_summary(receipts: DataFrame) -> DataFrame:
    """Files fetched and failed per source in one run."""
    return receipts.groupBy("source_name").agg(F.count_if(F.col("ok")).alias("fetched"),
                                               F.count_if(~F.col("ok")).alias("failed"))
