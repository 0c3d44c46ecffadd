"""The curated event table: one row per event id, the newest file's record.

Republished files carry corrected copies of older events. Curation keeps,
per ``event_id``, a record from the file with the latest ``created_at``
(ties: the greater file name). It is written as an aggregation of
``max(struct(created_at, src_file, ...))`` rather than a window, so each
task pre-aggregates its rows before the shuffle and a heavily republished
event id cannot pile up in one task. The same rule makes merging
idempotent and order-independent: a record from an older file never
replaces one from a newer file, and merging the same files again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.staging import DETAILS_COLUMNS
from eventlake.operators.versions import VersionedStore

STAGED_COLUMNS = [out for out, _, _ in DETAILS_COLUMNS]
CURATED_COLUMNS = STAGED_COLUMNS + ["src_file"]
EVENTS = "events"
MERGED_FILES = "merged_files"


def with_file_times(staged: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach each row's file ``created_at`` from the raw file registry."""
    return staged.join(headers.select("src_file", "created_at"), "src_file", "left")


def latest_per_event(rows: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Reduce rows carrying ``created_at`` and ``src_file`` to one per event id.

    Only ``columns`` (default: all staged ones) are read, shuffled and
    returned, next to ``event_id``, ``src_file`` and ``created_at``. When the
    newest file holds differing records of an event, the one with the
    greatest values, compared column by column, wins.
    """
    payload = ["created_at", "src_file"] + [c for c in columns or STAGED_COLUMNS if c != "event_id"]
    best = (rows.where(F.col("event_id").isNotNull())
            .groupBy("event_id").agg(F.max(F.struct(*payload)).alias("r")))
    return best.select("event_id", *[F.col(f"r.{c}").alias(c) for c in payload])


def merge_new_files(store: VersionedStore, staged: DataFrame, headers: DataFrame) -> DataFrame:
    """Merge the files that ``store`` has not seen into its curated table; returns that table.

    ``staged`` holds staged details with ``src_file``. A file counts as new
    when its name and ``created_at`` have not been merged before. Without new
    files nothing is written; otherwise the table and the list of merged
    files become one new version together, so a stop leaves the old one.
    """
    files = with_file_times(staged.select("src_file").distinct(), headers)
    done = store.read(MERGED_FILES)
    if done is not None:
        done = done.select(F.col("src_file").alias("done_file"), F.col("created_at").alias("done_at"))
        files = files.join(done, (F.col("src_file") == F.col("done_file"))
                           & F.col("created_at").eqNullSafe(F.col("done_at")), "left_anti")
    if done is None or not files.isEmpty():
        payload = ["created_at", *CURATED_COLUMNS]
        rows = staged.join(files, "src_file").select(*payload)
        merged = files
        if done is not None:
            rows = rows.unionByName(store.read(EVENTS).select(*payload))
            merged = merged.unionByName(store.read(MERGED_FILES))
        store.write_version({EVENTS: latest_per_event(rows), MERGED_FILES: merged})
    return store.read(EVENTS).select(*CURATED_COLUMNS)
