"""Every published version of an event with its period of validity, for reports as of a past date.

Files republish events, changed or not. A version starts where the set of an
event's distinct records differs from the one in the file before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.curate import STAGED_COLUMNS, with_file_times
from eventlake.operators.versions import VersionedStore, new_work_dir
from eventlake.plans.inputs import staged_details
from eventlake.sources.tables import read_table

HISTORY = "event_history"
PAYLOAD = [c for c in STAGED_COLUMNS if c != "event_id"]


def event_revision_history(rows: DataFrame, work_path: str) -> DataFrame:
    """One row per event and version, from staged rows with ``src_file`` and its ``created_at``.

    ``valid_from`` is the time of the file that starts the version, ``valid_to``
    that of the next version, NULL for the last. Where an event's records
    in a file differ, the version shows one of them.

    Distinct records are written under ``work_path`` once; versions are then
    found from their digests alone, 128 bits a record, and only the records that
    start a version are read in full again.
    """
    # Hashes pass over NULLs, so where they stand is hashed too.
    nulls = [F.isnull(c) for c in STAGED_COLUMNS]
    digest = [F.xxhash64(*nulls, *STAGED_COLUMNS).alias("h1"), F.xxhash64(*reversed(STAGED_COLUMNS), *nulls).alias("h2")]
    record = ["event_id", "created_at", "src_file", "h1", "h2"]
    (rows.where(F.col("event_id").isNotNull()).select("event_id", "created_at", "src_file", *digest, *PAYLOAD)
     .groupBy(*record).agg(F.max(F.struct(*PAYLOAD)).alias("r")).write.parquet(work_path))
    records = rows.sparkSession.read.parquet(work_path)
    in_file = records.groupBy("event_id", "created_at", "src_file").agg(
        F.struct(F.count(F.lit(1)), F.bit_xor("h1"), F.bit_xor("h2")).alias("all"), F.min(F.struct("h1", "h2")).alias("one"))
    files = Window.partitionBy("event_id").orderBy("created_at", "src_file")
    starts = (in_file.withColumn("before", F.lag("all").over(files))
              .where(F.col("before").isNull() | (F.col("before") != F.col("all")))
              .select("event_id", F.row_number().over(files).alias("version"), "src_file", "created_at",
                      F.lead("created_at").over(files).alias("valid_to"), "one.h1", "one.h2"))
    return starts.join(records, record).select(
        "event_id", "version", "src_file", F.col("created_at").alias("valid_from"), "valid_to",
        *[F.col(f"r.{c}").alias(c) for c in PAYLOAD])


def as_known_at(history: DataFrame, time: F.Column) -> DataFrame:
    """The events as they were published at ``time``, at most one row per event."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def event_revision_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of each event with its period of validity, written as a table."""
    rows = with_file_times(staged_details(spark, root, keep=("src_file",)), read_table(spark, root, "raw_file_headers"))
    store = VersionedStore(spark, new_work_dir(spark, "history"))
    store.write_version({HISTORY: event_revision_history(rows, new_work_dir(spark, "event-records"))})
    return store.read(HISTORY)
