"""The file tracker: which remote files exist, and which still need fetching.

The tracker's logical key is ``(file_name, source_name)``; it is not
enforced, so duplicates are carried along untouched. Every change is a pure
DataFrame -> DataFrame function whose result is written as the next version
of a :class:`~eventlake.operators.versions.VersionedStore`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from eventlake.operators.versions import VersionedStore

TRACKER_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("url", StringType()),
    StructField("last_modified", DateType()),
    StructField("source_name", StringType()),
    StructField("size_bytes", LongType()),
    StructField("date_discovered", TimestampNTZType()),
    StructField("downloaded", BooleanType()),
    StructField("date_downloaded", TimestampNTZType()),
])
TRACKER_COLUMNS = [f.name for f in TRACKER_SCHEMA.fields]
KEY = ["file_name", "source_name"]
TABLE = "file_tracker"

# Update rules: 'both' refreshes a file only when its date and its size both
# changed (NULL on either side means no change); 'any' refreshes it when
# either changed, comparing NULL-safely.
CHANGE_RULES = ("both", "any")


def conform(tracker: DataFrame) -> DataFrame:
    """The tracker's eight columns, in order, with their declared types."""
    return tracker.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRACKER_SCHEMA.fields])


def empty_tracker(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRACKER_SCHEMA)


def init_tracker(spark: SparkSession, store: VersionedStore) -> DataFrame:
    """Open the tracker, creating an empty first version when none exists.

    An existing tracker is returned unchanged; creating twice is harmless.
    """
    current = store.read(TABLE, schema=TRACKER_SCHEMA)
    if current is not None:
        return current
    store.write_version({TABLE: empty_tracker(spark)})
    return store.read(TABLE, schema=TRACKER_SCHEMA)


def has_changed(rule: str, old_date: Column, old_size: Column, modified: Column, size: Column) -> Column:
    if rule == "both":
        # The stored date, as midnight, against the listed time with its minutes.
        return (old_date.cast("timestamp_ntz") != modified) & (old_size != size)
    if rule == "any":
        return ~old_date.eqNullSafe(F.to_date(modified)) | ~old_size.eqNullSafe(size)
    raise ValueError(f"change must be one of {CHANGE_RULES}")


def upsert(tracker: DataFrame, files: DataFrame, now: datetime, change: str = "both") -> DataFrame:
    """Upsert discovered files, one row per (file_name, source), into the tracker.

    ``files`` has ``file_name, source, url, modified, size_bytes``. A new key
    is inserted with ``date_discovered = now`` and ``downloaded = false``.
    Every tracker row of a known key whose file changed (by ``change``)
    takes the new date and size and is marked for refetch; its url,
    discovery time and last download time are kept. Nothing is deleted.
    One full outer join on the key does it all, so the tracker and the
    listing are each shuffled once.
    """
    t = conform(tracker).withColumn("_in_tracker", F.lit(True))
    f = files.select(F.col("file_name"), F.col("source").alias("source_name"),
                     F.col("url").alias("_new_url"), F.col("modified").alias("_modified"),
                     F.col("size_bytes").alias("_size"), F.lit(True).alias("_listed"))
    j = t.join(f, KEY, "full")
    present = F.col("_in_tracker").isNotNull()
    listed = F.col("_listed").isNotNull()
    update = present & listed & F.coalesce(
        has_changed(change, F.col("last_modified"), F.col("size_bytes"), F.col("_modified"), F.col("_size")),
        F.lit(False))
    insert = ~present
    out = j.select(
        "file_name",
        F.when(insert, F.col("_new_url")).otherwise(F.col("url")).alias("url"),
        F.when(insert | update, F.to_date("_modified")).otherwise(F.col("last_modified")).alias("last_modified"),
        "source_name",
        F.when(insert | update, F.col("_size")).otherwise(F.col("size_bytes")).alias("size_bytes"),
        F.when(insert, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("date_discovered")).alias("date_discovered"),
        F.when(insert | update, F.lit(False)).otherwise(F.col("downloaded")).alias("downloaded"),
        F.when(insert, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("date_downloaded")).alias("date_downloaded"),
    )
    return conform(out)


def pending(tracker: DataFrame) -> DataFrame:
    """Tracker rows still to download: ``downloaded`` is false (NULL is not pending)."""
    return tracker.where(F.col("downloaded") == F.lit(False)).select("file_name", "url", "source_name")


def mark_fetched(tracker: DataFrame, receipts: DataFrame, now: datetime) -> DataFrame:
    """Mark rows whose (file_name, source_name) has an ok receipt as downloaded at ``now``.

    Matching on the whole key means a file name shared by two sources is only
    marked for the source that was fetched.
    """
    ok = (receipts.where(F.col("ok")).select(*KEY).distinct()
          .withColumn("_fetched", F.lit(True)))
    j = conform(tracker).join(ok, KEY, "left")
    hit = F.col("_fetched").isNotNull()
    return conform(j.withColumn("downloaded", F.when(hit, F.lit(True)).otherwise(F.col("downloaded")))
                   .withColumn("date_downloaded", F.when(hit, F.lit(now).cast("timestamp_ntz"))
                               .otherwise(F.col("date_downloaded"))))


def reset(tracker: DataFrame) -> DataFrame:
    """An emptied tracker with the same columns: the next run rediscovers everything."""
    return conform(tracker).limit(0)


def status_summary(tracker: DataFrame) -> DataFrame:
    """Per source: rows, distinct files, downloaded, pending, unknown, last download time."""
    d = F.col("downloaded")
    return tracker.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("file_name").alias("files"),
        F.count_if(d == F.lit(True)).alias("downloaded"),
        F.count_if(d == F.lit(False)).alias("pending"),
        F.count_if(d.isNull()).alias("unknown"),
        F.max("date_downloaded").alias("last_download"))


def duplicate_keys(tracker: DataFrame) -> DataFrame:
    """Keys stored more than once, and whether the copies disagree on download state."""
    return (conform(tracker).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.struct(*TRACKER_COLUMNS)).alias("distinct_rows"),
                 (F.countDistinct(F.struct("downloaded")) > 1).alias("conflicting_downloaded"))
            .where(F.col("rows") > 1))


def vanished(tracker: DataFrame, listed: DataFrame) -> DataFrame:
    """Tracker rows whose key the latest listings no longer show."""
    keys = listed.select("file_name", F.col("source").alias("source_name")).distinct()
    return conform(tracker).join(keys, KEY, "left_anti").select(
        "file_name", "source_name", "last_modified", "size_bytes", "downloaded")
