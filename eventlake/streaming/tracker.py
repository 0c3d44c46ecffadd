"""Applying crawled listing pages to the file tracker as they arrive.

Each crawl is one discovery run whose pages are that crawl alone and whose
run time is the crawl time; crawls apply in crawl order. Within a
micro-batch that holds many crawls, the effect on one tracker row only depends
on that row and its file's own listings, in order. So the sightings of each
(file_name, source) key are gathered in crawl order, joined to the tracker
once, and folded into each row one after another.
Every batch writes the tracker's next version together with its batch id,
so a batch replayed after a restart is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.operators import tracker as trk
from eventlake.operators.versions import VersionedStore
from eventlake.sources.listing import listing_manifest

PROGRESS = "progress"
# What a sighting may change in a tracker row.
STATE = "struct<last_modified: date, size_bytes: bigint, downloaded: boolean>"
# Landed files per micro-batch: each batch writes the whole tracker once, however many crawls it holds.
BATCH_FILES = 500


def crawl_sightings(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per (crawl, file, source): the file as that crawl lists it.

    A file listed twice in one crawl keeps its latest modified time, then
    its largest size.
    """
    m = listing_manifest(pages, sources, keep_crawled_at=True)
    best = (m.groupBy("crawl_id", "crawled_at", "file_name", "source")
            .agg(F.max(F.struct("modified", "size_bytes", "url")).alias("b")))
    return best.select("crawl_id", "crawled_at", "file_name", F.col("source").alias("source_name"),
                       "b.url", "b.modified", "b.size_bytes")


def apply_crawls(tracker: DataFrame, sightings: DataFrame, change: str = "both") -> DataFrame:
    """The tracker after applying every crawl in ``sightings`` one by one, in crawl order."""
    # Crawls without a time or an id come after the others.
    order = [F.col("crawled_at").isNull().alias("untimed"), F.col("crawled_at").cast("timestamp_ntz").alias("crawled_at"),
             F.col("crawl_id").isNull().alias("unnumbered"), "crawl_id"]
    seen = sightings.groupBy(*trk.KEY).agg(
        F.sort_array(F.collect_list(F.struct(*order, "modified", "size_bytes", "url"))).alias("seen"))
    j = trk.conform(tracker).withColumn("_known", F.lit(True)).join(seen, trk.KEY, "full")
    known, first = F.col("_known").isNotNull(), F.get("seen", F.lit(0))

    def state(last_modified: Column, size_bytes: Column, downloaded: Column) -> Column:
        return F.struct(last_modified.alias("last_modified"), size_bytes.alias("size_bytes"),
                        downloaded.alias("downloaded")).cast(STATE)

    def see(row: Column, sighting: Column) -> Column:
        changed = trk.has_changed(change, row["last_modified"], row["size_bytes"], sighting["modified"], sighting["size_bytes"])
        return F.when(changed, state(F.to_date(sighting["modified"]), sighting["size_bytes"], F.lit(False))).otherwise(row)

    # A new file starts as its first sighting, which then changes nothing.
    start = F.when(known, state(F.col("last_modified"), F.col("size_bytes"), F.col("downloaded"))).otherwise(
        state(F.to_date(first["modified"]), first["size_bytes"], F.lit(False)))
    j = j.withColumn("_state", F.when(F.col("seen").isNull(), start).otherwise(F.aggregate("seen", start, see)))
    return trk.conform(j.select(
        *trk.KEY, "_state.*", "date_downloaded", F.when(known, F.col("url")).otherwise(first["url"]).alias("url"),
        F.when(known, F.col("date_discovered")).otherwise(first["crawled_at"]).alias("date_discovered")))


def _last_batch(store: VersionedStore) -> int:
    progress = store.read(PROGRESS)
    if progress is None:
        return -1
    return progress.agg(F.max("batch_id")).first()[0]


def tracker_stream(spark: SparkSession, landing: str, schema: StructType, sources: DataFrame,
                   store: VersionedStore, checkpoint: str, change: str = "both",
                   max_files_per_trigger: int | None = BATCH_FILES, available_now: bool = True) -> StreamingQuery:
    """Apply listing pages dropped into ``landing`` to the tracker in ``store``, batch by batch."""
    trk.init_tracker(spark, store)

    def apply_batch(pages: DataFrame, batch_id: int) -> None:
        if store.read(PROGRESS) is not None and batch_id <= _last_batch(store):
            return
        current = store.read(trk.TABLE, schema=trk.TRACKER_SCHEMA)
        new = apply_crawls(current, crawl_sightings(pages, sources), change)
        progress = spark.createDataFrame([(batch_id,)], "batch_id long")
        store.write_version({trk.TABLE: new, PROGRESS: progress})

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(apply_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
