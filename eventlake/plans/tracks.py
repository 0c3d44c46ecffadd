"""Storm outbreaks and tornado tracks: grouping events that belong together in time or space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.components import component_labels
from eventlake.plans.inputs import curated_events

OUTBREAK_GAP = "INTERVAL 6 HOURS"


def storm_outbreaks(events: DataFrame) -> DataFrame:
    """Per state, chains of events each starting within six hours of the chain's latest end.

    The chain test needs the running maximum of end times in begin order,
    a sequential scan per state. It is computed as a two-level prefix scan
    so a state with a large share of the events is not one task: events are
    windowed per (state, day), each day's maximum end and count of chain
    starts are carried forward over the state's days (one small summary row
    each), and the two levels are combined.
    """
    e = (events.where(F.col("begin_date_time").isNotNull() & F.col("state").isNotNull())
         .select(F.upper("state").alias("state"), "event_id", F.col("begin_date_time").alias("begin"),
                 F.greatest("begin_date_time", F.coalesce("end_date_time", "begin_date_time")).alias("end"))
         .withColumn("bucket", F.to_date("begin")))
    in_bucket = Window.partitionBy("state", "bucket").orderBy("begin", "event_id")
    before_in_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("prev_in_bucket", F.max("end").over(before_in_bucket))

    buckets = e.groupBy("state", "bucket").agg(F.max("end").alias("bucket_end"))
    earlier = Window.partitionBy("state").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("prev_buckets_end", F.max("bucket_end").over(earlier))

    e = e.join(buckets.select("state", "bucket", "prev_buckets_end"), ["state", "bucket"])
    prev_end = F.greatest("prev_in_bucket", "prev_buckets_end")
    e = e.withColumn("starts", (prev_end.isNull() | (F.col("begin") > prev_end + F.expr(OUTBREAK_GAP)))
                     .cast("int"))

    starts = e.groupBy("state", "bucket").agg(F.sum("starts").alias("bucket_starts"))
    starts = starts.withColumn("starts_before", F.coalesce(F.sum("bucket_starts").over(earlier), F.lit(0)))
    e = e.join(starts.select("state", "bucket", "starts_before"), ["state", "bucket"])
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("outbreak_no", (F.col("starts_before") + F.sum("starts").over(upto)).cast("int"))
    return (e.groupBy("state", "outbreak_no")
            .agg(F.min("begin").alias("first_begin"), F.max("end").alias("last_end"),
                 F.count(F.lit(1)).alias("events")))


def peak_concurrent_events(events: DataFrame) -> DataFrame:
    """Per state, the most events under way at one moment, and the first such moment.

    An event counts from its begin to its end, both included; without a
    later end it counts at its begin only. Begins and ends are first counted
    per moment, then summed within each year and carried from year to year,
    so that a busy state isn't one long sequence in one task.
    """
    e = events.where(F.col("state").isNotNull() & F.col("begin_date_time").isNotNull()).select(
        F.upper("state").alias("state"), F.col("begin_date_time").alias("begin"),
        F.greatest("begin_date_time", "end_date_time").alias("end"))
    moments = (e.select("state", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))).alias("m"))
        .groupBy("state", F.year("m.at").alias("year"), F.col("m.at").alias("at"))
        .agg(F.sum("m.begun").alias("begun"), F.sum("m.ended").alias("ended")))
    before = Window.partitionBy("state").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("state", "year").agg(F.sum(F.col("begun") - F.col("ended")).alias("left_over"))
               .select("state", "year", F.coalesce(F.sum("left_over").over(before), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("state", "year").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # Events that end at a moment are still under way at it.
    active = F.col("carried") + F.sum(F.col("begun") - F.col("ended")).over(so_far) + F.col("ended")
    peak = F.min(F.struct((-F.col("active")).alias("minus"), "at")).alias("p")
    return (moments.join(carried, ["state", "year"]).select("state", "at", active.alias("active"))
            .groupBy("state").agg(peak)
            .select("state", (-F.col("p.minus")).alias("peak_events"), F.col("p.at").alias("peak_at")))


def _norm(c: str) -> F.Column:
    return F.upper(F.trim(F.col(c)))


def tornado_track_chains(events: DataFrame) -> DataFrame:
    """Tornado segments linked into whole tracks across neighbouring zones.

    Segment A continues into B when both share an episode and A's "other"
    office and zone are B's office and zone. Each segment is linked to the
    zone key it lies in and to the key it continues into, but only to keys
    that are both lived in and pointed at, so components over segment-key
    edges are exactly the tracks.
    """
    t = events.where(F.upper("event_type") == "TORNADO").select(
        "event_id", "episode_id", _norm("wfo").alias("wfo"), F.col("cz_fips"),
        _norm("tor_other_wfo").alias("o_wfo"), F.col("tor_other_cz_fips").alias("o_fips"))
    own = t.where(F.col("episode_id").isNotNull() & F.col("wfo").isNotNull() & F.col("cz_fips").isNotNull()) \
        .select("event_id", F.struct("episode_id", "wfo", "cz_fips").alias("key"))
    target = t.where(F.col("episode_id").isNotNull() & F.col("o_wfo").isNotNull() & F.col("o_fips").isNotNull()) \
        .select("event_id", F.struct("episode_id", F.col("o_wfo").alias("wfo"),
                                     F.col("o_fips").alias("cz_fips")).alias("key"))
    linked_keys = own.select("key").intersect(target.select("key"))
    edges = (own.join(linked_keys, "key", "left_semi")
             .unionByName(target.join(linked_keys, "key", "left_semi")))
    labels = component_labels(edges.select(F.col("event_id").alias("item"),
                                           F.to_json("key").alias("key")))
    tracks = (t.select("event_id")
              .join(labels.withColumnRenamed("item", "event_id"), "event_id", "left")
              .withColumn("track_id", F.coalesce("label", "event_id")))
    sizes = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("segments"))
    return tracks.join(sizes, "track_id").select("event_id", "track_id", "segments")


def episode_track_lengths(events: DataFrame, paths: DataFrame) -> DataFrame:
    """Per episode with tornadoes: segments, whole tracks, reported length and width, mapped path.

    ``paths`` is the per-event location path table. ``total_length`` sums the
    reported segment lengths (miles), ``max_width`` is the widest segment
    (yards), and ``path_km`` sums the mapped paths of the segments that have
    location points.
    """
    tornadoes = events.where((F.upper("event_type") == "TORNADO") & F.col("episode_id").isNotNull())
    tracks = tornado_track_chains(events).select("event_id", "track_id")
    rows = (tornadoes.select("event_id", "episode_id", "tor_length", "tor_width")
            .join(tracks, "event_id", "left")
            .join(paths.select("event_id", "path_km"), "event_id", "left"))

    def not_nan(c: str) -> F.Column:
        return F.when(~F.isnan(c), F.col(c))

    return rows.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.countDistinct("track_id").alias("tracks"),
        F.sum(not_nan("tor_length")).alias("total_length"),
        F.max(not_nan("tor_width")).alias("max_width"),
        F.count("path_km").alias("located_segments"),
        F.coalesce(F.sum("path_km"), F.lit(0.0)).alias("path_km"))


def episode_track_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    """Per episode with tornadoes: segments, whole tracks, reported length and width, mapped path."""
    from eventlake.plans.geo import event_location_paths
    from eventlake.sources.tables import read_table

    events = curated_events(spark, root, "event_type", "episode_id", "wfo", "cz_fips", "tor_other_wfo",
                            "tor_other_cz_fips", "tor_length", "tor_width")
    return episode_track_lengths(events,
                                 event_location_paths(read_table(spark, root, "storm_locations_raw")))


def storm_outbreaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Per state, chains of events each starting within six hours of the chain's latest end."""
    events = curated_events(spark, root, "state", "begin_date_time", "end_date_time")
    return storm_outbreaks(events)


def tornado_track_chains_job(spark: SparkSession, root: str) -> DataFrame:
    """Tornado segments linked into whole tracks across neighbouring zones."""
    events = curated_events(spark, root, "event_type", "episode_id", "wfo", "cz_fips",
                            "tor_other_wfo", "tor_other_cz_fips")
    return tornado_track_chains(events)


def peak_concurrent_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the most events that were ever under way at once, and when."""
    return peak_concurrent_events(curated_events(spark, root, "state", "begin_date_time", "end_date_time"))
