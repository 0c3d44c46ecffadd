"""Dashboard tables over staged and curated storm events.

Each function takes typed DataFrames and returns the summary DataFrame; the
``*_job`` functions read them from a table root. Aggregations are plain
``groupBy`` with partial (map-side) aggregation, so a state or event type
holding a large share of the rows is combined inside each task before the
shuffle. Windows only ever run over already-aggregated rows, never over raw
events, and top-k lists use ``orderBy().limit()``, which keeps a per-task
top-k before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.cleaning import damage_amount
from eventlake.operators.common import decade_of, month_of, with_region, year_of
from eventlake.operators.curate import latest_per_event, with_file_times
from eventlake.operators.versions import VersionedStore, new_work_dir
from eventlake.plans.fatalities import fatality_facts
from eventlake.plans.inputs import curated_events, staged_details, staged_fatalities, state_regions
from eventlake.sources.tables import read_table

DAMAGE_SUM = "decimal(28,4)"


def _not_nan(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _rank_rows(top: DataFrame, order: list) -> DataFrame:
    """Number the rows of an already-limited top-k result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- events by region, the headline dashboard table -------------------------------

def damage_amounts(staged: DataFrame) -> DataFrame:
    """Property and crop damage texts of every staged record as decimal amounts."""
    return staged.select(
        "event_id",
        "damage_property_raw",
        damage_amount("damage_property_raw").alias("damage_property"),
        "damage_crops_raw",
        damage_amount("damage_crops_raw").alias("damage_crops"),
    )


def events_by_region(staged: DataFrame, regions: DataFrame) -> DataFrame:
    """Event count and damage by region, decade and event type.

    Every staged record counts (repeats included); records without an event
    type are left out, and unknown states fall into a NULL region.
    """
    rows = with_region(staged.where(F.col("event_type").isNotNull()), regions)
    return (rows.groupBy("region", decade_of("begin_yearmonth").alias("decade"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(damage_amount("damage_property_raw")).cast(DAMAGE_SUM).alias("damage_property"),
                 F.sum(damage_amount("damage_crops_raw")).cast(DAMAGE_SUM).alias("damage_crops")))


def events_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Event count and damage by region, decade and event type."""
    return events_by_region(staged_details(spark, root), state_regions(spark, root))


def damage_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Property and crop damage texts of every staged record as decimal amounts."""
    return damage_amounts(staged_details(spark, root))


# --- curated-event summaries ---------------------------------------------------------

def _upper_type_state(events: DataFrame) -> DataFrame:
    return (events.withColumn("state", F.upper("state"))
            .withColumn("event_type", F.upper("event_type")))


def damage_by_state_year(events: DataFrame) -> DataFrame:
    """Events and summed damage per upper-cased state and year."""
    e = _upper_type_state(events)
    return (e.groupBy("state", year_of("begin_yearmonth").alias("year"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(damage_amount("damage_property_raw")).cast(DAMAGE_SUM).alias("damage_property"),
                 F.sum(damage_amount("damage_crops_raw")).cast(DAMAGE_SUM).alias("damage_crops")))


def casualties_by_event_type(events: DataFrame) -> DataFrame:
    """Injuries and deaths, direct and indirect, per upper-cased event type."""
    e = _upper_type_state(events)

    def total(c: str) -> F.Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return (e.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events"), total("injuries_direct"),
                 total("injuries_indirect"), total("deaths_direct"), total("deaths_indirect")))


def monthly_seasonality_by_region(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Events per region and calendar month, with the month's share of the region."""
    counts = (with_region(events, regions)
              .groupBy("region", month_of("begin_yearmonth").alias("month"))
              .agg(F.count(F.lit(1)).alias("events")))
    region_total = F.sum("events").over(Window.partitionBy("region"))
    return counts.withColumn("share", (F.col("events") / region_total).cast("double"))


def _total_damage(e: DataFrame) -> F.Column:
    return (F.coalesce(damage_amount("damage_property_raw"), F.lit(0))
            + F.coalesce(damage_amount("damage_crops_raw"), F.lit(0))).cast(DAMAGE_SUM)


def top_costliest_events(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` events with the highest property plus crop damage."""
    e = _upper_type_state(events).withColumn("total_damage", _total_damage(events))
    order = [F.col("total_damage").desc(), F.col("event_id").asc()]
    top = e.select("event_id", "state", "event_type", "begin_date_time", "total_damage") \
        .orderBy(*order).limit(k)
    return _rank_rows(top, order).select("rank", "event_id", "state", "event_type",
                                         "begin_date_time", "total_damage")


def _deaths(e: DataFrame) -> F.Column:
    return (F.coalesce(F.col("deaths_direct"), F.lit(0))
            + F.coalesce(F.col("deaths_indirect"), F.lit(0))).cast("bigint")


def deadliest_episodes(events: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` episodes with the most deaths, with their event count and states."""
    per_episode = (events.where(F.col("episode_id").isNotNull())
                   .groupBy("episode_id")
                   .agg(F.sum(_deaths(events)).cast("bigint").alias("deaths"),
                        F.count(F.lit(1)).alias("events"),
                        F.sort_array(F.collect_set(F.upper("state"))).alias("states"))
                   .where(F.col("deaths") > 0))
    order = [F.col("deaths").desc(), F.col("episode_id").asc()]
    top = per_episode.orderBy(*order).limit(k)
    return _rank_rows(top, order).select("rank", "episode_id", "deaths", "events", "states")


def episode_summary(events: DataFrame) -> DataFrame:
    """Per episode: events, time span, distinct states, property damage and deaths."""
    return (events.where(F.col("episode_id").isNotNull())
            .groupBy("episode_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min("begin_date_time").alias("first_begin"),
                 F.max("end_date_time").alias("last_end"),
                 F.countDistinct(F.upper("state")).alias("state_count"),
                 F.sum(F.coalesce(damage_amount("damage_property_raw"), F.lit(0)))
                 .cast(DAMAGE_SUM).alias("damage_property"),
                 F.sum(_deaths(events)).cast("bigint").alias("deaths")))


def episode_dimension(events: DataFrame) -> DataFrame:
    """One row per episode: its most common narrative, time span, events and states."""
    eps = events.where(F.col("episode_id").isNotNull())
    narrative = (eps.where(F.col("episode_narrative").isNotNull())
                 .groupBy("episode_id", "episode_narrative").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("episode_id")
                 # most frequent first, then the smallest text
                 .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "episode_narrative"))
                      .getField("episode_narrative").alias("episode_narrative")))
    spans = (eps.groupBy("episode_id")
             .agg(F.min("begin_date_time").alias("first_begin"),
                  F.max("end_date_time").alias("last_end"),
                  F.count(F.lit(1)).alias("events"),
                  F.sort_array(F.collect_set(F.upper("state"))).alias("states")))
    return spans.join(narrative, "episode_id", "left").select(
        "episode_id", "episode_narrative", "first_begin", "last_end", "events", "states")


def tornado_scale_by_decade(events: DataFrame) -> DataFrame:
    """Tornado counts per intensity scale and decade, mean path length, widest path."""
    t = events.where(F.upper("event_type") == "TORNADO")
    return (t.groupBy(F.upper("tor_f_scale").alias("scale"), decade_of("begin_yearmonth").alias("decade"))
            .agg(F.count(F.lit(1)).alias("tornadoes"),
                 F.avg(_not_nan("tor_length")).alias("mean_length"),
                 F.max(_not_nan("tor_width")).alias("max_width")))


def event_duration_by_type(events: DataFrame) -> DataFrame:
    """How long events of each upper-cased type last, in whole minutes."""
    e = (events.where(F.col("begin_date_time").isNotNull() & F.col("end_date_time").isNotNull())
         .withColumn("minutes", F.timestamp_diff("MINUTE", F.col("begin_date_time"),
                                                 F.col("end_date_time"))))
    return (e.groupBy(F.upper("event_type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("minutes").cast("double").alias("mean_minutes"),
                 F.max("minutes").cast("bigint").alias("max_minutes"),
                 F.count(F.when(F.col("end_date_time") < F.col("begin_date_time"), 1)).alias("negative")))


def valid_point(lat: str, lon: str) -> F.Column:
    """A usable coordinate pair: present, not NaN, not both 0 and within range."""
    la, lo = F.col(lat), F.col(lon)
    return (la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
            & ~((la == 0) & (lo == 0)) & la.between(-90, 90) & lo.between(-180, 180))


def geo_grid_counts(events: DataFrame) -> DataFrame:
    """Events per one-degree cell of their starting point."""
    return (events.where(valid_point("begin_lat", "begin_lon"))
            .groupBy(F.floor("begin_lat").cast("int").alias("cell_lat"),
                     F.floor("begin_lon").cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("events")))


def zone_hotspots(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most event-prone counties or zones within each state."""
    zones = (events.where(F.col("state").isNotNull() & F.col("cz_fips").isNotNull())
             .groupBy(F.upper("state").alias("state"), "cz_type", "cz_fips",
                      F.upper("cz_name").alias("cz_name"))
             .agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("state").orderBy(F.col("events").desc(), F.col("cz_fips").asc_nulls_first(),
                                            F.col("cz_type").asc_nulls_first(),
                                            F.col("cz_name").asc_nulls_first())
    return (zones.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("state", "rank", "cz_type", "cz_fips", "cz_name", "events"))


def office_workload(events: DataFrame) -> DataFrame:
    """Events per forecast office and year."""
    return (events.groupBy(F.upper("wfo").alias("wfo"), year_of("begin_yearmonth").alias("year"))
            .agg(F.count(F.lit(1)).alias("events")))


def events_utc_times(events: DataFrame) -> DataFrame:
    """Begin and end times moved to UTC by the offset ending each time-zone label."""
    offset = F.regexp_extract(F.trim("cz_timezone"), r"([+-]?[0-9]+)$", 1)
    hours = F.when(offset != "", offset.try_cast("int"))

    def to_utc(c: str) -> F.Column:
        return F.timestamp_add("HOUR", -hours, F.col(c))

    return events.select("event_id", "cz_timezone", "begin_date_time",
                         to_utc("begin_date_time").alias("begin_utc"),
                         to_utc("end_date_time").alias("end_utc"))


# --- yearly trends per region or state ----------------------------------------------

def _region_years(events: DataFrame, regions: DataFrame) -> DataFrame:
    return (with_region(events, regions)
            .withColumn("year", year_of("begin_yearmonth"))
            .where(F.col("region").isNotNull() & F.col("year").isNotNull())
            .groupBy("region", "year").agg(F.count(F.lit(1)).alias("events")))


def region_year_over_year(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's yearly event count against the year before."""
    yearly = _region_years(events, regions)
    prev = yearly.select("region", (F.col("year") + 1).alias("year"), F.col("events").alias("prev_events"))
    return (yearly.join(prev, ["region", "year"], "left")
            .withColumn("change_pct", (100.0 * (F.col("events") - F.col("prev_events"))
                                       / F.col("prev_events")).cast("double"))
            .select("region", "year", "events", "prev_events", "change_pct"))


def region_rolling_decade(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Ten-year moving average of each region's yearly event count."""
    yearly = _region_years(events, regions)
    w = Window.partitionBy("region").orderBy("year").rangeBetween(-9, 0)
    return yearly.withColumn("rolling_avg", (F.sum("events").over(w) / 10.0).cast("double"))


def yearly_anomalies_by_region(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Z-score of each region's yearly event count against its own years."""
    yearly = _region_years(events, regions)
    w = Window.partitionBy("region")
    sd = F.stddev_samp("events").over(w)
    z = (F.col("events") - F.avg("events").over(w)) / sd
    return yearly.withColumn(
        "z", F.when((F.count(F.lit(1)).over(w) >= 2) & (sd != 0), z).cast("double"))


def event_type_rank_in_region(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Event types ranked by frequency within each region; ties share a rank."""
    counts = (with_region(events.where(F.col("event_type").isNotNull()), regions)
              .groupBy("region", F.upper("event_type").alias("event_type"))
              .agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("region").orderBy(F.col("events").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def cumulative_damage_by_state(events: DataFrame) -> DataFrame:
    """Each state's property damage per year and accumulated over the years."""
    yearly = (events.withColumn("state", F.upper("state"))
              .withColumn("year", year_of("begin_yearmonth"))
              .where(F.col("state").isNotNull() & F.col("year").isNotNull())
              .groupBy("state", "year")
              .agg(F.sum(F.coalesce(damage_amount("damage_property_raw"), F.lit(0)))
                   .cast(DAMAGE_SUM).alias("damage")))
    w = Window.partitionBy("state").orderBy("year").rangeBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("cumulative", F.sum("damage").over(w).cast(DAMAGE_SUM))


def damage_rollup_region_state(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Events and property damage by state within region, by region, and overall."""
    rows = with_region(events.withColumn("state", F.upper("state")), regions)
    rolled = (rows.rollup("region", "state")
              .agg(F.grouping_id().alias("_level"),
                   F.count(F.lit(1)).alias("events"),
                   F.sum(F.coalesce(damage_amount("damage_property_raw"), F.lit(0)))
                   .cast(DAMAGE_SUM).alias("damage")))
    level = (F.when(F.col("_level") == 0, "state").when(F.col("_level") == 1, "region")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "region", "state", "events", "damage")


def magnitude_return_periods(events: DataFrame) -> DataFrame:
    """Yearly greatest magnitudes per state and event type, with how often each is reached.

    ``return_years`` is (years on record + 1) / (years whose maximum is at least as great).
    """
    known = (F.col("state").isNotNull() & F.col("event_type").isNotNull() & F.col("begin_yearmonth").isNotNull()
             & (F.col("magnitude") > 0) & (F.col("magnitude") < float("inf")))
    yearly = (_upper_type_state(events.where(known))
              .groupBy("state", "event_type", year_of("begin_yearmonth").alias("year"))
              .agg(F.max("magnitude").alias("max_magnitude")))
    series = Window.partitionBy("state", "event_type")
    # Ordered by falling magnitude, the default range counts equal maxima together.
    reached = F.count(F.lit(1)).over(series.orderBy(F.col("max_magnitude").desc()))
    return yearly.withColumn("return_years", (F.count(F.lit(1)).over(series) + 1) / reached)


def build_marts(staged: DataFrame, fatalities: DataFrame, headers: DataFrame, regions: DataFrame,
                publish: VersionedStore) -> int:
    """Publish curated events, fatality facts and the region table together as one version.

    ``staged`` holds staged details with ``src_file``; all three tables come from the same records.
    """
    return publish.write_version({
        "curated_events": latest_per_event(with_file_times(staged, headers)).drop("created_at"),
        "fct_fatalities": fatality_facts(fatalities, staged),
        "events_by_region": events_by_region(staged, regions)})


# --- jobs -----------------------------------------------------------------------------

def damage_by_state_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Events and summed damage per upper-cased state and year."""
    events = curated_events(spark, root, "state", "event_type", "begin_yearmonth",
                            "damage_property_raw", "damage_crops_raw")
    return damage_by_state_year(events)


def casualties_by_event_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Injuries and deaths, direct and indirect, per upper-cased event type."""
    events = curated_events(spark, root, "state", "event_type", "injuries_direct", "injuries_indirect",
                            "deaths_direct", "deaths_indirect")
    return casualties_by_event_type(events)


def monthly_seasonality_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per region and calendar month, with the month's share of the region."""
    events = curated_events(spark, root, "state", "begin_yearmonth")
    return monthly_seasonality_by_region(events, state_regions(spark, root))


def top_costliest_events_job(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` events with the highest property plus crop damage."""
    events = curated_events(spark, root, "state", "event_type", "begin_date_time",
                            "damage_property_raw", "damage_crops_raw")
    return top_costliest_events(events)


def deadliest_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` episodes with the most deaths, with their event count and states."""
    events = curated_events(spark, root, "episode_id", "state", "deaths_direct", "deaths_indirect")
    return deadliest_episodes(events)


def episode_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per episode: events, time span, distinct states, property damage and deaths."""
    events = curated_events(spark, root, "episode_id", "state", "begin_date_time", "end_date_time",
                            "damage_property_raw", "deaths_direct", "deaths_indirect")
    return episode_summary(events)


def episode_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per episode: its most common narrative, time span, events and states."""
    events = curated_events(spark, root, "episode_id", "state", "begin_date_time",
                            "end_date_time", "episode_narrative")
    return episode_dimension(events)


def tornado_scale_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    """Tornado counts per intensity scale and decade, mean path length, widest path."""
    events = curated_events(spark, root, "event_type", "tor_f_scale", "begin_yearmonth", "tor_length", "tor_width")
    return tornado_scale_by_decade(events)


def event_duration_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    """How long events of each upper-cased type last, in whole minutes."""
    events = curated_events(spark, root, "event_type", "begin_date_time", "end_date_time")
    return event_duration_by_type(events)


def geo_grid_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per one-degree cell of their starting point."""
    events = curated_events(spark, root, "begin_lat", "begin_lon")
    return geo_grid_counts(events)


def zone_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` most event-prone counties or zones within each state."""
    events = curated_events(spark, root, "state", "cz_type", "cz_fips", "cz_name")
    return zone_hotspots(events)


def office_workload_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per forecast office and year."""
    events = curated_events(spark, root, "wfo", "begin_yearmonth")
    return office_workload(events)


def events_utc_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Begin and end times moved to UTC by the offset ending each time-zone label."""
    events = curated_events(spark, root, "cz_timezone", "begin_date_time", "end_date_time")
    return events_utc_times(events)


def region_year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Each region's yearly event count against the year before."""
    events = curated_events(spark, root, "state", "begin_yearmonth")
    return region_year_over_year(events, state_regions(spark, root))


def region_rolling_decade_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten-year moving average of each region's yearly event count."""
    events = curated_events(spark, root, "state", "begin_yearmonth")
    return region_rolling_decade(events, state_regions(spark, root))


def yearly_anomalies_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Z-score of each region's yearly event count against its own years."""
    events = curated_events(spark, root, "state", "begin_yearmonth")
    return yearly_anomalies_by_region(events, state_regions(spark, root))


def event_type_rank_in_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Event types ranked by frequency within each region; ties share a rank."""
    events = curated_events(spark, root, "state", "event_type")
    return event_type_rank_in_region(events, state_regions(spark, root))


def cumulative_damage_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Each state's property damage per year and accumulated over the years."""
    events = curated_events(spark, root, "state", "begin_yearmonth", "damage_property_raw")
    return cumulative_damage_by_state(events)


def damage_rollup_region_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Events and property damage by state within region, by region, and overall."""
    events = curated_events(spark, root, "state", "damage_property_raw")
    return damage_rollup_region_state(events, state_regions(spark, root))


def magnitude_return_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """How often each state sees wind or hail of a given strength, from yearly maxima."""
    return magnitude_return_periods(
        curated_events(spark, root, "state", "event_type", "begin_yearmonth", "magnitude"))


def build_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per published dashboard table, after building all of them in one version."""
    store = VersionedStore(spark, new_work_dir(spark, "marts"))
    build_marts(staged_details(spark, root, keep=("src_file",)), staged_fatalities(spark, root),
                read_table(spark, root, "raw_file_headers"), state_regions(spark, root), store)
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name in ("curated_events", "fct_fatalities", "events_by_region")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
