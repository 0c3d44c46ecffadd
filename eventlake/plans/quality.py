"""Quality and lineage reports over the raw and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import checks
from eventlake.operators.curate import merge_new_files
from eventlake.operators.staging import (
    DETAILS_COLUMNS,
    FATALITIES_COLUMNS,
    stage_details,
    stage_details_century_from,
)
from eventlake.operators.versions import VersionedStore, new_work_dir
from eventlake.plans.inputs import RUN_TIME, staged_details, staged_fatalities, state_regions
from eventlake.sources.tables import read_table

RAW_TABLES = {"details": "storm_details_raw", "fatalities": "storm_fatalities_raw",
              "locations": "storm_locations_raw"}


def stage_details_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged details view over the raw details table."""
    df = staged_details(spark, root, RUN_TIME)
    df.createOrReplaceTempView("stg_storm_event_details")
    return df


def stage_fatalities_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged fatalities view over the raw fatalities table."""
    df = staged_fatalities(spark, root, RUN_TIME)
    df.createOrReplaceTempView("stg_storm_event_fatalities")
    return df


def stage_details_century_from_job(spark: SparkSession, root: str) -> DataFrame:
    """Details timestamps with the century taken from the record's year-month."""
    return stage_details_century_from(read_table(spark, root, "storm_details_raw"))


def curate_events_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """The curated event table, written as a version: one row per event id from its newest file."""
    store = VersionedStore(spark, new_work_dir(spark, "curated"))
    return merge_new_files(store, staged_details(spark, root, keep=("src_file",)),
                           read_table(spark, root, "raw_file_headers"))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Not-null check of staged event id, begin time and event type."""
    return checks.check_not_null(staged_details(spark, root))


def check_required_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw files whose header lacks a column their dataset requires."""
    return checks.check_required_columns(read_table(spark, root, "raw_file_headers"))


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset's raw table, as (dataset, row_count)."""
    parts = [read_table(spark, root, table).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("dataset"), "row_count") for name, table in RAW_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_min_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each dataset's raw table has at least one row."""
    return checks.check_min_rows(raw_row_counts(spark, root))


def header_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    """How each raw file's header departs from its dataset's columns."""
    return checks.header_drift_report(read_table(spark, root, "raw_file_headers"))


def column_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Present raw values that failed to parse, per typed column of details and fatalities."""
    details = checks.column_parse_failures(read_table(spark, root, "storm_details_raw"),
                                           DETAILS_COLUMNS, "details")
    fatalities = checks.column_parse_failures(read_table(spark, root, "storm_fatalities_raw"),
                                              FATALITIES_COLUMNS, "fatalities")
    return details.unionByName(fatalities)


def write_split_details(store: VersionedStore, raw: DataFrame) -> int:
    """Write the details fit for publishing (``details``) and the rest (``quarantine``) as one version."""
    good, quarantine = checks.split_not_null(raw)
    return store.write_version({"details": good, "quarantine": quarantine})


def quarantine_bad_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Details records failing the not-null checks, with their raw texts and reasons; both halves are written."""
    store = VersionedStore(spark, new_work_dir(spark, "staged-details"))
    write_split_details(store, read_table(spark, root, "storm_details_raw"))
    return store.read("quarantine")


def coordinate_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder or impossible coordinates in the staged details."""
    return checks.coordinate_quarantine(staged_details(spark, root))


def state_fips_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """State FIPS codes in the records that contradict the state lookup."""
    return checks.state_fips_conflicts(staged_details(spark, root), state_regions(spark, root))


def republished_event_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Event ids found in two or more raw files."""
    raw = read_table(spark, root, "storm_details_raw")
    raw_cols = [c for c in raw.columns if c != "src_file"]
    staged = stage_details(raw.select("*", *[F.col(c).alias(f"raw_{c}") for c in raw_cols]),
                           RUN_TIME, keep=("src_file", *[f"raw_{c}" for c in raw_cols]))
    return checks.republished_event_ids(staged, [f"raw_{c}" for c in raw_cols])


def republished_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns that changed between differing records of one event."""
    cols = [out for out, _, _ in DETAILS_COLUMNS if out != "event_id"]
    return checks.republished_changes(staged_details(spark, root), cols)


def event_type_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw event-type spelling with its canonical key and record count."""
    return checks.event_type_variants(read_table(spark, root, "storm_details_raw"))


def file_lineage_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct event ids contributed by each raw file."""
    raws = {name: read_table(spark, root, table) for name, table in RAW_TABLES.items()}
    return checks.file_lineage_counts(read_table(spark, root, "raw_file_headers"), raws)
