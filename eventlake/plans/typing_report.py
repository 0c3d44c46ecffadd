"""Per-function typing reports: what each cleaning rule made of every raw value.

Each report applies one rule to every raw column it is used on, over the
whole table, and lists ``(dataset, column_name, raw, value)``. They let a
data team audit a rule on real data (how many texts became NULL, which
spellings were accepted) and are cheap: one projection and an unpivot, no
shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import cleaning as C
from eventlake.operators.staging import DETAILS_COLUMNS, FATALITIES_COLUMNS
from eventlake.plans.inputs import RUN_TIME
from eventlake.sources.listing import (
    directory_sources,
    listing_rows,
    parse_listing_size,
    parse_listing_time,
)
from eventlake.sources.tables import read_table

TABLES = {"details": ("storm_details_raw", DETAILS_COLUMNS), "fatalities": ("storm_fatalities_raw", FATALITIES_COLUMNS)}


def rule_report(spark: SparkSession, root: str, rules: tuple[str, ...], fn, value_type: str) -> DataFrame:
    """Apply ``fn`` to every raw column whose staging rule is in ``rules``, in both datasets."""
    out = None
    for dataset, (table, columns) in TABLES.items():
        raw = read_table(spark, root, table)
        cols = [raw_name for _, raw_name, rule in columns if rule in rules]
        if not cols:
            continue
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"),
                          fn(F.col(c)).cast(value_type).alias("value")) for c in cols]
        part = raw.select(F.lit(dataset).alias("dataset"), F.explode(F.array(*pairs)).alias("p")) \
            .select("dataset", "p.column_name", "p.raw", "p.value")
        out = part if out is None else out.unionByName(part)
    return out


def try_int_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw integer field of details and fatalities with its typed value."""
    return rule_report(spark, root, ("int",), C.try_int, "int")


def try_bigint_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw id field with its typed 64-bit value."""
    return rule_report(spark, root, ("bigint",), C.try_bigint, "bigint")


def try_double_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw decimal field with its typed double."""
    return rule_report(spark, root, ("double",), C.try_double, "double")


def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw text field with its trimmed value, blank as NULL."""
    return rule_report(spark, root, ("text",), C.clean_text, "string")


def pad_hhmm_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw time-of-day field with its four-character value."""
    return rule_report(spark, root, ("hhmm",), C.pad_hhmm, "string")


def parse_dmy_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw details begin and end text with its parsed wall-clock time."""
    return rule_report(spark, root, ("dmy",), C.parse_dmy_timestamp, "timestamp_ntz")


def parse_mdy_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw fatality date text with its parsed wall-clock time."""
    return rule_report(spark, root, ("mdy",), C.parse_mdy_timestamp, "timestamp_ntz")


def listing_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Every file row of every crawled page: link target and raw modified and size texts."""
    return listing_rows(read_table(spark, root, "listing_pages")).select(
        "crawl_id", "url", "file_name", "modified_text", "size_text")


def _matching_rows(spark: SparkSession, root: str) -> DataFrame:
    dirs = directory_sources(read_table(spark, root, "feed_sources"))
    rows = listing_rows(read_table(spark, root, "listing_pages")).join(dirs, F.col("url") == F.col("source_url"))
    name = F.col("file_name")
    return rows.where((F.length(name) > 0) & name.startswith(F.col("prefix"))
                      & F.exists("suffixes", lambda s: name.endswith(s)))


def parse_listing_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Modified texts of listing rows that match a source, parsed (an unreadable one raises)."""
    return _matching_rows(spark, root).select("crawl_id", "file_name", "source", "modified_text",
                                              parse_listing_time(F.col("modified_text")).alias("modified"))


def parse_listing_size_job(spark: SparkSession, root: str) -> DataFrame:
    """Size texts of every listing row as numbers (0 for anything not all digits)."""
    return listing_rows(read_table(spark, root, "listing_pages")).select(
        "crawl_id", "file_name", "size_text", parse_listing_size(F.col("size_text")).alias("size_bytes"))


def with_load_stamp(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Every column kept, plus the load time ``etl_inserted_at`` (one value per load)."""
    stamp: Column = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.select("*", stamp.alias("etl_inserted_at"))


def load_stamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw details record with the load time appended."""
    return with_load_stamp(read_table(spark, root, "storm_details_raw"), RUN_TIME)


def staging_view_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged details, read back through their named view."""
    from eventlake.plans.quality import stage_details_job

    stage_details_job(spark, root)
    return spark.table("stg_storm_event_details")
