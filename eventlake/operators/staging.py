"""Typed staging views over the all-string base tables.

Staging is one projection per dataset: every raw column is typed by a rule
(integer, bigint, double, text, time of day or timestamp), renamed, and the
load stamp is passed through. There is no filter and no deduplication, so
the staged view keeps the row count of its base table, and since every rule
is a built-in expression the projection fuses into the scan's codegen stage
with no shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.cleaning import (
    clean_text,
    dmy_fields,
    dmy_from_fields,
    double_from_clean,
    integral_from_clean,
    mdy_fields,
    mdy_from_fields,
    try_bigint,
    try_int,
)

# (output column, raw column, rule), in output order, for the details table.
DETAILS_COLUMNS: list[tuple[str, str, str]] = [
    ("episode_id", "EPISODE_ID", "bigint"),
    ("event_id", "EVENT_ID", "bigint"),
    ("begin_yearmonth", "BEGIN_YEARMONTH", "int"),
    ("begin_day", "BEGIN_DAY", "int"),
    ("begin_time_hhmm", "BEGIN_TIME", "hhmm"),
    ("end_yearmonth", "END_YEARMONTH", "int"),
    ("end_day", "END_DAY", "int"),
    ("end_time_hhmm", "END_TIME", "hhmm"),
    ("state", "STATE", "text"),
    ("state_fips", "STATE_FIPS", "int"),
    ("year", "YEAR", "int"),
    ("month_name", "MONTH_NAME", "text"),
    ("event_type", "EVENT_TYPE", "text"),
    ("cz_type", "CZ_TYPE", "text"),
    ("cz_fips", "CZ_FIPS", "int"),
    ("cz_name", "CZ_NAME", "text"),
    ("wfo", "WFO", "text"),
    ("begin_date_time", "BEGIN_DATE_TIME", "dmy"),
    ("cz_timezone", "CZ_TIMEZONE", "text"),
    ("end_date_time", "END_DATE_TIME", "dmy"),
    ("injuries_direct", "INJURIES_DIRECT", "int"),
    ("injuries_indirect", "INJURIES_INDIRECT", "int"),
    ("deaths_direct", "DEATHS_DIRECT", "int"),
    ("deaths_indirect", "DEATHS_INDIRECT", "int"),
    ("damage_property_raw", "DAMAGE_PROPERTY", "text"),
    ("damage_crops_raw", "DAMAGE_CROPS", "text"),
    ("source", "SOURCE", "text"),
    ("magnitude", "MAGNITUDE", "double"),
    ("magnitude_type", "MAGNITUDE_TYPE", "text"),
    ("flood_cause", "FLOOD_CAUSE", "text"),
    ("category", "CATEGORY", "text"),
    ("tor_f_scale", "TOR_F_SCALE", "text"),
    ("tor_length", "TOR_LENGTH", "double"),
    ("tor_width", "TOR_WIDTH", "double"),
    ("tor_other_wfo", "TOR_OTHER_WFO", "text"),
    ("tor_other_cz_state", "TOR_OTHER_CZ_STATE", "text"),
    ("tor_other_cz_fips", "TOR_OTHER_CZ_FIPS", "int"),
    ("tor_other_cz_name", "TOR_OTHER_CZ_NAME", "text"),
    ("begin_range", "BEGIN_RANGE", "double"),
    ("begin_azimuth", "BEGIN_AZIMUTH", "text"),
    ("begin_location", "BEGIN_LOCATION", "text"),
    ("end_range", "END_RANGE", "double"),
    ("end_azimuth", "END_AZIMUTH", "text"),
    ("end_location", "END_LOCATION", "text"),
    ("begin_lat", "BEGIN_LAT", "double"),
    ("begin_lon", "BEGIN_LON", "double"),
    ("end_lat", "END_LAT", "double"),
    ("end_lon", "END_LON", "double"),
    ("episode_narrative", "EPISODE_NARRATIVE", "text"),
    ("event_narrative", "EVENT_NARRATIVE", "text"),
    ("data_source", "DATA_SOURCE", "text"),
]

# (output column, raw column, rule), in output order, for the fatalities table.
FATALITIES_COLUMNS: list[tuple[str, str, str]] = [
    ("fatality_id", "FATALITY_ID", "bigint"),
    ("event_id", "EVENT_ID", "bigint"),
    ("fat_yearmonth", "FAT_YEARMONTH", "int"),
    ("fat_day", "FAT_DAY", "int"),
    ("fat_time_hhmm", "FAT_TIME", "hhmm"),
    ("fatality_type", "FATALITY_TYPE", "text"),
    ("fatality_age", "FATALITY_AGE", "int"),
    ("fatality_sex", "FATALITY_SEX", "text"),
    ("fatality_location", "FATALITY_LOCATION", "text"),
    ("fatality_date_time", "FATALITY_DATE", "mdy"),
    ("event_yearmonth", "EVENT_YEARMONTH", "int"),
]

# Rules whose staged value is a parsed type, for parse-failure reporting.
PARSED_RULES = ("int", "bigint", "double", "dmy", "mdy")

DETAILS_VIEW = "stg_storm_event_details"
FATALITIES_VIEW = "stg_storm_event_fatalities"


def _raw(df: DataFrame, name: str) -> Column:
    """The raw column, matched ignoring case; NULL when no file had it."""
    for c in df.columns:
        if c.upper() == name:
            return F.col(f"`{c}`")
    return F.lit(None).cast("string")


def _clean_layer(rule: str, cleaned: Column) -> Column:
    """Second projection: split timestamps into fields once; others pass through."""
    if rule == "dmy":
        return dmy_fields(cleaned)
    if rule == "mdy":
        return mdy_fields(cleaned)
    return cleaned


def _typed_layer(rule: str, c: Column) -> Column:
    """Third projection: type the cleaned text (or timestamp fields) by rule."""
    if rule == "int":
        return integral_from_clean(c, "int")
    if rule == "bigint":
        return integral_from_clean(c, "bigint")
    if rule == "double":
        return double_from_clean(c)
    if rule == "text":
        return c
    if rule == "hhmm":
        return F.lpad(c, 4, "0")
    if rule == "dmy":
        return dmy_from_fields(c)
    if rule == "mdy":
        return mdy_from_fields(c)
    raise ValueError(f"unknown staging rule {rule!r}")


def apply_rule(rule: str, raw: Column) -> Column:
    """Type one raw text column by its staging rule, as a single expression."""
    return _typed_layer(rule, _clean_layer(rule, clean_text(raw)))


def _stamp(df: DataFrame, now: datetime | None) -> Column:
    if "etl_inserted_at" in df.columns:
        return F.col("etl_inserted_at")
    if now is not None:
        return F.lit(now).cast("timestamp")
    return F.current_timestamp()


def stage(base: DataFrame, columns: list[tuple[str, str, str]], now: datetime | None = None,
          keep: tuple[str, ...] = (), presence: bool = False) -> DataFrame:
    """Project a raw base table through a column map.

    ``keep`` names extra base columns (such as ``src_file``) to carry through
    after the staged ones. The load stamp comes from the base table's
    ``etl_inserted_at`` when present, else from ``now``. With ``presence``,
    a boolean ``_present_<out>`` column per staged column tells whether the
    raw text was non-blank, for parse-failure reporting.

    The work is three stacked projections: trim every column, split the
    timestamp texts into fields, then type. Each intermediate value is
    referenced several times by the next layer and is not cheap, so Catalyst
    keeps the layers apart and each value is computed once per row; all three
    still run in one whole-stage-codegen stage with no shuffle.
    """
    flags = [f"_present_{out}" for out, _, _ in columns] if presence else []
    tail = [F.col("etl_inserted_at")] + [F.col(k) for k in keep] + [F.col(f) for f in flags]
    present = tuple(_resolved_name(base, raw) for _, raw, _ in columns)
    first, second, third = _layers(tuple(columns), present, presence)
    cleaned = base.select(*first, _stamp(base, now).alias("etl_inserted_at"), *[F.col(k) for k in keep])
    if presence:
        cleaned = cleaned.select("*", *[F.col(f"_v{i}").isNotNull().alias(flags[i])
                                        for i in range(len(columns))])
    return cleaned.select(*second, *tail).select(*third, *tail)


# Built Column expressions are unresolved trees that any DataFrame can use, so
# the three layers are built once per column map and Spark context: building
# a hundred-odd nested expressions through the Python API costs far more than
# Spark's own analysis of them.
_LAYER_CACHE: dict = {}


def _resolved_name(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.upper() == name:
            return c
    return None


def _layers(columns: tuple, present: tuple, presence: bool) -> tuple[list, list, list]:
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), columns, present, presence)
    if key not in _LAYER_CACHE:
        first = [clean_text(F.col(f"`{name}`") if name else F.lit(None).cast("string")).alias(f"_v{i}")
                 for i, name in enumerate(present)]
        second = [_clean_layer(rule, F.col(f"_v{i}")).alias(f"_v{i}") for i, (_, _, rule) in enumerate(columns)]
        third = [_typed_layer(rule, F.col(f"_v{i}")).alias(out) for i, (out, _, rule) in enumerate(columns)]
        _LAYER_CACHE[key] = (first, second, third)
    return _LAYER_CACHE[key]


def stage_details(base: DataFrame, now: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 52-column staged details: typed, trimmed, renamed; same row count."""
    return stage(base, DETAILS_COLUMNS, now, keep)


def stage_fatalities(base: DataFrame, now: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 12-column staged fatalities: typed, trimmed, renamed; same row count."""
    return stage(base, FATALITIES_COLUMNS, now, keep)


def stage_details_century_from(base: DataFrame) -> DataFrame:
    """Details timestamps whose two-digit-year century comes from the year-month.

    ``begin_date_time`` takes its century from ``begin_yearmonth`` and
    ``end_date_time`` from ``end_yearmonth``; when that is NULL the fixed
    69 pivot applies.
    """
    fields = base.select(
        try_bigint(_raw(base, "EVENT_ID")).alias("event_id"),
        try_int(_raw(base, "BEGIN_YEARMONTH")).alias("begin_yearmonth"),
        dmy_fields(clean_text(_raw(base, "BEGIN_DATE_TIME"))).alias("_bf"),
        try_int(_raw(base, "END_YEARMONTH")).alias("end_yearmonth"),
        dmy_fields(clean_text(_raw(base, "END_DATE_TIME"))).alias("_ef"),
    )
    return fields.select(
        "event_id", "begin_yearmonth",
        dmy_from_fields(F.col("_bf"), F.col("begin_yearmonth")).alias("begin_date_time"),
        "end_yearmonth",
        dmy_from_fields(F.col("_ef"), F.col("end_yearmonth")).alias("end_date_time"),
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staged projection as a named temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df
