"""Data-quality checks run on a build before it may be published.

Each check returns a small DataFrame of findings computed in a single pass
with aggregate expressions (``count_if`` and friends), so a check over the
whole base table costs one scan and a tiny shuffle of partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.cleaning import SPACE_SEPARATORS, clean_text
from eventlake.operators.staging import DETAILS_COLUMNS, FATALITIES_COLUMNS, PARSED_RULES, stage

NOT_NULL_COLUMNS = ("event_id", "begin_date_time", "event_type")

# Columns every raw file of a dataset must have; other datasets need EVENT_ID.
REQUIRED_COLUMNS = {
    "details": ("EVENT_ID",),
    "fatalities": ("EVENT_ID", "FATALITY_ID"),
    "locations": ("EVENT_ID",),
}
DEFAULT_REQUIRED = ("EVENT_ID",)

DATASETS = ("details", "fatalities", "locations")


def _unpivot(wide: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def check_not_null(staged: DataFrame, columns: tuple[str, ...] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per checked column: how many staged rows hold NULL, and whether that is 0."""
    wide = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = _unpivot(wide, list(columns), "column_name", "failures")
    return long.select(F.lit("not_null").alias("check_name"), "column_name",
                       F.col("failures").cast("bigint").alias("failures"),
                       (F.col("failures") == 0).alias("passed"))


def normalized_header(header: Column | str = "header") -> Column:
    """Header names trimmed and upper-cased, for comparisons that ignore case."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(h, lambda x: F.upper(F.btrim(x, F.lit(SPACE_SEPARATORS))))


def _required_for(dataset: Column, required: dict[str, tuple[str, ...]]) -> Column:
    expr = F.array(*[F.lit(c) for c in DEFAULT_REQUIRED])
    for name, cols in required.items():
        expr = F.when(dataset == name, F.array(*[F.lit(c) for c in cols])).otherwise(expr)
    return expr


def check_required_columns(headers: DataFrame,
                           required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per (raw file, required column its header lacks)."""
    missing = F.array_except(_required_for(F.col("dataset"), required), normalized_header())
    return headers.select("src_file", "dataset", F.explode(missing).alias("missing_column"))


def check_min_rows(row_counts: DataFrame, min_rows: int = 1) -> DataFrame:
    """``row_counts`` has (dataset, row_count); passes when row_count >= min_rows."""
    return row_counts.select("dataset", F.col("row_count").cast("bigint").alias("row_count"),
                             F.lit(min_rows).cast("bigint").alias("min_rows"),
                             (F.col("row_count") >= min_rows).alias("passed"))


def header_drift_report(headers: DataFrame) -> DataFrame:
    """Per raw file: column count, names of its dataset it lacks, and whether shared names moved.

    ``reordered`` compares the order of the names every file of the dataset
    has with their order in the dataset's first file (by name).
    """
    norm = headers.select("src_file", "dataset", F.size("header").alias("column_count"),
                          normalized_header().alias("names"))
    names = norm.select("dataset", "src_file", F.explode(F.array_distinct("names")).alias("name"))
    files = norm.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.min_by("names", "src_file").alias("first_names"))
    per_name = names.groupBy("dataset", "name").agg(F.count(F.lit(1)).alias("n"))
    per_dataset = (per_name.join(files, "dataset")
                   .groupBy("dataset", "first_names")
                   .agg(F.collect_set("name").alias("all_names"),
                        F.collect_set(F.when(F.col("n") == F.col("n_files"), F.col("name"))).alias("common")))
    joined = norm.join(per_dataset, "dataset")

    def shared(arr: str) -> Column:
        return F.filter(F.col(arr), lambda x: F.array_contains(F.col("common"), x))

    return joined.select(
        "src_file", "dataset", F.col("column_count").cast("int").alias("column_count"),
        F.sort_array(F.array_except("all_names", "names")).alias("missing_columns"),
        (shared("names") != shared("first_names")).alias("reordered"))


def column_parse_failures(base: DataFrame, columns: list[tuple[str, str, str]], dataset: str) -> DataFrame:
    """Per typed column: non-blank raw values, and how many of them failed to parse."""
    typed_cols = [c for c in columns if c[2] in PARSED_RULES]
    staged = stage(base, typed_cols, presence=True)
    aggs = []
    for out, _, _ in typed_cols:
        present = F.col(f"_present_{out}")
        aggs.append(F.count_if(present).alias(f"nb_{out}"))
        aggs.append(F.count_if(present & F.col(out).isNull()).alias(f"fail_{out}"))
    wide = staged.agg(*aggs)
    pairs = ", ".join(f"'{out}', `nb_{out}`, `fail_{out}`" for out, _, _ in typed_cols)
    return wide.selectExpr(f"stack({len(typed_cols)}, {pairs}) as (column_name, non_blank, failures)") \
        .select(F.lit(dataset).alias("dataset"), "column_name",
                F.col("non_blank").cast("bigint").alias("non_blank"),
                F.col("failures").cast("bigint").alias("failures"))


def split_not_null(raw: DataFrame, columns: tuple[str, ...] = NOT_NULL_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Split raw details into staged rows fit for publishing and a quarantine.

    Returns ``(good, quarantine)``: good rows have every checked column
    present; each quarantined row keeps its file, the untouched raw texts of
    the checked columns and the list of those that are NULL, in order.
    """
    tagged = raw.select("*", F.col("EVENT_ID").alias("raw_event_id"),
                        F.col("BEGIN_DATE_TIME").alias("raw_begin_date_time"),
                        F.col("EVENT_TYPE").alias("raw_event_type"))
    staged = stage(tagged, DETAILS_COLUMNS,
                   keep=("src_file", "raw_event_id", "raw_begin_date_time", "raw_event_type"))
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                      lambda x: x.isNotNull())
    flagged = staged.withColumn("failed_columns", failed)
    good = (flagged.where(F.size("failed_columns") == 0)
            .drop("failed_columns", "raw_event_id", "raw_begin_date_time", "raw_event_type"))
    quarantine = flagged.where(F.size("failed_columns") > 0).select(
        "src_file", "raw_event_id", "raw_begin_date_time", "raw_event_type", "failed_columns")
    return good, quarantine


def coordinate_quarantine(staged: DataFrame) -> DataFrame:
    """One row per (record, coordinate) that is 0, NaN or out of range."""
    long = staged.select("event_id", F.expr(
        "stack(4, 'begin_lat', begin_lat, 'begin_lon', begin_lon, 'end_lat', end_lat, "
        "'end_lon', end_lon) as (column_name, value)"))
    v = F.col("value")
    limit = F.when(F.col("column_name").endswith("_lat"), F.lit(90.0)).otherwise(F.lit(180.0))
    bad = v.isNotNull() & (F.isnan(v) | (v == 0) | (v < -limit) | (v > limit))
    return long.where(bad).select("event_id", "column_name", "value")


def state_fips_conflicts(staged: DataFrame, regions: DataFrame) -> DataFrame:
    """(state, FIPS) pairs in the records that contradict the state lookup, with counts."""
    lookup = regions.select(F.col("state").alias("lookup_state"), F.col("state_fips").alias("expected_fips"))
    rows = staged.where(F.col("state_fips").isNotNull()).join(
        lookup, F.upper(F.col("state")) == F.col("lookup_state"))
    return (rows.where(F.col("state_fips") != F.col("expected_fips"))
            .groupBy(F.col("lookup_state").alias("state"), "state_fips", "expected_fips")
            .agg(F.count(F.lit(1)).alias("rows")))


def republished_event_ids(staged_with_raw: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Event ids found in two or more raw files, with record and distinct-record counts.

    The ids are found from (event id, file) pairs alone. Records are then
    compared by the SHA-256 digest of their raw fields, so whole records are
    never shuffled.
    """
    known = staged_with_raw.where(F.col("event_id").isNotNull())
    ids = (known.select("event_id", "src_file").distinct()
           .groupBy("event_id").agg(F.count(F.lit(1)).alias("file_count"))
           .where(F.col("file_count") >= 2))
    # JSON leaves out NULL fields and keeps empty ones, so the two stay apart.
    record = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw_columns])), 256)
    return (known.select("event_id", record.alias("record")).join(ids, "event_id")
            .groupBy("event_id", "file_count")
            .agg(F.count(F.lit(1)).alias("record_count"), F.countDistinct("record").alias("distinct_records")))


def republished_changes(staged: DataFrame, columns: list[str]) -> DataFrame:
    """For events with differing records: each column taking several values, and how many.

    Events with a single record are set aside by counting ids alone; only
    the records of the others are reduced to distinct ones and unpivoted, so
    the work is proportional to the republished events.
    """
    known = staged.where(F.col("event_id").isNotNull())
    several = (known.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).select("event_id"))
    candidates = known.select("event_id", *columns).join(several, "event_id", "left_semi").dropDuplicates()
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in columns)
    long = candidates.selectExpr("event_id", f"stack({len(columns)}, {pairs}) as (column_name, value)")
    return (long.groupBy("event_id", "column_name")
            .agg(F.countDistinct(F.struct("value")).alias("distinct_values"))
            .where(F.col("distinct_values") > 1))


def event_type_variants(raw: DataFrame) -> DataFrame:
    """Every raw event-type spelling with its canonical key and record count."""
    key = F.upper(clean_text("EVENT_TYPE"))
    return (raw.where(key.isNotNull())
            .groupBy(F.col("EVENT_TYPE").alias("spelling"))
            .agg(F.first(key).alias("type_key"), F.count(F.lit(1)).alias("records")))


def file_lineage_counts(headers: DataFrame, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw file: records contributed and distinct (trimmed) event ids named."""
    parts = [df.select("src_file", F.lit(name).alias("dataset"),
                       F.btrim(F.col("EVENT_ID"), F.lit(SPACE_SEPARATORS)).alias("eid"))
             for name, df in raw_tables.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_file = rows.groupBy("src_file", "dataset").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("eid").alias("distinct_event_ids"))
    return headers.join(per_file, ["src_file", "dataset"], "left").select(
        "src_file", "dataset", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("distinct_event_ids", F.lit(0)).cast("bigint").alias("distinct_event_ids"))


__all__ = [
    "check_not_null", "check_required_columns", "check_min_rows", "header_drift_report",
    "column_parse_failures", "split_not_null", "coordinate_quarantine", "state_fips_conflicts",
    "republished_event_ids", "republished_changes", "event_type_variants", "file_lineage_counts",
    "DETAILS_COLUMNS", "FATALITIES_COLUMNS", "DATASETS",
]
