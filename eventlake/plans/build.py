"""Build, check and publish: the batch that turns raw CSV files into the readers' copy.

One build loads the three base tables from their CSV files, stages details
and fatalities, and runs every check on that same build. The base and
staged tables are published together as one new version of the readers'
store only when every check passes; the version is marked complete after
its last table is written, so a failed or stopped build leaves the
previous version as the one readers see.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import checks
from eventlake.operators.staging import DETAILS_VIEW, FATALITIES_VIEW, stage_details, stage_fatalities
from eventlake.operators.versions import VersionedStore, new_work_dir
from eventlake.sources.datasets import RAW_COLUMNS
from eventlake.sources.csv_source import (
    HEADER_SCHEMA,
    file_headers,
    load_csv,
    read_loaded,
    scan_files,
    write_load,
)

BASE_TABLES = {
    "details": "base_storm_event__details",
    "fatalities": "base_storm_event__fatalities",
    "locations": "base_storm_event__locations",
}
CHECK_COLUMNS = ["check_name", "dataset", "column_name", "failures", "passed"]


def load_dataset(spark: SparkSession, paths: str | list[str], out_path: str, now: datetime) -> DataFrame:
    """Load one dataset's CSV files, write them in full at ``out_path`` and return the base table."""
    write_load(load_csv(spark, paths, now), out_path)
    return read_loaded(spark, out_path)


def run_checks(spark: SparkSession, bases: dict[str, DataFrame], staged_details_df: DataFrame,
               headers: DataFrame, min_rows: int = 1) -> DataFrame:
    """Every check of one build: not-null, required columns and minimum rows."""
    not_null = checks.check_not_null(staged_details_df).select(
        "check_name", F.lit("details").alias("dataset"), "column_name", "failures", "passed")
    required_rows = []
    for dataset, cols in checks.REQUIRED_COLUMNS.items():
        for col in cols:
            required_rows.append((dataset, col))
    required = spark.createDataFrame(required_rows, "dataset string, column_name string")
    lacking = checks.check_required_columns(headers).groupBy(
        "dataset", F.col("missing_column").alias("column_name")).agg(F.count(F.lit(1)).alias("n"))
    req = (required.join(lacking, ["dataset", "column_name"], "left")
           .select(F.lit("required_columns").alias("check_name"), "dataset", "column_name",
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"))
           .withColumn("passed", F.col("failures") == 0))
    counts = None
    for dataset, df in bases.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(dataset).alias("dataset"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    mins = checks.check_min_rows(counts, min_rows).select(
        F.lit("min_rows").alias("check_name"), "dataset", F.lit(None).cast("string").alias("column_name"),
        F.greatest(F.lit(0), F.lit(min_rows) - F.col("row_count")).cast("bigint").alias("failures"),
        "passed")
    return not_null.unionByName(req).unionByName(mins).select(*CHECK_COLUMNS)


def store_build(spark: SparkSession, raw_paths: dict[str, str | list[str]], build_dir: str, now: datetime) -> None:
    """Load each dataset's CSV files into ``build_dir/<dataset>``, their headers into ``build_dir/headers``.

    ``raw_paths`` maps ``details``, ``fatalities`` and ``locations`` to their CSV files.
    """
    for dataset, paths in raw_paths.items():
        path = f"{build_dir}/headers/dataset={dataset}"
        file_headers(spark, paths).withColumn("src_file", F.element_at(F.split("path", "/"), -1)).write.parquet(path)
        write_load(scan_files(spark, spark.read.parquet(path), now, RAW_COLUMNS.get(dataset)), f"{build_dir}/{dataset}")


def check_build(spark: SparkSession, build_dir: str, datasets: tuple[str, ...] = checks.DATASETS) -> DataFrame:
    """Run every check on a stored build; nothing is loaded, built or published."""
    bases = {d: read_loaded(spark, f"{build_dir}/{d}") for d in datasets}
    return run_checks(spark, bases, stage_details(bases["details"]), spark.read.parquet(f"{build_dir}/headers"))


def publish_build(spark: SparkSession, build_dir: str, publish: VersionedStore) -> int:
    """Publish a stored build's base and staged tables together as the readers' next version."""
    bases = {d: read_loaded(spark, f"{build_dir}/{d}") for d in BASE_TABLES}
    return publish.write_version({**{BASE_TABLES[d]: df for d, df in bases.items()},
                                  DETAILS_VIEW: stage_details(bases["details"]),
                                  FATALITIES_VIEW: stage_fatalities(bases["fatalities"])})


def publish_if_sound(spark: SparkSession, build_dir: str, publish: VersionedStore) -> tuple[DataFrame, int | None]:
    """Check a stored build and publish it only if every check passes.

    Returns the check results (a small DataFrame) and the published version
    number, or None when nothing was published.
    """
    results = check_build(spark, build_dir)
    collected = results.collect()
    passed = all(r["passed"] for r in collected)
    return spark.createDataFrame(collected, results.schema), publish_build(spark, build_dir, publish) if passed else None


def build_and_publish(spark: SparkSession, raw_paths: dict[str, str | list[str]], publish: VersionedStore,
                      now: datetime) -> tuple[DataFrame, int | None]:
    """Build all datasets, check them, and publish a new version only if every check passes.

    Returns the check results and the published version number, or None.
    """
    build_dir = new_work_dir(spark, "build")
    store_build(spark, raw_paths, build_dir, now)
    return publish_if_sound(spark, build_dir, publish)


def build_without_checks(spark: SparkSession, raw_paths: dict[str, str | list[str]], publish: VersionedStore,
                         now: datetime) -> int:
    """Build all datasets and publish them whatever the checks would say; returns the version."""
    build_dir = new_work_dir(spark, "build")
    store_build(spark, raw_paths, build_dir, now)
    return publish_build(spark, build_dir, publish)


PUBLISHED_TABLES = [BASE_TABLES["details"], BASE_TABLES["fatalities"], BASE_TABLES["locations"],
                    DETAILS_VIEW, FATALITIES_VIEW]


def latest_published_version(spark: SparkSession, publish: VersionedStore) -> DataFrame:
    """One row per table of the newest complete published version, with its row count."""
    version = publish.latest_version()
    if version is None:
        return spark.createDataFrame([], "version int, table_name string, rows bigint")
    out = None
    for name in PUBLISHED_TABLES:
        df = publish.read(name, version).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(version).cast("int").alias("version"), F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint").alias("rows"))
        out = df if out is None else out.unionByName(df)
    return out


def load_incremental(spark: SparkSession, paths: str | list[str], store: VersionedStore,
                     now: datetime, preferred_order: list[str] | None = None) -> DataFrame | None:
    """Append only files not loaded before, as one new increment of ``store``.

    Each increment holds the new rows (with ``src_file``) and the list of
    files they came from, and counts only once complete, so a stopped run
    leaves nothing behind that a later run would skip. Returns the new rows,
    or None when there was nothing new.
    """
    # Opened once: the load and the list of loaded files both go by these rows.
    found = file_headers(spark, paths, loaded_files(spark, store)).collect()
    if not found:
        return None
    new = spark.createDataFrame(found, HEADER_SCHEMA)
    rows = load_csv(spark, paths, now, headers=new, preferred_order=preferred_order).rows
    files = new.select(F.element_at(F.split("path", "/"), -1).alias("src_file"))
    version = store.write_version({"rows": rows, "files": files})
    return store.read("rows", version)


def loaded_files(spark: SparkSession, store: VersionedStore) -> DataFrame | None:
    """Names of every file in a complete increment."""
    versions = store.versions()
    if not versions:
        return None
    return spark.read.parquet(*[f"{store.version_path(v)}/files" for v in versions]).select("src_file")


def incremental_table(spark: SparkSession, store: VersionedStore,
                      preferred_order: list[str] | None = None) -> DataFrame | None:
    """The appended table: every complete increment, aligned by column name."""
    out = None
    for v in store.versions():
        df = spark.read.parquet(f"{store.version_path(v)}/rows")
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is not None and preferred_order:
        tail = ["src_file", "etl_inserted_at"]
        known = [c for c in preferred_order if c in out.columns]
        rest = [c for c in out.columns if c not in known and c not in tail]
        out = out.select(*known, *rest, *[c for c in tail if c in out.columns])
    return out
