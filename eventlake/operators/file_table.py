"""A table kept per source file: a changed file's rows are replaced, all others stay as they were written.

Rows lie under ``data/load=<id>``, one load per run, each with the name of its
file; so there are as many stored files as the load had tasks, not one for
every source file. A version lists the live files with the load that holds
their rows, so replacing a file's old rows by its new ones is one change of
that list: readers see either all old or all new rows. What a stopped run wrote belongs to no
version, and the next run loads the same files again. Written rows are never
changed or moved.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from eventlake.operators.versions import VersionedStore, _exists, short_methods
from eventlake.sources.csv_source import HEADER_SCHEMA, file_headers, load_csv

FILES = "files"


def _data_path(store: VersionedStore) -> str:
    return f"{store.path}/data"


def file_states(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, src_file, bytes, modified) of every matching file, without reading any."""
    return (spark.read.format("binaryFile").load(paths)
            .select("path", F.element_at(F.split("path", "/"), -1).alias("src_file"),
                    F.col("length").alias("bytes"), F.col("modificationTime").alias("modified")))


def load_changed_files(spark: SparkSession, paths: str | list[str], store: VersionedStore, now: datetime) -> int:
    """Load the CSV files that are new or were written again since their last load; returns their number.

    Files are told apart by name, and a change by size or modification time.
    A file that is gone keeps its rows. Without changes nothing is written.
    """
    states = file_states(spark, paths)
    live = store.read(FILES)
    same = [F.col("s.src_file") == F.col("l.src_file"), F.col("s.bytes") == F.col("l.bytes"),
            F.col("s.modified") == F.col("l.modified")]
    changed = states if live is None else states.alias("s").join(live.alias("l"), same, "left_anti")
    found = {r["path"]: r for r in changed.collect()}
    if not found:
        return 0
    # Opened once: the load and the new version both go by these rows.
    headers = spark.createDataFrame(file_headers(spark, sorted(found)).collect(), HEADER_SCHEMA)
    load = uuid.uuid4().hex
    with short_methods(spark):
        load_csv(spark, sorted(found), now, headers).rows.write.parquet(f"{_data_path(store)}/load={load}")
    # States as listed before the load: a file that changes meanwhile counts as changed next time.
    loaded = spark.createDataFrame(list(found.values()), changed.schema).join(headers, "path").select(
        "src_file", "bytes", "modified", F.lit(load).alias("load"), "header")
    kept = [] if live is None else [live.join(loaded, "src_file", "left_anti").select(*loaded.columns)]
    store.write_version({FILES: kept[0].unionByName(loaded) if kept else loaded})
    return len(found)


def file_table(store: VersionedStore, preferred_order: list[str], version: int | None = None) -> DataFrame:
    """The rows of all live files: their columns by name, ``src_file`` and ``etl_inserted_at``.

    Columns follow ``preferred_order``, which are always there, then come any
    others in alphabetical order.
    """
    spark = store.spark
    live = store.read(FILES, version)
    named = {r["name"] for r in live.select(F.explode("header").alias("name")).distinct().collect()} if live else set()
    names = [*preferred_order, *sorted(named - set(preferred_order))]
    strings = [StructField(n, StringType()) for n in names]
    schema = StructType([*strings, StructField("src_file", StringType()),
                         StructField("etl_inserted_at", TimestampType()), StructField("load", StringType())])
    if live is None or not _exists(spark, _data_path(store)):
        return spark.createDataFrame([], schema).select(*names, "src_file", "etl_inserted_at")
    rows = spark.read.schema(schema).parquet(_data_path(store))
    return rows.join(F.broadcast(live.select("load", "src_file")), ["load", "src_file"], "left_semi").select(
        *names, "src_file", "etl_inserted_at")
