"""Loading gzip CSV extracts whose columns drift from file to file.

Spark's CSV reader maps columns by position, so one scan over files headed
``A,B,C`` and ``B,A,D`` would silently put values in the wrong columns. The
loader therefore:

1. lists the files (``binaryFile`` without the content column, so no file
   is read whole) and reads each file's first line on the executors,
2. scans all files whose headers are equally long, and whose lines end
   alike, at once into numbered columns, in RFC 4180 mode with multi-line
   records: fifty column orders need no more scans than one, and
3. puts each field in its place by its file's header; columns that a file
   lacks are NULL.

Two kinds of records are set aside rather than loaded. A malformed one has the
wrong number of fields: the scan runs in ``PERMISSIVE`` mode with a
corrupt-record column, which is set in exactly these rows. An undecodable one
isn't valid UTF-8: files are read byte by character, so a record's bytes can be
tested before they become text, and the bytes themselves are kept for repair.
Because the base table is written from a scan of every column, column pruning
can never let either kind back in.
"""

from __future__ import annotations

import csv
import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from eventlake.operators.versions import _exists, read_if_there, short_methods

CORRUPT = "_corrupt_record"
LOADED, REJECTED, UNDECODABLE = "loaded", "rejected", "undecodable"
RECORDS = "records"
UNDECODABLE_SCHEMA = "src_file string, record binary"
HEADER_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("file", StringType()),
    StructField("header", ArrayType(StringType())),
    StructField("line_sep", StringType()),
])
_BOM = "﻿"


def _open_binary(uri: str):
    """Open a file given as an encoded URI on any file system pyarrow knows, decompressing gzip."""
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(uri)
    stream = filesystem.open_input_stream(inner, compression=None)
    return gzip.GzipFile(fileobj=stream) if uri.endswith(".gz") else stream


def read_header(uri: str, max_bytes: int = 1 << 20) -> tuple[list[str], str]:
    """The header names and line ending of one CSV file (reads only its first line)."""
    with _open_binary(uri) as f:
        head = f.read(max_bytes)
        while b"\n" not in head and (more := f.read(max_bytes)):
            head += more
    first, _, _ = head.partition(b"\n")
    line_sep = "\r\n" if first.endswith(b"\r") else "\n"
    text = first.rstrip(b"\r").decode("utf-8", errors="replace")
    if text.startswith(_BOM):
        text = text[len(_BOM):]
    names = next(csv.reader(io.StringIO(text)), [])
    return [n.strip().upper() for n in names], line_sep


def _headers_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [read_header(uri) for uri in batch.column("file").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([names for names, _ in headers], pa.list_(pa.string())),
             pa.array([line_sep for _, line_sep in headers], pa.string())], names=["path", "file", "header", "line_sep"])


def file_headers(spark: SparkSession, paths: str | list[str], known: DataFrame | None = None) -> DataFrame:
    """One row per matching file: its path, upper-cased header names and line ending.

    Files whose names are in column ``src_file`` of ``known`` are left out, unopened.

    ``file`` is the path as an encoded URI, which is how a scan's metadata spells it. Raises when the
    paths match no file, or one without any bytes: Spark leaves those out of
    every scan, so they would be missed in silence.
    """
    listing = spark.read.format("binaryFile").load(paths).select("path", F.col("_metadata.file_path").alias("file"))
    if (empty := len(listing.inputFiles()) - listing.count()) > 0:
        raise ValueError(f"{empty} of the CSV files at {paths} have no bytes, not even a gzip header")
    if known is not None:
        listing = (listing.withColumn("src_file", F.element_at(F.split("path", "/"), -1))
                   .join(F.broadcast(known), "src_file", "left_anti").select("path", "file"))
    return listing.mapInArrow(_headers_of_batches, HEADER_SCHEMA)


def _scan(spark: SparkSession, paths: list[str], fields: int, line_sep: str) -> DataFrame:
    """Records in columns ``c0``, ``c1``, ... that hold one character for each byte of the file."""
    names = [*(f"c{i}" for i in range(fields)), CORRUPT]
    return (spark.read.schema(StructType([StructField(n, StringType()) for n in names]))
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("encoding", "ISO-8859-1")
            .option("lineSep", line_sep)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("enforceSchema", True)
            .csv(paths).withColumn("file", F.col("_metadata.file_path")))


def _spelled(c: Column) -> Column:
    """The text that the bytes behind a column's characters spell; it isn't valid where they aren't."""
    return F.encode(c, "ISO-8859-1").cast("string")


def _is_ascii(c: Column) -> Column:
    return F.char_length(c) == F.octet_length(c)


def _spelled_field(c: Column) -> Column:
    """The same for one field of many, of which few have more than ASCII characters."""
    return F.when(_is_ascii(c), c).otherwise(_spelled(c))


@dataclass
class CsvLoad:
    """A lazily evaluated load: every parsed record, good, malformed or undecodable."""

    records: DataFrame
    columns: list[str]
    # URI and line ending of each file, by path.
    files: dict[str, tuple[str, str]]

    @property
    def rows(self) -> DataFrame:
        """Well-formed records: the header columns, ``src_file`` and ``etl_inserted_at``."""
        return self.records.where(F.col("status") == LOADED).drop(CORRUPT, "status", "path")

    @property
    def rejects(self) -> DataFrame:
        """Malformed records kept aside with their file: ``src_file`` and the raw text."""
        return self.records.where(F.col("status") == REJECTED).select("src_file", F.col(CORRUPT).alias("record"))

    def undecodable(self, paths: list[str]) -> DataFrame:
        """(src_file, record) of the records in some of the files that aren't valid UTF-8, byte for byte."""
        spark, out = self.records.sparkSession, None
        for line_sep in sorted({self.files[p][1] for p in paths}):
            # With one column only, nearly every record counts as malformed and comes with its whole text.
            raw = _scan(spark, [p for p in paths if self.files[p][1] == line_sep], 1, line_sep)
            record = F.encode(F.coalesce(CORRUPT, "c0"), "ISO-8859-1")
            found = raw.select("file", record.alias("record")).where(~F.is_valid_utf8(F.col("record").cast("string")))
            out = found if out is None else out.unionByName(found)
        names = spark.createDataFrame([(self.files[p][0], p.rsplit("/", 1)[-1]) for p in paths], "file string, src_file string")
        return out.join(F.broadcast(names), "file").select("src_file", "record")


def scan_files(spark: SparkSession, headers: DataFrame, now: datetime | None = None,
               preferred_order: list[str] | None = None) -> CsvLoad:
    """Scan the files of ``headers`` (as ``file_headers`` gives them) into one table, aligned by column name.

    Output columns follow ``preferred_order`` where it names them, then any
    others in the order the files first show them. Paths and distinct
    headers reach the driver, which hands Spark the paths to scan.
    """
    files = sorted(headers.collect(), key=lambda r: r["path"])
    if not files:
        raise ValueError("no CSV files to load")
    layouts = list(dict.fromkeys(tuple(r["header"]) for r in files))
    names = list(dict.fromkeys(n for layout in layouts for n in layout))
    if preferred_order:
        names.sort(key=lambda n: preferred_order.index(n) if n in preferred_order else len(preferred_order))
    places = {layout: [layout.index(n) if n in layout else -1 for n in names] for layout in layouts}
    known = spark.createDataFrame([(r["file"], r["path"], r["path"].rsplit("/", 1)[-1], places[tuple(r["header"])])
                                   for r in files], "file string, path string, src_file string, place array<int>")
    shapes: dict[tuple[int, str], list[str]] = {}
    for r in files:
        shapes.setdefault((len(r["header"]), r["line_sep"]), []).append(r["path"])

    # Each scan only gathers its fields, so that many shapes of file still make for a small plan.
    out = None
    for (fields, line_sep), paths in sorted(shapes.items()):
        rows = _scan(spark, paths, fields, line_sep).select(
            "file", CORRUPT, F.array(*(f"c{i}" for i in range(fields))).alias("fields"))
        out = rows if out is None else out.unionByName(rows)
    # A comma between the fields keeps the bytes of one from completing those of another.
    line = F.col("line")
    ascii_only = _is_ascii(line)
    rows = out.withColumn("line", F.concat_ws(",", "fields")).select(
        "file", CORRUPT, "fields", ascii_only.alias("ascii"),
        F.when(ascii_only, True).otherwise(F.is_valid_utf8(_spelled(line))).alias("decodable"))
    status = (F.when(~F.col("decodable"), F.lit(UNDECODABLE)).when(F.col(CORRUPT).isNotNull(), F.lit(REJECTED))
              .otherwise(F.lit(LOADED)))
    values = F.when(F.col("ascii"), F.col("fields")).when(F.col("decodable"), F.transform("fields", _spelled_field))
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    # The list of files is short, and broadcasting it spares the records a shuffle.
    records = rows.join(F.broadcast(known), "file").select("path", "src_file",
                                                              F.make_valid_utf8(_spelled(F.col(CORRUPT))).alias(CORRUPT),
                                                              status.alias("status"), values.alias("fields"), "place")
    records = records.select(*[F.expr(f"get(fields, get(place, {i}))").alias(n) for i, n in enumerate(names)],
                             "src_file", "path", CORRUPT, "status",
                             stamp.alias("etl_inserted_at"))
    return CsvLoad(records, names, {r["path"]: (r["file"], r["line_sep"]) for r in files})


def load_csv(spark: SparkSession, paths: str | list[str], now: datetime | None = None,
             headers: DataFrame | None = None, preferred_order: list[str] | None = None) -> CsvLoad:
    """Load gzip CSV files with drifting headers, aligned by name, all columns strings.

    An empty field, quoted or not, is NULL; values are not trimmed. A glob
    with no match and an unreadable gzip both raise. Rows are stamped with the
    current time unless ``now`` is given.
    """
    return scan_files(spark, file_headers(spark, paths) if headers is None else headers, now, preferred_order)


def write_load(load: CsvLoad, path: str) -> None:
    """Write a load in full, replacing any previous one, in a single pass over the files.

    Well-formed and malformed records, these with their raw text, stand in one
    table and differ by ``status``; both come from the same parse, so the gzip
    files are read once, and no record is sorted or moved. Files with
    undecodable records are named in it too, and only they are read again, for
    the bytes.
    """
    spark = load.records.sparkSession
    with short_methods(spark):
        load.records.withColumnRenamed(CORRUPT, "record").write.mode("overwrite").parquet(f"{path}/{RECORDS}")
    found = read_status(spark, path, UNDECODABLE, "path string").distinct().collect()
    bytes_kept = (load.undecodable([r["path"] for r in found]) if found
                  else spark.createDataFrame([], UNDECODABLE_SCHEMA))
    if found or _exists(spark, f"{path}/{UNDECODABLE}"):
        bytes_kept.write.mode("overwrite").parquet(f"{path}/{UNDECODABLE}")


def read_loaded(spark: SparkSession, path: str, keep_src_file: bool = False) -> DataFrame:
    """The base table of a written load: well-formed rows only."""
    df = spark.read.parquet(f"{path}/{RECORDS}").where(F.col("status") == LOADED).drop("record", "path", "status")
    return df if keep_src_file else df.drop("src_file")


def read_status(spark: SparkSession, path: str, status: str, schema: str) -> DataFrame:
    """Columns of the records with a status in a written load; empty when there were none."""
    columns = StructType.fromDDL(schema)
    records = spark.read.schema(StructType([*columns, StructField("status", StringType())])).parquet(f"{path}/{RECORDS}")
    return records.where(F.col("status") == status).select(*columns.names)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The malformed records of a written load with their file: (src_file, record)."""
    return read_status(spark, path, REJECTED, "src_file string, record string")


def read_undecodable(spark: SparkSession, path: str) -> DataFrame:
    """The records of a written load that aren't valid UTF-8, as bytes with their file: (src_file, record)."""
    return read_if_there(spark, f"{path}/{UNDECODABLE}", UNDECODABLE_SCHEMA)
