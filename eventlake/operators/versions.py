"""Versioned tables on plain Parquet: write a new version, read the newest complete one.

Spark's built-in Parquet tables cannot be updated in place or overwritten
while they are being read, so a table that changes (the file tracker, the
published readers' copy) is a directory of versions ``v=<n>``. A version
counts only once its completion marker exists; the marker is written after
every table of the version, so a job that stops half-way leaves a partial
version that readers ignore, and the previous version stays readable.
Versions are never modified after they are complete. A single writer per
store is assumed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMPLETE_MARKER = "_VERSION_COMPLETE"
_VERSION_DIR = re.compile(r"^v=(\d+)$")
# The JVM compiles no method that is longer than this many bytes.
METHOD_LIMIT, COMPILED_BYTES = "spark.sql.codegen.hugeMethodLimit", 8000


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is
    created and set as the checkpoint directory; on a cluster it must be
    configured, since executors need a folder they all see.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="eventlake-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: one without a scheme belongs to Spark's default file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.makeQualified(jpath).toString()


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.create(jpath, True).close()


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with these columns, empty when nothing was written there."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark write wide rows step by step, unless the session has a limit of its own.

    Otherwise all steps over fifty columns become one generated method, which
    is too long for the JVM to compile and so runs interpreted.
    """
    if spark.conf.get(METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT, COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT)


class VersionedStore:
    """A directory of numbered versions, each holding one or more named tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of all complete versions, ascending."""
        out = []
        for name in _list_dirs(self.spark, self.path):
            m = _VERSION_DIR.match(name)
            if m and _exists(self.spark, f"{self.path}/{name}/{COMPLETE_MARKER}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def _next_number(self) -> int:
        taken = [int(m.group(1)) for m in (_VERSION_DIR.match(n) for n in _list_dirs(self.spark, self.path)) if m]
        return (max(taken) + 1) if taken else 1

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def write_version(self, tables: dict[str, DataFrame]) -> int:
        """Write every table as a new version, then mark it complete; returns its number.

        A version number left by an earlier stopped write is skipped, never reused.
        """
        version = self._next_number()
        base = self.version_path(version)
        with short_methods(self.spark):
            for name, df in tables.items():
                df.write.mode("errorifexists").parquet(f"{base}/{name}")
        _touch(self.spark, f"{base}/{COMPLETE_MARKER}")
        return version

    def read(self, name: str, version: int | None = None, schema: StructType | None = None) -> DataFrame | None:
        """Table ``name`` of ``version`` (default: the newest complete one), or None."""
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        path = f"{self.version_path(v)}/{name}"
        if not _exists(self.spark, path):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
