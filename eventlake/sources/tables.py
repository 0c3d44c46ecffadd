"""Reading the stored tables the jobs start from.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Readers
return lazy DataFrames, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))
