"""The typed inputs most jobs start from, read from a table root.

``RUN_TIME`` is the run time jobs stamp when the caller gives none, so that a
rerun over the same tables reproduces its output exactly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.curate import latest_per_event, with_file_times
from eventlake.operators.staging import stage_details, stage_fatalities
from eventlake.sources.tables import read_table

RUN_TIME = datetime(2026, 1, 1, 0, 0, 0)


def staged_details(spark: SparkSession, root: str, now: datetime = RUN_TIME,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged details over the raw details table."""
    return stage_details(read_table(spark, root, "storm_details_raw"), now, keep)


def staged_fatalities(spark: SparkSession, root: str, now: datetime = RUN_TIME,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged fatalities over the raw fatalities table."""
    return stage_fatalities(read_table(spark, root, "storm_fatalities_raw"), now, keep)


def curated_events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per event id: the newest file's staged record, with ``src_file``.

    Name the ``columns`` a job needs, so that only those are read and
    shuffled; without any, whole records come back.
    """
    rows = with_file_times(staged_details(spark, root, keep=("src_file",)), read_table(spark, root, "raw_file_headers"))
    return latest_per_event(rows, columns).drop("created_at")


def state_regions(spark: SparkSession, root: str) -> DataFrame:
    """The caller-supplied state to region lookup."""
    return read_table(spark, root, "state_regions")
