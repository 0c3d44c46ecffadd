"""The curated table: columns read, merging of new files, and the written halves of a split."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

from eventlake.operators.checks import NOT_NULL_COLUMNS
from eventlake.operators.curate import merge_new_files
from eventlake.operators.staging import stage_details
from eventlake.operators.versions import VersionedStore
from eventlake.plans import marts, quality
from eventlake.sources.tables import read_table
from tests.conftest import data_dir, rows_bag

NOW = datetime(2026, 1, 1)


def test_office_workload_reads_only_its_columns(spark):
    plan = marts.office_workload_job(spark, os.path.join(data_dir(), "sf0.001"))._jdf.queryExecution().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    details = next(s for s in schemas if "WFO" in s.upper())
    assert {c.split(":")[0].upper() for c in details.split(",")} == {"EVENT_ID", "WFO", "BEGIN_YEARMONTH", "SRC_FILE"}


def test_merging_files_one_by_one_equals_one_merge(spark):
    root = os.path.join(data_dir(), "odd")
    staged = stage_details(read_table(spark, root, "storm_details_raw"), NOW, keep=("src_file",))
    headers = read_table(spark, root, "raw_file_headers")
    whole = merge_new_files(VersionedStore(spark, tempfile.mkdtemp(prefix="curated-")), staged, headers)

    store = VersionedStore(spark, tempfile.mkdtemp(prefix="curated-"))
    files = sorted(r.src_file for r in staged.select("src_file").distinct().collect())
    half = len(files) // 2
    merge_new_files(store, staged.where(staged.src_file.isin(files[half:])), headers)
    merged = merge_new_files(store, staged, headers)
    assert rows_bag(merged.collect()) == rows_bag(whole.collect())
    assert store.versions() == [1, 2]
    merge_new_files(store, staged, headers)
    assert store.versions() == [1, 2]


def test_good_and_quarantined_details_add_up(spark):
    raw = read_table(spark, os.path.join(data_dir(), "odd"), "storm_details_raw")
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="split-"))
    quality.write_split_details(store, raw)
    good, bad = store.read("details"), store.read("quarantine")
    assert bad.count() > 0 and good.count() + bad.count() == raw.count()
    assert good.where(" OR ".join(f"{c} IS NULL" for c in NOT_NULL_COLUMNS)).count() == 0
