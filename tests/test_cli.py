"""The command-line runner finds every job and runs one end to end."""

from __future__ import annotations

import os
import tempfile

from eventlake.__main__ import available_jobs, main


def test_lists_jobs():
    jobs = available_jobs()
    assert {"events_by_region", "discover_files", "stage_details", "storm_outbreaks"} <= set(jobs)


def test_runs_a_job(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "ebr")
    assert main(["events_by_region", "--root", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
