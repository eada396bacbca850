"""The command-line runner knows every job and runs one end to end."""

from __future__ import annotations

import os

from almanac import __main__ as cli


def test_writes_a_job_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "coverage")
    assert cli.main(["series_coverage", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
