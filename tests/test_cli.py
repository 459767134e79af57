"""The command-line entry point runs a named job and writes its result."""

from __future__ import annotations

import os

from smokesignal.__main__ import main
from smokesignal.plans import sensors
from tests.oracle import assert_same_rows, rows_of_spark


def test_runs_a_job(spark, small_dir, scratch):
    out = os.path.join(scratch, "avg")
    assert main(["avg_temperature_per_day", small_dir, out]) == 0
    assert_same_rows(
        rows_of_spark(spark.read.parquet(out)),
        rows_of_spark(sensors.avg_temperature_per_day(spark, small_dir)),
    )
