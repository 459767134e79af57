"""Control-stream jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smokesignal.functions.text import double_text


def test_temperature_text_has_the_fewest_digits(spark):
    texts = {
        "1.0E7": 1e7, "1.25E20": 1.25e20, "-2.5E22": -2.5e22, "2.0E23": 2e23, "1.0E100": 1e100,
        "1.234567825E7": 12345678.25, "1.7976931348623157E308": 1.7976931348623157e308,
        "9999999.5": 9999999.5, "101.0": 101.0, "100.57": 100.57, "Infinity": float("inf"),
    }
    rows = spark.createDataFrame([(v, t) for t, v in texts.items()], "t double, expected string")
    wrong = rows.where(double_text("t") != F.col("expected")).collect()
    assert wrong == []
