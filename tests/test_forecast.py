"""Forecasts: the right windows, a small error, and no look ahead."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from smokesignal.plans.forecast import FORECAST_WINDOWS_SQL, temperature_forecast
from tests.oracle import assert_matches_sql

DAY = 86_400_000


def test_forecasts_beat_the_average_before(spark, table_dir):
    found = temperature_forecast(spark, table_dir).cache()
    assert_matches_sql(found.drop("forecast_temperature"), table_dir, FORECAST_WINDOWS_SQL)
    actual = F.col("actual_temperature")
    forecast, before = found.agg(
        F.avg(F.abs(actual - F.col("forecast_temperature"))),
        F.avg(F.abs(actual - F.col("previous_temperature"))),
    ).first()
    assert forecast <= 0.7 * before
    assert found.where("forecast_temperature is null").isEmpty()


def forecasts(spark, folder: str, rows: list[tuple]) -> dict[int, float]:
    schema = "seq long, id string, timestamp long, temperature double"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "readings.parquet"))
    return {r.timestamp: r.forecast_temperature for r in temperature_forecast(spark, folder).collect()}


def test_no_forecast_uses_its_own_window_or_later_ones(spark, scratch):
    rising = [(n, "a", DAY * (n // 40) + 250 * (n % 40), 50.0 + n % 40) for n in range(80)]
    changed = [(n, i, t, 500.0 if t >= DAY + 5_000 else heat) for n, i, t, heat in rising]
    plain = forecasts(spark, os.path.join(scratch, "plain"), rising)
    other = forecasts(spark, os.path.join(scratch, "other"), changed)
    assert sorted(plain) == [DAY + 1_000 * n for n in range(2, 11)]
    assert {t: v for t, v in plain.items() if t <= DAY + 6_000} == {
        t: v for t, v in other.items() if t <= DAY + 6_000
    }


def test_few_days_or_windows(spark, scratch):
    one_day = [(n, "a", 250 * n, 50.0) for n in range(8)]
    assert forecasts(spark, os.path.join(scratch, "one"), one_day) == {}
    apart = [(100, "a", 0, 50.0), *((n, "a", DAY + 250 * n, 50.0) for n in range(8))]
    assert forecasts(spark, os.path.join(scratch, "apart"), apart) == {DAY + 2_000: 10.0}
    assert forecasts(spark, os.path.join(scratch, "empty"), []) == {}
