"""Sensor jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smokesignal.plans import sensors
from tests.oracle import assert_matches_sql

CASES = [
    ("readings_ingest", sensors.READINGS_INGEST_SQL),
    ("readings_reject_report", sensors.READINGS_REJECT_REPORT_SQL),
    ("celsius_readings", sensors.CELSIUS_READINGS_SQL),
    ("sensor_id_projection", sensors.SENSOR_ID_PROJECTION_SQL),
    ("readings_threshold_filter", sensors.READINGS_THRESHOLD_FILTER_SQL),
    ("sensor_id_tokens", sensors.SENSOR_ID_TOKENS_SQL),
    ("avg_temperature_per_second", sensors.AVG_TEMPERATURE_PER_SECOND_SQL),
    ("avg_temperature_per_day", sensors.AVG_TEMPERATURE_PER_DAY_SQL),
    ("readings_30s_window_counts", sensors.READINGS_30S_WINDOW_COUNTS_SQL),
    ("early_window_counts", sensors.EARLY_WINDOW_COUNTS_SQL),
    ("sensor_activity_sessions", sensors.SENSOR_ACTIVITY_SESSIONS_SQL),
    ("sensor_daily_extremes", sensors.SENSOR_DAILY_EXTREMES_SQL),
    ("sensor_daily_percentiles", sensors.SENSOR_DAILY_PERCENTILES_SQL),
    ("hottest_reading_so_far", sensors.HOTTEST_READING_SO_FAR_SQL),
    ("hottest_reading_per_sensor", sensors.HOTTEST_READING_PER_SENSOR_SQL),
    ("late_readings_audit", sensors.LATE_READINGS_AUDIT_SQL),
    ("readings_quarantine", sensors.READINGS_QUARANTINE_SQL),
    ("late_readings_per_sensor", sensors.LATE_READINGS_PER_SENSOR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_sensor_job_matches_sql(spark, table_dir, name, sql):
    df = getattr(sensors, name)(spark, table_dir)
    assert_matches_sql(df, table_dir, sql)


def test_many_chunks_give_the_same_result(spark, table_dir):
    rows = sensors.reading_rows(spark, table_dir)
    assert_matches_sql(
        sensors.late_readings(rows, chunks=13), table_dir, sensors.LATE_READINGS_AUDIT_SQL
    )
    assert_matches_sql(
        sensors.hottest_so_far(rows, chunk_ms=2_000), table_dir, sensors.HOTTEST_READING_SO_FAR_SQL
    )


def test_day_long_windows_spread_a_busy_sensor(spark, table_dir):
    got = sensors.readings_30s_window_counts(spark, table_dir, size_ms=86_400_000)
    day = F.floor(F.col("timestamp") / 86_400_000) * 86_400_000
    want = sensors.clean_readings(spark, table_dir).groupBy("id", day).count()
    assert {tuple(r)[:2] + (r["count"],) for r in got.collect()} == {tuple(r) for r in want.collect()}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" not in plan
