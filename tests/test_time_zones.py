"""Results do not depend on the session time zone."""

from __future__ import annotations

from smokesignal.plans import retail, sensors, words
from tests.oracle import assert_same_rows, rows_of_spark

JOBS = [
    retail.retail_typed_csv_scan,
    sensors.sensor_daily_extremes,
    sensors.avg_temperature_per_day,
    words.bucketed_line_archive,
    words.tumbling_word_sum,
]


def test_jobs_ignore_session_time_zone(spark, odd_dir):
    before = {job.__name__: rows_of_spark(job(spark, odd_dir)) for job in JOBS}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # a zone with daylight-saving jumps, far from UTC
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        for job in JOBS:
            assert_same_rows(rows_of_spark(job(spark, odd_dir)), before[job.__name__])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
