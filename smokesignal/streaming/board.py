"""A live status board of all sensors, kept as a keyed table.

Readings, gate switches and fire alerts become entries with one of three values
each: the latest reading, the furthest gate deadline, the latest alert.  All are
maxima, so entries merge in any order and any number of times, and each
micro-batch merges its own into the table (``upsert_batches``).

A switch counts from its own time on.  Until some reading is that late, it stays
in the table as a row of its own (``starts``), and then joins its sensor's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.operators.cleaning import gate_switch_reject_reason, is_valid_reading
from smokesignal.operators.windows import celsius
from smokesignal.sources.tables import read_table_stream
from smokesignal.streaming.control import ALERT_SHARDS, alerting_readings_stream
from smokesignal.streaming.runner import (
    END_OF_TIME,
    LAST_READING,
    StreamPaths,
    run_available,
    start,
)
from smokesignal.streaming.sensors import upsert_batches

ENTRY = (
    "id STRING, last STRUCT<timestamp: BIGINT, seq: BIGINT, temperature: DOUBLE>, "
    "starts BIGINT, gate_deadline BIGINT, last_alert_timestamp BIGINT"
)


def board_entries(readings: DataFrame, switches: DataFrame, alerts: DataFrame) -> DataFrame:
    """Entries of raw readings, raw gate switches and alerting readings."""
    seen = readings.where(is_valid_reading() & (F.col("timestamp") < END_OF_TIME))
    latest = seen.select("id", F.struct("timestamp", "seq", "temperature").alias("last"))
    gates = switches.where(gate_switch_reject_reason().isNull()).select(
        "id",
        F.col("timestamp").alias("starts"),
        (F.col("timestamp") + F.col("duration_ms")).alias("gate_deadline"),
    )
    fired = alerts.select("id", F.col("timestamp").alias("last_alert_timestamp"))
    entries = latest.unionByName(gates, allowMissingColumns=True)
    return entries.unionByName(fired, allowMissingColumns=True)


def _latest_time(entries: DataFrame) -> int | None:
    return entries.agg(F.max("last.timestamp")).first()[0]


def _merged(entries: DataFrame, now: int | None) -> DataFrame:
    """One row per sensor, and one per switch time after ``now``."""
    reached = F.col("starts") <= F.lit(now).cast("bigint")
    started = entries.withColumn("starts", F.when(reached, None).otherwise(F.col("starts")))
    values = ("last", "gate_deadline", "last_alert_timestamp")
    merged = started.groupBy("id", "starts").agg(*(F.max(v).alias(v) for v in values))
    return merged.select("id", "last", "starts", "gate_deadline", "last_alert_timestamp")


def merge_entries(changed: DataFrame, kept: DataFrame) -> DataFrame:
    """The entry table after a micro-batch, as of the latest reading before it."""
    return _merged(changed.unionByName(kept), _latest_time(kept))


def read_status_board(spark: SparkSession, table: str) -> DataFrame:
    """The board: one row per sensor with a valid reading, as of the latest reading.

    Output: id, timestamp and temperature (Celsius) of the last reading, silent_ms
    since then, gate_deadline and last_alert_timestamp, null if there was none.
    """
    entries = spark.read.schema(ENTRY).parquet(table)
    now = _latest_time(entries)
    return _merged(entries, now).where("starts is null and last is not null").select(
        "id",
        F.col("last.timestamp").alias("timestamp"),
        celsius("last.temperature").alias("temperature"),
        (F.lit(now).cast("bigint") - F.col("last.timestamp")).alias("silent_ms"),
        "gate_deadline",
        "last_alert_timestamp",
    )


def run_status_board(
    spark: SparkSession,
    readings_source: str,
    switches_source: str,
    smoke_levels_source: str,
    paths: StreamPaths,
    available_now: bool = True,
    interval: str = "1 second",
    disorder: str = "5 seconds",
    shards: int = ALERT_SHARDS,
    whole: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Keep the board's table in ``paths.output`` up to date from files of all inputs.

    Readings and gates show at once; alerts once ``disorder`` of event time has
    passed, as in the alert stream.  ``whole`` treats the files as all there is.
    """
    readings = read_table_stream(spark, readings_source, "readings", max_files_per_trigger)
    switches = read_table_stream(spark, switches_source, "gate_switches")
    levels = read_table_stream(spark, smoke_levels_source, "smoke_levels")

    def job(rows: DataFrame):
        alerts = alerting_readings_stream(rows, levels, shards=shards, disorder=disorder)
        entries = board_entries(rows, switches, alerts)
        return entries.writeStream.foreachBatch(upsert_batches(paths.output, merge_entries))

    if available_now:
        return run_available(readings, [LAST_READING], job, paths, whole)
    return start(job(readings), paths, False, interval)
