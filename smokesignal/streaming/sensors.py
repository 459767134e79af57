"""Sensor streams: windowed averages, de-duplication and keyed upserts.

The batch jobs in ``smokesignal.plans`` compute each result over a whole
table; these jobs compute the same results incrementally from a stream of
reading files.

* ``average_temperature_stream``: the flagship.  Event time with 5 s of
  disorder allowed, redelivered copies dropped with bounded state, and one
  row per sensor and one-second window appended once the watermark passes
  the window.
* ``deduplicated_readings_stream``: every valid reading once, however late a
  copy arrives; the seen keys live in the state store.
* ``hottest_per_sensor_stream``: per-sensor maxima kept in state and upserted
  into a keyed table each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.time import event_time, window_end
from smokesignal.operators.cleaning import (
    READING_COLUMNS,
    is_valid_reading,
    reading_reject_reason,
)
from smokesignal.operators.windows import celsius
from smokesignal.session import delete_folder, matching_folders
from smokesignal.sources.tables import read_table_stream
from smokesignal.streaming.runner import (
    LAST_READING,
    StreamPaths,
    file_writer,
    run_available,
    run_to_end,
    start,
)


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid rows of a reading stream, with the reason they were rejected."""
    return raw.withColumn("reason", reading_reject_reason()).where(F.col("reason").isNotNull())


def average_temperature_stream(
    raw: DataFrame, window_ms: int = 1_000, disorder: str = "5 seconds"
) -> DataFrame:
    """Mean Celsius per sensor and tumbling window from a reading stream.

    Valid readings get the last millisecond of their window as event time, so
    that all readings of a window are late together: when one at least
    ``disorder`` past the window's end was seen in an earlier batch.  Copies of
    a reading are dropped on ``(seq, event_time)`` so their state expires with
    the watermark.  Output rows: id, timestamp (window end), temperature,
    readings (how many were averaged).
    """
    readings = (
        raw.where(is_valid_reading())
        .select(*READING_COLUMNS)
        .withColumn("event_time", event_time(window_end("timestamp", window_ms) - 1))
        .withWatermark("event_time", f"{disorder} 1 millisecond")
        .dropDuplicates(["seq", "event_time"])
    )
    windowed = readings.groupBy(
        "id", F.window("event_time", f"{window_ms} milliseconds").alias("w")
    ).agg(F.avg(celsius("temperature")).alias("temperature"), F.count("*").alias("readings"))
    return windowed.select(
        "id", F.unix_millis(F.col("w.end")).alias("timestamp"), "temperature", "readings"
    )


def run_average_temperature(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    quarantine_paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    whole: bool = False,
):
    """Stream reading files from ``source`` into a Parquet table of averages.

    Results are appended to ``paths.output``; invalid rows, with a reason, go
    to ``quarantine_paths.output`` when given.  Both sinks commit through
    their checkpoints, so a restart neither loses nor repeats windows.
    ``whole`` treats the files as all there is and closes the last windows.
    """
    raw = read_table_stream(spark, source, "readings", max_files_per_trigger)

    def job(readings: DataFrame):
        return file_writer(average_temperature_stream(readings), "parquet", paths.output)

    if available_now:
        queries = [run_available(raw, [LAST_READING], job, paths, whole)]
    else:
        queries = [start(job(raw), paths, False, "1 second")]
    if quarantine_paths is not None:
        queries.append(
            start(
                file_writer(quarantine(raw), "parquet", quarantine_paths.output),
                quarantine_paths,
                available_now,
                "1 second",
            )
        )
    if available_now:
        for q in queries:
            run_to_end(q)
    return queries


def deduplicated_readings_stream(raw: DataFrame) -> DataFrame:
    """Valid readings of a stream, each ``seq`` once across all micro-batches.

    A copy may arrive any time later, so the seen ``seq`` values stay in the
    (RocksDB) state store rather than expiring with a watermark.
    """
    return raw.where(is_valid_reading()).select(*READING_COLUMNS).dropDuplicates(["seq"])


def run_deduplicated_readings(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every valid reading once to ``paths.output`` and return the table."""
    raw = read_table_stream(spark, source, "readings", max_files_per_trigger)
    run_to_end(start(file_writer(deduplicated_readings_stream(raw), "parquet", paths.output), paths))
    return spark.read.parquet(paths.output)


def hottest_rows(rows: DataFrame) -> DataFrame:
    """The hottest row per sensor; of equally hot ones the latest."""
    best = F.max(F.struct("temperature", "timestamp", "seq")).alias("best")
    return rows.groupBy("id").agg(best).select(
        "id",
        F.col("best.seq").alias("seq"),
        F.col("best.timestamp").alias("timestamp"),
        F.col("best.temperature").alias("temperature"),
    )


def hottest_per_sensor_stream(raw: DataFrame) -> DataFrame:
    """Per-sensor hottest reading, one state row per sensor, for update mode."""
    return hottest_rows(raw.where(is_valid_reading()))


def hottest_of_both(changed: DataFrame, kept: DataFrame) -> DataFrame:
    """The hottest row per sensor of a micro-batch and the table before it."""
    return hottest_rows(changed.unionByName(kept))


def upsert_batches(
    table: str, merge: Callable[[DataFrame, DataFrame], DataFrame] = hottest_of_both
):
    """A ``foreachBatch`` function that merges changed rows into ``table``.

    Every micro-batch writes the whole keyed table anew into a folder named by
    its batch id: ``merge`` of the changed rows and those of earlier folders.  It
    must give the same when rows are merged twice, as a maximum does.  A replayed
    batch overwrites its own folder.  The folder before it stays until the next
    batch, so a write that fails part way loses nothing; older folders that this
    run wrote are deleted.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = spark.createDataFrame([], batch.schema)
        for folder in matching_folders(spark, f"{table}/batch_id=*"):
            if int(folder.rpartition("=")[2]) < batch_id:
                kept = kept.unionByName(spark.read.schema(batch.schema).parquet(folder))
        merge(batch, kept).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        while len(written) > 1:
            delete_folder(spark, f"{table}/batch_id={written.pop(0)}")
        if batch_id not in written:
            written.append(batch_id)

    return write


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The keyed hottest-reading table: the maximum row per sensor.

    Each run leaves at most two folders, however many batches it wrote.  A
    maximum over all of them is right even while one is being replaced.
    """
    return hottest_rows(spark.read.parquet(table))


def run_hottest_per_sensor(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the hottest reading per sensor from a stream of reading files."""
    raw = read_table_stream(spark, source, "readings", max_files_per_trigger)
    writer = (
        hottest_per_sensor_stream(raw)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batches(paths.output))
    )
    run_to_end(start(writer, paths))
    return read_upserted(spark, paths.output)
