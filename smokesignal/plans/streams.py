"""Named jobs that run as streams over a table folder and return their output.

Each job reads its input table as a stream with a declared schema, writes
through a checkpoint under the session's ``spark.checkpoint.dir`` and
returns the written table.  Rerunning against the same paths resumes from
the checkpoint instead of repeating work.  The tables are taken as all there
is: once they are read, their last windows are closed too.

Delivered readings can be half an hour late.  Jobs that must decide every one
of them therefore wait for ``DELIVERY_DELAY`` of event time; a live run would
choose a shorter delay and lose the late ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.text import raw_tokens
from smokesignal.operators.cleaning import MESSAGE_KEY, is_valid_reading
from smokesignal.operators.layout import partitions_for
from smokesignal.plans.control import (
    DEFAULT_LITERAL_SWITCHES,
    FIRE_ALERT_READINGS_SQL,
    VALID_GATE_SWITCHES_SQL,
    literal_switches,
)
from smokesignal.plans.sensors import VALID_READINGS_SQL, clean_readings
from smokesignal.session import new_work_dir
from smokesignal.sources.tables import GATE_SWITCHES, read_table, table_glob
from smokesignal.streaming.board import read_status_board, run_status_board
from smokesignal.streaming.control import run_fire_alerts, run_gated_readings
from smokesignal.streaming.runner import (
    StreamPaths,
    file_writer,
    run_available,
    run_to_end,
    start,
)
from smokesignal.streaming.sensors import (
    run_average_temperature,
    run_deduplicated_readings,
    run_hottest_per_sensor,
)
from smokesignal.streaming.stateful import EARLY_WINDOW_OUTPUT, run_early_window_counts
from smokesignal.streaming.words import (
    archive_stream,
    archive_writer,
    distinct_records_stream,
    joined_counts_stream,
    last_records,
    read_archive,
    run_word_count_sink,
    sliding_word_count_stream,
    table_topic_stream,
    with_event_time,
)

DELIVERY_DELAY = "1 hour"


def windowed_sensor_dedup_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Stream the readings into a clean table, each valid seq once."""
    paths = paths or StreamPaths.fresh(spark, "readings_dedup")
    return run_deduplicated_readings(spark, table_glob(base_dir, "readings"), paths)


def messages_ingest_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Stream topic records into a clean line table, each record once."""
    paths = paths or StreamPaths.fresh(spark, "messages_ingest")
    records = table_topic_stream(spark, table_glob(base_dir, "messages"))
    run_to_end(start(file_writer(distinct_records_stream(records), "parquet", paths.output), paths))
    return spark.read.parquet(paths.output)


def bucketed_line_archive_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Archive each record's line once into hourly bucket folders."""
    paths = paths or StreamPaths.fresh(spark, "line_archive")
    records = distinct_records_stream(table_topic_stream(spark, table_glob(base_dir, "messages")))
    run_to_end(start(archive_writer(archive_stream(records), paths.output), paths))
    return read_archive(spark, paths.output)


def hottest_reading_per_sensor_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Stream the readings into a keyed table of each sensor's hottest reading.

    Every micro-batch upserts the sensors it changed; the returned table is
    the current best row per sensor.
    """
    paths = paths or StreamPaths.fresh(spark, "hottest_per_sensor")
    return run_hottest_per_sensor(spark, table_glob(base_dir, "readings"), paths)


def average_temperature_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Mean Celsius per sensor and second; invalid readings go to ``quarantine``."""
    paths = paths or StreamPaths.fresh(spark, "average_temperature")
    rejects = StreamPaths.under(f"{paths.output}_quarantine")
    readings = table_glob(base_dir, "readings")
    run_average_temperature(spark, readings, paths, rejects, whole=True)
    table = spark.read.schema("id STRING, timestamp BIGINT, temperature DOUBLE")
    return table.parquet(paths.output)


def count_deliveries(readings: DataFrame) -> DataFrame:
    """One row: delivered rows, distinct readings, and valid ones among those."""
    by_seq = readings.repartition(partitions_for(readings), "seq").groupBy("seq")
    valid = F.max(is_valid_reading().cast("bigint"))
    return by_seq.agg(F.count("*").alias("copies"), valid.alias("valid")).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("delivered"),
        F.count("*").alias("distinct"),
        F.coalesce(F.sum("valid"), F.lit(0)).alias("valid"),
    )


def average_stream_account(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Where every delivered reading of the average stream went, as one row.

    Each published average tells how many readings it holds; valid readings in
    none of them were dropped as late.  The account lies in a table beside the
    averages and covers all runs of the stream.
    """
    paths = paths or StreamPaths.fresh(spark, "average_account")
    average_temperature_stream(spark, base_dir, paths)
    averages = spark.read.schema("readings BIGINT").parquet(paths.output)
    averaged = averages.agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("averaged"))
    delivered = count_deliveries(read_table(spark, base_dir, "readings"))
    account = delivered.crossJoin(averaged).select(
        "delivered",
        (F.col("delivered") - F.col("distinct")).alias("repeated"),
        (F.col("distinct") - F.col("valid")).alias("invalid"),
        "averaged",
        (F.col("valid") - F.col("averaged")).alias("dropped_late"),
    )
    table = f"{paths.output}_account"
    account.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def early_window_counts_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Early and final counts of each sensor's 30 s windows."""
    paths = paths or StreamPaths.fresh(spark, "early_window_counts")
    run_early_window_counts(spark, table_glob(base_dir, "readings"), paths, whole=True)
    return spark.read.schema(EARLY_WINDOW_OUTPUT).parquet(paths.output)


def fire_alerts_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Alerts for readings above 100 F while the shared smoke level is HIGH."""
    paths = paths or StreamPaths.fresh(spark, "fire_alerts")
    readings, levels = (table_glob(base_dir, name) for name in ("readings", "smoke_levels"))
    run_fire_alerts(spark, readings, levels, paths, disorder=DELIVERY_DELAY, whole=True)
    return spark.read.schema("seq BIGINT, message STRING, timestamp BIGINT").parquet(paths.output)


def sensor_status_board(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Each sensor's last reading, silence, gate deadline and last fire alert."""
    paths = paths or StreamPaths.fresh(spark, "status_board")
    names = ("readings", "gate_switches", "smoke_levels")
    sources = (table_glob(base_dir, name) for name in names)
    run_status_board(spark, *sources, paths, disorder=DELIVERY_DELAY, whole=True)
    return read_status_board(spark, paths.output)


SENSOR_STATUS_BOARD_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
n AS (SELECT max("timestamp") AS now FROM v),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, seq DESC) = 1),
g AS (SELECT id, max(open_until) AS gate_deadline FROM ({VALID_GATE_SWITCHES_SQL}), n
      WHERE "timestamp" <= now GROUP BY id),
a AS (SELECT id, max("timestamp") AS last_alert_timestamp FROM ({FIRE_ALERT_READINGS_SQL}) GROUP BY id)
SELECT id, "timestamp", (temperature - 32.0) * (5.0 / 9.0) AS temperature, now - "timestamp" AS silent_ms,
       gate_deadline, last_alert_timestamp
FROM l CROSS JOIN n LEFT JOIN g USING (id) LEFT JOIN a USING (id)
"""


def _gated(
    spark: SparkSession,
    base_dir: str,
    switches: str,
    paths: StreamPaths,
    all_switches: DataFrame | None = None,
) -> DataFrame:
    run_gated_readings(
        spark,
        table_glob(base_dir, "readings"),
        switches,
        paths,
        disorder=DELIVERY_DELAY,
        whole=True,
        all_switches=all_switches,
    )
    passed = spark.read.schema("seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE")
    return passed.parquet(paths.output)


def gated_readings_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Readings forwarded while a switch holds their sensor's gate open."""
    paths = paths or StreamPaths.fresh(spark, "gated_readings")
    return _gated(spark, base_dir, table_glob(base_dir, "gate_switches"), paths)


def literal_switch_gate_stream(
    spark: SparkSession,
    base_dir: str,
    switches: list[tuple[str, int]] | None = None,
    start: int | None = None,
    paths: StreamPaths | None = None,
) -> DataFrame:
    """Readings let through by literal switches, staged as files and read as a stream.

    All switches ``(id, duration_ms)`` take effect at ``start``, by default the
    time of the earliest valid reading.  They are known before the stream starts,
    so only readings that they let through enter its state.
    """
    paths = paths or StreamPaths.fresh(spark, "literal_switch_gate")
    if start is None:
        start = clean_readings(spark, base_dir).select(F.min("timestamp")).scalar()
    given = DEFAULT_LITERAL_SWITCHES if switches is None else switches
    table = literal_switches(spark, given, start)
    staged = new_work_dir(spark, "literal_switches")
    table.withColumn("switch_id", F.monotonically_increasing_id()).write.parquet(staged)
    all_switches = spark.read.schema(GATE_SWITCHES).parquet(staged)
    return _gated(spark, base_dir, staged, paths, all_switches)


_COUNTS = "word STRING, window_start BIGINT, window_end BIGINT, count BIGINT"


#: Messages whose words one task of a stream keeps in its state.
MESSAGES_PER_TASK = 50_000


def state_partitions(spark: SparkSession, base_dir: str) -> int:
    """How many tasks share the state of a stream that counts the words of all messages."""
    return partitions_for(read_table(spark, base_dir, "messages"), MESSAGES_PER_TASK)


def word_counts_stream(
    spark: SparkSession, base_dir: str, topic: str | None = None, paths: StreamPaths | None = None
) -> DataFrame:
    """Raw-token counts in 5 s windows sliding each second, of one topic or all."""
    paths = paths or StreamPaths.fresh(spark, "sliding_word_count")
    records = table_topic_stream(spark, table_glob(base_dir, "messages"))

    def job(stream: DataFrame):
        chosen = stream if topic is None else stream.where(F.col("topic") == topic)
        return file_writer(sliding_word_count_stream(chosen), "parquet", paths.output)

    partitions = state_partitions(spark, base_dir)
    run_available(records, last_records([topic or ""]), job, paths, True, partitions)
    return spark.read.schema(_COUNTS).parquet(paths.output)


def topic_word_count_stream(
    spark: SparkSession, base_dir: str, topic: str = "lines-a", paths: StreamPaths | None = None
) -> DataFrame:
    """Raw-token counts of one subscribed topic."""
    return word_counts_stream(spark, base_dir, topic, paths)


def windowed_word_join_stream(
    spark: SparkSession,
    base_dir: str,
    topic_a: str = "lines-a",
    topic_b: str = "lines-b",
    paths: StreamPaths | None = None,
) -> DataFrame:
    """Words in both topics within the same 5 s window, counts added."""
    paths = paths or StreamPaths.fresh(spark, "windowed_word_join")
    records = table_topic_stream(spark, table_glob(base_dir, "messages"))

    def job(stream: DataFrame):
        in_a, in_b = (F.col("topic") == topic for topic in (topic_a, topic_b))
        distinct = with_event_time(stream.where(in_a | in_b)).dropDuplicates([*MESSAGE_KEY, "event_time"])
        tokens = distinct.select("topic", "event_time", F.explode(raw_tokens("value")).alias("word"))
        return file_writer(joined_counts_stream(tokens, in_a, in_b), "parquet", paths.output)

    partitions = state_partitions(spark, base_dir)
    run_available(records, last_records([topic_a, topic_b]), job, paths, True, partitions)
    table = spark.read.schema("word STRING, stream_label STRING, timestamp BIGINT, count BIGINT")
    return table.parquet(paths.output)


def word_count_sink_stream(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None
) -> DataFrame:
    """Write windowed word counts as text lines; return them with their windows."""
    paths = paths or StreamPaths.fresh(spark, "word_count_sink")
    records = table_topic_stream(spark, table_glob(base_dir, "messages"))
    run_word_count_sink(
        spark, records, paths, whole=True, partitions=state_partitions(spark, base_dir)
    )
    table = spark.read.schema("word STRING, window_end BIGINT, count BIGINT, line STRING")
    return table.parquet(f"{paths.output}/counts/*")
