"""Streams equal their batch jobs, across micro-batches and restarts.

Inputs are staged as several Parquet files that a stream reads one per
micro-batch.  A stream run with ``availableNow`` stops once its input is read
but does not advance the watermark past the last windows, so the staged
input ends with a sentinel row far in the future; its results are dropped
when reading the output.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smokesignal.functions.text import raw_tokens
from smokesignal.plans import  sensors, streams, words
from smokesignal.sources.tables import SCHEMAS
from smokesignal.streaming import sensors as sensor_streams
from smokesignal.streaming import words as word_streams
from smokesignal.streaming.runner import StreamPaths, file_writer, run_to_end, start
from tests.oracle import assert_same_rows, rows_of_spark

SENTINEL = "~sentinel"


STAGE_EPOCH = 1_700_000_000


def stage(table: pa.Table, folder: str, parts: int, order: list[str]) -> None:
    """Write ``table`` sorted by ``order`` as ``parts`` files, named in order.

    A file stream takes files in order of modification time, so each file
    gets its own, increasing time: files written within one millisecond
    would otherwise arrive in listing order.
    """
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if chunk.num_rows:
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(chunk, path)
            os.utime(path, (STAGE_EPOCH + i, STAGE_EPOCH + i))


def read_arrow(base_dir: str, name: str) -> pa.Table:
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet"))


def stage_readings(base_dir: str, folder: str, order=("seq",), parts: int = 3) -> None:
    t = read_arrow(base_dir, "readings")
    stage(t, folder, parts, list(order))
    last = duckdb.sql(
        f"select max(seq), max(timestamp) from '{base_dir}/readings.parquet'"
    ).fetchall()[0]
    sentinel = pa.table(
        {"seq": [last[0] + 1], "id": [SENTINEL], "timestamp": [last[1] + 3_600_000],
         "temperature": [0.0]},
        schema=t.schema,
    )
    path = os.path.join(folder, "part-999.parquet")
    pq.write_table(sentinel, path)
    os.utime(path, (STAGE_EPOCH + 999, STAGE_EPOCH + 999))


def assert_averages_but_late_ones(spark, base_dir: str, output: str) -> None:
    """Each window was written once and as in the batch job, late readings aside."""
    rows = spark.read.parquet(output).where(F.col("id") != SENTINEL).collect()
    got = {(r.id, r.timestamp): r.temperature for r in rows}
    assert len(got) == len(rows) > 0
    want = {(r.id, r.timestamp): r.temperature
            for r in sensors.avg_temperature_per_second(spark, base_dir).collect()}
    # readings more than 5 s behind event time already seen may be left out
    valid = sorted(
        (r.seq, r.id, r.timestamp) for r in sensors.clean_readings(spark, base_dir).collect()
    )
    seen, late_windows = None, set()
    for seq, sid, ts in valid:
        end = ts - ts % 1000 + 1000
        if seen is not None and seen >= end + 5000:
            late_windows.add((sid, end))
        seen = ts if seen is None else max(seen, ts)
    for key, temp in got.items():
        assert key in want
        if key not in late_windows:
            assert abs(temp - want[key]) < 1e-9
    for key in want:
        if key not in late_windows:
            assert key in got


def test_flagship_stream_matches_batch_except_late(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage_readings(small_dir, src)
    paths = StreamPaths.under(os.path.join(scratch, "avg"))
    sensor_streams.run_average_temperature(
        spark, src, paths, StreamPaths.under(os.path.join(scratch, "bad")), max_files_per_trigger=1
    )
    assert_averages_but_late_ones(spark, small_dir, paths.output)
    bad = spark.read.parquet(os.path.join(scratch, "bad", "output"))
    assert bad.count() == sensors.readings_reject_report(spark, small_dir).agg(F.sum("rows")).first()[0]


def test_flagship_stream_loses_and_repeats_no_window_on_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage_readings(small_dir, src, parts=5)
    held = sorted(os.listdir(src))[2:]
    for name in held:
        os.rename(os.path.join(src, name), os.path.join(scratch, name))
    paths = StreamPaths.under(os.path.join(scratch, "avg"))
    sensor_streams.run_average_temperature(spark, src, paths, max_files_per_trigger=1)
    before = spark.read.parquet(paths.output).count()
    for name in held:
        os.rename(os.path.join(scratch, name), os.path.join(src, name))
    sensor_streams.run_average_temperature(spark, src, paths, max_files_per_trigger=1)
    assert 0 < before < spark.read.parquet(paths.output).count()
    assert_averages_but_late_ones(spark, small_dir, paths.output)


def test_dedup_stream_equals_ingest_after_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage_readings(small_dir, src, parts=4)
    os.rename(os.path.join(src, "part-999.parquet"), os.path.join(scratch, "held.parquet"))
    held = [f for f in sorted(os.listdir(src))][2:]
    for f in held:
        os.rename(os.path.join(src, f), os.path.join(scratch, f))
    paths = StreamPaths.under(os.path.join(scratch, "dedup"))
    sensor_streams.run_deduplicated_readings(spark, src, paths, max_files_per_trigger=1)
    for f in held:
        os.rename(os.path.join(scratch, f), os.path.join(src, f))
    out = sensor_streams.run_deduplicated_readings(spark, src, paths, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(out), rows_of_spark(sensors.readings_ingest(spark, small_dir)))


def test_registered_dedup_stream(spark, small_dir):
    out = streams.windowed_sensor_dedup_stream(spark, small_dir)
    assert_same_rows(rows_of_spark(out), rows_of_spark(sensors.readings_ingest(spark, small_dir)))


def test_hottest_upsert_stream(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage_readings(small_dir, src, parts=6)
    last = os.path.join(src, "part-005.parquet")
    os.rename(last, os.path.join(scratch, "held.parquet"))
    paths = StreamPaths.under(os.path.join(scratch, "hot"))
    want = rows_of_spark(sensors.hottest_reading_per_sensor(spark, small_dir))
    sensor_streams.run_hottest_per_sensor(spark, src, paths, max_files_per_trigger=1)
    folders = [name for name in os.listdir(paths.output) if name.startswith("batch_id=")]
    assert len(folders) == 2
    newest = max(folders, key=lambda name: int(name.partition("=")[2]))
    ids = [r.id for r in spark.read.parquet(os.path.join(paths.output, newest)).collect()]
    assert len(ids) == len(set(ids)) > 1
    os.rename(os.path.join(scratch, "held.parquet"), last)
    out = sensor_streams.run_hottest_per_sensor(spark, src, paths, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(out.where(F.col("id") != SENTINEL)), want)


def test_replayed_upserts_change_nothing(spark, scratch):
    schema = "id string, seq long, timestamp long, temperature double"
    first = spark.createDataFrame([("a", 1, 10, 50.0), ("b", 2, 11, 60.0)], schema)
    second = spark.createDataFrame([("a", 3, 12, 55.0)], schema)
    table = os.path.join(scratch, "table")
    write = sensor_streams.upsert_batches(table)
    for number, batch in enumerate([first, second, first.limit(0)]):
        write(batch, number)
    sensor_streams.upsert_batches(table)(first.limit(0), 2)
    got = sorted(tuple(r) for r in sensor_streams.read_upserted(spark, table).collect())
    assert got == [("a", 3, 12, 55.0), ("b", 2, 11, 60.0)]


def stage_messages(base_dir: str, folder: str, parts: int = 3) -> None:
    t = read_arrow(base_dir, "messages")
    stage(t, folder, parts, ["ts"])
    last = duckdb.sql(f"select max(ts) from '{base_dir}/messages.parquet'").fetchall()[0][0]
    sentinel = pa.table(
        {"topic": ["lines-a", "lines-b"], "kafka_partition": [999, 999], "topic_offset": [0, 0],
         "ts": [last + dt.timedelta(hours=2)] * 2, "key": [None, None], "value": [SENTINEL, SENTINEL]},
        schema=t.schema,
    )
    path = os.path.join(folder, "part-999.parquet")
    pq.write_table(sentinel, path)
    os.utime(path, (STAGE_EPOCH + 999, STAGE_EPOCH + 999))


def test_sliding_word_stream(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage_messages(small_dir, src)
    records = word_streams.table_topic_stream(spark, src, max_files_per_trigger=1)
    paths = StreamPaths.under(os.path.join(scratch, "slide"))
    counts = word_streams.sliding_word_count_stream(records)
    run_to_end(start(file_writer(counts, "parquet", paths.output), paths))
    got = spark.read.parquet(paths.output).where(F.col("word") != SENTINEL)
    assert_same_rows(rows_of_spark(got), rows_of_spark(words.sliding_word_count(spark, small_dir)))


def test_window_join_stream(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage_messages(small_dir, src)
    records = word_streams.with_event_time(
        word_streams.table_topic_stream(spark, src, max_files_per_trigger=1)
    ).dropDuplicates(["topic", "kafka_partition", "topic_offset", "event_time"])
    tokens = records.select("topic", "event_time", F.explode(raw_tokens("value")).alias("word"))
    joined = word_streams.windowed_join_stream(
        tokens.where(F.col("topic") == "lines-a"), tokens.where(F.col("topic") == "lines-b")
    )
    paths = StreamPaths.under(os.path.join(scratch, "join"))
    run_to_end(start(file_writer(joined, "parquet", paths.output), paths))
    got = spark.read.parquet(paths.output).where(F.col("word") != SENTINEL)
    assert_same_rows(rows_of_spark(got), rows_of_spark(words.windowed_word_join(spark, small_dir)))


def test_archive_exactly_once_across_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage(read_arrow(small_dir, "messages"), src, 3, ["ts"])
    last = os.path.join(src, "part-002.parquet")
    os.rename(last, os.path.join(scratch, "held.parquet"))
    paths = StreamPaths.under(os.path.join(scratch, "archive"))

    def run():
        records = word_streams.distinct_records_stream(
            word_streams.table_topic_stream(spark, src, max_files_per_trigger=1)
        )
        writer = word_streams.archive_writer(word_streams.archive_stream(records), paths.output, 200)
        run_to_end(start(writer, paths))

    run()
    os.rename(os.path.join(scratch, "held.parquet"), last)
    run()
    got = word_streams.read_archive(spark, paths.output)
    assert_same_rows(rows_of_spark(got), rows_of_spark(words.bucketed_line_archive(spark, small_dir)))


def test_registered_archive_and_ingest_streams(spark, small_dir):
    got = streams.bucketed_line_archive_stream(spark, small_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(words.bucketed_line_archive(spark, small_dir)))
    got = streams.messages_ingest_stream(spark, small_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(words.messages_ingest(spark, small_dir)))


def test_file_line_stream(spark, small_dir, scratch):
    src = os.path.join(scratch, "lines")
    recs = words.messages(spark, small_dir).where(F.col("value").isNotNull())
    staged = recs.select("value", F.floor(F.col("time_ms") / 1000).cast("bigint").alias("second"))
    staged.write.partitionBy("second").text(src)
    lines = word_streams.line_file_stream(spark, src).withWatermark("event_time", "3 minutes")
    counts = word_streams.sliding_counts_stream(word_streams.token_stream(lines))
    paths = StreamPaths.under(os.path.join(scratch, "filecount"))
    run_to_end(start(file_writer(counts, "parquet", paths.output), paths))
    got = spark.read.parquet(paths.output)
    want = words.sliding_word_count(spark, small_dir)
    # the last windows stay open without a later line to pass the watermark
    assert set(rows_of_spark(got)) <= set(rows_of_spark(want))
    assert got.count() > 0


def test_topic_options():
    opts = word_streams.topic_options("broker:9092", "lines-a", group_id="wordcount")
    assert opts["subscribe"] == "lines-a" and opts["kafka.group.id"] == "wordcount"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_word_count_text_sink(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage(read_arrow(small_dir, "messages"), src, 3, ["ts"])
    last = os.path.join(src, "part-002.parquet")
    os.rename(last, os.path.join(scratch, "held.parquet"))
    paths = StreamPaths.under(os.path.join(scratch, "sink"))

    def records():
        return word_streams.table_topic_stream(spark, src, max_files_per_trigger=1)

    word_streams.run_word_count_sink(spark, records(), paths)
    os.rename(os.path.join(scratch, "held.parquet"), last)
    word_streams.run_word_count_sink(spark, records(), paths, whole=True)
    got = [r.value for r in spark.read.text(f"{paths.output}/lines").collect()]
    want = [r.line for r in words.windowed_word_count_lines(spark, small_dir).collect()]
    assert sorted(got) == sorted(want)


def stage_by_time(table: pa.Table, folder: str, cuts: list[int], time_col: str = "timestamp") -> None:
    """Write rows of each time range ``[cuts[i], cuts[i+1])`` as file ``i``."""
    os.makedirs(folder, exist_ok=True)
    table = table.filter(pc.is_valid(table[time_col]))
    bounds = [-(1 << 62), *cuts, 1 << 62]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = table.filter(pc.and_(pc.greater_equal(table[time_col], lo), pc.less(table[time_col], hi)))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (STAGE_EPOCH + i, STAGE_EPOCH + i))


def two_streams(spark, small_dir, scratch, control_table):
    readings = read_arrow(small_dir, "readings")
    ts = sorted(t for t in readings["timestamp"].to_pylist() if t is not None)
    cuts = [ts[len(ts) // 3], ts[2 * len(ts) // 3]]
    rsrc, csrc = os.path.join(scratch, "r"), os.path.join(scratch, "c")
    stage_by_time(readings, rsrc, cuts)
    last = ts[-1]
    sentinel = os.path.join(rsrc, "part-999.parquet")
    pq.write_table(
        pa.table({"seq": [1 << 60], "id": [SENTINEL], "timestamp": [last + 3_600_000], "temperature": [0.0]},
                 schema=readings.schema),
        sentinel,
    )
    os.utime(sentinel, (STAGE_EPOCH + 999, STAGE_EPOCH + 999))
    stage_by_time(read_arrow(small_dir, control_table), csrc, cuts)
    r = spark.readStream.schema(SCHEMAS["readings"]).option("maxFilesPerTrigger", 1).parquet(rsrc)
    c = spark.readStream.schema(SCHEMAS[control_table]).option("maxFilesPerTrigger", 1).parquet(csrc)
    return r, c


def test_archive_keeps_values_with_line_breaks(spark, scratch):
    values = ["x \ny", "p\rq", "plain", ""]
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = spark.createDataFrame([("2026-06-01--00", v) for v in values], "bucket string, line string")
    rows.write.parquet(source)
    stream = spark.readStream.schema(rows.schema).parquet(source)
    paths = StreamPaths(output, os.path.join(scratch, "ck"))
    run_to_end(start(word_streams.archive_writer(stream, output), paths))
    got = [r.line for r in word_streams.read_archive(spark, output).collect()]
    assert sorted(got) == sorted(values)


def test_registered_hottest_upsert_stream(spark, small_dir):
    got = streams.hottest_reading_per_sensor_stream(spark, small_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(sensors.hottest_reading_per_sensor(spark, small_dir)))


def test_processing_time_sliding_min(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    stage(read_arrow(small_dir, "messages"), src, 1, ["ts"])
    records = word_streams.table_topic_stream(spark, src)
    tokens = word_streams.token_stream(word_streams.stamp_processing_time(records)).withColumn(
        "count", F.lit(1).cast("bigint")).withWatermark("event_time", "0 seconds")
    mins = word_streams.sliding_counts_stream(tokens, agg=F.min("count"))
    paths = StreamPaths.under(os.path.join(scratch, "ptmin"))
    query = start(file_writer(mins, "parquet", paths.output), paths, available_now=False,
                  interval="1 second")
    # windows on arrival time close only when later input moves the watermark
    time.sleep(8)
    pq.write_table(read_arrow(small_dir, "messages").slice(0, 5), os.path.join(src, "late-arrival.parquet"))
    deadline = time.time() + 120
    words_seen = set()
    while time.time() < deadline and not words_seen:
        time.sleep(3)
        if os.path.exists(paths.output):
            try:
                got = spark.read.parquet(paths.output).collect()
            except Exception:
                got = []
            words_seen = {r.word for r in got}
            assert all(r["count"] == 1 for r in got)
    query.stop()
    assert words_seen
