"""Streams whose rows arrive out of order, late, or not at all for a while."""

from __future__ import annotations

import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smokesignal.operators.custom import combine_groups, process_windows, reduce_groups
from smokesignal.plans import sensors, streams
from smokesignal.sinks.files import console_writer, show
from smokesignal.sources.tables import SCHEMAS
from smokesignal.streaming import  words
from smokesignal.streaming import sensors as sensor_streams
from smokesignal.streaming.runner import (
    StreamPaths,
    file_writer,
    record_late_rows,
    run_to_end,
    start,
)
from tests.oracle import assert_same_rows, rows_of_spark
from tests.test_streams import STAGE_EPOCH

READINGS = SCHEMAS["readings"]


class Source:
    """A folder of files that a stream reads one per micro-batch."""

    def __init__(self, spark, folder: str, schema: str) -> None:
        self.spark, self.folder, self.schema, self.files = spark, folder, schema, 0
        os.makedirs(folder)

    def add(self, rows: list[tuple]) -> None:
        names = [field.split()[0] for field in self.schema.split(", ")]
        path = os.path.join(self.folder, f"part-{self.files:03d}.parquet")
        table = self.spark.createDataFrame(rows, self.schema).toArrow()
        assert table.column_names == names
        pq.write_table(table, path)
        os.utime(path, (STAGE_EPOCH + self.files, STAGE_EPOCH + self.files))
        self.files += 1

    def stream(self):
        reader = self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1)
        return reader.parquet(self.folder)


@pytest.fixture()
def paths(scratch):
    return StreamPaths.under(os.path.join(scratch, "out"))


def spread(key: tuple, start_ms: int, end_ms: int, rows: pd.DataFrame) -> pd.DataFrame:
    heat = rows["temperature"].astype(float)
    return pd.DataFrame([(key[0], end_ms, len(rows), heat.max() - heat.min())], columns=list("ietd"))


def add_up(a: dict, b: dict) -> dict:
    return a | {"value": a["value"] + b["value"], "best": max(a["best"], b["best"])}


def test_a_busy_key_is_reduced_in_many_tasks(spark):
    rows = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 10 = 0, cast(id % 50 as string), null) name", "id value", "cast(id as double) best"
    )
    got = combine_groups(rows, ["name"], add_up)
    expected = rows.groupBy("name").agg(F.sum("value"), F.max("best"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert combine_groups(rows.limit(0), ["name"], add_up).count() == 0


def test_late_rows_are_counted(spark, scratch, paths):
    source = Source(spark, os.path.join(scratch, "in"), READINGS)
    source.add([(1, "a", 1000, 50.0), (2, "a", 60_000, 50.0)])
    source.add([(3, "a", 61_000, 50.0)])
    source.add([(n, "a", 2000 + n, 50.0) for n in range(10, 17)])
    averages = sensor_streams.average_temperature_stream(source.stream())
    query = run_to_end(start(file_writer(averages, "parquet", paths.output), paths))
    table = os.path.join(scratch, "late")
    for _ in range(2):
        assert record_late_rows(spark, query, table).agg(F.sum("rows")).first()[0] == 7


def test_account_of_the_average_stream(spark, odd_dir):
    row = streams.average_stream_account(spark, odd_dir).first()
    raw = spark.read.parquet(f"{odd_dir}/readings.parquet")
    assert row.delivered == raw.count() == row.repeated + row.invalid + row.averaged + row.dropped_late
    assert row.averaged == sensors.clean_readings(spark, odd_dir).count()


def test_sessions_on_the_time_that_files_were_written(spark, scratch, paths):
    source = Source(spark, os.path.join(scratch, "in"), "word STRING")
    for words_of_file in (["x", "y"], ["x"], ["x"]):
        source.add([(w,) for w in words_of_file])
    late = os.path.join(source.folder, "part-002.parquet")
    os.utime(late, (STAGE_EPOCH + 60, STAGE_EPOCH + 60))
    source.add([("end",)])
    os.utime(os.path.join(source.folder, "part-003.parquet"), (STAGE_EPOCH + 999, STAGE_EPOCH + 999))
    timed = words.stamp_file_time(source.stream()).withWatermark("event_time", "0 seconds")
    sessions = words.session_counts_stream(timed, "5 seconds")
    run_to_end(start(file_writer(sessions, "parquet", paths.output), paths))
    got = {(r.word, r.session_start // 1000 - STAGE_EPOCH, r["count"]) for r in spark.read.parquet(paths.output).collect()}
    assert got == {("x", 0, 2), ("y", 0, 1), ("x", 60, 1)}


def test_topic_records_are_decoded(spark):
    columns = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    moment = pd.Timestamp("2026-06-01 10:00:00.123456").to_pydatetime()
    rows = [
        (b"k", "Café 中".encode(), "lines", 1, 7, moment),
        (None, None, "lines", 1, 8, moment),
    ]
    got = words.decode_topic_records(spark.createDataFrame(rows, columns)).collect()
    assert tuple(got[0]) == ("lines", 1, 7, moment, "k", "Café 中")
    assert (got[1].key, got[1].value) == (None, None)


def test_results_can_be_shown(spark, scratch, paths, capfd):
    show(spark.createDataFrame([("a word", 1)], "word string, n int"))
    assert "a word" in capfd.readouterr().out
    source = Source(spark, os.path.join(scratch, "in"), "word STRING")
    source.add([("streamed",)])
    query = run_to_end(start(console_writer(source.stream()), paths))
    assert query.lastProgress.numInputRows == 1
