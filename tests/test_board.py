"""The status board against its DuckDB statement, and over several micro-batches."""

from __future__ import annotations

import os

from smokesignal.plans import streams
from smokesignal.streaming.board import read_status_board, run_status_board
from smokesignal.streaming.runner import StreamPaths
from tests.oracle import assert_matches_sql


def test_board_matches_sql(spark, odd_dir):
    board = streams.sensor_status_board(spark, odd_dir)
    assert_matches_sql(board, odd_dir, streams.SENSOR_STATUS_BOARD_SQL)
    assert board.where("gate_deadline is not null and last_alert_timestamp is not null").count()


def test_board_follows_new_files(spark, scratch):
    """A switch dated ahead opens its gate once a reading is that late."""
    sources = [os.path.join(scratch, name) for name in ("readings", "switches", "levels")]
    paths = StreamPaths.under(os.path.join(scratch, "board"))

    def deliver(readings: list[tuple], switches: list[tuple], levels: list[tuple]) -> list[tuple]:
        schemas = (
            "seq long, id string, timestamp long, temperature double",
            "switch_id long, id string, timestamp long, duration_ms long",
            "event_id long, timestamp long, level string",
        )
        for rows, schema, folder in zip((readings, switches, levels), schemas, sources, strict=True):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        run_status_board(spark, *sources, paths, shards=2)
        board = read_status_board(spark, paths.output).orderBy("id").collect()
        return [tuple(row) for row in board]

    first = deliver(
        [(1, "a", 1_000, 212.0), (2, "b", 2_000, 32.0)],
        [(1, "a", 500, 1_000), (2, "a", 9_000, 5_000), (3, "c", 0, 1_000)],
        [(1, 100, "high")],
    )
    assert first == [("a", 1_000, 100.0, 1_000, 1_500, None), ("b", 2_000, 0.0, 0, None, None)]
    second = deliver([(3, "b", 10_000, 32.0), (4, "a", 900, 32.0)], [], [])
    assert [row[:5] for row in second] == [
        ("a", 1_000, 100.0, 9_000, 14_000), ("b", 10_000, 0.0, 0, None),
    ]
    third = deliver([(5, "b", 20_000, 32.0)], [], [(2, 15_000, "LOW")])
    assert [row[5] for row in third] == [1_000, None]
