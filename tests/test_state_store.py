"""Streams with timers run in any session, also one that keeps Spark's default state store."""

from __future__ import annotations

import pytest

from smokesignal.plans import streams
from smokesignal.session import COUNT_STATE_ROWS, STATE_STORE
from smokesignal.sources.tables import read_table_stream
from smokesignal.streaming import runner
from smokesignal.streaming.runner import StreamPaths, file_writer, run_to_end, start

DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
#: The start of a 30 s window.
T = 1_700_000_010_000


@pytest.fixture()
def plain_session(spark):
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT_STORE)
    yield spark
    spark.conf.set(STATE_STORE, before)


@pytest.fixture()
def tables(spark, scratch):
    """Two sensors, one reading delivered twice; a gate and a smoke alarm that end after 10 s."""
    readings = [(1, "a", T + 1_000, 120.0), (2, "a", T + 2_000, 90.0), (3, "b", T + 20_000, 130.0)]
    given = {
        "readings": (readings + readings[1:2], "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"),
        "gate_switches": (
            [(1, "a", T + 1_500, 8_500)],
            "switch_id BIGINT, id STRING, timestamp BIGINT, duration_ms BIGINT",
        ),
        "smoke_levels": (
            [(1, T, "HIGH"), (2, T + 10_000, "LOW")],
            "event_id BIGINT, timestamp BIGINT, level STRING",
        ),
    }
    for name, (rows, schema) in given.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_early_window_counts_in_a_plain_session(plain_session, tables):
    rows = streams.early_window_counts_stream(plain_session, tables).where("is_final").collect()
    assert {(r.id, r.window_end, r["count"]) for r in rows} == {("a", T + 30_000, 2), ("b", T + 30_000, 1)}
    assert plain_session.conf.get(STATE_STORE) == DEFAULT_STORE


def test_fire_alerts_in_a_plain_session(plain_session, tables):
    assert [r.seq for r in streams.fire_alerts_stream(plain_session, tables).collect()] == [1]


def test_gated_readings_in_a_plain_session(plain_session, tables):
    rows = streams.gated_readings_stream(plain_session, tables).collect()
    assert [tuple(r) for r in rows] == [(2, "a", T + 2_000, 90.0)]


def test_literal_switch_gate_in_a_plain_session(plain_session, tables):
    passed = streams.literal_switch_gate_stream(plain_session, tables, switches=[("b", 30_000)])
    assert [r.seq for r in passed.collect()] == [3]


def test_sensor_status_board_in_a_plain_session(plain_session, tables):
    rows = streams.sensor_status_board(plain_session, tables).orderBy("id").collect()
    assert [(r.id, r.gate_deadline, r.last_alert_timestamp) for r in rows] == [
        ("a", T + 10_000, T + 1_000),
        ("b", None, None),
    ]


def test_streams_do_not_count_the_rows_of_their_state(spark, tables, scratch):
    readings = read_table_stream(spark, f"{tables}/readings.parquet", "readings").dropDuplicates(["seq"])
    paths = StreamPaths.under(f"{scratch}/stream")
    query = run_to_end(start(file_writer(readings, "parquet", paths.output), paths))
    state = [progress.stateOperators[0] for progress in query.recentProgress if progress.stateOperators]
    assert sum(s.numRowsUpdated for s in state) == 3
    assert max(s.numRowsTotal for s in state) <= 0
    assert spark.conf.get(COUNT_STATE_ROWS, None) is None


def test_literal_switch_gate_keeps_only_readings_it_lets_through(spark, scratch, monkeypatch):
    """Other sensors' readings still move event time on, but do not wait in the state."""
    rows = [
        (1, "a", T, 70.0),
        (2, "a", T + 9_999, 71.0),
        (2, "a", T + 9_999, 71.0),
        (3, "a", T + 10_000, 72.0),
        (4, "A", T + 1, 73.0),
        (5, None, T + 1, 74.0),
        (6, "a", None, 75.0),
        (7, "a", T + 2, None),
        *((n, f"other_{n}", T + n, 70.0) for n in range(100, 200)),
    ]
    schema = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/readings.parquet")
    started = []
    start_stream = runner.start

    def noted(*args, **kwargs):
        started.append(start_stream(*args, **kwargs))
        return started[-1]

    monkeypatch.setattr(runner, "start", noted)
    passed = streams.literal_switch_gate_stream(spark, scratch, switches=[("a", 10_000), ("a", 5_000)])
    assert sorted(r.seq for r in passed.collect()) == [1, 2]
    state = [s for query in started for p in query.recentProgress for s in p.stateOperators]
    assert 0 < sum(s.numRowsUpdated for s in state) < 50
