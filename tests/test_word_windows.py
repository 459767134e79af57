"""State and results of the windowed word counts of streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from smokesignal.plans import streams
from smokesignal.sources.tables import MESSAGES
from smokesignal.streaming.runner import StreamPaths, file_writer, run_to_end, start
from smokesignal.streaming.words import (
    joined_counts_stream,
    run_sliding_counts_from_line_files,
    sliding_token_counts_stream,
    table_topic_stream,
    token_stream,
    with_event_time,
)

START = dt.datetime(2026, 6, 1)
T = int(START.replace(tzinfo=dt.UTC).timestamp() * 1000)


@pytest.fixture()
def tables(spark, scratch):
    """Made-up messages: one word per message, two topics, and a late last one that closes windows."""
    texts = [("lines-a", 0, "x"), ("lines-a", 7_900, "x"), ("lines-b", 8_000, "x"), ("lines-b", 20_000, "y")]
    rows = [
        (topic, 0, n, START + dt.timedelta(milliseconds=ms), None, text)
        for n, (topic, ms, text) in enumerate([*texts, ("lines-b", 3_600_000, "end")])
    ]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{scratch}/messages.parquet")
    return scratch


def windows(times: list[int]) -> dict[int, int]:
    """Counts by window start, relative to ``T``, of occurrences at these times."""
    starts = [t // 1000 * 1000 - n * 1000 for t in times for n in range(5)]
    return {start: starts.count(start) for start in starts}


def run(df, folder: str, **options):
    paths = StreamPaths.under(f"{folder}/stream")
    return run_to_end(start(file_writer(df, "parquet", paths.output), paths, **options)), paths.output


def test_neighbouring_windows_share_state(spark, tables):
    tokens = token_stream(with_event_time(table_topic_stream(spark, f"{tables}/messages.parquet")))
    query, output = run(sliding_token_counts_stream(tokens), tables)
    rows = spark.read.parquet(output).where("word = 'x'").collect()
    assert {r.window_start - T: r["count"] for r in rows} == windows([0, 7_900, 8_000])
    assert all(r.window_end == r.window_start + 5_000 for r in rows) and len(rows) == 11
    written = sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.stateOperators)
    assert written <= 2 * 5


def test_state_partitions_follow_the_messages(spark, tables, monkeypatch):
    monkeypatch.setattr(streams, "MESSAGES_PER_TASK", 0.5)
    assert streams.state_partitions(spark, tables) == 10
    tokens = token_stream(with_event_time(table_topic_stream(spark, f"{tables}/messages.parquet")))
    query, _ = run(sliding_token_counts_stream(tokens), tables, partitions=10)
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_joined_windows_keep_one_state(spark, tables):
    tokens = table_topic_stream(spark, f"{tables}/messages.parquet").withColumnRenamed("value", "word")
    counts = joined_counts_stream(
        with_event_time(tokens), tokens["topic"] == "lines-a", tokens["topic"] == "lines-b"
    )
    query, output = run(counts, tables)
    rows = [tuple(r) for r in spark.read.parquet(output).collect()]
    assert rows == [("x", "joinedStream", T + 10_000, 2)]
    assert {len(p.stateOperators) for p in query.recentProgress} == {1}


def test_lines_with_their_own_time(spark, scratch):
    os.mkdir(f"{scratch}/lines")
    with open(f"{scratch}/lines/one.txt", "w", encoding="utf-8") as f:
        f.write(f"{T}\tx\ty\n{T + 7_900}\tx\n{T + 3_600_000}\tend\n")
    paths = StreamPaths.under(f"{scratch}/out")
    got = run_sliding_counts_from_line_files(spark, f"{scratch}/lines", paths, timed_lines=True).collect()
    for word, times in {"x": [0, 7_900], "y": [0]}.items():
        assert {r.window_start - T: r["count"] for r in got if r.word == word} == windows(times)
