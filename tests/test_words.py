"""Word and line jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smokesignal.operators.windows import (
    count_windows,
    early_firing_counts,
    session_aggregate,
    sliding_aggregate,
)
from smokesignal.plans import words
from tests.oracle import assert_matches_sql

CASES = [
    ("messages_ingest", words.MESSAGES_INGEST_SQL),
    ("batch_word_count", words.BATCH_WORD_COUNT_SQL),
    ("sliding_word_count", words.SLIDING_WORD_COUNT_SQL),
    ("topic_sliding_word_count", words.TOPIC_SLIDING_WORD_COUNT_SQL),
    ("filtered_sliding_word_count", words.FILTERED_SLIDING_WORD_COUNT_SQL),
    ("sliding_line_count", words.SLIDING_LINE_COUNT_SQL),
    ("sliding_word_min_count", words.SLIDING_WORD_MIN_COUNT_SQL),
    ("sliding_word_sum_event_time", words.SLIDING_WORD_SUM_EVENT_TIME_SQL),
    ("tumbling_word_sum", words.TUMBLING_WORD_SUM_SQL),
    ("windowed_word_count_lines", words.WINDOWED_WORD_COUNT_SINK_SQL),
    ("word_sessions", words.WORD_SESSIONS_SQL),
    ("ingestion_time_word_sessions", words.INGESTION_TIME_WORD_SESSIONS_SQL),
    ("word_count_windows", words.WORD_COUNT_WINDOWS_SQL),
    ("windowed_word_join", words.WINDOWED_WORD_JOIN_SQL),
    ("bucketed_line_archive", words.BUCKETED_LINE_ARCHIVE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_word_job_matches_sql(spark, table_dir, name, sql):
    df = getattr(words, name)(spark, table_dir)
    assert_matches_sql(df, table_dir, sql)


def timed_words(spark, rows):
    return spark.createDataFrame(rows, "word STRING, time_ms BIGINT")


def test_sliding_window_membership(spark):
    df = timed_words(spark, [("a", 10000)])
    got = sliding_aggregate(df, ["word"], "time_ms", 5000, 1000, [F.count("*").alias("n")])
    assert sorted(r.window_start for r in got.collect()) == [6000, 7000, 8000, 9000, 10000]


def test_sessions_merge_at_exact_gap(spark):
    df = timed_words(spark, [("a", 0), ("a", 10000), ("a", 21000), ("a", 21000)]).withColumn(
        "tie", F.monotonically_increasing_id())
    got = session_aggregate(df, ["word"], "time_ms", 10000, ["tie"], count_name="n", chunk_ms=7000)
    assert sorted((r.session_start, r.session_end, r.n) for r in got.collect()) == [
        (0, 20000, 2), (21000, 31000, 2)
    ]


def test_count_windows_leave_incomplete_group(spark):
    df = timed_words(spark, [("a", t) for t in range(12)])
    got = count_windows(df, ["word"], ["time_ms"], F.lit(0), 5, "time_ms").collect()
    assert sorted((r.group_no, r["count"], r.last_time) for r in got) == [(0, 5, 4), (1, 5, 9)]


def test_early_firing_counts(spark):
    df = timed_words(spark, [("a", 27100), ("a", 27900), ("a", 29500)])
    got = early_firing_counts(df, ["word"], "time_ms", 30000, 1000).collect()
    assert sorted((r.eval_time, r["count"], r.is_final) for r in got) == [
        (28000, 2, False), (29000, 2, False), (30000, 3, True)
    ]


def test_window_join_adds_counts(spark):
    a = timed_words(spark, [("a", 1000), ("a", 2000), ("b", 4999)])
    b = timed_words(spark, [("a", 3000), ("b", 5000)])
    got = [tuple(r) for r in words.windowed_join_counts(a, b).collect()]
    assert got == [("a", "joinedStream", 5000, 3)]
