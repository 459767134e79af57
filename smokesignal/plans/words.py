"""Word and line jobs over the message topic: counts, windows, sessions, joins.

A topic record is identified by (topic, kafka_partition, topic_offset); a
redelivered record counts once.  A record's time is its ``ts`` in epoch
milliseconds, rounded down.  Two tokenizers are used:

* raw tokens: split at every single whitespace character, case and
  punctuation kept, leading and inner empty tokens kept, trailing ones
  dropped (Java ``split("\\s")``);
* words: lower case, split at runs of characters other than ASCII letters,
  digits and underscore, empty pieces dropped.

Windowed counts are ordinary aggregates after window assignment, planned as
a partial aggregate per map task and a final one after the shuffle, so a
heavily used word sends one partial row per task and window, not one row per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.text import raw_tokens, word_tokens
from smokesignal.functions.time import MS_PER_MINUTE, epoch_ms, window_start
from smokesignal.operators.cleaning import distinct_messages
from smokesignal.operators.windows import (
    count_windows,
    session_aggregate,
    sliding_aggregate,
    tumbling_aggregate,
)
from smokesignal.sources.tables import read_table

WINDOW_MS = 5_000
SLIDE_MS = 1_000
# Position of a token occurrence among all records: makes time order total.
OCCURRENCE_ORDER = ["topic", "kafka_partition", "topic_offset", "pos"]


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct topic records with ``time_ms`` added."""
    raw = read_table(spark, base_dir, "messages")
    return distinct_messages(raw).withColumn("time_ms", epoch_ms("ts"))


def message_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered topic records with ``time_ms``, redelivered copies included."""
    return read_table(spark, base_dir, "messages").withColumn("time_ms", epoch_ms("ts"))


def token_occurrences(records: DataFrame, tokens: Column | None = None) -> DataFrame:
    """One row per token occurrence: record key, ``time_ms``, ``pos``, ``word``."""
    toks = raw_tokens("value") if tokens is None else tokens
    return records.select(
        "topic",
        "kafka_partition",
        "topic_offset",
        "time_ms",
        F.posexplode(toks).alias("pos", "word"),
    )


def sliding_counts(occurrences: DataFrame, item: str = "word") -> DataFrame:
    """Occurrences per item and 5 s window sliding every second."""
    counted = sliding_aggregate(
        occurrences, [item], "time_ms", WINDOW_MS, SLIDE_MS, [F.count("*").alias("count")]
    )
    return counted.select(
        F.col(item).alias("word"), "window_start", "window_end", "count"
    )


# ------------------------------------------------------------------ ingest


def messages_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean line table: one row per topic record, values as delivered."""
    raw = read_table(spark, base_dir, "messages")
    return distinct_messages(raw)


_RECORDS = "SELECT DISTINCT * FROM messages"
MESSAGES_INGEST_SQL = _RECORDS

_RECORD_TIMES = f"SELECT *, epoch_us(ts) // 1000 AS time_ms FROM ({_RECORDS})"
_WS = r"[ \t\n\x0B\f\r]"
_RAW_TOKENS_SQL = rf"""
CASE WHEN value IS NULL THEN []::VARCHAR[]
     WHEN value = '' THEN ['']
     WHEN regexp_replace(value, '{_WS}+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(value, '{_WS}+$', ''), '{_WS}') END
"""
OCCURRENCES_SQL = f"""
SELECT topic, kafka_partition, topic_offset, time_ms, (i - 1) AS pos, toks[i] AS word
FROM (SELECT *, {_RAW_TOKENS_SQL} AS toks FROM ({_RECORD_TIMES})) r,
     range(1, len(toks) + 1) t(i)
"""


def _sliding_sql(occurrences_sql: str, item: str = "word") -> str:
    return f"""
SELECT {item} AS word, s AS window_start, s + 5000 AS window_end, count(*)::BIGINT AS count
FROM (SELECT {item}, (time_ms // 1000) * 1000 - k * 1000 AS s
      FROM ({occurrences_sql}) o, range(0, 5) r(k))
GROUP BY ALL
"""


# -------------------------------------------------------------- batch count


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word over all message lines."""
    words = messages(spark, base_dir).select(F.explode(word_tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) AS word
      FROM ({_RECORDS}) WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


# ---------------------------------------------------------- sliding counts


def sliding_word_count(
    spark: SparkSession, base_dir: str, topic: str | None = None
) -> DataFrame:
    """Raw tokens per 5 s window sliding every second, on record time."""
    records = messages(spark, base_dir)
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return sliding_counts(token_occurrences(records))


SLIDING_WORD_COUNT_SQL = _sliding_sql(OCCURRENCES_SQL)


def topic_sliding_word_count(
    spark: SparkSession, base_dir: str, topic: str = "lines-a"
) -> DataFrame:
    """Sliding raw-token counts over the records of one topic."""
    return sliding_word_count(spark, base_dir, topic)


TOPIC_SLIDING_WORD_COUNT_SQL = _sliding_sql(
    f"SELECT * FROM ({OCCURRENCES_SQL}) WHERE topic = 'lines-a'"
)


# Raw-token counts over the lines of records with a value, as line files hold them.
FILE_LINE_WORD_COUNT_SQL = _sliding_sql(
    OCCURRENCES_SQL.replace(
        f"FROM ({_RECORD_TIMES})", f"FROM ({_RECORD_TIMES}) WHERE value IS NOT NULL"
    )
)


def filtered_sliding_word_count(
    spark: SparkSession, base_dir: str, drop_if_contains: str = "ignore"
) -> DataFrame:
    """Sliding raw-token counts after dropping whole lines holding a substring."""
    records = messages(spark, base_dir).where(
        F.col("value").isNotNull() & ~F.col("value").contains(drop_if_contains)
    )
    return sliding_counts(token_occurrences(records))


FILTERED_SLIDING_WORD_COUNT_SQL = _sliding_sql(
    OCCURRENCES_SQL.replace(
        f"FROM ({_RECORD_TIMES})",
        f"FROM ({_RECORD_TIMES}) WHERE value IS NOT NULL AND NOT contains(value, 'ignore')",
    )
)


def sliding_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical whole lines per sliding 5 s window, without splitting them."""
    lines = messages(spark, base_dir).where(F.col("value").isNotNull())
    return sliding_counts(lines.select("time_ms", F.col("value").alias("line")), item="line")


SLIDING_LINE_COUNT_SQL = _sliding_sql(
    f"SELECT value AS line, time_ms FROM ({_RECORD_TIMES}) WHERE value IS NOT NULL", item="line"
)


def sliding_word_min_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest per-occurrence count of each raw token per sliding window."""
    occ = token_occurrences(messages(spark, base_dir)).withColumn("count", F.lit(1).cast("bigint"))
    return sliding_aggregate(
        occ, ["word"], "time_ms", WINDOW_MS, SLIDE_MS, [F.min("count").alias("count")]
    ).select("word", "window_start", "window_end", "count")


SLIDING_WORD_MIN_COUNT_SQL = SLIDING_WORD_COUNT_SQL.replace("count(*)::BIGINT", "1::BIGINT")


def sliding_word_sum_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-token occurrences per sliding 5 s window on the record's event time."""
    occ = token_occurrences(messages(spark, base_dir)).withColumn("count", F.lit(1).cast("bigint"))
    return sliding_aggregate(
        occ, ["word"], "time_ms", WINDOW_MS, SLIDE_MS, [F.sum("count").alias("count")]
    ).select("word", "window_start", "window_end", "count")


SLIDING_WORD_SUM_EVENT_TIME_SQL = SLIDING_WORD_COUNT_SQL


def tumbling_word_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-token occurrences per 5 s tumbling event-time window."""
    occ = token_occurrences(messages(spark, base_dir)).withColumn("count", F.lit(1).cast("bigint"))
    return tumbling_aggregate(
        occ, ["word"], "time_ms", WINDOW_MS, [F.sum("count").alias("count")]
    )


TUMBLING_WORD_SUM_SQL = f"""
SELECT word, (time_ms // 5000) * 5000 AS window_start, (time_ms // 5000) * 5000 + 5000 AS window_end,
       count(*)::BIGINT AS count
FROM ({OCCURRENCES_SQL}) GROUP BY ALL
"""


def windowed_word_count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding raw-token counts as the text lines a file sink writes."""
    counts = sliding_word_count(spark, base_dir)
    line = F.concat(
        F.lit("WordWithCount("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")
    )
    return counts.select("word", "window_end", "count", line.alias("line"))


WINDOWED_WORD_COUNT_SINK_SQL = f"""
SELECT word, window_end, count, 'WordWithCount(' || word || ',' || count::VARCHAR || ')' AS line
FROM ({SLIDING_WORD_COUNT_SQL})
"""


# ------------------------------------------------------------------ sessions


def word_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Per raw token, sessions of occurrences split by more than ``gap_ms``."""
    occ = token_occurrences(message_rows(spark, base_dir)).withColumn(
        "__occurrence", F.struct(*OCCURRENCE_ORDER)
    )
    return session_aggregate(
        occ, ["word"], "time_ms", gap_ms, tiebreak=OCCURRENCE_ORDER, distinct_by="__occurrence"
    )


def _sessions_sql(gap: int) -> str:
    return f"""
WITH o AS ({OCCURRENCES_SQL}),
g AS (SELECT *, CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY word ORDER BY time_ms, topic,
                                   kafka_partition, topic_offset, pos) <= {gap}
                     THEN 0 ELSE 1 END AS fresh FROM o),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY word ORDER BY time_ms, topic, kafka_partition,
                                 topic_offset, pos) AS sid FROM g)
SELECT word, min(time_ms) AS session_start, max(time_ms) + {gap} AS session_end,
       count(*)::BIGINT AS count
FROM s GROUP BY word, sid
"""


WORD_SESSIONS_SQL = _sessions_sql(10_000)


def ingestion_time_word_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw token, sessions on ingestion (record) time with a 5 s gap."""
    return word_sessions(spark, base_dir, 5_000)


INGESTION_TIME_WORD_SESSIONS_SQL = _sessions_sql(5_000)


# ------------------------------------------------------------- count windows


def word_count_windows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Per raw token, one row for each complete run of ``n`` occurrences.

    Occurrences are ordered by (record time, topic, partition, offset,
    position); their running number is chunked by minute of record time, so
    a very frequent token is numbered across many tasks.
    """
    occ = token_occurrences(message_rows(spark, base_dir)).withColumn(
        "__occurrence", F.struct(*OCCURRENCE_ORDER)
    )
    return count_windows(
        occ,
        ["word"],
        ["time_ms", *OCCURRENCE_ORDER],
        window_start("time_ms", MS_PER_MINUTE),
        n,
        "time_ms",
        distinct_by="__occurrence",
    ).select("word", "group_no", "count", "last_time")


WORD_COUNT_WINDOWS_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY time_ms, topic, kafka_partition,
                                         topic_offset, pos) AS rn FROM ({OCCURRENCES_SQL}))
SELECT word, (rn - 1) // 5 AS group_no, count(*)::BIGINT AS count, arg_max(time_ms, rn) AS last_time
FROM o GROUP BY word, (rn - 1) // 5
HAVING count(*) = 5
"""


# ---------------------------------------------------------------- window join


def windowed_join_counts(side_a: DataFrame, side_b: DataFrame, size_ms: int = WINDOW_MS):
    """Join two sides' per-word counts in matching tumbling windows.

    Each side is aggregated first, so the join sees at most one row per word
    and window on each side.  Output: word, stream_label, timestamp (window
    end), count = count on A + count on B.
    """
    def per_window(occ: DataFrame, name: str) -> DataFrame:
        return tumbling_aggregate(
            occ, ["word"], "time_ms", size_ms, [F.count("*").alias(name)],
            start_name=None, end_name="timestamp",
        )

    a = per_window(side_a, "__a")
    b = per_window(side_b, "__b")
    return a.join(b, ["word", "timestamp"], "inner").select(
        "word",
        F.lit("joinedStream").alias("stream_label"),
        "timestamp",
        (F.col("__a") + F.col("__b")).alias("count"),
    )


def windowed_word_join(
    spark: SparkSession, base_dir: str, topic_a: str = "lines-a", topic_b: str = "lines-b"
) -> DataFrame:
    """Tokens in both topics within the same 5 s window, counts added."""
    occ = token_occurrences(messages(spark, base_dir))
    return windowed_join_counts(
        occ.where(F.col("topic") == topic_a), occ.where(F.col("topic") == topic_b)
    )


WINDOWED_WORD_JOIN_SQL = f"""
WITH o AS ({OCCURRENCES_SQL}),
a AS (SELECT word, (time_ms // 5000) * 5000 + 5000 AS ts, count(*) AS n FROM o
      WHERE topic = 'lines-a' GROUP BY ALL),
b AS (SELECT word, (time_ms // 5000) * 5000 + 5000 AS ts, count(*) AS n FROM o
      WHERE topic = 'lines-b' GROUP BY ALL)
SELECT a.word, 'joinedStream' AS stream_label, a.ts AS "timestamp", (a.n + b.n)::BIGINT AS count
FROM a JOIN b ON a.word = b.word AND a.ts = b.ts
"""


# ------------------------------------------------------------------- archive


def hour_bucket(ts: str | Column) -> Column:
    """The UTC hour of a zone-less timestamp as ``yyyy-MM-dd--HH``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd--HH")


def archive_lines(records: DataFrame) -> DataFrame:
    """``(bucket, line)`` for every record with a value, as an archive writes it."""
    return records.where(F.col("value").isNotNull()).select(
        hour_bucket("ts").alias("bucket"), F.col("value").alias("line")
    )


def bucketed_line_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of the hourly archive, one per record with a value."""
    return archive_lines(messages(spark, base_dir))


BUCKETED_LINE_ARCHIVE_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d--%H') AS bucket, value AS line FROM ({_RECORDS}) WHERE value IS NOT NULL
"""
