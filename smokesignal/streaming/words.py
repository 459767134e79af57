"""Line and word streams: topic and file sources, windowed counts and sinks.

Sources give records with ``value`` (the line) and an event time:

* ``topic_stream``: a Kafka topic, values decoded as UTF-8 text.  Offsets
  are tracked in the checkpoint, so a restart resumes where it stopped.
* ``table_topic_stream``: a folder of Parquet files with the topic record
  schema, a replayable stand-in for a topic.
* ``line_file_stream``: text files that appear in a folder over time, laid
  out in time-slice folders (``second=<epoch seconds>``); only new files are
  read, and the checkpoint remembers which were processed.
* ``timed_line_file_stream``: text files whose lines start with their own time.

Windowed counts use Spark's ``window`` with a watermark and append mode, so
each window is emitted once, when the watermark passes its end.  The
watermark delay is the lateness a record may have and still count.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.text import raw_tokens
from smokesignal.functions.time import epoch_ms
from smokesignal.operators.cleaning import MESSAGE_KEY
from smokesignal.sources.tables import MESSAGES
from smokesignal.streaming.runner import (
    END_OF_TIME,
    StreamPaths,
    file_writer,
    run_available,
    run_to_end,
    start,
)

DEFAULT_LATENESS = "3 minutes"
_LAST_TIME = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=END_OF_TIME)


def topic_options(
    bootstrap_servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def decode_topic_records(kafka: DataFrame) -> DataFrame:
    """Kafka rows as topic records: key and value decoded as UTF-8 text."""
    return kafka.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Records of a Kafka topic as a stream (needs the Kafka connector)."""
    return decode_topic_records(spark.readStream.format("kafka").options(**options).load())


def table_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records stored as Parquet files, read as a replayable stream."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def last_records(topics: list[str]) -> list[dict]:
    """Records that end a finite stream, one per topic that is counted on its own."""
    place = {"kafka_partition": -1, "topic_offset": -1, "ts": _LAST_TIME, "value": "-"}
    return [{"topic": topic, **place} for topic in topics]


def with_event_time(records: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Records with ``event_time`` from ``ts`` (to the millisecond) and a watermark."""
    return records.withColumn("event_time", F.timestamp_millis(epoch_ms("ts"))).withWatermark(
        "event_time", lateness
    )


def distinct_records_stream(records: DataFrame) -> DataFrame:
    """Each topic record once, however late a redelivery arrives.

    The seen record keys stay in the state store; redeliveries can come at
    any time, so they do not expire.
    """
    return records.dropDuplicates(MESSAGE_KEY)


def line_file_stream(
    spark: SparkSession,
    folder: str,
    slice_col: str = "second",
    slice_ms: int = 1_000,
    max_files_per_trigger: int | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Lines of text files that appear under ``folder`` over time.

    ``line_end`` separates lines that may themselves hold line breaks.

    Files live in time-slice folders ``<slice_col>=<n>``; a line's event time
    is the start of its slice, ``n * slice_ms``.
    """
    schema = f"value STRING, {slice_col} BIGINT"
    reader = spark.readStream.schema(schema).option("lineSep", line_end)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    return lines.withColumn(
        "event_time", F.timestamp_millis(F.col(slice_col) * F.lit(slice_ms))
    )


def timed_line_file_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Lines of text files that appear in ``folder``, each with its time in front.

    A line reads ``<epoch ms><tab><text>``, so a file may hold lines of any times
    and the number of files does not follow the length of the recording.
    """
    reader = spark.readStream.schema("line STRING").option("lineSep", line_end)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    return lines.select(
        F.expr("substring(line, instr(line, '\t') + 1)").alias("value"),
        F.timestamp_millis(F.substring_index("line", "\t", 1).cast("bigint")).alias("event_time"),
    )


def token_stream(lines: DataFrame, tokens: Column | None = None) -> DataFrame:
    """One row per raw token of each line, with the line's event time."""
    toks = raw_tokens("value") if tokens is None else tokens
    return lines.select("event_time", F.explode(toks).alias("word"))


def sliding_counts_stream(
    items: DataFrame,
    size: str = "5 seconds",
    slide: str = "1 second",
    item: str = "word",
    agg: Column | None = None,
) -> DataFrame:
    """Per item and sliding window, the occurrences (or ``agg``); emitted once.

    ``agg`` replaces the count, for example ``F.min("count")`` or
    ``F.max("count")`` over a per-occurrence count column; its result is
    named ``count``.  With ``stamp_processing_time`` as the time, the windows
    follow arrival rather than the data.
    """
    value = F.count("*") if agg is None else agg
    counted = items.groupBy(F.window("event_time", size, slide).alias("w"), F.col(item)).agg(
        value.alias("count")
    )
    return counted.select(
        F.col(item).alias("word"),
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
        "count",
    )


#: Neighbouring windows of a word that share a row of state.
WINDOWS_PER_ROW = 8


def sliding_token_counts_stream(
    tokens: DataFrame, size_ms: int = 5_000, slide_ms: int = 1_000
) -> DataFrame:
    """Occurrences per word and sliding window; emitted once.

    The result is that of ``sliding_counts_stream``, with less state: an occurrence
    lies in ``size_ms / slide_ms`` windows, each a row of state there.  Here a row
    counts the occurrences of every slide of ``WINDOWS_PER_ROW`` neighbouring
    windows, and the windows are added up when the last of them is final.
    ``size_ms`` must be a multiple of ``slide_ms``.
    """
    slides = size_ms // slide_ms
    length = size_ms + (WINDOWS_PER_ROW - 1) * slide_ms
    step = WINDOWS_PER_ROW * slide_ms
    block = F.window("event_time", f"{length} milliseconds", f"{step} milliseconds")
    start = F.unix_millis(F.col("w.start"))
    place = F.floor((F.unix_millis("event_time") - start) / slide_ms)
    counted = (
        tokens.select(block.alias("w"), "word", "event_time")
        .select("w", "word", place.alias("place"))
        .groupBy("w", "word")
        .agg(*(F.count_if(F.col("place") == n).alias(f"n{n}") for n in range(length // slide_ms)))
    )
    windows = [
        F.struct(
            (start + n * slide_ms).alias("window_start"),
            (start + n * slide_ms + size_ms).alias("window_end"),
            reduce(add, (F.col(f"n{k}") for k in range(n, n + slides))).alias("count"),
        )
        for n in range(WINDOWS_PER_ROW)
    ]
    return counted.select("word", F.inline(F.array(*windows))).where(F.col("count") > 0)


def sliding_word_count_stream(
    records: DataFrame, lateness: str = DEFAULT_LATENESS, dedup: bool = True
) -> DataFrame:
    """Raw-token counts per 5 s window sliding every second, from topic records."""
    timed = with_event_time(records, lateness)
    if dedup:
        timed = timed.dropDuplicates([*MESSAGE_KEY, "event_time"])
    return sliding_token_counts_stream(token_stream(timed))


def session_counts_stream(items: DataFrame, gap: str = "10 seconds", item: str = "word") -> DataFrame:
    """Occurrences per item and event-time session; each session emitted once.

    A session closes when the watermark passes its last event plus the gap.
    """
    counted = items.groupBy(F.session_window("event_time", gap).alias("s"), F.col(item)).agg(
        F.count("*").alias("count")
    )
    return counted.select(
        F.col(item).alias("word"),
        F.unix_millis(F.col("s.start")).alias("session_start"),
        F.unix_millis(F.col("s.end")).alias("session_end"),
        "count",
    )


def stamp_processing_time(stream: DataFrame, name: str = "event_time") -> DataFrame:
    """Use the micro-batch's wall-clock time as the time of every row.

    All rows of one micro-batch share the time, so processing-time windows
    and sessions follow arrival rather than the data.
    """
    return stream.withColumn(name, F.current_timestamp())


def stamp_file_time(stream: DataFrame, name: str = "event_time") -> DataFrame:
    """Use the time a row's file was written as its ingestion time.

    For streams straight from a file source.  Unlike the wall clock it stays the
    same when a micro-batch is repeated.
    """
    return stream.withColumn(name, F.col("_metadata.file_modification_time"))


def word_count_line(word: str | Column = "word", count: str | Column = "count") -> Column:
    """``WordWithCount(word,count)``, the text line a count sink writes."""
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("WordWithCount("), w, F.lit(","), c.cast("string"), F.lit(")"))


def windowed_join_stream(
    side_a: DataFrame, side_b: DataFrame, size: str = "5 seconds"
) -> DataFrame:
    """Per-word counts of two token streams joined in matching tumbling windows.

    A joined row is emitted once, when the window is final on both sides.
    """
    sides = (side.select("event_time", "word", F.lit(n).alias("side")) for n, side in enumerate((side_a, side_b)))
    return joined_counts_stream(reduce(DataFrame.unionByName, sides), F.col("side") == 0, F.col("side") == 1, size)


def joined_counts_stream(
    tokens: DataFrame, in_a: Column, in_b: Column, size: str = "5 seconds"
) -> DataFrame:
    """Words that two parts of a token stream share in a tumbling window, counts added.

    One row of state per word and window counts both sides, so neither side's
    counts wait in a join for the other's.
    """
    counted = tokens.groupBy(F.window("event_time", size).alias("w"), "word").agg(
        F.count_if(in_a).alias("count_a"), F.count_if(in_b).alias("count_b")
    )
    return counted.where("count_a > 0 and count_b > 0").select(
        "word",
        F.lit("joinedStream").alias("stream_label"),
        F.unix_millis(F.col("w.end")).alias("timestamp"),
        (F.col("count_a") + F.col("count_b")).alias("count"),
    )


def archive_stream(records: DataFrame) -> DataFrame:
    """``(bucket, line)`` rows for the hourly archive of a record stream."""
    return records.where(F.col("value").isNotNull()).select(
        F.date_format("ts", "yyyy-MM-dd--HH").alias("bucket"), F.col("value").alias("line")
    )


#: Ends an archived record, so that values with line breaks come back whole.
RECORD_END = "\x1e\n"


def archive_writer(archive: DataFrame, output: str, max_records_per_file: int = 100_000):
    """Text sink of UTF-8 lines under one folder per bucket, rolled by size.

    Every record ends with ``RECORD_END``: a record separator character and a
    line break.
    """
    return (
        archive.writeStream.format("text")
        .option("lineSep", RECORD_END)
        .outputMode("append")
        .partitionBy("bucket")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("path", output)
    )


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """The archived ``(bucket, line)`` rows, read back through the sink's log."""
    return (
        spark.read.schema("line STRING, bucket STRING").option("lineSep", RECORD_END).text(output)
    ).select("bucket", "line")


def run_sliding_counts_from_line_files(
    spark: SparkSession,
    folder: str,
    paths: StreamPaths,
    lateness: str = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
    line_end: str = "\n",
    timed_lines: bool = False,
    partitions: int = 0,
) -> DataFrame:
    """Count raw tokens in sliding 5 s windows over line files in ``folder``.

    The files lie in time-slice folders, or with ``timed_lines`` every line starts
    with its own time.

    Only files not yet recorded in the checkpoint are read, so a restart
    neither rereads processed files nor loses new ones.  Returns the table of
    emitted windows.
    """
    if timed_lines:
        lines = timed_line_file_stream(spark, folder, max_files_per_trigger, line_end)
    else:
        lines = line_file_stream(
            spark, folder, max_files_per_trigger=max_files_per_trigger, line_end=line_end
        )
    counts = sliding_token_counts_stream(token_stream(lines.withWatermark("event_time", lateness)))
    run_to_end(start(file_writer(counts, "parquet", paths.output), paths, partitions=partitions))
    return spark.read.parquet(paths.output)


def write_counts_and_lines(output: str):
    """A ``foreachBatch`` function for word counts: a table and the text lines of it.

    Every micro-batch writes the folders named by its id, so that one repeated
    after a failure replaces what it wrote before.  The table lies in
    ``counts``, the UTF-8 text files in ``lines``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = f"{output}/counts/batch_id={batch_id}"
        rows = batch.select("word", "window_end", "count", word_count_line().alias("line"))
        rows.write.mode("overwrite").parquet(table)
        lines = batch.sparkSession.read.schema(rows.schema).parquet(table).select("line")
        lines.write.mode("overwrite").text(f"{output}/lines/batch_id={batch_id}")

    return write


def run_word_count_sink(
    spark: SparkSession,
    records: DataFrame,
    paths: StreamPaths,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
    whole: bool = False,
    partitions: int = 0,
):
    """Write sliding raw-token counts as ``WordWithCount(word,count)`` text lines.

    After any stop and restart every line is written exactly once.  A continuous
    run triggers, and so checkpoints, every second.  ``whole`` treats the records
    as all there are and closes the last windows.
    """

    def job(stream: DataFrame):
        counts = sliding_word_count_stream(stream, lateness)
        return counts.writeStream.foreachBatch(write_counts_and_lines(paths.output))

    if available_now:
        return run_available(records, last_records([""]), job, paths, whole, partitions)
    return start(job(records), paths, False, "1 second")
