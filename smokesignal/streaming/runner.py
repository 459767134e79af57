"""Starting streams with checkpoints, and reading their file outputs back.

Every stream here writes through a checkpoint folder.  With a replayable
source (files, or a topic with retained offsets) and a file sink, a stream
stopped at any point and started again from its checkpoint writes every
result exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smokesignal.session import new_work_dir, rocksdb_state


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream writes its output and keeps its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        root = root.rstrip("/")
        return cls(output=f"{root}/output", checkpoint=f"{root}/checkpoint")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> StreamPaths:
        """New paths under the session's shared checkpoint folder."""
        return cls.under(new_work_dir(spark, purpose))


def start(
    writer: DataStreamWriter,
    paths: StreamPaths,
    available_now: bool = True,
    interval: str | None = None,
    partitions: int = 0,
) -> StreamingQuery:
    """Start a stream that checkpoints to ``paths.checkpoint``.

    ``available_now`` processes everything present at start in as many
    micro-batches as the source limits allow and then stops; otherwise the
    stream runs every ``interval`` until stopped.  Its state is kept in RocksDB,
    which timers and lists in state need, whatever the session's own setting.  A new
    stream spreads it over at least ``partitions`` tasks.
    """
    w = writer.option("checkpointLocation", paths.checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    with rocksdb_state(writer._spark, partitions):
        return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` stream to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


#: The time of a row that ends an input: the year 2200, in epoch ms (pandas ends in 2262).
END_OF_TIME = 7_258_118_400_000
#: A valid reading that ends a stream of readings.
LAST_READING = {"seq": -1, "id": "", "timestamp": END_OF_TIME, "temperature": 0.0}


def run_available(
    stream: DataFrame,
    last_rows: list[dict],
    job: Callable[[DataFrame], DataStreamWriter],
    paths: StreamPaths,
    whole: bool = False,
    partitions: int = 0,
) -> StreamingQuery:
    """Run a job over all input that is there, and end the input if that is the whole.

    A stream closes a window only when later rows move the watermark past it,
    so the end of an input would leave its last windows open.  With ``whole``,
    ``last_rows`` (dated ``END_OF_TIME``) follow once everything is read, from a
    folder beside the checkpoint.  They close every window but their own, so
    nothing of them reaches the output.  Runs can be stopped and repeated; after
    the end, further input would be late.
    """
    spark = stream.sparkSession
    folder = f"{paths.checkpoint}_end"
    last = spark.createDataFrame(
        [tuple(row.get(name) for name in stream.columns) for row in last_rows], stream.schema
    )
    last.limit(0).write.mode("ignore").parquet(folder)
    both = stream.unionByName(spark.readStream.schema(stream.schema).parquet(folder))
    query = run_to_end(start(job(both), paths, partitions=partitions))
    if whole and spark.read.schema(stream.schema).parquet(folder).isEmpty():
        last.coalesce(1).write.mode("append").parquet(folder)
        query = run_to_end(start(job(both), paths, partitions=partitions))
    return query


def record_late_rows(spark: SparkSession, query: StreamingQuery, table: str) -> DataFrame:
    """Add how many rows each micro-batch dropped as late to a table, and return it.

    A stream reports this with its progress, of which Spark keeps the last 100
    micro-batches: record it at least as often.  Batches already in the table are
    left out, so it may be recorded at any time, also after a restart.  Copies of a
    late row count each.  Output: batch_id, rows.
    """
    schema = "batch_id BIGINT, rows BIGINT"
    found = {
        progress.batchId: sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        for progress in query.recentProgress
    }
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table)
    known = spark.read.schema(schema).parquet(table)
    new = spark.createDataFrame(sorted(found.items()), schema)
    new.join(known, "batch_id", "left_anti").write.mode("append").parquet(table)
    return spark.read.schema(schema).parquet(table)


def file_writer(df: DataFrame, fmt: str, output: str, mode: str = "append") -> DataStreamWriter:
    """A file sink: exactly-once through the sink's own commit log."""
    return df.writeStream.format(fmt).outputMode(mode).option("path", output)
