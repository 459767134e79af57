"""Partition layout: hash, range, custom, round-robin and random placement.

These operators choose where rows live, which matters for the joins and
aggregates that follow (equal keys together avoid a second shuffle) and for
evening out skew.  Each returns the laid-out DataFrame; ``with_partition``
adds the physical partition index as a column for inspection, and
``partition_sizes`` reports rows per partition, empty ones included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from smokesignal.functions.util import as_col


#: Rows that one task sorts or de-duplicates; they fit in its memory with room to spare.
ROWS_PER_TASK = 250_000


def partitions_for(table: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """How many partitions hold about ``rows`` rows of a table each.

    A fixed number would give each task more memory to fill as the table grows.
    Counting the rows of Parquet files reads only their footers.
    """
    return max(1, -(-table.count() // rows))


def with_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the index of the partition each row is in."""
    return df.withColumn(name, F.spark_partition_id())


def by_hash(df: DataFrame, n: int, *keys: str | Column) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share a partition."""
    return df.repartition(n, *keys)


def by_range(df: DataFrame, n: int, *keys: str | Column) -> DataFrame:
    """Range-partition into ``n`` partitions of disjoint, ordered key ranges.

    Bounds come from a sample of the keys, so partitions are balanced even
    when the key values are unevenly spread; equal keys share a partition.
    """
    return df.repartitionByRange(n, *keys)


def by_rule(df: DataFrame, n: int, partition: str | Column) -> DataFrame:
    """Place each row in the partition an integer expression names, exactly.

    ``partition`` must lie in ``[0, n)``; it is the user rule of a custom
    partitioner, written as a column expression.
    """
    return df.repartitionById(n, as_col(partition).cast("int"))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin into ``n`` partitions of near-equal size, whatever the skew.

    Spark sorts rows before a round-robin shuffle, so a retried task sends
    every row where its first attempt did.
    """
    return df.repartition(n)


def random_partition(key: str | Column, n: int, seed: int) -> Column:
    """A uniform partition number in ``[0, n)`` from a hash of a row key.

    The same seed and key give the same number, so a rerun or a retried task
    places rows identically.
    """
    return F.pmod(F.xxhash64(as_col(key), F.lit(seed)), F.lit(n)).cast("int")


def shuffle_randomly(df: DataFrame, n: int, key: str | Column, seed: int) -> DataFrame:
    """Spread rows uniformly at random over ``n`` partitions, repeatably."""
    return df.repartitionById(n, random_partition(key, n, seed))


def set_partitions(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions: narrow without a shuffle, widen with one."""
    current = df.rdd.getNumPartitions()
    if n < current:
        return df.coalesce(n)
    if n > current:
        return df.repartition(n)
    return df


def partition_sizes(df: DataFrame, n: int) -> DataFrame:
    """Rows per partition ``0..n-1`` of ``df``, 0 for an empty partition.

    Partition ids ``0..n-1`` come from ``spark.range``, a fixed n-row table.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count("*").alias("rows")
    )
    slots = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return slots.join(counts, "partition", "left").select(
        "partition", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def sort_partitions(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort rows inside each partition; the partitioning is left as it is."""
    return df.sortWithinPartitions(*cols)


def number_within_partitions(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add each row's 0-based place within its partition, in current order.

    Runs as one Arrow-batched pass per partition (``mapInPandas``); no data
    moves between partitions.
    """
    schema = StructType([*df.schema.fields, StructField(name, LongType())])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for batch in batches:
            batch[name] = range(seen, seen + len(batch))
            seen += len(batch)
            yield batch

    return df.mapInPandas(number, schema)


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Transform a whole partition as an iterator of Arrow batches."""
    return df.mapInPandas(fn, schema)
