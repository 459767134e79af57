"""Sorted ranges of keys, and the prefixes that reach over their borders.

Keys in sorted order keep every prefix together.  A table cut into ranges of
its keys can therefore be read range by range as one prefix tree: only the
prefixes that the keys on both sides of a border share belong to several
ranges.  Two keys per range are enough to know them, so what the driver holds
grows with the number of partitions and not with the table.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smokesignal.session import materialize


def common_prefix(a: str | bytes, b: str | bytes) -> int:
    """How many leading characters or bytes two keys share."""
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    low = 0
    # Whole halves are compared at once, so that long keys cost no loop.
    while end - low > 1:
        middle = (low + end) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            end = middle
    return low


def in_ranges(table: DataFrame, *keys: str) -> DataFrame:
    """The table, written once, with the number ``part`` of each row's key range."""
    return materialize(table.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()))


def shared_prefixes(ranges: DataFrame, key: str) -> dict[int, tuple]:
    """Per range, the prefixes that it shares with the ranges before and after it."""
    ends = ranges.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    rows = ends.orderBy("part").collect()
    shared = [
        before.last[: common_prefix(before.last, after.first)] for before, after in pairwise(rows)
    ]
    none = [rows[0].first[:0]] if rows else []
    sides = zip(none + shared, shared + none, strict=True)
    return {row.part: side for row, side in zip(rows, sides, strict=True)}


def by_range(ranges: DataFrame, *keys: str) -> DataFrame:
    """Rows of each range together and in the order of the keys."""
    return ranges.repartition("part").sortWithinPartitions("part", *keys)
