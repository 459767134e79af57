"""Hooks for user functions: scalar, predicate, table, reduce and group functions.

The built-in column expressions cover every job of the library; these hooks
are for user logic that cannot be written as one.  All of them exchange data
with Python in Arrow batches (``pandas_udf``, ``mapInPandas``,
``applyInPandas``), never one row at a time.

* ``map_values``: a scalar function over one or more columns.
* ``filter_rows``: a predicate with parameters.
* ``flat_map``: a table function emitting any number of rows per input row.
* ``reduce_groups``: a pairwise reduce per key, folded in a given order.
* ``combine_groups``: the same for functions that may combine partial results,
  so that a busy key is reduced in many tasks.
* ``process_groups``: a whole-group function returning any rows.
* ``cogroup``: a function of both inputs' rows for each key.
* ``process_windows``: a function that sees a key, a window's bounds and
  all its rows.
* ``map_partitions``: a whole-partition iterator transform.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smokesignal.functions.time import window_start


def map_values(fn: Callable[..., pd.Series], return_type: str, *cols: str | Column) -> Column:
    """A vectorised scalar function of columns as a new column."""
    udf = F.pandas_udf(fn, return_type)
    return udf(*cols)


def filter_rows(
    df: DataFrame, predicate: Callable[..., pd.Series], *cols: str | Column, **params
) -> DataFrame:
    """Keep rows for which ``predicate(*columns, **params)`` is true."""

    def test(*series: pd.Series) -> pd.Series:
        return predicate(*series, **params).astype(bool)

    return df.where(F.pandas_udf(test, "boolean")(*cols))


def flat_map(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it may emit any number of rows per row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def reduce_groups(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    reduce: Callable[[dict, dict], dict],
    schema: str,
) -> DataFrame:
    """Fold each group's rows pairwise, in ``order``, to one record.

    ``reduce(a, b)`` takes two records as dicts and returns one.  A whole
    group goes to one task; where the order does not matter, use
    ``combine_groups``.
    """

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values(order, kind="stable").to_dict("records")
        acc = rows[0]
        for row in rows[1:]:
            acc = reduce(acc, row)
        return pd.DataFrame([acc])

    return df.groupBy(*keys).applyInPandas(fold, schema)


#: Partial results a task holds before it passes them on.
HELD_GROUPS = 50_000


def combine_groups(
    df: DataFrame, keys: list[str], reduce: Callable[[dict, dict], dict]
) -> DataFrame:
    """Reduce each group to one record, first within every partition.

    ``reduce(a, b)`` takes and returns records with the columns of ``df``, keeps
    the keys, and gives the same result in any order and grouping.  After the
    first pass a key has about one record per partition, however many rows it
    had.
    """

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, dict] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                key = tuple(row[k] for k in keys)
                held[key] = reduce(held[key], row) if key in held else row
            if len(held) > HELD_GROUPS:
                yield pa.RecordBatch.from_pylist(list(held.values()), schema)
                held = {}
        if held:
            yield pa.RecordBatch.from_pylist(list(held.values()), schema)

    def finally_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, key = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                at = tuple(row[k] for k in keys)
                if last is not None and at == key:
                    last = reduce(last, row)
                    continue
                if last is not None:
                    done.append(last)
                last, key = row, at
            schema = batch.schema
            yield pa.RecordBatch.from_pylist(done, schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([last], schema)

    partial = df.mapInArrow(partly, df.schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(finally_, df.schema)


def process_groups(
    df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Run ``fn`` on all rows of each group; it returns any rows of ``schema``."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn(left_rows, right_rows)`` on both sides' groups of each key.

    A key present on only one side gets an empty frame for the other.  When
    the per-side work is an aggregate, aggregate each side and use a full
    outer join instead: it combines partially before the shuffle.
    """
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)


def process_windows(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size_ms: int,
    fn: Callable[[tuple, int, int, pd.DataFrame], pd.DataFrame],
    schema: str,
    start_col: str | None = None,
) -> DataFrame:
    """Run ``fn(key, window_start, window_end, rows)`` per key and tumbling window.

    ``start_col`` names a column of ``df`` that already has the window starts; rows
    laid out by the keys and that column are not shuffled again.
    """
    start_of = start_col or "__ws"
    framed = df if start_col else df.withColumn(start_of, window_start(time_col, size_ms))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        start = int(pdf.pop(start_of).iloc[0])
        key = tuple(pdf[k].iloc[0] for k in keys)
        return fn(key, start, start + size_ms, pdf)

    return framed.groupBy(*keys, start_of).applyInPandas(run, schema)


def map_partitions(
    df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """Transform each whole partition as an iterator of Arrow batches."""
    return df.mapInPandas(fn, schema)
