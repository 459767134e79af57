"""Event-time windows over epoch-millisecond columns, in batch form.

Tumbling and sliding windows are computed with integer arithmetic on the
``bigint`` time column rather than with ``window()`` on timestamps: the
window bounds are exact milliseconds and the expressions stay in generated
code.  Aggregation after the window assignment is an ordinary ``groupBy``,
which Spark plans as a partial aggregate before the shuffle and a final one
after it, so a hot key costs one partial row per map task, not one row per
event.

The streaming forms of these windows live in ``smokesignal.streaming``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smokesignal.functions.time import (
    MS_PER_MINUTE,
    sliding_window_starts,
    window_end,
    window_start,
)
from smokesignal.functions.util import as_col
from smokesignal.operators.prefix import Running, running_aggregates
from smokesignal.session import materialize


def celsius(fahrenheit: str | Column) -> Column:
    """Fahrenheit to Celsius: ``(t - 32) * 5 / 9``."""
    return (as_col(fahrenheit) - F.lit(32.0)) * (F.lit(5.0) / F.lit(9.0))


# Windows up to this long hold a bounded slice of one key's data, so rows can
# be hash-partitioned by (key, window) without a hot group swamping a task.
FINE_WINDOW_MS = 60_000


def in_windows(
    df: DataFrame, keys: list[str], start: Column, fine: bool, deduplicate: bool
) -> DataFrame:
    """``df`` with its window start as ``__start``, copies dropped if asked.

    Redelivered copies are identical rows, so they fall in the same window.
    For fine windows the rows are hash-partitioned once by (keys, window):
    the copies are dropped and every later aggregate per (keys, window, ...)
    runs in that same partitioning, with no further shuffle.  For long
    windows the copies are dropped by a distinct of their own, and the
    aggregates keep their map-side partial step, which a hot key needs.
    """
    framed = df.withColumn("__start", start)
    if not deduplicate:
        return framed
    if fine:
        return framed.repartition(*keys, "__start").distinct()
    return framed.distinct()


def tumbling_aggregate(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size_ms: int,
    aggs: list[Column],
    start_name: str | None = "window_start",
    end_name: str | None = "window_end",
    deduplicate: bool = False,
) -> DataFrame:
    """Aggregate rows per key and epoch-aligned tumbling window.

    The window bounds are added as ``start_name`` and ``end_name`` (either may
    be None to leave it out).  Empty windows give no row.  With
    ``deduplicate`` the input may hold redelivered copies (identical rows),
    which count once.
    """
    framed = in_windows(
        df, keys, window_start(time_col, size_ms), size_ms <= FINE_WINDOW_MS, deduplicate
    )
    grouped = framed.groupBy(*keys, "__start").agg(*aggs)
    cols = [*keys]
    if start_name:
        cols.append(F.col("__start").alias(start_name))
    if end_name:
        cols.append((F.col("__start") + F.lit(size_ms)).alias(end_name))
    agg_names = [c for c in grouped.columns if c not in (*keys, "__start")]
    return grouped.select(*cols, *agg_names)


def assign_sliding_windows(
    df: DataFrame, time_col: str, size_ms: int, slide_ms: int
) -> DataFrame:
    """One row per input row and sliding window that holds it.

    Adds ``window_start`` and ``window_end``; each row lies in
    ``size_ms / slide_ms`` windows.
    """
    starts = sliding_window_starts(time_col, size_ms, slide_ms)
    return df.withColumn("window_start", F.explode(starts)).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    )


def sliding_aggregate(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size_ms: int,
    slide_ms: int,
    aggs: list[Column],
) -> DataFrame:
    """Aggregate per key and sliding window; empty windows give no row."""
    assigned = assign_sliding_windows(df, time_col, size_ms, slide_ms)
    return assigned.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def custom_window_aggregate(
    df: DataFrame,
    keys: list[str],
    windows: Column,
    aggs: list[Column],
    deduplicate: bool = False,
    longest_ms: int | None = None,
) -> DataFrame:
    """Aggregate per key and caller-assigned windows.

    ``windows`` is an ``array<struct<start: bigint, end: bigint>>`` column that
    lists every window a row belongs to, so any assignment rule that can be
    written as a column expression is supported.  With ``deduplicate``,
    redelivered copies count once.  ``longest_ms`` is the length of the
    longest window the rule assigns: short ones save a shuffle, while long
    ones (or an unknown length) keep a busy key's rows spread over tasks.
    """
    exploded = df.withColumn("__w", F.explode(windows))
    fine = longest_ms is not None and longest_ms <= FINE_WINDOW_MS
    framed = in_windows(exploded, keys, F.col("__w.start"), fine, deduplicate)
    return framed.groupBy(
        *keys,
        F.col("__start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
    ).agg(*aggs)


def tumbling_window_rule(time_col: str | Column, size_ms: int) -> Column:
    """The window rule of a tumbling window as a one-element array of bounds."""
    return F.array(
        F.struct(
            window_start(time_col, size_ms).alias("start"),
            window_end(time_col, size_ms).alias("end"),
        )
    )


def session_aggregate(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    gap_ms: int,
    tiebreak: list[str],
    sums: dict[str, Column] | None = None,
    count_name: str = "count",
    chunk_ms: int = MS_PER_MINUTE,
    distinct_by: str | None = None,
    materialize_partials: bool = True,
) -> DataFrame:
    """Count (and sum columns) per key and event-time session.

    A session is a maximal run of a key's events in which consecutive events
    are at most ``gap_ms`` apart; it ends ``gap_ms`` after its last event.
    Spark's batch ``session_window`` sorts all of a key's events in one task,
    so sessions are built here in steps that spread a busy key:

    1. a chunked running maximum of ``t + gap_ms`` over earlier events marks
       the events that start a session;
    2. in the same (key, chunk) partitioning, each event takes the start of
       the last session begun in its chunk, and events are pre-aggregated
       into partial sessions without another shuffle; events before the
       chunk's first session start continue a session from earlier chunks;
    3. those continuations find their session through a per-chunk summary,
       and partial sessions merge by session start.

    ``tiebreak`` must make (time, tiebreak) a total order.  ``distinct_by``
    names a column whose repeated values mark redelivered copies (identical
    rows); they are dropped inside the first windowed pass, so the input
    needs no de-duplicating shuffle of its own.  The partial sessions feed
    both the per-chunk summary and the final merge; ``materialize_partials``
    writes them once under ``spark.checkpoint.dir`` (they are far fewer than
    the events) instead of letting Spark compute them twice.  Returns the
    keys, ``session_start``, ``session_end``, ``count_name`` and ``sums``.
    """
    sums = sums or {}
    order = [time_col, *tiebreak]
    reach = running_aggregates(
        df,
        keys,
        order,
        window_start(time_col, chunk_ms),
        [Running("__reach", "max", F.col(time_col) + F.lit(gap_ms), include_current=False)],
        keep_chunk=True,
        distinct_by=distinct_by,
    )
    chunk = "__chunk"
    starts = F.when(
        F.col("__reach").isNull() | (F.col(time_col) > F.col("__reach")), F.col(time_col)
    )
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    tagged = reach.withColumn("__local", F.max(starts).over(in_chunk))
    partial = tagged.groupBy(*keys, chunk, "__local").agg(
        F.count("*").alias("__n"),
        F.max(time_col).alias("__last"),
        *(F.sum(c).alias(f"__sum_{name}") for name, c in sums.items()),
    )
    if materialize_partials:
        partial = materialize(partial)
    # the session still open after each chunk: the latest start seen so far
    opened = partial.groupBy(*keys, chunk).agg(F.max("__local").alias("__opened"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = opened.select(*keys, chunk, F.max("__opened").over(earlier).alias("__carried"))
    resolved = partial.join(carried, [*keys, chunk], "inner").withColumn(
        "__start", F.coalesce("__local", "__carried")
    )
    return resolved.groupBy(*keys, "__start").agg(
        F.sum("__n").alias(count_name),
        (F.max("__last") + F.lit(gap_ms)).alias("session_end"),
        *(F.sum(f"__sum_{name}").alias(name) for name in sums),
    ).select(
        *keys,
        F.col("__start").alias("session_start"),
        "session_end",
        count_name,
        *sums,
    )


def count_windows(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    chunk: Column,
    size: int,
    time_col: str,
    distinct_by: str | None = None,
) -> DataFrame:
    """Groups of ``size`` consecutive rows per key (count windows).

    Rows 1..size of a key (in ``order``) form group 0, the next ``size`` rows
    group 1, and so on.  An incomplete last group gives no row.  The row
    number within a key is a chunked running count, so a very frequent key is
    numbered across many tasks.  Redelivered copies marked by
    ``distinct_by`` count once.  Returns ``group_no``, ``count`` and
    ``last_time`` (the ``time_col`` of the group's last row).
    """
    numbered = running_aggregates(
        df, keys, order, chunk, [Running("__n", "count", F.lit(1))], distinct_by=distinct_by
    )
    group_no = F.floor((F.col("__n") - 1) / F.lit(size)).cast("bigint")
    return (
        numbered.groupBy(*keys, group_no.alias("group_no"))
        .agg(
            F.count("*").alias("count"),
            F.max_by(F.col(time_col), F.col("__n")).alias("last_time"),
        )
        .where(F.col("count") == size)
    )


def early_firing_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size_ms: int,
    interval_ms: int,
    deduplicate: bool = False,
) -> DataFrame:
    """Counts per key and tumbling window, evaluated at every interval tick.

    For a window with first event ``f`` and end ``e`` there is one row per
    tick ``t`` (a multiple of ``interval_ms``) with ``f < t <= e``; ``count``
    is the number of the window's events before ``t`` and ``is_final`` marks
    ``t = e``.  This is the batch form of a window that fires early results
    on a timer and a final result at its end.  Work per window is bounded by
    ``size_ms / interval_ms`` ticks.  With ``deduplicate`` redelivered copies
    count once; for windows up to a minute all three aggregation steps then
    share one shuffle.
    """
    if size_ms % interval_ms:
        raise ValueError("the interval must divide the window size")
    framed = in_windows(
        df, keys, window_start(time_col, size_ms), size_ms <= FINE_WINDOW_MS, deduplicate
    ).withColumnRenamed("__start", "__ws")
    tick_end = window_end(time_col, interval_ms)
    per_tick = framed.groupBy(*keys, "__ws", tick_end.alias("__te")).agg(
        F.count("*").alias("__n"), F.min(time_col).alias("__f")
    )
    per_window = per_tick.groupBy(*keys, "__ws").agg(
        F.min("__f").alias("__f"),
        F.collect_list(F.struct("__te", "__n")).alias("__ticks"),
    )
    wend = F.col("__ws") + F.lit(size_ms)
    first_tick = window_end(F.col("__f"), interval_ms)
    ticks = per_window.select(
        *keys,
        wend.alias("window_end"),
        F.explode(F.sequence(first_tick, wend, F.lit(interval_ms).cast("bigint"))).alias(
            "eval_time"
        ),
        "__ticks",
    )
    counted = F.aggregate(
        F.filter("__ticks", lambda x: x["__te"] <= F.col("eval_time")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x["__n"],
    )
    return ticks.select(
        *keys,
        "window_end",
        "eval_time",
        counted.alias("count"),
        (F.col("eval_time") == F.col("window_end")).alias("is_final"),
    )
