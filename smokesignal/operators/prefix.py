"""Running (prefix) aggregates that do not put a whole key into one task.

A running aggregate per key, such as a rolling sum or "hottest so far", is a
window ``partitionBy(key).orderBy(order)`` in Spark.  That window sends every
row of a key to one task, so a key holding a third of all rows would make one
task sort a third of the data.

``running_aggregates`` cuts each key's ordered rows into **chunks** (a
monotone function of the order, such as a time bucket) and works in three
steps:

1. a per-(key, chunk) summary, partially aggregated on the map side;
2. the carry-in of each chunk: the aggregate of all earlier chunks of its key,
   computed by a window over the summary, whose size is bounded by the
   number of chunks rather than the number of rows;
3. the running aggregate inside each chunk, combined with its carry-in, by a
   window partitioned by (key, chunk).

When only some rows (``contributes``) feed the aggregate and the others just
read it (an as-of lookup), a chunk's reading rows can be split over several
tasks: each salt group gets a copy of the chunk's contributing rows, which
the summary keeps few.  The number of salt groups per chunk follows its row
count (``target_rows_per_task``), so a hot time bucket is spread out while
quiet ones stay whole.

Supported kinds: ``sum``, ``count``, ``max``, ``min`` and ``first`` (the value of
the key's first row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smokesignal.functions.util import as_col, as_cols

_CHUNK = "__chunk"
_SALT = "__salt"
_SALTS = "__salts"
_ROWS = "__chunk_rows"


@dataclass(frozen=True)
class Running:
    """One running aggregate to add as column ``name``.

    ``include_current`` chooses whether a row's own value is part of its
    result (``rowsBetween(unboundedPreceding, currentRow)``) or only the rows
    before it (``..., -1``).
    """

    name: str
    kind: str
    expr: Column
    include_current: bool = True


_KINDS = {"sum", "count", "max", "min", "first"}


def _summary_expr(a: Running, order: list[Column]) -> Column:
    if a.kind == "sum":
        return F.sum(a.expr)
    if a.kind == "count":
        return F.count(a.expr)
    if a.kind == "max":
        return F.max(a.expr)
    if a.kind == "min":
        return F.min(a.expr)
    return F.min_by(a.expr, F.struct(*order))


def _carry_expr(a: Running, s: Column, earlier, whole) -> Column:
    if a.kind in ("sum", "count"):
        return F.sum(s).over(earlier)
    if a.kind == "max":
        return F.max(s).over(earlier)
    if a.kind == "min":
        return F.min(s).over(earlier)
    return F.first(s).over(whole)


def _inside_expr(a: Running, carry: Column, frame) -> Column:
    if a.kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(F.sum(a.expr).over(frame), F.lit(0))
    if a.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.count(a.expr).over(frame)
    if a.kind == "max":
        return F.greatest(carry, F.max(a.expr).over(frame))
    if a.kind == "min":
        return F.least(carry, F.min(a.expr).over(frame))
    return carry


def running_aggregates(
    df: DataFrame,
    keys: str | list[str] | None,
    order,
    chunk: Column | str,
    aggs: list[Running],
    contributes: Column | None = None,
    salt_by: Column | None = None,
    target_rows_per_task: int = 2_000_000,
    distinct_by: str | None = None,
    keep_chunk: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates per key in ``order``, chunk by chunk.

    ``chunk`` must never decrease along ``order`` within a key; it is an
    expression, or the name of a chunk column kept by an earlier call
    (``keep_chunk``), in which case the rows are already partitioned by
    (key, chunk) and the windowed pass needs no new shuffle.  Keys must not
    be null.  Without ``contributes`` every row feeds every aggregate.  With
    it, only rows where it is true feed them (the aggregate expressions should
    be null elsewhere), and the other rows are spread over salt groups by
    ``salt_by`` (a deterministic hash); rows that contribute are returned once.

    ``distinct_by`` names a column whose repeated values are copies of one
    row (identical in every column, so adjacent in ``order``).  Only the first
    copy is returned.  This is exact for ``max``, ``min`` and ``first``, which
    ignore repeated rows, and for ``count``, which then counts distinct
    copies; it saves de-duplicating the input in a shuffle of its own, as the
    copies are dropped inside the windowed pass.

    ``partitions`` sets over how many partitions the windowed pass spreads the
    rows; by default the session decides, whatever their number.
    """
    for a in aggs:
        if a.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {a.kind!r}")
    if salt_by is not None and contributes is None:
        raise ValueError("salting needs a contributes predicate")
    if any(a.kind == "first" for a in aggs) and contributes is not None:
        raise ValueError("'first' is defined over all rows of a key")
    if distinct_by is not None and any(a.kind == "sum" for a in aggs):
        raise ValueError("copies would be added more than once; de-duplicate first")

    key_names = [keys] if isinstance(keys, str) else list(keys or [])
    order_cols = as_cols(order)
    if isinstance(chunk, str):
        chunk_name = chunk
        d = df
    else:
        chunk_name = _CHUNK
        d = df.withColumn(_CHUNK, chunk)
    part = [*key_names, chunk_name]

    def summarise(a: Running) -> Column:
        if a.kind == "count" and distinct_by is not None:
            return F.count_distinct(F.when(a.expr.isNotNull(), F.col(distinct_by)))
        return _summary_expr(a, order_cols)

    summary_aggs = [summarise(a).alias(f"__s_{a.name}") for a in aggs]
    salted = salt_by is not None
    if salted:
        # Only the few contributing rows go through the state aggregate; the
        # other rows are merely counted per chunk, to size the salt groups.
        state = d.where(contributes).groupBy(*part).agg(*summary_aggs)
        sizes = d.where(~contributes).groupBy(*part).agg(F.count("*").alias(_ROWS))
        summary = state.join(sizes, part, "full_outer").fillna(0, subset=[_ROWS])
    else:
        summary = d.groupBy(*part).agg(*summary_aggs)

    by_key = Window.partitionBy(*key_names) if key_names else Window.partitionBy()
    earlier = by_key.orderBy(chunk_name).rowsBetween(Window.unboundedPreceding, -1)
    whole = by_key.orderBy(chunk_name).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_cols = [
        _carry_expr(a, F.col(f"__s_{a.name}"), earlier, whole).alias(f"__c_{a.name}")
        for a in aggs
    ]
    if salted:
        carry_cols.append(
            F.greatest(F.lit(1), F.ceil(F.col(_ROWS) / F.lit(target_rows_per_task)))
            .cast("int")
            .alias(_SALTS)
        )
    carry = summary.select(*part, *carry_cols)

    rows = d.repartition(partitions, *part) if partitions else d
    joined = rows.join(carry, part, "inner")
    window_part = list(part)
    if salted:
        # a row that reads the state goes to one salt group; a contributing
        # row is copied to every salt group of its chunk
        groups = F.when(contributes, F.sequence(F.lit(0), F.col(_SALTS) - 1)).otherwise(
            F.array(F.pmod(salt_by, F.col(_SALTS)).cast("int"))
        )
        joined = joined.withColumn(_SALT, F.explode(groups))
        window_part.append(_SALT)

    base = Window.partitionBy(*window_part).orderBy(*order_cols)
    out = joined
    if distinct_by is not None:
        out = out.withColumn("__previous", F.lag(distinct_by).over(base))
        repeated = F.col("__previous").isNotNull() & (F.col("__previous") == F.col(distinct_by))
        out = out.withColumn("__repeat", repeated)
    for a in aggs:
        frame = base.rowsBetween(Window.unboundedPreceding, 0 if a.include_current else -1)
        running = a
        if a.kind == "count" and distinct_by is not None:
            running = Running(a.name, a.kind, F.when(~F.col("__repeat"), a.expr), a.include_current)
        out = out.withColumn(a.name, _inside_expr(running, F.col(f"__c_{a.name}"), frame))
    if distinct_by is not None:
        out = out.where(~F.col("__repeat")).drop("__previous", "__repeat")
    if salted:
        # each contributing row was copied to every salt group; keep one copy
        out = out.where(~contributes | (F.col(_SALT) == 0))
    helper = [f"__c_{a.name}" for a in aggs]
    if not keep_chunk and not isinstance(chunk, str):
        helper.append(_CHUNK)
    if salted:
        helper += [_SALT, _SALTS]
    return out.drop(*helper)


def balanced_chunk(df: DataFrame, col: str, rows: int = 1_000_000, least: int = 1) -> Column:
    """Chunk number of ``col`` such that every chunk holds about ``rows`` rows.

    The bounds are sampled quantiles, so neither an outlying value nor gaps
    between the values leave most rows in one chunk.  There are at least
    ``least`` chunks; equal values share one.  Reads the column twice.
    """
    chunks = max(least, -(-df.count() // rows))
    shares = [n / chunks for n in range(1, chunks)]
    if not shares:
        return F.lit(0)
    bounds = df.agg(F.percentile_approx(col, shares, max(10_000, 20 * chunks))).first()[0]
    limits = F.lit(sorted(set(bounds or []))).cast(f"array<{df.schema[col].dataType.simpleString()}>")
    steps = F.array(*(F.lit(1 << n) for n in range(chunks.bit_length() - 1, -1, -1)))

    def search(found: Column, step: Column) -> Column:
        passed = F.get(limits, found + step - 1) < F.col(col)
        return F.when(passed, found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), search)


def number_merged_intervals(
    df: DataFrame,
    keys: list[str],
    start: str,
    end: Column,
    order: list[str],
    chunk: Column,
    name: str = "merged",
) -> DataFrame:
    """Number the maximal merged intervals of each key; adds column ``name``.

    Every row is an interval ``[start, end]``; intervals that overlap or
    touch belong to one merged interval.  A row starts a new one when it
    begins after the furthest end of all rows before it in ``order`` (which
    must be total and begin with ``start``); a running count of such rows
    numbers them.  Both steps are chunked running aggregates.
    """
    reach = running_aggregates(
        df,
        keys,
        order,
        chunk,
        [Running("__reach", "max", end, include_current=False)],
        keep_chunk=True,
    )
    fresh = F.when(F.col("__reach").isNull() | (F.col(start) > F.col("__reach")), 1).otherwise(0)
    numbered = running_aggregates(
        reach.withColumn("__fresh", fresh),
        keys,
        order,
        _CHUNK,
        [Running(name, "sum", F.col("__fresh"))],
    )
    return numbered.drop("__reach", "__fresh", _CHUNK)
