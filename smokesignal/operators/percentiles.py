"""Exact percentiles per key without gathering a key's values in one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
in one task, so a key holding a third of all rows would be ranked by one
task.  Here a percentile is found by rank instead:

1. count the rows of each distinct (key, value), partially on the map side;
   the shuffle is by (key, value), so a busy key is spread by value; the
   counts, far fewer than the rows, are written once to the shared
   checkpoint folder since three branches read them;
2. number the distinct values of each key by a chunked running sum of those
   counts (chunks are narrow value buckets), which gives each value the range
   of ranks it covers;
3. join the key totals (one row per key; small, so adaptive execution
   broadcasts it once measured) and keep only the few values covering the
   ranks a percentile needs, at most two per percentile and key;
4. interpolate between the two values on either side of ``p * (n - 1)``,
   as ``percentile_cont`` / Spark's ``percentile`` do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smokesignal.operators.prefix import Running, running_aggregates
from smokesignal.session import materialize


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict[str, float],
    total_name: str = "rows",
    buckets_per_unit: int = 16,
    distinct_by: str | None = None,
) -> DataFrame:
    """Exact, interpolated percentiles of ``value`` per key.

    ``fractions`` maps an output column to a fraction in ``[0, 1]``.  Null and
    NaN values are left out.  ``distinct_by`` names a column whose repeated
    values are copies of one row, counted once.  ``buckets_per_unit`` sets
    the chunk width of the running rank (1 / buckets_per_unit of a value
    unit): narrow enough that a chunk holds few distinct values, wide enough
    that a key has few chunks.  Returns the keys, ``total_name`` (the number
    of values) and one column per fraction.
    """
    for name, p in fractions.items():
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"fraction for {name!r} must be within [0, 1]")
    v = F.col(value)
    present = df.where(v.isNotNull() & ~F.isnan(v))
    weight = F.count_distinct(F.col(distinct_by)) if distinct_by else F.count("*")
    # the counts feed the totals, the chunk summary and the ranking pass;
    # written once so the input is scanned and shuffled once
    counted = materialize(present.groupBy(*keys, value).agg(weight.alias("__n")))
    totals = counted.groupBy(*keys).agg(F.sum("__n").alias(total_name))

    ranked = running_aggregates(
        counted,
        keys,
        [value],
        F.floor(v * F.lit(buckets_per_unit)),
        [Running("__upto", "sum", F.col("__n"))],
    ).join(totals, keys)

    n = F.col(total_name)
    first_rank = F.col("__upto") - F.col("__n") + F.lit(1)

    def covers(rank: Column) -> Column:
        return (first_rank <= rank) & (rank <= F.col("__upto"))

    def position(p: float) -> Column:
        return F.lit(p) * (n - F.lit(1)).cast("double")

    bounds = {}
    needed = []
    for name, p in fractions.items():
        pos = position(p)
        lo_rank = F.floor(pos) + F.lit(1)
        hi_rank = F.ceil(pos) + F.lit(1)
        bounds[name] = (lo_rank, hi_rank)
        needed += [covers(lo_rank), covers(hi_rank)]
    wanted = needed[0]
    for c in needed[1:]:
        wanted = wanted | c

    picked = ranked.where(wanted).groupBy(*keys).agg(
        F.max(n).alias(total_name),
        *[
            F.max(F.when(covers(r), v)).alias(f"__{side}_{name}")
            for name, (lo_rank, hi_rank) in bounds.items()
            for side, r in (("lo", lo_rank), ("hi", hi_rank))
        ],
    )
    out = [*keys, total_name]
    for name, p in fractions.items():
        lo, hi = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        pos = position(p)
        frac = pos - F.floor(pos)
        out.append(F.when(lo == hi, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return picked.select(*out)
