"""Chunked running aggregates and as-of lookups against brute-force models."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from smokesignal.operators.prefix import balanced_chunk


facts_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60)), min_size=1, max_size=40
)
controls_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.integers(0, 9)), max_size=15
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 80), st.integers(0, 9)),
                min_size=1, max_size=40), st.integers(1, 12))
def test_sessions_equal_brute_force(spark, events, chunk_ms):
    from smokesignal.operators.windows import session_aggregate

    rows = [(i, k, t, v) for i, (k, t, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "tie BIGINT, word STRING, time_ms BIGINT, v BIGINT")
    got = sorted(tuple(r) for r in session_aggregate(
        df, ["word"], "time_ms", 5, ["tie"], sums={"total": F.col("v")}, chunk_ms=chunk_ms
    ).collect())
    want = []
    for key in sorted({r[1] for r in rows}):
        times = sorted((t, v) for _, k, t, v in rows if k == key)
        start, last, n, total = None, None, 0, 0
        for t, v in times:
            if last is not None and t - last > 5:
                want.append((key, start, last + 5, n, total))
                start, n, total = None, 0, 0
            start = t if start is None else start
            last, n, total = t, n + 1, total + v
        want.append((key, start, last + 5, n, total))
    assert got == sorted(want)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40)), min_size=1, max_size=30),
       st.lists(st.integers(0, 29), max_size=6), st.integers(1, 9))
def test_running_count_with_copies(spark, events, copied, chunk_size):
    from smokesignal.operators.prefix import Running, running_aggregates

    rows = [(i, k, t) for i, (k, t) in enumerate(events)]
    rows += [rows[i] for i in copied if i < len(rows)]
    df = spark.createDataFrame(rows, "seq BIGINT, k STRING, t BIGINT")
    chunk = F.col("t") - F.pmod(F.col("t"), F.lit(chunk_size))
    got = running_aggregates(df, "k", ["t", "seq"], chunk, [Running("n", "count", F.lit(1))],
                             distinct_by="seq").collect()
    assert len(got) == len(events)
    got = {r.seq: r.n for r in got}
    for seq, k, t in rows[: len(events)]:
        want = sum(1 for s2, k2, t2 in rows[: len(events)] if k2 == k and (t2, s2) <= (t, seq))
        assert got[seq] == want


def test_chunks_are_balanced_whatever_the_values(spark):
    dense = spark.range(4000).withColumnRenamed("id", "seq")
    outlier = dense.union(spark.sql("select 1L << 62"))
    sparse = dense.selectExpr("seq * seq * 1000003 as seq")
    for rows in (dense, outlier, sparse):
        sizes = rows.groupBy(balanced_chunk(rows, "seq", 400).alias("chunk")).agg(
            F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")
        )
        found = sizes.orderBy("chunk").collect()
        assert 10 <= len(found) <= 11 and max(r.n for r in found) <= 410
        assert all(a.high < b.low for a, b in zip(found, found[1:]))
    assert rows.limit(0).select(balanced_chunk(rows.limit(0), "seq", 400, 5)).count() == 0
