"""Exact percentiles by rank against a brute-force sort of each key's values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from smokesignal.operators.percentiles import exact_percentiles

FRACTIONS = {"p0": 0.0, "p10": 0.1, "median": 0.5, "p95": 0.95, "p100": 1.0}


def brute_force(rows):
    """Per key: count and numpy's linear percentiles over one copy per seq."""
    by_key: dict[str, dict[int, float]] = {}
    for seq, key, value in rows:
        if value is None or math.isnan(value):
            continue
        by_key.setdefault(key, {})[seq] = value
    out = {}
    for key, seen in by_key.items():
        values = np.array(sorted(seen.values()))
        out[key] = (len(values), *(float(np.percentile(values, p * 100)) for p in FRACTIONS.values()))
    return out


def odd_rows():
    # made-up readings: one key with a single value, ties, nulls, NaN,
    # redelivered copies, negatives and a busy key spread over many buckets
    rng = random.Random(7)
    rows = [
        (1, "single", 4.25),
        (2, "ties", 3.0), (3, "ties", 3.0), (4, "ties", 3.0), (5, "ties", 9.5),
        (6, "gaps", None), (7, "gaps", float("nan")), (8, "gaps", -999.0), (9, "gaps", 70.5),
        (10, "copies", 1.0), (10, "copies", 1.0), (10, "copies", 1.0), (11, "copies", 2.0),
        (12, "only-null", None),
    ]
    seq = 100
    for _ in range(3000):
        rows.append((seq, "busy", round(rng.uniform(-40.0, 140.0), 2)))
        if rng.random() < 0.1:
            rows.append((seq, "busy", rows[-1][2]))
        seq += 1
    return rows


@pytest.mark.parametrize("buckets_per_unit", [1, 16, 1000])
def test_percentiles_match_brute_force(spark, buckets_per_unit):
    rows = odd_rows()
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, value DOUBLE")
    got = exact_percentiles(
        df, ["key"], "value", FRACTIONS, total_name="n",
        buckets_per_unit=buckets_per_unit, distinct_by="seq",
    )
    assert got.columns == ["key", "n", *FRACTIONS]
    result = {r["key"]: tuple(r[1:]) for r in got.collect()}
    expected = brute_force(rows)
    assert result.keys() == expected.keys()
    for key, want in expected.items():
        have = result[key]
        assert have[0] == want[0], key
        for h, w in zip(have[1:], want[1:]):
            assert h == pytest.approx(w, rel=1e-9, abs=1e-9), key


def test_percentiles_count_every_row_without_distinct(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 5.0)], "key STRING, value DOUBLE")
    row = exact_percentiles(df, ["key"], "value", {"median": 0.5}).collect()[0]
    assert (row["rows"], row["median"]) == (3, 1.0)


def test_fraction_out_of_range_is_rejected(spark):
    df = spark.range(3).select(F.lit("a").alias("key"), F.col("id").cast("double").alias("value"))
    with pytest.raises(ValueError):
        exact_percentiles(df, ["key"], "value", {"bad": 1.5})
