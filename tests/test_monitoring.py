"""Monitoring and customer reports against DuckDB statements and plain versions."""

from __future__ import annotations

import csv
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from smokesignal.operators import cleaning
from smokesignal.plans import customers, monitoring, retail
from tests.oracle import assert_matches_sql, duck, rows_of_duck

CASES = {
    "sensor_outlier_readings": monitoring.SENSOR_OUTLIER_READINGS_SQL,
    "sensor_minute_grid": monitoring.SENSOR_MINUTE_GRID_SQL,
    "topic_delivery_audit": monitoring.TOPIC_DELIVERY_AUDIT_SQL,
    "trending_words_per_hour": monitoring.TRENDING_WORDS_PER_HOUR_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, odd_dir, name):
    with duck(odd_dir) as con:
        assert rows_of_duck(con, CASES[name])
    assert_matches_sql(getattr(monitoring, name)(spark, odd_dir), odd_dir, CASES[name])


def test_outliers_shuffle_the_readings_once(spark, scratch, capsys, monkeypatch):
    """One shuffle brings the copies of a reading and the readings of a window together."""
    rows = [
        (1, "a", 1_000, 70.0),
        (2, "a", 2_000, 71.0),
        (3, "a", 29_999, 90.0),
        (3, "a", 29_999, 90.0),
        (3, "a", 29_999, 90.0),
        (4, "a", 30_000, 90.0),
        (5, "A", 3_000, 90.0),
        (6, "a", -1, 50.0),
        (7, None, 1_000, 10.0),
        (8, "a", None, 10.0),
        (9, "a", 1_000, None),
        (10, "a", 1_000, float("nan")),
    ]
    schema = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/readings.parquet")
    monkeypatch.setattr(cleaning, "partitions_for", lambda *table: 3)
    found = monitoring.sensor_outlier_readings(spark, scratch)
    assert [tuple(r) for r in found.collect()] == [(3, "a", 29_999, 90.0, 30_000, 71.0, 3)]
    found.explain("simple")
    plan = capsys.readouterr().out
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning(") == 1


@pytest.fixture(scope="module")
def bought(spark, odd_dir):
    """Fields of the lines that are purchases, read with Python's CSV reader."""
    fits = {r.line_id for r in retail.retail_typed_csv_scan(spark, odd_dir).collect()}
    lines = retail.retail_lines(spark, odd_dir).collect()
    rows = [next(csv.reader([r.value])) for r in lines if r.line_id in fits]
    return [row for row in rows if not row[0].startswith("C")]


def test_customer_scores_equal_a_plain_count(spark, odd_dir, bought):
    own = defaultdict(list)
    for row in bought:
        if row[6].strip():
            own[int(row[6])].append(row)
    values = {}
    for customer, rows in own.items():
        spend = sum(int(r[3]) * Decimal(r[5].strip()) for r in rows)
        values[customer] = (
            max(r[4].strip() for r in rows),
            len({r[0] for r in rows if r[0]}),
            spend.quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
    expected = {
        customer: (*mine, *(
            1 + 5 * sum(v[n] < mine[n] for v in values.values()) // len(values) for n in range(3)
        ))
        for customer, mine in values.items()
    }
    found = {
        r.customer_id: (r.last_purchase.strftime("%Y-%m-%d %H:%M"), *r[2:])
        for r in customers.retail_customer_scores(spark, odd_dir).collect()
    }
    assert found == expected and len(found) > 10


def test_pairs_equal_a_plain_count(spark, odd_dir, bought):
    baskets = defaultdict(set)
    for row in bought:
        if row[0] and row[1]:
            baskets[row[0]].add(row[1])
    each, both = defaultdict(int), defaultdict(int)
    for codes in baskets.values():
        for code in codes:
            each[code] += 1
        for pair in combinations(sorted(codes), 2):
            both[pair] += 1
    found = {tuple(r[:2]): tuple(r[2:]) for r in customers.retail_bought_together(spark, odd_dir).collect()}
    assert set(found) == set(both) and both
    for (a, b), n in both.items():
        assert found[a, b][:3] == (n, each[a], each[b])
        assert found[a, b][3] == pytest.approx(n * len(baskets) / (each[a] * each[b]))
