"""Retail line jobs against DuckDB statements, brute force and layout laws."""

from __future__ import annotations

import csv
import io
import math

import pytest

from smokesignal.functions.text import java_string_hash
from smokesignal.plans import retail
from tests.oracle import assert_matches_sql, duck, rows_of_duck

CASES = [
    ("retail_clean_pairs", retail.RETAIL_CLEAN_PAIRS_SQL),
    ("retail_error_lines", retail.RETAIL_ERROR_LINES_SQL),
    ("retail_good_error_union", retail.RETAIL_GOOD_ERROR_UNION_SQL),
    ("retail_line_counts", retail.RETAIL_LINE_COUNTS_SQL),
    ("retail_distinct_pairs", retail.RETAIL_DISTINCT_PAIRS_SQL),
    ("retail_min_max_quantity", retail.RETAIL_MIN_MAX_QUANTITY_SQL),
    ("retail_field_tokens", retail.RETAIL_FIELD_TOKENS_SQL),
    ("retail_quantity_per_description", retail.RETAIL_QUANTITY_PER_DESCRIPTION_SQL),
    ("retail_quantity_partition_counts", retail.RETAIL_QUANTITY_PARTITION_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_retail_job_matches_sql(spark, table_dir, name, sql):
    df = getattr(retail, name)(spark, table_dir)
    assert_matches_sql(df, table_dir, sql)


def good_rows(table_dir):
    return rows_of_duck(duck(table_dir), retail.GOOD_PAIRS_SQL)


def java_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_string_hash(spark):
    words = ["", "a", "Heart Holder", "Coat Hanger", "Water Bottle", "Café ☕ 𝄞", "x" * 40]
    df = spark.createDataFrame([(w,) for w in words], "w STRING")
    got = [r[0] for r in df.select(java_string_hash("w")).collect()]
    assert got == [java_hash(w) for w in words]
    parts = [abs(int(math.fmod(java_hash(w), 5))) for w in words[2:5]]
    assert parts == [2, 0, 1]


@pytest.mark.parametrize("rule", ["hash", "constant"])
def test_custom_partition_counts(spark, table_dir, rule):
    got = {r.partition: r.rows for r in retail.retail_custom_partition_counts(spark, table_dir, rule).collect()}
    want = {p: 0 for p in range(5)}
    for _, desc, _ in good_rows(table_dir):
        p = abs(int(math.fmod(java_hash(desc), 5))) if rule == "hash" else 1
        want[p] += 1
    assert got == want


def test_layouts_keep_rows_and_laws(spark, table_dir):
    good = sorted(r[0] for r in good_rows(table_dir))
    n = len(good)

    hashed = retail.retail_hash_partition_layout(spark, table_dir).collect()
    assert sorted(r.line_id for r in hashed) == good
    owner = {}
    for r in hashed:
        assert owner.setdefault(r.description, r.partition) == r.partition

    ranged = retail.retail_range_partition_layout(spark, table_dir).collect()
    assert sorted(r.line_id for r in ranged) == good
    bounds = {}
    for r in ranged:
        lo, hi = bounds.get(r.partition, (r.description, r.description))
        bounds[r.partition] = (min(lo, r.description), max(hi, r.description))
    parts = sorted(bounds)
    for a, b in zip(parts, parts[1:]):
        assert bounds[a][1] < bounds[b][0]

    balanced = retail.retail_rebalance(spark, table_dir).collect()
    assert sorted(r.line_id for r in balanced) == good
    sizes = [sum(1 for r in balanced if r.partition == p) for p in range(5)]
    assert all(0.9 * n / 5 - 1 <= s <= 1.1 * n / 5 + 1 for s in sizes), sizes

    shuffled = retail.retail_random_shuffle(spark, table_dir, seed=7).collect()
    again = retail.retail_random_shuffle(spark, table_dir, seed=7).collect()
    assert {r.line_id: r.partition for r in shuffled} == {r.line_id: r.partition for r in again}
    sizes = [sum(1 for r in shuffled if r.partition == p) for p in range(5)]
    assert all(abs(s - n / 5) <= 5 * math.sqrt(n / 5) for s in sizes), sizes

    ordered = retail.retail_sorted_partitions(spark, table_dir).collect()
    assert sorted(r.line_id for r in ordered) == good
    for p in range(5):
        rows = sorted((r for r in ordered if r.partition == p), key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(len(rows)))
        assert all(a.quantity <= b.quantity for a, b in zip(rows, rows[1:]))

    counts = retail.layout_row_counts(spark, table_dir).collect()
    assert sorted(r.partition for r in counts) == list(range(5))
    assert sum(r.rows for r in counts) == n


def test_first_rows(spark, table_dir):
    good = {r[0]: r for r in good_rows(table_dir)}
    got = retail.retail_first_rows(spark, table_dir, 5).collect()
    assert len(got) == min(5, len(good))
    assert len({r.line_id for r in got}) == len(got)
    for r in got:
        assert good[r.line_id] == (r.line_id, r.description, r.quantity)


def test_csv_export_reads_back(spark, table_dir):
    lines = retail.retail_pairs_csv_export(spark, table_dir).collect()
    pairs = {r[0]: (r[1], r[2]) for r in good_rows(table_dir)}
    assert len(lines) == len(pairs)
    for r in lines:
        back = next(csv.reader(io.StringIO(r.line)))
        assert (back[0], int(back[1])) == pairs[r.line_id]


def test_split_rules(spark):
    from smokesignal.functions.text import comma_fields, raw_tokens

    df = spark.createDataFrame([("a,b,,",), (",a",), ("",), (",,",), (None,)], "v STRING")
    assert [r[0] for r in df.select(comma_fields("v")).collect()] == [
        ["a", "b"], ["", "a"], [""], [], None
    ]
    ws = spark.createDataFrame([("a\tb  c ",), (" x",), ("",), ("  ",)], "v STRING")
    assert [r[0] for r in ws.select(raw_tokens("v")).collect()] == [
        ["a", "b", "", "c"], ["", "x"], [""], []
    ]


def test_typed_csv_scan(spark):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    lines = [
        (1, header),
        (2, '536365,85123A,"Mug, Red",6,2026-06-01 08:26,2.55,17850,United Kingdom'),
        (3, '536366,22633,"Say ""hi""", 7 ,2026-06-01 08:28, 1.85 ,,'),
        (4, "536367,84879,Lamp,x12,2026-06-01 08:34,1.69,13047,France"),
        (5, "536368,22960,Jar,3,2026-06-01 8:34,4.25,13047,France"),
        (6, "536369,22960,Jar,3,2026-06-01 08:34,4.25,13047,France,extra"),
        (7, ""),
        (8, "536370,22961,Tin,2,2026-06-01 09:00,1.00,abc,Spain"),
    ]
    df = spark.createDataFrame(
        [(i, "f.csv", i, v) for i, v in lines], "line_id BIGINT, source_file STRING, line_no INT, value STRING"
    )
    got = {r.line_id: r for r in retail.scan_retail_csv(df).collect()}
    fitting = sorted(i for i, r in got.items() if r.fits)
    assert fitting == [2, 3]
    assert got[2].description == "Mug, Red" and got[2].customer_id == 17850
    assert got[3].description == 'Say "hi"' and got[3].quantity == 7
    assert got[3].customer_id is None and got[3].country is None and got[3].unit_price == 1.85
    assert 1 not in got and 7 not in got


def test_csv_field_count_of_a_very_long_quoted_field(spark):
    line = 'a,"' + 'x,""' * 25_000 + '",b'
    row = spark.createDataFrame([(line,)], "value string")
    assert row.select(retail.csv_field_count("value")).collect()[0][0] == 3
