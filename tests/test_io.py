"""Sources, sinks, publishing jobs and user-function hooks."""

from __future__ import annotations

import csv
import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from smokesignal.operators import custom
from smokesignal.plans import jobs, retail, sensors, states, words
from smokesignal.session import checkpoint_root, materialize
from smokesignal.sinks.files import write_delimited, write_lines
from smokesignal.sources.text import literal_table, read_lines, read_typed_csv, split_malformed, stage_table
from tests.oracle import assert_same_rows, rows_of_spark


def test_ingest_jobs_are_idempotent(spark, table_dir, scratch):
    out = os.path.join(scratch, "readings")
    for _ in range(2):
        jobs.ingest_readings(spark, table_dir, out)
    clean = spark.read.parquet(f"{out}/clean")
    assert_same_rows(rows_of_spark(clean), rows_of_spark(sensors.readings_ingest(spark, table_dir)))
    bad = spark.read.parquet(f"{out}/quarantine")
    report = {r.reason: r.rows for r in sensors.readings_reject_report(spark, table_dir).collect()}
    assert {r.reason: r["count"] for r in bad.groupBy("reason").count().collect()} == report
    jobs.ingest_smoke_levels(spark, table_dir, os.path.join(scratch, "smoke"))
    jobs.ingest_gate_switches(spark, table_dir, os.path.join(scratch, "gates"))
    assert spark.read.parquet(os.path.join(scratch, "gates", "quarantine")).where(
        F.col("reason").isNull()).count() == 0


def test_retail_export_round_trip(spark, table_dir, scratch):
    out = os.path.join(scratch, "retail")
    jobs.export_retail(spark, table_dir, out, delimiter=";", row_delimiter="\n")
    back = read_typed_csv(spark, f"{out}/pairs", "description STRING, quantity INT", sep=";")
    good, bad = split_malformed(back)
    want = [(r.description, r.quantity) for r in retail.good_pairs(spark, table_dir).collect()]
    assert sorted(tuple(r) for r in good.collect()) == sorted(want)
    assert bad.collect() == []
    errors = read_lines(spark, f"{out}/errors")
    assert errors.count() == retail.retail_error_lines(spark, table_dir).count()


def test_retail_jobs_return_what_they_wrote(spark, table_dir, scratch):
    pairs = jobs.publish_retail_pairs(spark, table_dir, os.path.join(scratch, "pairs"))
    assert_same_rows(rows_of_spark(pairs), rows_of_spark(retail.retail_clean_pairs(spark, table_dir)))
    errors = jobs.publish_retail_errors(spark, table_dir, os.path.join(scratch, "errors"))
    want = retail.retail_error_lines(spark, table_dir).collect()
    assert_same_rows(rows_of_spark(errors), [tuple(r) for r in want])
    lines = jobs.export_retail_pairs(spark, table_dir, os.path.join(scratch, "export"), ";")
    written = [r.value for r in read_lines(spark, os.path.join(scratch, "export")).collect()]
    assert sorted(written) == sorted(r.line for r in lines.collect())


def test_state_files_and_word_counts(spark, table_dir, scratch):
    jobs.parse_state_files(spark, table_dir, os.path.join(scratch, "states"))
    assert spark.read.parquet(os.path.join(scratch, "states", "populations")).count() == (
        states.populations_parse(spark, table_dir).count()
    )
    jobs.write_word_counts(spark, table_dir, os.path.join(scratch, "wc"))
    rows = []
    for path in glob.glob(os.path.join(scratch, "wc", "*.csv")):
        with open(path, newline="") as fh:
            rows += [(r["word"], int(r["count"])) for r in csv.DictReader(fh)]
    assert sorted(rows) == sorted(tuple(r) for r in words.batch_word_count(spark, table_dir).collect())


def test_delimited_sink_quotes_only_when_needed(spark, scratch):
    df = spark.createDataFrame(
        [("plain", 1), ("with;semi", 2), ('say "hi"', 3), (" padded ", 4), ("", 5)],
        "description STRING, quantity INT",
    )
    path = os.path.join(scratch, "out")
    write_delimited(df.coalesce(1), path, sep=";")
    text = open(glob.glob(os.path.join(path, "*.csv"))[0]).read().splitlines()
    assert text == ["plain;1", '"with;semi";2', '"say ""hi""";3', " padded ;4", ";5"]


def test_pair_lines_match_sink(spark):
    df = spark.createDataFrame(
        [(1, "plain", 1), (2, "a,b", 2), (3, 'q"x', 3)], "line_id BIGINT, description STRING, quantity INT"
    )
    got = [r.line for r in retail.pair_lines(df).orderBy("line_id").collect()]
    assert got == ["plain,1", '"a,b",2', '"q""x",3']


def test_text_sink_and_literal_stage(spark, scratch):
    df = spark.createDataFrame([("a b",), ("",)], "value STRING")
    write_lines(df, os.path.join(scratch, "lines"), line_sep="\n")
    assert sorted(r.value for r in read_lines(spark, os.path.join(scratch, "lines")).collect()) == ["", "a b"]
    table = literal_table(spark, [("sensor_2", 10000), ("sensor_7", 60000)], "id STRING, duration_ms BIGINT")
    path = stage_table(table, os.path.join(scratch, "switches"))
    staged = spark.readStream.schema("id STRING, duration_ms BIGINT").parquet(path)
    assert staged.isStreaming


def test_user_function_hooks_equal_builtins(spark, small_dir):
    readings = sensors.clean_readings(spark, small_dir)

    def to_celsius(t: pd.Series) -> pd.Series:
        return (t - 32.0) * (5.0 / 9.0)

    mapped = readings.select("seq", custom.map_values(to_celsius, "double", "temperature").alias("c"))
    assert_same_rows(rows_of_spark(mapped), rows_of_spark(
        sensors.celsius_readings(spark, small_dir).select("seq", "temperature")))

    hot = custom.filter_rows(readings, lambda t, threshold: t >= threshold, "temperature", threshold=25.0)
    assert hot.count() == sensors.readings_threshold_filter(spark, small_dir).count()

    def split_ids(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(s, i, tok) for s, ident in zip(pdf.seq, pdf.id) for i, tok in enumerate(ident.split("_"))]
        return pd.DataFrame(rows, columns=["seq", "pos", "token"])

    # Python's split keeps trailing empty tokens; the ids here have none
    tokens = custom.flat_map(sensors.threshold_filter(readings).where(~F.col("id").endswith("_")),
                             split_ids, "seq BIGINT, pos INT, token STRING")
    want = sensors.sensor_id_tokens(spark, small_dir).join(
        readings.where(F.col("id").endswith("_")).select("seq"), "seq", "left_anti")
    assert_same_rows(rows_of_spark(tokens), rows_of_spark(want))

    pops = states.populations(spark, small_dir)
    reduced = custom.reduce_groups(
        pops, ["state"], ["line_no"],
        lambda a, b: {**a, "population": a["population"] + b["population"]},
        "line_no BIGINT, state STRING, year INT, population BIGINT",
    ).select("state", "year", "population")
    assert_same_rows(rows_of_spark(reduced), rows_of_spark(states.population_reduce_by_state(spark, small_dir)))

    def average(key, start, end, rows: pd.DataFrame) -> pd.DataFrame:
        c = ((rows.temperature - 32.0) * (5.0 / 9.0)).mean()
        return pd.DataFrame([(key[0], end, c)], columns=["id", "timestamp", "temperature"])

    windows = custom.process_windows(readings, ["id"], "timestamp", 1000, average,
                                     "id STRING, timestamp BIGINT, temperature DOUBLE")
    assert_same_rows(rows_of_spark(windows), rows_of_spark(sensors.avg_temperature_per_second(spark, small_dir)))


def test_cogroup_hook_equals_outer_join(spark, small_dir):
    pops = states.populations(spark, small_dir)
    rates = states.tax_rates(spark, small_dir)

    def both(p: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        state = p.state.iloc[0] if len(p) else t.state.iloc[0]
        return pd.DataFrame([{
            "state": state, "population_rows": len(p), "tax_rows": len(t),
            "total_population": int(p.population.sum()) if len(p) else None,
            "max_tax_rate": float(t.tax_rate.max()) if len(t) else None,
        }])

    got = custom.cogroup(pops, rates, ["state"], both,
                         "state STRING, population_rows BIGINT, tax_rows BIGINT, "
                         "total_population BIGINT, max_tax_rate FLOAT")
    assert_same_rows(rows_of_spark(got), rows_of_spark(states.population_tax_cogroup(spark, small_dir)))


def test_typed_csv_scan_equals_python_csv(spark, table_dir):
    import datetime as dt
    import re

    lines = spark.read.parquet(os.path.join(table_dir, "retail_lines.parquet")).collect()
    def trim(v):
        return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", v)

    want = {}
    for r in lines:
        if r.value.startswith("InvoiceNo") or r.value == "":
            continue
        fields = next(csv.reader([r.value], quotechar='"', doublequote=True))
        if len(fields) != 8:
            continue
        q, price, when, cust = trim(fields[3]), trim(fields[5]), trim(fields[4]), trim(fields[6])
        if not re.fullmatch(r"[+-]?[0-9]+", q) or not -2**31 <= int(q) < 2**31:
            continue
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", price):
            continue
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", when):
            continue
        try:
            t = dt.datetime.strptime(when, "%Y-%m-%d %H:%M")
        except ValueError:
            continue
        if cust and (not re.fullmatch(r"[+-]?[0-9]+", cust) or not -2**31 <= int(cust) < 2**31):
            continue
        want[r.line_id] = (fields[0], fields[1], fields[2], int(q), t, float(price),
                           int(cust) if cust else None, fields[7] or None)
    got = {r.line_id: tuple(r)[1:] for r in retail.retail_typed_csv_scan(spark, table_dir).collect()}
    assert got == want


def test_published_word_counts_and_state_files(spark, table_dir):
    assert_same_rows(rows_of_spark(jobs.publish_word_counts(spark, table_dir)),
                     rows_of_spark(words.batch_word_count(spark, table_dir)))
    assert_same_rows(rows_of_spark(jobs.publish_tax_rates(spark, table_dir)),
                     rows_of_spark(states.tax_rates_parse(spark, table_dir)))
    assert_same_rows(rows_of_spark(jobs.publish_populations(spark, table_dir)),
                     rows_of_spark(states.populations_parse(spark, table_dir)))


def test_materialize_writes_once_under_the_checkpoint_folder(spark):
    df = spark.createDataFrame(
        [(1, "a", [1.5, None]), (2, None, []), (2, None, [])], "k BIGINT, s STRING, xs ARRAY<DOUBLE>"
    )
    kept = materialize(df)
    assert_same_rows(rows_of_spark(kept), rows_of_spark(df))
    # the result reads the written files, so the source's lineage is cut
    files = kept.inputFiles()
    assert files and all(checkpoint_root(spark) in f for f in files)
