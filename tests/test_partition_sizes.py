"""Jobs over readings spread over more tasks as the table grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from smokesignal.operators.cleaning import valid_readings
from smokesignal.operators.layout import ROWS_PER_TASK, partitions_for
from smokesignal.plans.sensors import hottest_reading_so_far
from smokesignal.plans.streams import count_deliveries

ROWS = 2 * ROWS_PER_TASK + 1


def _readings(spark):
    return spark.range(ROWS).select(
        F.col("id").alias("seq"),
        F.lit("a").alias("id"),
        (F.col("id") * 10).alias("timestamp"),
        (F.col("id") % 1000).cast("double").alias("temperature"),
    )


def test_partitions_follow_the_number_of_rows(spark):
    assert [partitions_for(spark.range(n), 10) for n in (0, 10, 11)] == [1, 1, 2]


def test_distinct_readings_spread_with_the_table(spark):
    kept = valid_readings(_readings(spark).union(_readings(spark).limit(5)))
    assert kept.rdd.getNumPartitions() == 3
    assert kept.count() == ROWS


def test_deliveries_are_counted_without_multiplying_rows(spark, capsys):
    rows = [(1, "a", 5, 1.0), (1, "a", 5, 1.0), (2, None, 5, 1.0), (3, "b", 6, 2.0)]
    readings = spark.createDataFrame(rows, "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE")
    counted = count_deliveries(readings)
    assert counted.collect() == [(4, 3, 2)]
    counted.explain()
    assert "Expand" not in capsys.readouterr().out
