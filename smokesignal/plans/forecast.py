"""Forecasts of each sensor's next average temperature, learned from earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.time import MS_PER_DAY, floor_div
from smokesignal.operators.windows import celsius, tumbling_aggregate
from smokesignal.plans.sensors import VALID_READINGS_SQL, reading_rows
from smokesignal.session import materialize


def averages_and_windows_before(readings: DataFrame, window_ms: int) -> DataFrame:
    """Each sensor's window averages with what it reported in the window just before.

    Output: id, timestamp (window end), actual_temperature, and of the window
    before its previous_temperature (average), middle (median) and last reading,
    null if that window is empty.  Windows meet by grouping on their time, so a
    busy sensor's windows are not put in order in one task.
    """
    heat = celsius("temperature")
    windows = tumbling_aggregate(
        readings,
        ["id"],
        "timestamp",
        window_ms,
        [
            F.avg(heat).alias("average"),
            F.median(heat).alias("middle"),
            F.max_by(heat, F.struct("timestamp", "seq")).alias("last"),
        ],
        start_name=None,
        end_name="timestamp",
        deduplicate=True,
    )
    both = windows.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(window_ms))))
    own, before = F.col("ahead") == 0, F.col("ahead") > 0
    return (
        both.groupBy("id", (F.col("timestamp") + F.col("ahead")).alias("timestamp"))
        .agg(
            F.max(F.when(own, F.col("average"))).alias("actual_temperature"),
            F.max(F.when(before, F.col("average"))).alias("previous_temperature"),
            F.max(F.when(before, F.col("middle"))).alias("middle"),
            F.max(F.when(before, F.col("last"))).alias("last"),
        )
        .where("actual_temperature is not null")
    )


def temperature_forecast(
    spark: SparkSession, base_dir: str, window_ms: int = 1_000
) -> DataFrame:
    """Forecast every average of the last day from the window before it.

    The forecast is the median of the window before, moved by a share of the way
    from there to its last reading.  The share is the least-squares fit over all
    earlier days.  Moves count up to the size that 99 % of them keep to, so that
    single faulty readings neither spoil the fit nor a forecast.  Without earlier
    days there are no rows; if none of their windows follow each other, the
    median is the forecast.
    """
    windows = materialize(averages_and_windows_before(reading_rows(spark, base_dir), window_ms))
    day = floor_div(F.col("timestamp") - window_ms, MS_PER_DAY)
    first_day, last_day = windows.agg(F.min(day), F.max(day)).first()
    pairs = windows.where("previous_temperature is not null")
    earlier = pairs.where(day < F.lit(last_day))
    change = F.col("actual_temperature") - F.col("middle")
    usual = earlier.agg(F.percentile_approx(F.abs(change), 0.99, 10_000)).first()[0] or 0.0

    def bounded(move: Column) -> Column:
        return F.greatest(F.least(move, F.lit(usual)), F.lit(-usual))

    move = bounded(F.col("last") - F.col("middle"))
    fit = F.sum(move * bounded(change)) / F.nullif(F.sum(move * move), F.lit(0.0))
    share = earlier.agg(fit).first()[0] or 0.0
    found = pairs.where((day == F.lit(last_day)) & F.lit(first_day != last_day))
    return found.select(
        "id",
        "timestamp",
        "actual_temperature",
        "previous_temperature",
        (F.col("middle") + F.lit(share) * move).alias("forecast_temperature"),
    )


#: The forecast rows without the forecast itself.
FORECAST_WINDOWS_SQL = f"""
WITH w AS (SELECT id, "timestamp" // 1000 AS s, avg((temperature - 32.0) * (5.0 / 9.0)) AS average
           FROM ({VALID_READINGS_SQL}) GROUP BY ALL),
d AS (SELECT min(s // 86400) AS first_day, max(s // 86400) AS last_day FROM w)
SELECT w.id, (w.s + 1) * 1000 AS "timestamp", w.average AS actual_temperature,
       p.average AS previous_temperature
FROM w JOIN w p ON p.id = w.id AND p.s = w.s - 1 JOIN d ON w.s // 86400 = d.last_day
WHERE first_day < last_day
"""
