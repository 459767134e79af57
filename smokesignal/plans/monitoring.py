"""Watching the inputs and the sensors: outliers, a common clock, lost records.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smokesignal.functions.text import word_tokens
from smokesignal.functions.time import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, window_start
from smokesignal.operators.cleaning import WINDOW_START
from smokesignal.operators.custom import process_windows
from smokesignal.operators.prefix import Running, balanced_chunk, running_aggregates
from smokesignal.operators.windows import celsius
from smokesignal.plans import sensors, words

OUTLIER_SCHEMA = (
    "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE, window_end BIGINT, "
    "median_temperature DOUBLE, readings BIGINT"
)


def far_from_median(limit: float):
    """A window function: the readings more than ``limit`` from their median.

    Of an even number the smaller of the middle two is the median.  Most windows
    are short and have no such reading, so the test itself does without pandas.
    """

    def find(key: tuple, start: int, end: int, rows: pd.DataFrame) -> pd.DataFrame:
        heat = rows["temperature"].to_numpy(float)
        median = np.sort(heat)[(len(heat) - 1) // 2]
        apart = heat - median
        far = (apart > limit) | (apart < -limit)
        if not far.any():
            return pd.DataFrame()
        found = rows.loc[far, ["seq", "id", "timestamp", "temperature"]]
        return found.assign(window_end=end, median_temperature=median, readings=len(rows))

    return find


def sensor_outlier_readings(
    spark: SparkSession, base_dir: str, limit: float = 10.0, window_ms: int = 30_000
) -> DataFrame:
    """Readings far from the median of their sensor's window."""
    readings = sensors.clean_readings(spark, base_dir, window_ms)
    outliers = far_from_median(limit)
    return process_windows(
        readings, ["id"], "timestamp", window_ms, outliers, OUTLIER_SCHEMA, start_col=WINDOW_START
    )


SENSOR_OUTLIER_READINGS_SQL = f"""
WITH v AS (SELECT *, "timestamp" // 30000 * 30000 + 30000 AS window_end FROM ({sensors.VALID_READINGS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY id, window_end ORDER BY temperature) AS place,
             count(*) OVER (PARTITION BY id, window_end) AS readings FROM v),
m AS (SELECT id, window_end, temperature AS median_temperature FROM r WHERE place = (readings + 1) // 2)
SELECT seq, id, "timestamp", temperature, window_end, median_temperature, readings
FROM r JOIN m USING (id, window_end)
WHERE temperature - median_temperature > 10 OR temperature - median_temperature < -10
"""


def sensor_minute_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's last known temperature at the end of every minute of its days.

    Readings are reduced to the last one of each minute before anything is
    ordered, so a sensor's window holds its minutes and not its readings.
    """
    minute = (window_start("timestamp", MS_PER_MINUTE) + MS_PER_MINUTE).alias("minute")
    latest = F.max(F.struct("timestamp", "seq", "temperature")).alias("latest")
    seen = sensors.reading_rows(spark, base_dir).groupBy("id", minute).agg(latest)
    day = window_start(F.col("minute") - 1, MS_PER_DAY)
    ends = F.sequence(F.col("day") + MS_PER_MINUTE, F.col("day") + MS_PER_DAY, F.lit(MS_PER_MINUTE))
    grid = seen.select("id", day.alias("day")).distinct().select("id", F.explode(ends).alias("minute"))
    so_far = Window.partitionBy("id").orderBy("minute")
    known = grid.join(seen, ["id", "minute"], "left").withColumn(
        "latest", F.last("latest", ignorenulls=True).over(so_far)
    )
    return known.select(
        "id",
        F.col("minute").alias("timestamp"),
        celsius("latest.temperature").alias("temperature"),
        (F.col("minute") - F.col("latest.timestamp")).alias("age_ms"),
    )


SENSOR_MINUTE_GRID_SQL = f"""
WITH v AS ({sensors.VALID_READINGS_SQL}),
g AS (SELECT id, unnest(range(day + 60000, day + 86400001, 60000)) AS t
      FROM (SELECT DISTINCT id, "timestamp" // 86400000 * 86400000 AS day FROM v)),
l AS (SELECT id, "timestamp" // 60000 * 60000 + 60000 AS t, arg_max(temperature, ("timestamp", seq)) AS heat,
             max("timestamp") AS at FROM v GROUP BY ALL)
SELECT g.id, g.t AS "timestamp", (l.heat - 32) * 5 / 9 AS temperature, g.t - l.at AS age_ms
FROM g ASOF LEFT JOIN l ON g.id = l.id AND g.t >= l.t
"""


def topic_delivery_audit(
    spark: SparkSession, base_dir: str, allowance_ms: int = 5_000
) -> DataFrame:
    """Lost, repeated and out-of-order records of each topic partition.

    A record is late if one with a smaller offset is more than ``allowance_ms``
    younger.  The latest time so far is carried over ranges of offsets, so a busy
    topic partition is checked by several tasks.
    """
    keys = ["topic", "kafka_partition"]
    rows = words.message_rows(spark, base_dir).select(*keys, "topic_offset", "time_ms")
    delivered = rows.groupBy(*keys).agg(F.count("*").alias("delivered"))
    timed = running_aggregates(
        rows,
        keys,
        ["topic_offset"],
        balanced_chunk(rows, "topic_offset"),
        [Running("seen", "max", F.col("time_ms"), include_current=False)],
        distinct_by="topic_offset",
    )
    behind = F.greatest(F.coalesce(F.col("seen") - F.col("time_ms"), F.lit(0)), F.lit(0))
    audited = timed.withColumn("behind", behind).groupBy(*keys).agg(
        F.count("*").alias("records"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(F.col("behind") > allowance_ms).alias("late_records"),
        F.max("behind").alias("max_lateness_ms"),
    )
    return audited.join(delivered, keys).select(
        *keys,
        "records",
        (F.col("delivered") - F.col("records")).alias("redelivered"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "late_records",
        "max_lateness_ms",
    )


TOPIC_DELIVERY_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, topic_offset, epoch_us(ts) // 1000 AS t FROM messages),
s AS (SELECT *, greatest(coalesce(max(t) OVER (PARTITION BY topic, kafka_partition ORDER BY topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS behind FROM r),
d AS (SELECT topic, kafka_partition, count(*) AS delivered FROM messages GROUP BY ALL)
SELECT topic, kafka_partition, count(*) AS records, any_value(delivered) - count(*) AS redelivered,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE behind > 5000) AS late_records, max(behind) AS max_lateness_ms
FROM s JOIN d USING (topic, kafka_partition) GROUP BY ALL
"""


def trending_words_per_hour(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each topic whose share of the text rose most over the hour before.

    Rises are ordered exactly, as fractions over the product of both totals.
    """
    hour = window_start("time_ms", MS_PER_HOUR).alias("hour_start")
    found = words.messages(spark, base_dir).select(
        "topic", hour, F.explode(word_tokens("value")).alias("word")
    )
    counts = found.groupBy("topic", "hour_start", "word").agg(F.count("*").alias("count"))
    totals = counts.groupBy("topic", "hour_start").agg(F.sum("count").alias("total"))
    next_hour = (F.col("hour_start") + MS_PER_HOUR).alias("hour_start")
    before = counts.select("topic", next_hour, "word", F.col("count").alias("count_before"))
    total_before = totals.select("topic", next_hour, F.col("total").alias("total_before"))
    exact = [F.col(c).cast("decimal(19,0)") for c in ("count", "total_before", "count_before", "total")]
    rated = (
        counts.join(before, ["topic", "hour_start", "word"], "left")
        .fillna(0, subset=["count_before"])
        .join(totals.join(total_before, ["topic", "hour_start"]), ["topic", "hour_start"])
        .withColumn("gain", exact[0] * exact[1] - exact[2] * exact[3])
    )
    order = Window.partitionBy("topic", "hour_start").orderBy(F.desc("gain"), "word")
    ranked = rated.where("gain > 0").withColumn("rank", F.row_number().over(order))
    share = F.col("count") / F.col("total")
    rise = (share - F.col("count_before") / F.col("total_before")).alias("rise")
    return ranked.where(F.col("rank") <= n).select(
        "topic", "hour_start", "rank", "word", "count", share.alias("share"), rise
    )


TRENDING_WORDS_PER_HOUR_SQL = """
WITH w AS (
  SELECT topic, epoch_us(ts) // 3600000000 * 3600000 AS h,
         unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) AS word
  FROM (SELECT DISTINCT * FROM messages) WHERE value IS NOT NULL),
c AS (SELECT topic, h, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL),
t AS (SELECT topic, h, sum(n)::BIGINT AS total FROM c GROUP BY ALL),
r AS (SELECT c.topic, c.h, c.word, c.n, t.total, coalesce(b.n, 0) AS nb, tb.total AS tb
      FROM c JOIN t ON t.topic = c.topic AND t.h = c.h
      JOIN t tb ON tb.topic = c.topic AND tb.h = c.h - 3600000
      LEFT JOIN c b ON b.topic = c.topic AND b.h = c.h - 3600000 AND b.word = c.word),
k AS (SELECT *, row_number() OVER (PARTITION BY topic, h ORDER BY n * tb - nb * total DESC, word) AS place
      FROM r WHERE n * tb > nb * total)
SELECT topic, h AS hour_start, place::INTEGER AS rank, word, n AS count, n / total AS share,
       n / total - nb / tb AS rise
FROM k WHERE place <= 10
"""
