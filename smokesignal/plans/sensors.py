"""Sensor reading jobs: ingest, conversion, windows, extremes and audits.

Every job reads the raw ``readings`` table with its declared schema and
works on the valid readings: one row per distinct ``seq`` whose id and
timestamp are present and whose temperature is a number.  Ids are exact
text.  Times are epoch milliseconds (UTC).

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.text import split_keep_inner
from smokesignal.functions.time import MS_PER_DAY, MS_PER_MINUTE, utc_day, window_start
from smokesignal.operators.cleaning import (
    READING_COLUMNS,
    reading_reject_counts,
    rejected_readings,
    valid_reading_rows,
    valid_readings,
)
from smokesignal.operators.layout import partitions_for
from smokesignal.operators.percentiles import exact_percentiles
from smokesignal.operators.prefix import Running, balanced_chunk, running_aggregates
from smokesignal.operators.windows import (
    celsius,
    custom_window_aggregate,
    early_firing_counts,
    session_aggregate,
    tumbling_aggregate,
    tumbling_window_rule,
)
from smokesignal.sources.tables import read_table

# The valid readings in DuckDB: copies of a seq are identical rows.
VALID_READINGS_SQL = """
SELECT DISTINCT seq, id, "timestamp", temperature
FROM readings
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
  AND temperature IS NOT NULL AND NOT isnan(temperature)
"""


def clean_readings(
    spark: SparkSession, base_dir: str, window_ms: int | None = None
) -> DataFrame:
    """Valid readings of ``<base_dir>/readings.parquet``, one per seq.

    With ``window_ms`` those of a sensor's window lie together, see ``valid_readings``.
    """
    return valid_readings(read_table(spark, base_dir, "readings"), window_ms)


def reading_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid delivered rows, copies included, for jobs that drop copies later."""
    return valid_reading_rows(read_table(spark, base_dir, "readings"))


# ---------------------------------------------------------------- ingest


def readings_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean readings table: valid readings, redelivered copies dropped.

    ``smokesignal.plans.jobs.ingest_readings`` writes it together with the
    quarantine of rejected rows.
    """
    return clean_readings(spark, base_dir)


READINGS_INGEST_SQL = VALID_READINGS_SQL


def readings_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw rows per reason, counting every delivery and distinct seqs."""
    return reading_reject_counts(read_table(spark, base_dir, "readings"))


READINGS_REJECT_REPORT_SQL = """
SELECT reason, count(*)::BIGINT AS rows, count(DISTINCT seq)::BIGINT AS distinct_seqs
FROM (
  SELECT seq, CASE WHEN id IS NULL THEN 'null_id'
                   WHEN "timestamp" IS NULL THEN 'null_timestamp'
                   WHEN temperature IS NULL THEN 'null_temperature'
                   WHEN isnan(temperature) THEN 'nan_temperature' END AS reason
  FROM readings)
WHERE reason IS NOT NULL
GROUP BY reason
"""


def readings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered reading row that fails validation, with its reason."""
    raw = read_table(spark, base_dir, "readings")
    return rejected_readings(raw).select(*READING_COLUMNS, "reason")


READINGS_QUARANTINE_SQL = """
SELECT seq, id, "timestamp", temperature,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN "timestamp" IS NULL THEN 'null_timestamp'
            WHEN temperature IS NULL THEN 'null_temperature'
            ELSE 'nan_temperature' END AS reason
FROM readings
WHERE id IS NULL OR "timestamp" IS NULL OR temperature IS NULL OR isnan(temperature)
"""


def late_readings_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: late readings, and the largest and mean lateness in ms.

    A summary of the late-reading audit that shows which gateways deliver
    out of order and by how much.
    """
    late = late_readings_audit(spark, base_dir)
    return late.groupBy("id").agg(
        F.count("*").alias("late_readings"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        F.avg("lateness_ms").alias("avg_lateness_ms"),
    )


# ---------------------------------------------------------- projections


def celsius_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid reading converted from Fahrenheit to Celsius."""
    return clean_readings(spark, base_dir).select(
        "seq", "id", "timestamp", celsius("temperature").alias("temperature")
    )


CELSIUS_READINGS_SQL = f"""
SELECT seq, id, "timestamp", (temperature - 32.0) * (5.0 / 9.0) AS temperature
FROM ({VALID_READINGS_SQL})
"""


def sensor_id_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered row mapped to its sensor id, copies and invalid rows too."""
    return read_table(spark, base_dir, "readings").select("id")


SENSOR_ID_PROJECTION_SQL = "SELECT id FROM readings"


def threshold_filter(readings: DataFrame, threshold: float = 25.0, strict: bool = False):
    """Readings at or above ``threshold`` Fahrenheit (strictly above if ``strict``)."""
    t = F.col("temperature")
    return readings.where(t > threshold if strict else t >= threshold)


def readings_threshold_filter(
    spark: SparkSession, base_dir: str, threshold: float = 25.0, strict: bool = False
) -> DataFrame:
    """Valid readings whose temperature reaches the threshold."""
    return threshold_filter(clean_readings(spark, base_dir), threshold, strict)


READINGS_THRESHOLD_FILTER_SQL = f"""
SELECT * FROM ({VALID_READINGS_SQL}) WHERE temperature >= 25.0
"""


def sensor_id_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of readings at or above 25 F split on '_' into one row per token."""
    kept = threshold_filter(clean_readings(spark, base_dir), 25.0)
    return kept.select(
        "seq", F.posexplode(split_keep_inner("id", "_")).alias("pos", "token")
    )


SENSOR_ID_TOKENS_SQL = f"""
WITH t AS (
  SELECT seq, CASE WHEN id = '' THEN ['']
                   WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS toks
  FROM ({VALID_READINGS_SQL}) WHERE temperature >= 25.0)
SELECT seq, (i - 1)::INTEGER AS pos, toks[i] AS token FROM t, range(1, len(toks) + 1) r(i)
"""


# --------------------------------------------------------------- windows


def avg_celsius_per_window(
    readings: DataFrame, size_ms: int, deduplicate: bool = False
) -> DataFrame:
    """Mean Celsius per sensor and tumbling window, stamped with the window end.

    Readings are converted before averaging.  With ``deduplicate`` the input
    may hold redelivered copies, which count once.  Output: id, timestamp
    (window end, epoch ms), temperature.
    """
    return tumbling_aggregate(
        readings,
        ["id"],
        "timestamp",
        size_ms,
        [F.avg(celsius("temperature")).alias("temperature")],
        start_name=None,
        end_name="timestamp",
        deduplicate=deduplicate,
    )


def avg_temperature_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Celsius per sensor per one-second window over every valid reading.

    This is the batch form of the flagship stream; the stream in
    ``smokesignal.streaming.sensors`` may leave out readings that arrive
    more than five seconds behind the event time already seen.
    """
    return avg_celsius_per_window(reading_rows(spark, base_dir), 1_000, deduplicate=True)


AVG_TEMPERATURE_PER_SECOND_SQL = f"""
SELECT id, ("timestamp" - ((("timestamp" % 1000) + 1000) % 1000)) + 1000 AS "timestamp",
       avg((temperature - 32.0) * (5.0 / 9.0)) AS temperature
FROM ({VALID_READINGS_SQL})
GROUP BY ALL
"""


def avg_temperature_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Celsius per sensor per UTC day, stamped with the day's end."""
    return avg_celsius_per_window(reading_rows(spark, base_dir), MS_PER_DAY, deduplicate=True)


AVG_TEMPERATURE_PER_DAY_SQL = f"""
SELECT id, (floor("timestamp" / 86400000.0)::BIGINT + 1) * 86400000 AS "timestamp",
       avg((temperature - 32.0) * (5.0 / 9.0)) AS temperature
FROM ({VALID_READINGS_SQL})
GROUP BY ALL
"""


def readings_30s_window_counts(
    spark: SparkSession, base_dir: str, size_ms: int = 30_000
) -> DataFrame:
    """Valid readings per sensor and window assigned by a tumbling window rule."""
    return custom_window_aggregate(
        reading_rows(spark, base_dir),
        ["id"],
        tumbling_window_rule("timestamp", size_ms),
        [F.count("*").alias("count")],
        deduplicate=True,
        longest_ms=size_ms,
    )


READINGS_30S_WINDOW_COUNTS_SQL = f"""
SELECT id, floor("timestamp" / 30000.0)::BIGINT * 30000 AS window_start,
       floor("timestamp" / 30000.0)::BIGINT * 30000 + 30000 AS window_end,
       count(*)::BIGINT AS count
FROM ({VALID_READINGS_SQL})
GROUP BY ALL
"""


def early_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per sensor and 30 s window at every second, and a final count."""
    return early_firing_counts(
        reading_rows(spark, base_dir), ["id"], "timestamp", 30_000, 1_000, deduplicate=True
    )


EARLY_WINDOW_COUNTS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
w AS (
  SELECT id, floor("timestamp" / 30000.0)::BIGINT * 30000 + 30000 AS window_end,
         min("timestamp") AS f
  FROM v GROUP BY ALL),
ticks AS (
  SELECT id, window_end, t AS eval_time
  FROM w, range((floor(f / 1000.0)::BIGINT + 1) * 1000, window_end + 1, 1000) r(t))
SELECT ticks.id, ticks.window_end, ticks.eval_time,
       (SELECT count(*) FROM v
        WHERE v.id = ticks.id AND v."timestamp" >= ticks.window_end - 30000
          AND v."timestamp" < ticks.eval_time)::BIGINT AS count,
       ticks.eval_time = ticks.window_end AS is_final
FROM ticks
"""


def sensor_activity_sessions(
    spark: SparkSession, base_dir: str, gap_ms: int = 10_000
) -> DataFrame:
    """Per sensor, sessions of readings split by more than ``gap_ms`` of silence."""
    sessions = session_aggregate(
        reading_rows(spark, base_dir),
        ["id"],
        "timestamp",
        gap_ms,
        tiebreak=["seq"],
        sums={"__total": F.col("temperature")},
        count_name="readings",
        distinct_by="seq",
    )
    return sessions.select(
        "id",
        "session_start",
        "session_end",
        "readings",
        (F.col("__total") / F.col("readings")).alias("avg_temperature"),
    )


SENSOR_ACTIVITY_SESSIONS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
g AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq)
                      <= 10000 THEN 0 ELSE 1 END AS new_session
  FROM v),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY "timestamp", seq) AS sid FROM g)
SELECT id, min("timestamp") AS session_start, max("timestamp") + 10000 AS session_end,
       count(*)::BIGINT AS readings, avg(temperature) AS avg_temperature
FROM s GROUP BY id, sid
"""


# ------------------------------------------------------- per-day extremes


def sensor_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: count, min, max and mean Fahrenheit, time of max.

    The time of the maximum is that of the latest reading in (timestamp, seq)
    order among those holding it.  All of it is one partial-then-final
    aggregate.
    """
    r = clean_readings(spark, base_dir)
    return r.groupBy("id", utc_day("timestamp").alias("day")).agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.max(F.struct("temperature", "timestamp", "seq"))["timestamp"].alias("max_timestamp"),
    )


SENSOR_DAILY_EXTREMES_SQL = f"""
SELECT id, to_timestamp("timestamp" / 1000.0)::DATE AS day, count(*)::BIGINT AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature,
       arg_max("timestamp", (temperature, "timestamp", seq)) AS max_timestamp
FROM ({VALID_READINGS_SQL})
GROUP BY ALL
"""


def sensor_daily_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: reading count, exact median and 95th percentile.

    Percentiles are of Fahrenheit temperature, interpolated between the two
    nearest ranks.  Copies of a seq count once.  A busy sensor-day is ranked
    by a chunked running count over its distinct temperatures, never in one
    task.
    """
    r = reading_rows(spark, base_dir).withColumn("day", utc_day("timestamp"))
    return exact_percentiles(
        r,
        ["id", "day"],
        "temperature",
        {"median_temperature": 0.5, "p95_temperature": 0.95},
        total_name="readings",
        distinct_by="seq",
    )


SENSOR_DAILY_PERCENTILES_SQL = f"""
SELECT id, to_timestamp("timestamp" / 1000.0)::DATE AS day, count(*)::BIGINT AS readings,
       quantile_cont(temperature, 0.5) AS median_temperature,
       quantile_cont(temperature, 0.95) AS p95_temperature
FROM ({VALID_READINGS_SQL})
GROUP BY ALL
"""


# ------------------------------------------------------ running maxima


def hottest_so_far(
    readings: DataFrame, chunk_ms: int = MS_PER_MINUTE, partitions: int | None = None
) -> DataFrame:
    """For each reading, its sensor's hottest reading up to and including it.

    Readings of a sensor are ordered by (timestamp, seq); an equal temperature
    later in that order replaces the earlier maximum.  The running maximum is
    chunked by ``chunk_ms`` of event time, so a busy sensor is spread over
    many tasks.  Redelivered copies in the input are returned once.
    """
    best = F.struct("temperature", "timestamp", "seq")
    ran = running_aggregates(
        readings,
        "id",
        ["timestamp", "seq"],
        window_start("timestamp", chunk_ms),
        [Running("__best", "max", best)],
        distinct_by="seq",
        partitions=partitions,
    )
    return ran.select(
        "seq",
        "id",
        F.col("__best.timestamp").alias("timestamp"),
        F.col("__best.temperature").alias("temperature"),
    )


def hottest_reading_so_far(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the hottest reading of its sensor so far."""
    partitions = partitions_for(read_table(spark, base_dir, "readings"))
    return hottest_so_far(reading_rows(spark, base_dir), partitions=partitions)


HOTTEST_READING_SO_FAR_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, best.timestamp AS "timestamp", best.temperature AS temperature
FROM (
  SELECT seq, id,
         max({{'temperature': temperature, 'timestamp': "timestamp", 'seq': seq}})
           OVER (PARTITION BY id ORDER BY "timestamp", seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM v)
"""


def hottest_per_sensor(readings: DataFrame) -> DataFrame:
    """Per sensor, its hottest reading; ties go to the latest in (timestamp, seq).

    ``max`` over a struct is associative, so the map side reduces each
    sensor's rows before the shuffle and the result does not depend on how
    the input is split or ordered.
    """
    best = F.max(F.struct("temperature", "timestamp", "seq")).alias("best")
    return readings.groupBy("id").agg(best).select(
        "id",
        F.col("best.seq").alias("seq"),
        F.col("best.timestamp").alias("timestamp"),
        F.col("best.temperature").alias("temperature"),
    )


def hottest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, its hottest valid reading.

    A maximum is unchanged by redelivered copies, so the valid rows go
    straight into the aggregate without a de-duplicating shuffle.
    """
    return hottest_per_sensor(reading_rows(spark, base_dir))


HOTTEST_READING_PER_SENSOR_SQL = f"""
SELECT id, best.seq AS seq, best.timestamp AS "timestamp", best.temperature AS temperature
FROM (SELECT id, max({{'temperature': temperature, 'timestamp': "timestamp", 'seq': seq}}) AS best
      FROM ({VALID_READINGS_SQL}) GROUP BY id)
"""


# ---------------------------------------------------------------- lateness


def with_time_seen(readings: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each reading with ``seen``, the latest event time delivered before it.

    Arrival order is ``seq``.  ``seen`` is the greatest timestamp among the
    readings of any sensor delivered earlier.  The running maximum is
    split into ranges of ``seq`` of about a million rows each (at least four
    ranges per core, or ``chunks``).
    Redelivered copies in the input are returned once.
    """
    least = chunks or 4 * readings.sparkSession.sparkContext.defaultParallelism
    chunk = balanced_chunk(readings, "seq", least=least)
    return running_aggregates(
        readings,
        None,
        ["seq"],
        chunk,
        [Running("seen", "max", F.col("timestamp"), include_current=False)],
        distinct_by="seq",
    )


def late_readings(
    readings: DataFrame, allowance_ms: int = 5_000, chunks: int | None = None
) -> DataFrame:
    """Readings that arrived more than ``allowance_ms`` behind the time seen."""
    ran = with_time_seen(readings, chunks)
    lateness = F.col("seen") - F.col("timestamp")
    return ran.where(lateness > allowance_ms).select(
        "seq", "id", "timestamp", lateness.alias("lateness_ms")
    )


def late_readings_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings more than 5 s behind the event time already seen."""
    return late_readings(reading_rows(spark, base_dir))


LATE_READINGS_AUDIT_SQL = f"""
SELECT seq, id, "timestamp", seen - "timestamp" AS lateness_ms
FROM (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({VALID_READINGS_SQL}))
WHERE seen - "timestamp" > 5000
"""


LATE_READINGS_PER_SENSOR_SQL = f"""
SELECT id, count(*)::BIGINT AS late_readings, max(lateness_ms) AS max_lateness_ms,
       avg(lateness_ms) AS avg_lateness_ms
FROM ({LATE_READINGS_AUDIT_SQL})
GROUP BY id
"""
