"""Validation, quarantine and de-duplication of the raw inputs.

Gateways and topics redeliver: a redelivered row repeats its key and every
other value.  Each cleaner therefore filters invalid rows first (the filter
is pushed into the Parquet scan) and then keeps one row per key.  Because
copies are identical, the order of the two steps does not change the result,
and filtering first shrinks the shuffle that the de-duplication needs.

The de-duplication shuffles on the delivery key (``seq``, ``event_id`` ...),
which is close to unique, so it spreads evenly over the cluster even when one
sensor carries a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smokesignal.functions.text import java_trim
from smokesignal.functions.time import window_start
from smokesignal.operators.layout import partitions_for

READING_COLUMNS = ["seq", "id", "timestamp", "temperature"]

# Reasons a raw reading is rejected, in the order they are tested.
READING_REJECT_REASONS = [
    "null_id",
    "null_timestamp",
    "null_temperature",
    "nan_temperature",
]


def reading_reject_reason() -> Column:
    """First reason that makes a raw reading invalid, or null for a valid one."""
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("temperature").isNull(), "null_temperature")
        .when(F.isnan("temperature"), "nan_temperature")
    )


def is_valid_reading() -> Column:
    """A reading needs an id, a timestamp and a temperature that is a number."""
    return (
        F.col("id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("temperature").isNotNull()
        & ~F.isnan("temperature")
    )


def valid_reading_rows(raw: DataFrame) -> DataFrame:
    """Valid delivered rows, redelivered copies still included."""
    return raw.select(*READING_COLUMNS).where(is_valid_reading())


#: The column that ``valid_readings`` adds for jobs that take whole windows.
WINDOW_START = "window_start"
#: Readings of one task where whole windows follow, whose rows are sorted and sent to Python.
WINDOWED_ROWS_PER_TASK = 50_000


def valid_readings(raw: DataFrame, window_ms: int | None = None) -> DataFrame:
    """One row per distinct ``seq`` of a valid reading, values as delivered.

    Ids are exact text: case and surrounding spaces are part of the id.
    Extreme values such as -999.0 are valid.  Copies are identical rows, so
    a distinct over the four columns drops them.  They are few, so rows are first
    laid out by ``seq``, in as many partitions as the table needs; a distinct
    before the shuffle would hold nearly all rows in memory and drop none.

    With ``window_ms`` they are laid out by sensor and tumbling window instead, which
    copies share too, and ``window_start`` is added.  A job that groups them by ``id``
    and ``window_start`` then needs no shuffle of its own.
    """
    rows = valid_reading_rows(raw)
    if window_ms is None:
        return rows.repartition(partitions_for(raw), "seq").distinct()
    framed = rows.withColumn(WINDOW_START, window_start("timestamp", window_ms))
    partitions = partitions_for(raw, WINDOWED_ROWS_PER_TASK)
    return framed.repartition(partitions, "id", WINDOW_START).distinct()


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Every delivered row that fails validation, with its reason."""
    return raw.withColumn("reason", reading_reject_reason()).where(F.col("reason").isNotNull())


def reading_reject_counts(raw: DataFrame) -> DataFrame:
    """Rejected rows per reason: all delivered rows and their distinct seqs.

    ``count_distinct`` is planned as a two-level aggregate that de-duplicates
    ``(reason, seq)`` partially on the map side before any shuffle.
    """
    return (
        rejected_readings(raw)
        .groupBy("reason")
        .agg(F.count("*").alias("rows"), F.count_distinct("seq").alias("distinct_seqs"))
    )


def smoke_level_reject_reason() -> Column:
    """First reason that makes a smoke-level event invalid, or null."""
    level = F.upper(java_trim(F.col("level")))
    return (
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("level").isNull(), "null_level")
        .when(~level.isin("HIGH", "LOW"), "unknown_level")
    )


def valid_smoke_levels(raw: DataFrame) -> DataFrame:
    """Control events with a time and a level of HIGH or LOW (any case, padded).

    One row per distinct ``event_id``; ``level`` is upper case.
    """
    return (
        raw.where(smoke_level_reject_reason().isNull())
        .select(
            "event_id",
            "timestamp",
            F.upper(java_trim(F.col("level"))).alias("level"),
        )
        .distinct()
    )


def rejected_smoke_levels(raw: DataFrame) -> DataFrame:
    """Invalid control events with their reason, one row per distinct event."""
    return (
        raw.withColumn("reason", smoke_level_reject_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["event_id"])
    )


def gate_switch_reject_reason() -> Column:
    """First reason that makes a gate switch unusable, or null."""
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("duration_ms").isNull(), "null_duration")
        .when(F.col("duration_ms") <= 0, "non_positive_duration")
    )


def valid_gate_switches(raw: DataFrame) -> DataFrame:
    """Usable switches, one per ``switch_id``, with ``open_until`` added.

    A switch opens its sensor's gate over ``[timestamp, open_until)``.
    """
    return (
        raw.where(gate_switch_reject_reason().isNull())
        .select(
            "switch_id",
            "id",
            "timestamp",
            "duration_ms",
            (F.col("timestamp") + F.col("duration_ms")).alias("open_until"),
        )
        .distinct()
    )


def rejected_gate_switches(raw: DataFrame) -> DataFrame:
    """Unusable switch requests with their reason, one row per distinct request."""
    return (
        raw.withColumn("reason", gate_switch_reject_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["switch_id"])
    )


MESSAGE_KEY = ["topic", "kafka_partition", "topic_offset"]


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per topic record; a redelivered record adds nothing.

    A redelivery repeats every value, so a distinct over all columns keeps
    one row per record key with a hash aggregate.
    """
    return raw.distinct()
