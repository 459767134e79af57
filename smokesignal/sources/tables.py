"""Declared schemas and readers for the raw input tables.

Every table is read with a declared schema, never an inferred one, so a file
with a drifted column fails fast instead of silently changing types.  The
readers return lazy DataFrames: filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw temperature readings as a gateway delivers them (Fahrenheit, epoch ms).
READINGS = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
# Global smoke-level control events.
SMOKE_LEVELS = "event_id BIGINT, timestamp BIGINT, level STRING"
# Requests to open a sensor's gate for a while.
GATE_SWITCHES = "switch_id BIGINT, id STRING, timestamp BIGINT, duration_ms BIGINT"
# Records of a message topic carrying text lines.
MESSAGES = (
    "topic STRING, kafka_partition INT, topic_offset BIGINT, ts TIMESTAMP_NTZ, "
    "key STRING, value STRING"
)
# Raw lines of retail CSV files.
RETAIL_LINES = "line_id BIGINT, source_file STRING, line_no INT, value STRING"
# Raw lines of the state tax-rate and population text files.
TAX_RATE_LINES = "line_no BIGINT, value STRING"
POPULATION_LINES = "line_no BIGINT, value STRING"
# Integer triples for rolling sums, and language-tagged word lists.
INT_TRIPLES = "seq BIGINT, f0 INT, f1 INT, f2 INT"
WORD_LISTS = "seq BIGINT, lang STRING, words ARRAY<STRING>"

SCHEMAS: dict[str, str] = {
    "readings": READINGS,
    "smoke_levels": SMOKE_LEVELS,
    "gate_switches": GATE_SWITCHES,
    "messages": MESSAGES,
    "retail_lines": RETAIL_LINES,
    "tax_rate_lines": TAX_RATE_LINES,
    "population_lines": POPULATION_LINES,
    "int_triples": INT_TRIPLES,
    "word_lists": WORD_LISTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching the table stored as ``<name>.parquet``, file or folder.

    A streaming file source needs a folder or a glob; the glob lets a stream
    read a table kept as one Parquet file as well as a folder of parts.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the Parquet files of a table folder, with its schema.

    New files that appear in ``path`` become new micro-batches.  The source is
    replayable, which together with a checkpoint gives exactly-once output.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
