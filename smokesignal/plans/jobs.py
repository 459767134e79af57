"""Batch jobs that publish tables and files, not only return a DataFrame.

Each job overwrites its outputs, so running it again on the same input, for
example after a failure part way, leaves exactly the same result.  Invalid
input rows never fail a job: they are written to a quarantine output with
the reason they were rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.operators.cleaning import (
    rejected_gate_switches,
    rejected_readings,
    rejected_smoke_levels,
    valid_gate_switches,
    valid_readings,
    valid_smoke_levels,
)
from smokesignal.plans import retail, states, words
from smokesignal.session import new_work_dir
from smokesignal.sinks.files import write_delimited, write_lines
from smokesignal.sources.tables import read_table
from smokesignal.sources.text import read_typed_csv


def ingest_readings(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Publish ``clean`` readings and the ``quarantine`` of rejected rows."""
    raw = read_table(spark, base_dir, "readings")
    valid_readings(raw).write.mode("overwrite").parquet(f"{out_dir}/clean")
    rejected_readings(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def ingest_smoke_levels(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Publish the clean control table and the quarantine of invalid events."""
    raw = read_table(spark, base_dir, "smoke_levels")
    valid_smoke_levels(raw).write.mode("overwrite").parquet(f"{out_dir}/clean")
    rejected_smoke_levels(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def ingest_gate_switches(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Publish the clean switch table and the quarantine of invalid requests."""
    raw = read_table(spark, base_dir, "gate_switches")
    valid_gate_switches(raw).write.mode("overwrite").parquet(f"{out_dir}/clean")
    rejected_gate_switches(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def export_retail(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    delimiter: str = ",",
    row_delimiter: str = "\n",
) -> None:
    """Write good pairs as delimited text and error lines as plain text.

    ``pairs`` holds one ``description<delimiter>quantity`` line per good
    line; ``errors`` holds each error line unchanged; ``typed`` and
    ``typed_quarantine`` hold the real-CSV scan and the lines that did not
    fit it.
    """
    write_delimited(
        retail.good_pairs(spark, base_dir).select("description", "quantity"),
        f"{out_dir}/pairs",
        sep=delimiter,
        line_sep=row_delimiter,
    )
    write_lines(retail.retail_error_lines(spark, base_dir), f"{out_dir}/errors")
    scanned = retail.scan_retail_csv(retail.retail_lines(spark, base_dir))
    scanned.where("fits").select(*retail.TYPED_RETAIL_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/typed"
    )
    scanned.where(~F.col("fits")).select("line_id", F.col("value").alias("line")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/typed_quarantine")


def parse_state_files(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write parsed tax rates and populations, with their unparsable lines."""
    tax = states.parse_tax_rates(read_table(spark, base_dir, "tax_rate_lines"))
    tax.where("parsed").select("line_no", "state", "tax_rate").write.mode("overwrite").parquet(
        f"{out_dir}/tax_rates"
    )
    write_lines(tax.where(~F.col("parsed")), f"{out_dir}/tax_rate_errors")
    pops = states.parse_populations(read_table(spark, base_dir, "population_lines"))
    pops.where("parsed").select("line_no", "state", "year", "population").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/populations")
    write_lines(pops.where(~F.col("parsed")), f"{out_dir}/population_errors")


def write_word_counts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the batch word count as CSV with a header."""
    write_delimited(words.batch_word_count(spark, base_dir), out_dir, header=True)


def publish_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the readings ingest and return the clean table it published.

    Without ``out_dir`` the tables go to a new folder under the session's
    ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "readings_ingest")
    ingest_readings(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/clean")


def publish_smoke_levels(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the smoke-level ingest and return the clean control table."""
    out_dir = out_dir or new_work_dir(spark, "smoke_levels_ingest")
    ingest_smoke_levels(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/clean")


def publish_gate_switches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the gate-switch ingest and return the clean switch table."""
    out_dir = out_dir or new_work_dir(spark, "gate_switches_ingest")
    ingest_gate_switches(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/clean")


def publish_word_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the batch word count as CSV and return it read back with its schema."""
    out_dir = out_dir or new_work_dir(spark, "word_counts")
    write_word_counts(spark, base_dir, out_dir)
    return spark.read.schema("word STRING, count BIGINT").option("header", True).csv(out_dir)


def publish_tax_rates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse both state files, write them with their error lines, return the tax rates."""
    out_dir = out_dir or new_work_dir(spark, "state_files")
    parse_state_files(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/tax_rates")


def publish_populations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse both state files, write them with their error lines, return the populations."""
    out_dir = out_dir or new_work_dir(spark, "state_files")
    parse_state_files(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/populations")


def publish_retail_pairs(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the good pairs as CSV and the error lines as text; return the pairs read back."""
    out_dir = out_dir or new_work_dir(spark, "retail_pairs")
    write_delimited(retail.retail_clean_pairs(spark, base_dir), f"{out_dir}/pairs")
    write_lines(retail.retail_error_lines(spark, base_dir), f"{out_dir}/errors")
    pairs = read_typed_csv(
        spark, f"{out_dir}/pairs", "line_id BIGINT, description STRING, quantity INT",
        keep_malformed=False,
    )
    # CSV does not tell an empty text from a missing one; a pair always has a description.
    return pairs.withColumn("description", F.coalesce("description", F.lit("")))


def publish_retail_errors(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the error lines as a table with reasons and, unchanged, as text; return the table."""
    out_dir = out_dir or new_work_dir(spark, "retail_errors")
    retail.retail_error_lines(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/table")
    errors = spark.read.parquet(f"{out_dir}/table")
    write_lines(errors, f"{out_dir}/lines")
    return errors


def export_retail_pairs(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    delimiter: str = ",",
    row_delimiter: str = "\n",
) -> DataFrame:
    """Write the good pairs as delimited text files; return each pair's line."""
    out_dir = out_dir or new_work_dir(spark, "retail_export")
    lines = retail.retail_pairs_csv_export(spark, base_dir, delimiter, row_delimiter)
    write_lines(lines, out_dir, "line", line_sep=row_delimiter)
    return lines
