"""Text, CSV, literal and topic sources.

* ``read_lines``: one row per line of text files (local, HDFS or object
  store paths alike).
* ``read_typed_csv``: CSV with a declared schema, honouring quotes, with
  malformed lines kept aside in a corrupt-record column rather than failing.
* ``literal_table``: a small control table from literal rows, optionally
  staged to files so that it can also be read as a stream.
* ``read_line_stream``: lines of text files that appear in a folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def read_lines(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """Every line of the text files at ``path`` as a ``value`` column."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_typed_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    header: bool = False,
    sep: str = ",",
    keep_malformed: bool = True,
) -> DataFrame:
    """CSV files read with a declared schema (never inferred).

    Quotes enclose delimiters and a doubled quote is a quote.  With
    ``keep_malformed`` a line that does not fit the schema keeps its text in
    ``_corrupt_record`` and its fields null, so the caller can quarantine it;
    otherwise the read fails on the first such line.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if keep_malformed:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        schema = f"{schema}, {CORRUPT} STRING"
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).csv(path)


def split_malformed(csv_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, malformed)`` rows of a permissive typed CSV read.

    The malformed rows keep every column, their line text in
    ``_corrupt_record``.  Spark does not answer a query over raw CSV files
    that reads the corrupt-record column alone (such as a bare ``count()``
    of the malformed rows); write them out, or read them with their fields.
    """
    bad_row = F.col(CORRUPT).isNotNull()
    return csv_rows.where(~bad_row).drop(CORRUPT), csv_rows.where(bad_row)


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small table from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def stage_table(df: DataFrame, path: str) -> str:
    """Write a small table as Parquet files so that a stream can read it."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of text files that appear in ``folder``, as a stream.

    Only new files are read; the stream's checkpoint records which files were
    processed, so a restart does not reread them.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
