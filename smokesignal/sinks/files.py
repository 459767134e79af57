"""Text and delimited-text sinks, and a quick look at results.

``write_lines`` writes one text line per row; ``write_delimited`` writes
delimited text with a chosen field and row delimiter.  Values holding the
delimiter, a quote or a line break are quoted with inner quotes doubled, and
nothing is trimmed, so reading the files back as CSV gives the values again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(
    df: DataFrame, path: str, column: str | Column = "value", line_sep: str = "\n",
    mode: str = "overwrite",
) -> None:
    """Write one UTF-8 text line per row from a string column."""
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    line_sep: str = "\n",
    header: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write delimited text with chosen field and row delimiters.

    Quoting follows CSV: only values that need it are quoted, quotes are
    doubled, an empty string is written as nothing, and surrounding spaces
    are kept.
    """
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("lineSep", line_sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def show(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a table (a stream uses the console sink)."""
    df.show(n, truncate=False)


def console_writer(stream: DataFrame, mode: str = "append"):
    """A console sink for a stream, printing every micro-batch."""
    return stream.writeStream.format("console").outputMode(mode).option("truncate", False)
