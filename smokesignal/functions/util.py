"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def as_cols(cols) -> list[Column]:
    """Accept one or many column names or ``Column``s."""
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [as_col(c) for c in cols]
