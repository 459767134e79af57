"""Groups of rows from Arrow batches that arrive sorted by their keys.

A task that reads a sorted partition sees each group as a run of rows.  These
helpers find the runs without one function call per row or one table per
partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_pieces(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Consecutive pieces of equal keys, and whether a piece starts a new group."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        new[0] = last != tuple(c[0] for c in columns)
        last = tuple(c[-1] for c in columns)
        borders = [*np.flatnonzero(new).tolist(), batch.num_rows]
        if not new[0]:
            yield False, batch.slice(0, borders[0])
        for low, high in zip(borders[:-1], borders[1:], strict=True):
            yield True, batch.slice(low, high - low)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """A table for every group; only for groups of bounded size."""
    held: list[pa.RecordBatch] = []
    for fresh, piece in sorted_pieces(batches, keys):
        if fresh and held:
            yield pa.Table.from_batches(held)
            held = []
        held.append(piece)
    if held:
        yield pa.Table.from_batches(held)
