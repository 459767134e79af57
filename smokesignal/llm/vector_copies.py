"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine bound is a distance bound.  Pivots cut the space into
cells of nearest pivots.  By the triangle inequality a vector can only have a
partner in another cell if it lies within that distance of the border between
the two pivots; exactly those vectors also visit the other cell.  Vectors that
spread in all directions are near many borders, and more pivots would only copy
them more often.  The number of pivots is therefore measured on a sample: as many
as keep the copies of a vector few.  Cells are cut into parts of bounded size and
joined independently in double precision.

A part returns, per vector, how many others it links, and only links that
connect vectors it has not connected yet, so dense groups never write out all
their pairs.  Equal vectors are joined once and counted with their number.

Edge cases: vectors that are null, zero, or hold null or non-finite components
link with nothing, as do vectors with a null label.  Vectors of different
lengths are never compared.  Repeated rows are vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.llm.grouped import sorted_pieces
from smokesignal.llm.linked import components
from smokesignal.session import materialize

#: Vectors a cell should hold on average, the most pivots, and the most cells that a
#: vector should visit on average, measured on so many vectors.
CELL_VECTORS = 4096
MOST_PIVOTS = 512
MOST_VISITS = 3
MEASURED = 1024
#: Vectors per part of a cell, and compared with them at once.
PART_VECTORS = 32_768
SLICE_VECTORS = 256
_SLACK = 1e-9


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors of equal length as rows, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def visited_cells(rows: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
    """Each row's own cell, and ``(row, cell)`` of the lower cells that it visits."""
    near = rows @ pivots.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    to_border = near[np.arange(len(rows)), own][:, None] - near
    visits = to_border <= apart[own] * reach + _SLACK
    visits &= np.arange(len(pivots)) < own[:, None]
    return own, *np.nonzero(visits)


def choose_pivots(sample: np.ndarray, most: int, reach: float) -> np.ndarray:
    """As many pivots, up to ``most``, as let a vector visit few cells."""
    pivots, others = sample[:most], sample[most:]
    while len(pivots) > 1 and len(others):
        _, row, _ = visited_cells(others, pivots, reach)
        if 1 + len(row) / len(others) <= MOST_VISITS:
            break
        pivots = pivots[: len(pivots) // 2]
    return pivots


def _assign(vectors: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """``(id, cell, home)`` for the home cell and every cell that a vector visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                own, row, cell = visited_cells(_matrix(part.column("vector")), pivots[size], reach)
                count = len(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(np.concatenate([np.arange(count), row]))),
                        pa.array(np.concatenate([own, cell]).astype(np.int32)),
                        pa.array(np.arange(count + len(row)) < count),
                    ],
                    names=["id", "cell", "home"],
                )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "size", "vector").mapInArrow(run, f"id {kind}, cell int, home boolean")


class _Part:
    """The vectors at home in one part of a cell, and what they link so far."""

    def __init__(self):
        self.rows = np.empty((0, 0))
        self.ids = self.copies = self.group = np.empty(0, np.int64)

    def take(self, piece: pa.RecordBatch, bound: float) -> Iterator[tuple]:
        """Link a piece with the vectors held; keep those that are at home here."""
        home = piece.column("home").to_numpy(zero_copy_only=False)
        rows = _matrix(piece.column("vector"))
        ids, copies = piece.column("id").to_numpy(), piece.column("copies").to_numpy()
        held = len(self.ids)
        if home.any():
            self.rows = np.vstack([self.rows.reshape(-1, rows.shape[1]), rows[home]])
            self.ids = np.concatenate([self.ids, ids[home]])
            self.copies = np.concatenate([self.copies, copies[home]])
            self.group = np.concatenate([self.group, np.arange(held, len(self.ids))])
        place = np.full(len(ids), len(self.ids))
        place[home] = np.arange(held, len(self.ids))
        linked = (rows @ self.rows.T >= bound) & (np.arange(len(self.ids)) < place[:, None])
        gained, given = linked @ self.copies, linked.T @ copies
        for row in np.flatnonzero(gained):
            yield ids[row], None, gained[row]
            partners = np.flatnonzero(linked[row])
            groups, first = np.unique(self.group[partners], return_index=True)
            for partner in partners[first]:
                yield ids[row], self.ids[partner], 0
            joined = np.isin(self.group, groups)
            self.group[joined] = groups[0]
            if home[row]:
                self.group[place[row]] = groups[0]
        for row in np.flatnonzero(given):
            yield self.ids[row], None, given[row]


def _link_cells(members: DataFrame, bound: float) -> DataFrame:
    """``(id, other, links)``: links found by each part, and connecting pairs."""
    keys = ["label", "size", "cell", "part"]
    kind = members.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _Part()
        for fresh, piece in sorted_pieces(batches, keys):
            part = _Part() if fresh else part
            for low in range(0, piece.num_rows, SLICE_VECTORS):
                found = list(part.take(piece.slice(low, SLICE_VECTORS), bound))
                if found:
                    columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "other", "links"])

    return (
        members.repartition(*keys)
        .sortWithinPartitions(*keys, F.col("home").desc())
        .mapInArrow(run, f"id {kind}, other {kind}, links long")
    )


def vector_copies(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per vector.

    Vectors of the same label whose cosine is at least ``cosine`` are linked.
    """
    value = F.col(vector)
    usable = value.isNotNull() & F.col(label).isNotNull() & F.col(vec_id).isNotNull()
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(vec_id).alias("id"),
        F.col(label).alias("label"),
        F.when(usable & finite & F.exists(value, lambda x: x != 0), value).alias("vector"),
    ).withColumns(
        {"key_a": F.xxhash64("label", "vector"), "key_b": F.xxhash64("vector", "label", F.lit(1))}
    )
    distinct = materialize(
        rows.where("vector is not null")
        .groupBy("key_a", "key_b")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        )
        .withColumn("size", F.size("vector"))
    )
    pivots, reach = {}, float(np.sqrt(2 - 2 * cosine))
    for row in distinct.groupBy("size").count().collect():
        wanted = min(MOST_PIVOTS, 1 + row["count"] // CELL_VECTORS)
        sample = distinct.where(F.col("size") == row["size"]).orderBy(F.xxhash64("id"))
        taken = sample.limit(wanted + MEASURED).select("vector").toArrow().column(0).combine_chunks()
        pivots[row["size"]] = choose_pivots(_matrix(taken), wanted, reach)
    cells = materialize(
        _assign(distinct, pivots, reach).join(distinct, "id")
    )
    homes = (
        cells.where("home")
        .groupBy("label", "size", "cell")
        .agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    )
    own = F.when(F.col("home"), F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    parts = F.sequence(F.lit(0), F.coalesce("own", F.col("parts") - 1))
    members = (
        cells.join(homes, ["label", "size", "cell"])
        .withColumn("own", own)
        .withColumn("part", F.explode(parts))
        .withColumn("home", F.coalesce(F.col("part") == F.col("own"), F.lit(False)))
        .select("label", "size", "cell", "part", "home", "id", "copies", "vector")
    )
    found = materialize(_link_cells(members, cosine))
    links = found.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    linked = components(found.where("other is not null"), "id", "other")
    named = (
        distinct.select("key_a", "key_b", "id", "copies")
        .join(links, "id", "left")
        .join(linked, "id", "left")
        .select(
            "key_a",
            "key_b",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce(F.when(F.col("vector").isNotNull(), F.col("component_id")), F.col("id"))
    counted = F.when(F.col("vector").isNotNull(), F.col("n_links"))
    return rows.join(named, ["key_a", "key_b"], "left").select(
        F.col("id").alias(vec_id),
        F.coalesce(counted, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def vector_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label at cosine 0.93."""
    return vector_copies(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
