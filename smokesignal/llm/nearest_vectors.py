"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, each with its own small codebook.  A pair of
centroids, one per half, is a cell, so a few dozen centroids give thousands of
cells.  A query goes through the cells by the summed nearness of the two
centroids, taken from a heap, until it has met enough entries; these are ranked
by their exact inner products.

How many entries are enough depends on the vectors.  It is measured: a bounded
sample of queries is also compared with every row, and the search reads as many
entries as finding the wanted share of their true neighbours takes.

Cells lie in blocks of bounded size, and cells of many entries span several
blocks.  A query meets each block once.  Of equal vectors only those with the
smallest ids can be among the nearest, so copies beyond these are left out
before anything is compared.

Edge cases: vectors that are null, zero, or hold null or non-finite components
take no part, nor do vectors whose length is not the most common one.  Equally
near vectors go by id.  Fewer candidates than asked for are all returned.  An
empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smokesignal.llm.grouped import sorted_pieces
from smokesignal.session import materialize

#: Centroids per half, rows that train them, and queries that measure the recall.
CENTROIDS = 32
TRAINING_ROWS = 8192
MEASURED_QUERIES = 200
#: Entries per block, and queries compared at once.
BLOCK_ENTRIES = 8192
QUERY_ROWS = 256
_ROUNDS = 12
_FOUND = "query_id long, vec_id long, score double"


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _closest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _train(rows: np.ndarray, count: int) -> np.ndarray:
    """Centroids of the rows by k-means, from evenly spaced first guesses."""
    start = np.unique(np.linspace(0, len(rows) - 1, count).astype(int))
    centroids = rows[start].copy()
    for _ in range(_ROUNDS):
        own = _closest(rows, centroids)
        for number in np.unique(own):
            centroids[number] = rows[own == number].mean(axis=0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """The centroids of both halves; a cell is ``first * len(second) + second``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, centroids: int) -> Codebooks:
        half = rows.shape[1] // 2
        return cls(_train(rows[:, :half], centroids), _train(rows[:, half:], centroids))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        first, second = _closest(rows[:, :half], self.first), _closest(rows[:, half:], self.second)
        return first * len(self.second) + second

    def visits(self, query: np.ndarray, entries: np.ndarray, enough: float) -> Iterator[int]:
        """Cells from the nearest on until they hold ``enough`` entries."""
        half = self.first.shape[1]
        near_a, near_b = self.first @ query[:half], self.second @ query[half:]
        order_a, order_b = np.argsort(-near_a).tolist(), np.argsort(-near_b).tolist()
        near_a, near_b, width = near_a.tolist(), near_b.tolist(), len(order_b)
        heap = [(-near_a[order_a[0]] - near_b[order_b[0]], 0, 0)]
        met = 0
        while heap and met < enough:
            _, i, j = heapq.heappop(heap)
            # Each pair is reached from one side only, so none enters the heap twice.
            if j == 0 and i + 1 < len(order_a):
                heapq.heappush(heap, (-near_a[order_a[i + 1]] - near_b[order_b[0]], i + 1, 0))
            if j + 1 < width:
                heapq.heappush(heap, (-near_a[order_a[i]] - near_b[order_b[j + 1]], i, j + 1))
            cell = order_a[i] * width + order_b[j]
            if entries[cell]:
                met += entries[cell]
                yield cell


def _best(queries, query_ids, rows, row_ids, top: int, allowed=None) -> Iterator[pa.RecordBatch]:
    """The ``top`` rows of largest inner product for each query, without itself."""
    for low in range(0, len(queries), QUERY_ROWS):
        part, ids = queries[low : low + QUERY_ROWS], query_ids[low : low + QUERY_ROWS]
        scores = part @ rows.T
        scores[ids[:, None] == row_ids] = -np.inf
        if allowed is not None:
            scores[~allowed[low : low + QUERY_ROWS]] = -np.inf
        # Rounding may differ by place in the product: keep all that could be ties of the last.
        last = np.partition(scores, -top, axis=1)[:, -top] if len(rows) > top else scores.min(axis=1)
        slack = 1e-12 * np.linalg.norm(part, axis=1) * np.linalg.norm(rows, axis=1).max()
        query, row = np.nonzero((scores >= (last - slack)[:, None]) & (scores > -np.inf))
        exact = np.einsum("ij,ij->i", part[query], rows[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[query]), pa.array(row_ids[row]), pa.array(exact)],
            names=["query_id", "vec_id", "score"],
        )


def _ranked(found: DataFrame, top: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= top)


def _usable(vectors: DataFrame, vec_id: str, vector: str, is_query: Column) -> DataFrame:
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = value.isNotNull() & finite & F.exists(value, lambda x: x != 0)
    return vectors.where(usable & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), value.alias("vector"), is_query.alias("asks")
    )


def _sample(rows: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """A bounded sample of ids and vectors, chosen by a hash of the id."""
    table = rows.orderBy(F.xxhash64("id"), "id").limit(count).select("id", "vector").toArrow()
    table = table.combine_chunks()
    return table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks())


def _index(rows: DataFrame, books: Codebooks) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = books.cells(_matrix(batch.column("vector"))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells)], names=["id", "vector", "cell"]
                )

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.select("id", "vector").mapInArrow(run, f"id long, vector {kind}, cell int")


def _enough(index: DataFrame, queries, books: Codebooks, sizes, top: int, recall: float) -> float:
    """Entries to read so that sampled queries find a share ``recall`` of their neighbours."""
    ids, vectors = queries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _best(
                    vectors, ids, _matrix(batch.column("vector")), batch.column("id").to_numpy(), top
                )

    found = _ranked(index.select("id", "vector").mapInArrow(run, _FOUND), top)
    cells = index.select(F.col("id").alias("vec_id"), "cell")
    nearest = found.join(cells, "vec_id").select("query_id", "cell").collect()
    places = {}
    for query_id, vector in zip(ids.tolist(), vectors, strict=True):
        met = 0
        for cell in books.visits(vector, sizes, np.inf):
            places[query_id, cell] = met + 1
            met += sizes[cell]
    needed = [places[row.query_id, row.cell] for row in nearest]
    return float(np.quantile(needed, recall, method="higher")) if needed else 1.0


def _blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every cell; small cells share one."""
    first, count = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    block = held = 0
    for cell, size in enumerate(sizes.tolist()):
        if held and held + size > BLOCK_ENTRIES:
            block, held = block + 1, 0
        first[cell], held = block, held + size
        if size > BLOCK_ENTRIES:
            count[cell] = -(-size // BLOCK_ENTRIES)
            block, held = block + int(count[cell]), 0
    return first, count


def _routes(queries: DataFrame, books: Codebooks, sizes: np.ndarray, enough: float) -> DataFrame:
    """``(id, vector, block, cells)``: the blocks a query visits, and its cells there."""
    first, count = _blocks(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block, cells = [], [], []
            vectors = _matrix(batch.column("vector")) if batch.num_rows else []
            for number, vector in enumerate(vectors):
                met: dict[int, list[int]] = {}
                for cell in books.visits(vector, sizes, enough):
                    for at in range(first[cell], first[cell] + count[cell]):
                        met.setdefault(at, []).append(cell)
                row += [number] * len(met)
                block += met
                cells += met.values()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row, pa.int64())),
                    batch.column("vector").take(pa.array(row, pa.int64())),
                    pa.array(block, pa.int64()),
                    pa.array(cells, pa.list_(pa.int32())),
                ],
                names=["id", "vector", "block", "cells"],
            )

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.select("id", "vector").mapInArrow(
        run, f"id long, vector {kind}, block long, cells array<int>"
    )


def _place(index: DataFrame, sizes: np.ndarray) -> DataFrame:
    """The entries with their block; no cells of a query."""
    first, count = (F.array(*map(F.lit, values.tolist())) for values in _blocks(sizes))
    spread = F.pmod(F.xxhash64("id"), F.get(count, F.col("cell")))
    return index.select(
        "id",
        "vector",
        (F.get(first, F.col("cell")) + spread).alias("block"),
        F.array("cell").alias("cells"),
        F.lit(False).alias("asks"),
    )


def _visited(cells: pa.Array, n_cells: int) -> np.ndarray:
    """Which cells each query visits."""
    visited = np.zeros((len(cells), n_cells), bool)
    owner = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    visited[owner, cells.flatten().to_numpy()] = True
    return visited


def _search(entries: DataFrame, routes: DataFrame, n_cells: int, top: int) -> DataFrame:
    """The nearest entries of each query within each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block = rows = None
        for fresh, piece in sorted_pieces(batches, ["block", "asks"]):
            at = piece.column("block")[0].as_py()
            if not piece.column("asks")[0].as_py():
                held = [piece] if fresh else [*held, piece]
                block, rows = at, None
            elif at == block:
                if rows is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    rows = _matrix(table.column("vector").combine_chunks())
                    row_ids = table.column("id").to_numpy()
                    cells = pc.list_flatten(table.column("cells")).to_numpy()
                for low in range(0, piece.num_rows, QUERY_ROWS):
                    part = piece.slice(low, QUERY_ROWS)
                    yield from _best(
                        _matrix(part.column("vector")),
                        part.column("id").to_numpy(),
                        rows,
                        row_ids,
                        top,
                        _visited(part.column("cells"), n_cells)[:, cells],
                    )

    return (
        entries.unionByName(routes.withColumn("asks", F.lit(True)))
        .repartition("block")
        .sortWithinPartitions("block", "asks")
        .mapInArrow(run, _FOUND)
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    top: int = 20,
    recall: float = 0.95,
    centroids: int = CENTROIDS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors of every query row.

    ``is_query`` picks the query rows.  Nearness is the inner product, in double
    precision.  ``recall`` is the share of true neighbours to be found.
    """
    usable = _usable(vectors, vec_id, vector, is_query)
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        schema = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], schema)
    rows = usable.where(F.size("vector") == common.length)
    copy = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    entries = rows.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= top + 1)
    books = Codebooks.fit(_sample(rows, TRAINING_ROWS)[1], centroids)
    index = materialize(_index(entries, books))
    sizes = np.zeros(len(books.first) * len(books.second), np.int64)
    for row in index.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]
    queries = rows.where("asks")
    if queries.isEmpty():
        return _ranked(queries.selectExpr("id query_id", "id vec_id", "0d score"), top).select(
            "query_id", "rank", "vec_id", "score"
        )
    measured = _sample(queries, MEASURED_QUERIES)
    enough = _enough(index, measured, books, sizes, top, recall)
    found = _search(_place(index, sizes), _routes(queries, books, sizes, enough), len(sizes), top)
    return _ranked(found, top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
