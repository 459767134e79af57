"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

A document is the set of its distinct word shingles.  Documents with equal
sets are one; of the others, those that share a band of MinHash values meet in
a cell.  A cell compares signatures batch by batch and drops a pair as soon as
the chance that it is similar enough falls below ``miss``; what survives is
confirmed on the full sets.  A cell returns only links that join groups it has
not joined yet, so its output never exceeds its members, and buckets with the
same members make one cell.  Large buckets are cut into parts that meet pair
by pair, so no task holds a whole bucket.

Edge cases: a text without words (or null) has an empty set and is linked with
nothing; a text with fewer words than a shingle has its whole word sequence as
its only shingle.  A null id is linked with nothing.  Existing columns with
the names of the results are ignored; repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.llm.grouped import sorted_groups
from smokesignal.llm.linked import components
from smokesignal.llm.textbuffer import (
    find_words,
    hash_runs,
    hash_words,
    lower_ascii,
    mix,
    text_bytes,
    text_slices,
)
from smokesignal.session import materialize

#: 28 bands of 6 values: a pair at similarity 0.85 misses all of them once in 500,000.
BANDS, BAND_ROWS = 28, 6
_HASHES = BANDS * BAND_ROWS
#: Members of one part of a large bucket; a cell compares two parts.
PART_MEMBERS = 256
_BATCH = 24

_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, _HASHES + 1001, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, letters A to Z lower-cased."""
    data = lower_ascii(data)
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    runs = hash_runs(hashes, size)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= size:
            sets.append(np.unique(runs[low : high - size + 1]))
        else:
            sets.append(hash_runs(hashes[low:high], high - low) if high > low else hashes[:0])
    return sets


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values per non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    result = np.empty((len(sets), _HASHES), np.uint32)
    for number in range(_HASHES):
        hashed = (values * _FACTORS[number] + _SHIFTS[number]) >> np.uint64(32)
        result[:, number] = np.minimum.reduceat(hashed, starts)
    return result


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """The key of every band of every signature."""
    rows = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for place in range(BAND_ROWS):
        keys = mix(keys + rows[:, :, place])
    return keys


def least_matches(similarity: float, miss: float) -> np.ndarray:
    """Per number of compared values, the fewest matches that keep a pair.

    With fewer, the posterior chance of at least ``similarity`` (from a flat
    prior) is below ``miss``.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    likely = grid >= similarity
    result = np.zeros(_HASHES + 1, np.int64)
    for compared in range(_BATCH, _HASHES + 1, _BATCH):
        matches = np.arange(compared + 1)[:, None]
        density = matches * np.log(grid) + (compared - matches) * np.log1p(-grid)
        density = np.exp(density - density.max(1, keepdims=True))
        chance = density[:, likely].sum(1) / density.sum(1)
        result[compared] = int(np.argmax(chance >= miss))
    return result


def _sketch(rows: DataFrame, size: int) -> DataFrame:
    """Per row: the number of shingles, a 128-bit key of the set and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(*text_bytes(part.column("text")), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = np.zeros((len(sets), 2), np.int64)
            bands: list = [None] * len(sets)
            if full:
                for number, row in enumerate(band_keys(min_hashes([sets[i] for i in full]))):
                    bands[full[number]] = row.view(np.int64)
                for i in full:
                    keys[i] = sets[i].sum().view(np.int64), mix(sets[i]).sum().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[:, 0]),
                    pa.array(keys[:, 1]),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "key_a", "key_b", "bands"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, key_a long, key_b long, bands array<long>"
    return rows.mapInArrow(run, schema)


def _cells(sets: DataFrame) -> DataFrame:
    """``(cell, part_a, part_b, side, id)``: which documents are compared where."""
    members = sets.select("id", F.explode("bands").alias("bucket"))
    mark = F.xxhash64("id")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(mark).alias("x"), F.sum(mark % (1 << 40)).alias("s"))
        .where("size > 1")
        .groupBy("size", "x", "s")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("size") / PART_MEMBERS).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("id", F.lit(3)), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        members.join(buckets, "bucket")
        .select("id", F.col("bucket").alias("cell"), own.alias("own"), other.alias("other"))
        .select(
            "cell",
            F.least("own", "other").alias("part_a"),
            F.greatest("own", "other").alias("part_b"),
            (F.col("own") > F.col("other")).alias("side"),
            "id",
        )
    )


def _content(rows: DataFrame, size: int) -> DataFrame:
    """Full shingle set and signature of each document that some cell needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(*text_bytes(part.column("text")), size)
            signatures = min_hashes(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in signatures], pa.binary()),
                ],
                names=["id", "shingles", "signature"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, shingles binary, signature binary")


def cell_links(
    sets: list[np.ndarray],
    signatures: np.ndarray,
    side: np.ndarray,
    apart: bool,
    similar: tuple[int, int],
    least: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Links that join groups of one cell; with ``apart``, only across its two parts."""
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(number.max() + 1, bool)
    group = np.arange(len(sets))
    for row in range(len(sets) - 1):
        others = np.arange(row + 1, len(sets))
        others = others[group[others] != group[row]]
        if apart:
            others = others[side[others] != side[row]]
        # A pair whose sizes differ too much cannot be similar enough.
        small = np.minimum(lengths[others], lengths[row])
        large = np.maximum(lengths[others], lengths[row])
        others = others[small * similar[1] >= large * similar[0]]
        matches = np.zeros(len(others), np.int64)
        for end in range(_BATCH, _HASHES + 1, _BATCH):
            if not len(others):
                break
            batch = slice(end - _BATCH, end)
            matches += (signatures[others, batch] == signatures[row, batch]).sum(1)
            kept = matches >= least[end]
            others, matches = others[kept], matches[kept]
        if not len(others):
            continue
        own = number[starts[row] : starts[row] + lengths[row]]
        marked[own] = True
        for other in others[np.argsort(-matches, kind="stable")].tolist():
            if group[other] == group[row]:
                continue
            shared = int(marked[number[starts[other] : starts[other] + lengths[other]]].sum())
            union = int(lengths[row] + lengths[other]) - shared
            if shared * similar[1] >= union * similar[0]:
                group[group == group[other]] = group[row]
                yield row, other
        marked[own] = False


def near_copies(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similar: tuple[int, int] = (80, 100),
    miss: float = 1e-7,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per document.

    Documents whose sets have a Jaccard similarity of at least
    ``similar[0] / similar[1]`` are linked; a component is named by its
    smallest id, whose document is the one kept.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketches = materialize(_sketch(rows, shingle_words))
    full = sketches.where("n_shingles > 0 and id is not null")
    sets = materialize(
        full.groupBy("key_a", "key_b", "n_shingles").agg(
            F.min("id").alias("id"), F.first("bands").alias("bands")
        )
    )
    cells = materialize(_cells(sets))
    # Merged at every size: the ids grow with the corpus.
    needed = rows.join(cells.select("id").distinct().hint("merge"), "id", "left_semi")
    least = least_matches(similar[0] / similar[1], miss)
    keys = ["cell", "part_a", "part_b"]
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, keys):
            ids = cell.column("id").to_pylist()
            if len(ids) < 2:
                continue
            shingles = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
            values = np.frombuffer(b"".join(cell.column("signature").to_pylist()), np.uint32)
            side = cell.column("side").to_numpy()
            apart = cell.column("part_a")[0].as_py() != cell.column("part_b")[0].as_py()
            links = list(
                cell_links(shingles, values.reshape(-1, _HASHES), side, apart, similar, least)
            )
            if links:
                yield pa.RecordBatch.from_pydict(
                    {"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}
                )

    members = cells.join(_content(needed, shingle_words), "id")
    links = (
        members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, f"a {kind}, b {kind}")
    )
    linked = components(links)
    named = sets.select("key_a", "key_b", "n_shingles", "id").join(linked, "id", "left")
    named = named.select(
        "key_a", "key_b", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (
        sketches.drop("bands")
        .join(named, ["key_a", "key_b", "n_shingles"], "left")
        .select(
            F.col("id").alias(doc_id),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_copies(documents, shingle_words=3, similar=(85, 100))
