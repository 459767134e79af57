"""Remove passages that already occur earlier in the corpus.

A passage is a window of consecutive words.  Every window has a minimizer: the
smallest hash of its runs of five words.  Equal windows have equal minimizers,
so only windows whose minimizer occurs more than once in the corpus can
repeat, and hashing minimizers into shards brings equal windows together.
Each shard is searched with a compressed FM-index; windows in one suffix
interval are copies of each other, and all but the earliest are removed.

Equal stretches of text are merged before they reach a shard, which keeps a
passage that a third of all documents share as one row, and a minimizer that
is very frequent is spread over several shards by the end of the window.

Edge cases: a null or empty text has no words; a text shorter than a window is
kept.  A document's place in the order is its id; a null id is kept whole, and
rows that share an id are cut alike.  Existing columns with the names of the
results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from smokesignal.llm.fm_index import FmIndex
from smokesignal.llm.grouped import sorted_groups
from smokesignal.llm.textbuffer import (
    find_words,
    hash_runs,
    hash_spans,
    hash_words,
    mix,
    text_bytes,
    text_slices,
)
from smokesignal.session import discard, materialize

_RUN = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Occurrences of one minimizer per shard, and words indexed at once.
SHARD_OCCURRENCES = 20_000
INDEX_WORDS = 1 << 16


class _Windows:
    """Windows of several texts with their minimizers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        self.words = find_words(data, offsets)
        self.hashes = hash_words(data, self.words)
        owner = self.words.owner()
        count = max(0, len(self.hashes) - size + 1)
        inside = owner[:count] == owner[size - 1 :][:count]
        self.start = np.flatnonzero(inside)
        self.owner = owner[self.start]
        self.runs = mix(hash_runs(self.hashes, _RUN) + _STEP)
        self.place = self._smallest(size - _RUN + 1)[self.start]
        self.value = self.runs[self.place]

    def _smallest(self, span: int) -> np.ndarray:
        """Place of the leftmost smallest run hash among ``span`` from each word on."""
        place, width = np.arange(len(self.runs)), 1
        while width < span and len(place):
            step = min(width, span - width)
            left, right = place[:-step], place[step:]
            place = np.where(self.runs[left] <= self.runs[right], left, right)
            width += step
        return place


def _breaks(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows starts."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _minimizers(rows: DataFrame, size: int) -> DataFrame:
    """``(doc_id, minimizer)`` for every stretch of windows with one minimizer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            windows = _Windows(*text_bytes(part.column("text")), size)
            first = _breaks(windows.place, windows.owner)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(windows.owner[first])),
                    pa.array(windows.value[first].view(np.int64)),
                ],
                names=["id", "minimizer"],
            )

    return rows.mapInArrow(run, "id long, minimizer long")


def _stretches(rows: DataFrame, size: int) -> DataFrame:
    """The texts' stretches of windows that may repeat, with the shard of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            windows = _Windows(data, offsets, size)
            shared = part.column("shared")
            known = shared.flatten()
            owner = np.repeat(np.arange(part.num_rows), np.diff(shared.offsets.to_numpy()))
            wanted = known.field("minimizer").to_numpy().view(np.uint64) ^ mix(owner.astype(np.uint64))
            order = np.argsort(wanted)
            wanted, spread = wanted[order], known.field("spread").to_numpy()[order]
            asked = windows.value ^ mix(windows.owner.astype(np.uint64))
            at = np.minimum(np.searchsorted(wanted, asked), len(wanted) - 1)
            taken = np.flatnonzero(wanted[at] == asked)
            start, place, own = windows.start[taken], windows.place[taken], windows.owner[taken]
            # Both ends of a window: one alone is the frequent run itself in a window of each place.
            ends = mix(mix(windows.runs[start]) + windows.runs[start + size - _RUN])
            shard = mix(windows.value[taken] + ends % spread[at[taken]].astype(np.uint64) * _STEP)
            first = _breaks(place, own, shard, start - np.arange(len(start)))
            count = np.diff(first, append=len(start))
            low, high = start[first], start[first] + count + size - 1
            words = windows.words
            passages = [
                data[a:b].tobytes() for a, b in zip(words.start[low], words.end[high - 1], strict=True)
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array(shard[first].view(np.int64)),
                    "key_a": pa.array(hash_spans(windows.hashes, low, high).view(np.int64)),
                    "key_b": pa.array(hash_spans(mix(windows.hashes), low, high).view(np.int64)),
                    "id": part.column("id").take(pa.array(own[first])),
                    "start": pa.array(low - words.first[own[first]]),
                    "windows": pa.array(count),
                    "passage": pa.array(passages, pa.binary()),
                }
            )

    schema = "shard long, key_a long, key_b long, id long, start long, windows long, passage binary"
    return rows.mapInArrow(run, schema)


def earlier_windows(
    passages: pa.Array, doc: np.ndarray, start: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Windows of distinct passages that occur earlier in another of them.

    ``doc`` and ``start`` say where each passage occurs first.  Returns the
    passage and the first word of every such window.
    """
    data, offsets = text_bytes(passages)
    words = find_words(data, offsets)
    _, symbol = np.unique(hash_words(data, words), return_inverse=True)
    owner, count = words.owner(), np.diff(words.first)
    # One separator, symbol 0, after every passage.
    text = np.zeros(len(symbol) + len(count), np.int64)
    text[np.arange(len(symbol)) + owner] = symbol + 1
    place = np.arange(len(symbol)) - words.first[owner]
    window = np.flatnonzero(place + size <= count[owner])
    number, name = FmIndex(text, size).repeated(window + owner[window], size)
    window = window[number]
    passage, word = owner[window], start[owner[window]] + place[window]
    order = np.lexsort((word, doc[passage], name))
    passage, word, name = passage[order], word[order], name[order]
    first = np.repeat(_breaks(name), np.diff(_breaks(name), append=len(name)))
    later = (doc[passage] != doc[passage[first]]) | (word != word[first])
    return passage[later], word[later]


def _search(distinct: DataFrame, size: int) -> DataFrame:
    """``(id, low, high)``: words to remove where distinct passages overlap."""

    def search(groups: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(groups).combine_chunks()
        doc, start = table.column("id").to_numpy(), table.column("start").to_numpy()
        texts = table.column("passage").chunk(0)
        passage, word = earlier_windows(texts, doc, start, size)
        order = np.lexsort((word, passage))
        passage, word = passage[order], word[order]
        first = _breaks(passage, word - np.arange(len(word)))
        count = np.diff(first, append=len(word))
        columns = [doc[passage[first]], word[first], word[first] + count + size - 1]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for group in sorted_groups(batches, ["shard"]):
            if group.num_rows > 1:
                held.append(group)
                words += int(np.sum(group.column("windows").to_numpy() + size))
            if words >= INDEX_WORDS:
                yield search(held)
                held, words = [], 0
        if held:
            yield search(held)

    rows = distinct.select("shard", "id", "start", "windows", "passage")
    return (
        rows.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(run, "id long, low long, high long")
    )


def repeated_spans(rows: DataFrame, size: int) -> DataFrame:
    """``(id, spans)``: word ranges of each document that occur earlier."""
    found = materialize(_minimizers(rows, size))
    shared = materialize(
        found.groupBy("minimizer")
        .agg(F.count("*").alias("times"))
        .where("times > 1")
        .select("minimizer", (1 + F.floor(F.col("times") / SHARD_OCCURRENCES)).alias("spread"))
    )
    per_row = found.join(shared, "minimizer").groupBy("id").agg(
        F.collect_set(F.struct("minimizer", "spread")).alias("shared")
    )
    stretches = materialize(_stretches(rows.join(per_row, "id").select("id", "text", "shared"), size))
    discard(found, shared)
    keys = ["shard", "key_a", "key_b"]
    distinct = materialize(
        stretches.groupBy(*keys)
        .agg(
            F.min(F.struct("id", "start")).alias("earliest"),
            F.count("*").alias("copies"),
            F.first("windows").alias("windows"),
            F.first("passage").alias("passage"),
        )
        .select(*keys, "earliest.*", "copies", "windows", "passage")
    )
    copied = distinct.where("copies > 1").select(
        *keys, F.col("id").alias("first_id"), F.col("start").alias("first_start")
    )
    later = (
        stretches.drop("passage")
        .join(copied, keys)
        .where("id != first_id or start != first_start")
        .select("id", F.col("start").alias("low"), (F.col("start") + F.col("windows") + size - 1).alias("high"))
    )
    spans = materialize(later.union(_search(distinct, size)))
    discard(stretches, distinct)
    return spans.groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def drop_repeated_passages(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", window_words: int = 20
) -> DataFrame:
    """Keep the words that no earlier window of ``window_words`` words covers.

    The kept words replace the text, joined by single spaces; ``n_words`` and
    ``n_removed`` are added.
    """
    df = df.drop("n_words", "n_removed")
    key = F.col(doc_id).cast("long")
    rows = df.select(key.alias("id"), F.col(text).alias("text")).where("id is not null")
    spans = repeated_spans(rows, window_words)
    marked = df.withColumn("__id", key).join(spans.toDF("__id", "__spans"), "__id", "left").drop("__id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            data, offsets = text_bytes(part.column(text))
            words = find_words(data, offsets)
            change = np.zeros(len(words.start) + 1, np.int64)
            spans = part.column("__spans")
            count = np.diff(words.first)
            owner = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
            for name, sign in (("low", 1), ("high", -1)):
                word = np.minimum(spans.flatten().field(name).to_numpy(), count[owner])
                np.add.at(change, words.first[owner] + word, sign)
            kept = np.cumsum(change)[:-1] == 0
            texts = []
            for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                at = low + np.flatnonzero(kept[low:high])
                pairs = zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)
                whole = data[offsets[0] :]
                texts.append(b" ".join(whole[a:b].tobytes() for a, b in pairs))
            gone = np.concatenate([[0], np.cumsum(~kept)])
            columns = {n: part.column(n) for n in part.schema.names if n != "__spans"}
            columns[text] = pa.array(texts, pa.binary()).cast(pa.string())
            columns["n_words"] = pa.array(count)
            columns["n_removed"] = pa.array(np.diff(gone[words.first]))
            yield pa.RecordBatch.from_pydict(columns)

    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return marked.mapInArrow(run, StructType([*df.schema.fields, *added]))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage, and a digest of the rest."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
