"""Drop lines whose template recurs across documents.

Lines go down a tree of fixed depth: first by their number of words, then by
their leading words, with words that hold a digit counted as one field.  In a
leaf, a word that few documents have at its place becomes a field as well.
What is left is the line's template, so lines that differ only in their fields
share one.  A line that is mostly fields, such as a row of numbers, is its own
template.

A template recurs if enough documents hold it that differ elsewhere.  Copies
and near copies of one document share most of their lines; to tell them from
documents with a common footer, every line has a sketch of the shingles in the
rest of its document.  Documents with mostly the same sketch count once, however
many they are.

Edge cases: a null or empty text has no lines; blank lines are never dropped.
A text that loses all its lines is empty, not null.  Repeated rows keep their
own results.  All other columns pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.llm.textbuffer import (
    find_words,
    hash_runs,
    hash_words,
    mix,
    text_bytes,
    text_slices,
)
from smokesignal.session import materialize

#: Leading words on the path to a leaf.
DEPTH = 3
_FIELD = np.uint64(0x5F4649454C445F5F)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)
#: Values of a sketch; documents that agree in half of them are near copies.
SAMPLES = 32
_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


class Lines:
    """The non-blank lines of several texts, by the hashes of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = find_words(data, offsets)
        hashes = hash_words(data, words)
        digits = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data >= 48) & (data <= 57), out=digits[1:])
        field = digits[words.end] > digits[words.start]
        owner = words.owner()
        breaks = np.flatnonzero(data == 10)
        line = np.searchsorted(breaks, words.start)
        new = np.ones(len(hashes), bool)
        new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
        self.first = np.flatnonzero(new)
        self.count = np.diff(self.first, append=len(hashes))
        if len(hashes):
            # A line that is mostly numbers has no template but itself.
            fields = np.add.reduceat(field.astype(np.int64), self.first)
            field &= np.repeat(fields * 2 <= self.count, self.count)
        self.words = np.where(field, _FIELD, hashes)
        self.owner = owner[self.first]
        self.number = line[self.first] - np.searchsorted(breaks, offsets[:-1])[self.owner]
        self._hashes, self._texts = hashes, words.first

    def _shingles(self) -> np.ndarray:
        """A hash of every word with the two after it, as far as the text goes."""
        hashes, first = self._hashes, self._texts
        runs = np.concatenate([hash_runs(hashes, 3), hashes[-2:]])[: len(hashes)]
        ends = first[1:][np.diff(first) > 0]
        runs[ends - 1] = mix(hashes[ends - 1])
        two = first[1:][np.diff(first) > 1]
        runs[two - 2] = mix(hashes[two - 2] * _STEP + hashes[two - 1])
        return runs

    def sketches(self) -> np.ndarray:
        """For every line, one byte of each of the smallest shingle hashes of the other lines.

        Lines equal to it are left out with it.  Where no others remain, the
        line itself is taken.
        """
        result = np.zeros((len(self.first), SAMPLES), np.uint8)
        if not len(self.first):
            return result
        runs, keys = self._shingles(), self.keys()
        order = np.lexsort((keys, self.owner))
        new = np.diff(self.owner[order], prepend=-1) != 0
        text = np.cumsum(new) - 1
        new[1:] |= keys[order][1:] != keys[order][:-1]
        group = np.flatnonzero(new)
        text = text[group]
        start = np.flatnonzero(np.diff(text, prepend=-1))
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        for sample, factor in enumerate(_FACTORS):
            own = np.minimum.reduceat(runs * factor, self.first)
            own = np.minimum.reduceat(own[order], group)
            least = np.minimum.reduceat(own, start)[text]
            # Without the line that holds the smallest hash, the next one counts.
            holds = own == least
            only = holds & (np.add.reduceat(holds.astype(np.int64), start)[text] == 1)
            second = np.minimum.reduceat(np.where(only, _LAST, own), start)[text]
            rest = np.where(only & (second != _LAST), second, least)
            result[:, sample] = rest.astype(np.uint8)[number]
        return result

    def leaves(self) -> np.ndarray:
        """The leaf of every line: its word count and leading words."""
        leaf = mix(self.count.astype(np.uint64))
        for place in range(DEPTH):
            at = np.minimum(self.first + place, len(self.words) - 1)
            leaf = mix(leaf * _STEP + np.where(self.count > place, self.words[at], _STEP))
        return leaf

    def keys(self) -> np.ndarray:
        """A hash of all words of every line."""
        if not len(self.first):
            return self.first.astype(np.uint64)
        place = np.arange(len(self.words)) - np.repeat(self.first, self.count)
        return mix(np.add.reduceat(mix(self.words + place.astype(np.uint64) * _STEP), self.first))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _binary(values: np.ndarray) -> pa.Array:
    """One binary value per row of a table of bytes."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def _parse(rows: DataFrame) -> DataFrame:
    """One row per non-blank line with its leaf and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            lines = Lines(*text_bytes(part.column("text")))
            yield pa.RecordBatch.from_pydict(
                {
                    "row_key": part.column("row_key").take(pa.array(lines.owner)),
                    "sketch": _binary(lines.sketches()),
                    "line": pa.array(lines.number.astype(np.int32)),
                    "leaf": _signed(lines.leaves()),
                    "line_key": _signed(lines.keys()),
                }
            )

    return rows.mapInArrow(run, "row_key long, sketch binary, line int, leaf long, line_key long")


def _words_of(rows: DataFrame) -> DataFrame:
    """Every word of the lines numbered in ``wanted``, with its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            lines = Lines(*text_bytes(part.column("text")))
            wanted = part.column("wanted")
            owner = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
            most = int(lines.number.max(initial=0)) + 1
            asked = owner * most + wanted.flatten().to_numpy()
            keep = np.isin(lines.owner * most + lines.number, asked)
            taken = np.repeat(keep, lines.count)
            place = np.arange(len(lines.words)) - np.repeat(lines.first, lines.count)
            yield pa.RecordBatch.from_pydict(
                {
                    "leaf": _signed(np.repeat(lines.leaves(), lines.count)[taken]),
                    "line_key": _signed(np.repeat(lines.keys(), lines.count)[taken]),
                    "place": pa.array(place[taken].astype(np.int32)),
                    "word": _signed(lines.words[taken]),
                }
            )

    return rows.mapInArrow(run, "leaf long, line_key long, place int, word long")


def _templates(rows: DataFrame, lines: DataFrame, documents: int) -> DataFrame:
    """The template of every line that shares a leaf with other lines.

    A leaf is looked at if enough lines reach it; one example stands for all
    equal lines.  Lines that are mostly fields keep themselves as template.
    """
    distinct = lines.groupBy("leaf", "line_key").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "line")).alias("example")
    )
    busy = distinct.groupBy("leaf").agg(F.count("*").alias("n"), F.sum("copies").alias("reached"))
    busy = busy.where((F.col("n") > 1) & (F.col("reached") >= documents)).select("leaf")
    shared = materialize(distinct.join(busy, "leaf"))
    wanted = shared.groupBy("example.row_key").agg(F.collect_set("example.line").alias("wanted"))
    # Texts are merged at every size: the rows to look at grow with the corpus.
    chosen = rows.join(wanted.hint("merge"), "row_key").select("text", "wanted")
    words = _words_of(chosen).distinct()
    words = materialize(words.join(shared.select("leaf", "line_key", "copies"), ["leaf", "line_key"]))
    common = (
        words.groupBy("leaf", "place", "word")
        .agg(F.sum("copies").alias("support"))
        .where(F.col("support") >= documents)
        .select("leaf", "place", "word", F.lit(True).alias("fixed"))
    )
    word = F.when(F.col("fixed"), F.col("word"))
    return (
        words.join(common, ["leaf", "place", "word"], "left")
        .groupBy("leaf", "line_key")
        .agg(
            F.bit_xor(F.xxhash64("place", word)).alias("content"),
            F.avg(F.col("fixed").isNotNull().cast("int")).alias("fixed"),
        )
        .where("fixed >= 0.5")
        .select("leaf", "line_key", F.xxhash64("leaf", "content").alias("template"))
    )


def unlike(sketches: np.ndarray, most: int) -> list[int]:
    """Up to ``most`` rows, in order, of which no two are near copies."""
    chosen: list[int] = []
    left = np.arange(len(sketches))
    while len(left) and len(chosen) < most:
        chosen.append(int(left[0]))
        same = (sketches[left] == sketches[left[0]]).sum(1)
        left = left[same * 2 < SAMPLES]
    return chosen


def _recurring(lines: DataFrame, documents: int) -> DataFrame:
    """Templates that at least ``documents`` documents hold, near copies counted once.

    Each task first keeps a few unlike sketches of a frequent template, so what
    is collected per template stays small.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first = np.flatnonzero(np.diff(batch.column("template").to_numpy(), prepend=0))
            first = np.union1d(first, [0])
            size = np.diff(first, append=batch.num_rows)
            keep = np.repeat(size <= documents, size)
            sketches = text_bytes(batch.column("sketch"))[0].reshape(-1, SAMPLES)
            for low, count in zip(first[size > documents], size[size > documents], strict=True):
                keep[low + np.array(unlike(sketches[low : low + count], documents))] = True
            yield batch.filter(pa.array(keep))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                len(unlike(np.frombuffer(b"".join(s), np.uint8).reshape(-1, SAMPLES), documents))
                for s in batch.column("sketches").to_pylist()
            ]
            yield batch.select(["template"]).filter(pa.array(np.array(found, int) >= documents))

    held = lines.select("template", "sketch").distinct().sortWithinPartitions("template", "sketch")
    held = held.mapInArrow(thin, "template long, sketch binary")
    held = held.groupBy("template").agg(F.sort_array(F.collect_list("sketch")).alias("sketches"))
    return held.where(F.size("sketches") >= documents).mapInArrow(judge, "template long")


def recurring_lines(rows: DataFrame, documents: int) -> DataFrame:
    """``(row_key, dropped)``: line numbers of each row with a recurring template."""
    lines = materialize(_parse(rows))
    templates = _templates(rows, lines, documents)
    lines = materialize(
        lines.join(templates, ["leaf", "line_key"], "left").select(
            "row_key", "sketch", "line", F.coalesce("template", "line_key").alias("template")
        )
    )
    recurring = _recurring(lines, documents)
    return lines.join(recurring, "template").groupBy("row_key").agg(
        F.collect_set("line").alias("dropped")
    )


def drop_recurring_lines(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", documents: int = 5
) -> DataFrame:
    """Remove lines with a template that ``documents`` different documents hold.

    Adds ``n_lines`` and ``n_dropped``; columns of these names are replaced.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    rows = df.select(key.alias("row_key"), F.col(text).alias("text"))
    dropped = recurring_lines(rows, documents)
    parts = F.col("__parts")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("__dropped"))
    cut = F.array_join(F.transform(kept, lambda n: parts[n]), "\n")
    marked = df.drop("n_lines", "n_dropped").withColumn("__key", key)
    joined = marked.join(dropped.toDF("__key", "__dropped").hint("merge"), "__key", "left")
    # A column of its own, so that a text is split once and not for each line.
    return (
        joined.withColumn("__parts", F.split(F.col(text), "\n"))
        .withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.size(parts)))
        .withColumn("n_dropped", F.greatest(F.coalesce(F.size("__dropped"), F.lit(0)), F.lit(0)))
        .withColumn(text, F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(cut))
        .drop("__key", "__dropped", "__parts")
    )


def documents_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(documents).select("doc_id", "n_lines", "n_dropped", "text")
