"""Find benchmark passages in documents by latent semantic retrieval.

Documents are cut into overlapping passages.  A passage is a TF-IDF vector over
the telling words of the benchmark: those of each item that the fewest
passages hold, but some do.  A randomised singular value decomposition of all passages,
summed up over the cluster, gives latent directions of words that occur
together.  Passages near an item in the latent space are candidates, and a
candidate counts if it holds most of the item's words in order (the longest
common subsequence), or about half of them and the item's answer: its last
line or closing words.

A long item is searched part by part, each as long as a passage, and judged as
a whole.  Items with fewer than ``LEAST_WORDS`` words have no direction of their
own; they are found where a document holds exactly their words in a row.

Items are the stated query set.  They are taken in blocks of bounded size, so
what the executors receive is bounded; one block is searched per turn.

Edge cases: null and empty texts hold nothing, and items without words are never
found.
Repeated documents and items give repeated rows.  An empty table on either
side gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.llm.grouped import sorted_pieces
from smokesignal.llm.textbuffer import (
    find_words,
    hash_words,
    lower_ascii,
    text_bytes,
    text_slices,
)

PARTS_PER_BLOCK = 400
LEAST_WORDS = 8
#: Words between the starts of two passages; a passage is two steps long.
STEP = 48
PASSAGE = 2 * STEP
#: Telling words per item at most and at least; beyond the least, a word must be
#: in no more than this share of the passages.
TELLING_WORDS, LEAST_TELLING, COMMON = 12, 4, 0.02
#: Words whose numbers of passages differ by less than this power of two are equally rare.
RARITY_STEP = 3
#: Telling words that a passage must hold, and latent directions per part.
HELD_WORDS = 3
DIRECTIONS_PER_PART = 2
NEAR = 0.45
_ROWS_PER_MESSAGE = 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, letters A to Z lower-cased, and where each text starts."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    words = find_words(data, offsets)
    return hash_words(data, words), words.first


class Vocabulary:
    """Sorted word hashes with a weight each."""

    def __init__(self, words: np.ndarray, weights: np.ndarray | None = None):
        self.words, self.weights = words, weights

    def passages(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, step, word number and count of every known word of every passage."""
        if not len(self.words) or not len(hashes):
            return (np.empty(0, np.int64),) * 4
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == hashes)
        owner = np.searchsorted(first, known, side="right") - 1
        step = (known - first[owner]) // STEP
        # A word belongs to the passage of its step and to the one before.
        owner, word = np.concatenate([owner, owner]), np.concatenate([at[known]] * 2)
        step = np.concatenate([step, step - 1])
        inside = step >= 0
        owner, word, step = owner[inside], word[inside], step[inside]
        steps = int(step.max(initial=0)) + 1
        key, count = np.unique((owner * steps + step) * len(self.words) + word, return_counts=True)
        passage, word = np.divmod(key, len(self.words))
        return passage // steps, passage % steps, word, count

    def vectors(self, hashes: np.ndarray, first: np.ndarray):
        """Passages with enough known words: text, step, row borders, words, values."""
        owner, step, word, count = self.passages(hashes, first)
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (step[1:] != step[:-1])
        border = np.flatnonzero(new)
        size = np.diff(border, append=len(owner))
        enough = size >= HELD_WORDS
        keep = np.repeat(enough, size)
        border, size = border[enough], size[enough]
        value = (self.weights[word] * (1 + np.log(count)))[keep]
        start = np.cumsum(size) - size
        if len(start):
            value = value / np.repeat(np.sqrt(np.add.reduceat(value**2, start)), size)
        return owner[border], step[border], start, word[keep], value


def _parts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items cut into parts of one passage: where each part starts, and its item."""
    cuts, owner = [], []
    for item, (low, high) in enumerate(zip(first[:-1], first[1:], strict=True)):
        count = max(1, round((high - low) / PASSAGE))
        cuts += np.linspace(low, high, count, endpoint=False).astype(int).tolist()
        owner += [item] * count
    return np.array([*cuts, first[-1]], np.int64), np.array(owner, np.int64)


def _telling_words(rows: DataFrame, hashes: np.ndarray, first: np.ndarray) -> Vocabulary:
    """The words of each part of an item that the fewest passages hold, weighted by rarity."""
    every = Vocabulary(np.unique(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(every.words) + 1, np.int64)
        for part in text_slices(batches, "text"):
            words, starts = _hashed(part.column("text"))
            _, _, word, _ = every.passages(words, starts)
            total[:-1] += np.bincount(word, minlength=len(every.words))
            total[-1] += int(np.sum(np.diff(starts) // STEP + 1))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["word", "n"])

    counted = rows.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    spread = np.zeros(len(every.words) + 1)
    spread[table.column("word").to_numpy()] = table.column("n").to_numpy()
    number = np.searchsorted(every.words, hashes)
    chosen = []
    for low, high in zip(first[:-1], first[1:], strict=True):
        own = np.unique(number[low:high])
        # Words that no passage holds find nothing, and reworded copies lack some.
        own = own[spread[own] > 0] if spread[own].any() else own
        # An exact count would prefer words that only exact copies hold to those that reworded
        # copies hold too; words of about the same rarity are taken by their hash.
        rarity = np.log2(np.maximum(spread[own], 1)) // RARITY_STEP
        own = own[np.lexsort((every.words[own] * _FACTOR, rarity))[:TELLING_WORDS]]
        rare = spread[own] <= COMMON * spread[-1]
        chosen.append(own[rare | (np.arange(len(own)) < LEAST_TELLING)])
    kept = np.unique(np.concatenate(chosen)).astype(np.int64)
    return Vocabulary(every.words[kept], np.log((spread[-1] + 2) / (spread[kept] + 1)))


def _directions(rows: DataFrame, vocabulary: Vocabulary, width: int) -> np.ndarray:
    """Latent directions: right singular vectors of the matrix of all passages.

    One pass multiplies the matrix and its transpose with a random basis; each
    task sums its passages and the sums are added up by Spark in pieces.  The
    small decomposition that remains has the size of the vocabulary.
    """
    size = len(vocabulary.words)
    width = min(width, size)
    start, _ = np.linalg.qr(np.random.default_rng(11).standard_normal((size, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        for part in text_slices(batches, "text"):
            _, _, border, word, value = vocabulary.vectors(*_hashed(part.column("text")))
            if not len(border):
                continue
            rows = np.add.reduceat(start[word] * value[:, None], border)
            row = np.repeat(np.arange(len(border)), np.diff(border, append=len(word)))
            order = np.argsort(word, kind="stable")
            first = np.flatnonzero(np.diff(word[order], prepend=-1))
            total[word[order][first]] += np.add.reduceat(
                rows[row[order]] * value[order][:, None], first
            )
        for low in range(0, size, _ROWS_PER_MESSAGE):
            piece = total[low : low + _ROWS_PER_MESSAGE]
            if piece.any():
                yield pa.RecordBatch.from_pydict({"low": [low], "total": [piece.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, total = 0, None
        for fresh, piece in sorted_pieces(batches, ["low"]):
            if fresh and total is not None:
                yield pa.RecordBatch.from_pydict({"low": [low], "total": [total.tobytes()]})
            low, total = piece.column("low")[0].as_py(), 0 if fresh else total
            for value in piece.column("total").to_pylist():
                total = total + np.frombuffer(value)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"low": [low], "total": [total.tobytes()]})

    schema = "low long, total binary"
    sums = rows.mapInArrow(run, schema).repartition("low").sortWithinPartitions("low")
    product = np.zeros((size, width))
    for row in sums.mapInArrow(add, schema).toArrow().to_pylist():
        piece = np.frombuffer(row["total"]).reshape(-1, width)
        product[row["low"] : row["low"] + len(piece)] = piece
    product += start * (1e-6 * (1 + np.linalg.norm(product)))
    small = start.T @ product
    half = np.linalg.cholesky((small + small.T) / 2)
    left, _, _ = np.linalg.svd(np.linalg.solve(half, product.T).T, full_matrices=False)
    return left


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one machine step per text word."""
    places: dict[int, int] = {}
    for place, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << place
    full = (1 << len(item)) - 1
    open_places = full
    for word in text:
        hit = open_places & places.get(word, 0)
        open_places = ((open_places + hit) | (open_places - hit)) & full
    return len(item) - open_places.bit_count()


def _answers(texts: list[str], hashes: np.ndarray, first: np.ndarray) -> list[list[int]]:
    """The closing words of every item: its last line, at most five words."""
    return [
        hashes[max(low, high - min(5, len(text.strip().rpartition("\n")[2].split()) or 5)) : high].tolist()
        for text, low, high in zip(texts, first[:-1], first[1:], strict=True)
    ]


def _search(rows: DataFrame, items: pa.Table, share: float, half_share: float) -> DataFrame:
    """``(doc_id, item_id, overlap, answer_found)`` for one block of items."""
    texts = items.column("text").combine_chunks()
    ids = items.column("item_id").to_pylist()
    hashes, first = _hashed(texts)
    cuts, part_item = _parts(first)
    vocabulary = _telling_words(rows, hashes, cuts)
    directions = _directions(rows, vocabulary, DIRECTIONS_PER_PART * len(part_item))
    sequences = [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
    answers = _answers(texts.to_pylist(), hashes, first)
    latent = np.zeros((len(part_item), len(vocabulary.words)))
    for number, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        sequence = hashes[low:high]
        at = np.minimum(np.searchsorted(vocabulary.words, sequence), len(vocabulary.words) - 1)
        own = np.unique(at[vocabulary.words[at] == sequence])
        latent[number, own] = vocabulary.weights[own]
    latent = latent @ directions
    latent /= np.linalg.norm(latent, axis=1, keepdims=True) + 1e-12

    def judge(item: int, text: list[int]) -> tuple[float, bool]:
        sequence, answer = sequences[item], answers[item]
        overlap = common_words(sequence, text) / len(sequence)
        return overlap, common_words(answer, text) == len(answer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = _hashed(part.column("text"))
            owner, step, border, word, value = vocabulary.vectors(words, starts)
            if not len(border):
                continue
            near = np.add.reduceat(directions[word] * value[:, None], border)
            near /= np.linalg.norm(near, axis=1, keepdims=True) + 1e-12
            found: dict[tuple[int, int], tuple[float, bool]] = {}
            for low in range(0, len(near), 2048):
                for row, part_no in zip(*np.nonzero(near[low : low + 2048] @ latent.T >= NEAR), strict=True):
                    text, item = owner[low + row], part_item[part_no]
                    length = len(sequences[item])
                    if length > PASSAGE and found.get((int(text), int(item)), (0,))[0] >= share:
                        continue  # another part has found it
                    at = starts[text] + step[low + row] * STEP
                    begin = max(starts[text], at - length)
                    end = min(starts[text + 1], at + 2 * STEP + length)
                    verdict = judge(item, words[begin:end].tolist())
                    if verdict[0] >= share or (verdict[0] >= half_share and verdict[1]):
                        key = (int(text), int(item))
                        found[key] = max(found.get(key, verdict), verdict)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array([t for t, _ in found])),
                        pa.array([ids[i] for _, i in found], items.schema.field("item_id").type),
                        pa.array([v[0] for v in found.values()]),
                        pa.array([v[1] for v in found.values()]),
                    ],
                    names=["doc_id", "item_id", "overlap", "answer_found"],
                )

    return rows.mapInArrow(run, _schema(rows, items))


def _in_a_row(hashes: np.ndarray, length: int) -> np.ndarray:
    """One number for every ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for place in range(length):
        total = total * _FACTOR + hashes[place : place + count]
    return total


def _short_items(rows: DataFrame, items: pa.Table) -> DataFrame:
    """The short items whose words a document holds exactly, in a row."""
    hashes, first = _hashed(items.column("text").combine_chunks())
    lengths = np.diff(first)
    ids = items.column("item_id").combine_chunks()
    known = {}
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        keys = _in_a_row(hashes, length)[first[own]]
        order = np.argsort(keys, kind="stable")
        known[length] = keys[order], own[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = _hashed(part.column("text"))
            for length, (keys, own) in known.items():
                found = _in_a_row(words, length)
                low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
                at = np.flatnonzero(high > low)
                text = np.searchsorted(starts, at, side="right") - 1
                inside = at + length <= starts[text + 1]
                at, text = at[inside], text[inside]
                pairs = {
                    (t, item)
                    for t, a, b in zip(text.tolist(), low[at], high[at], strict=True)
                    for item in own[a:b].tolist()
                }
                if pairs:
                    texts, numbers = zip(*sorted(pairs), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array(texts)),
                            ids.take(pa.array(numbers)),
                            pa.array(np.ones(len(pairs))),
                            pa.array(np.ones(len(pairs), bool)),
                        ],
                        names=["doc_id", "item_id", "overlap", "answer_found"],
                    )

    return rows.mapInArrow(run, _schema(rows, items))


def _schema(rows: DataFrame, items: pa.Table) -> str:
    kind = rows.schema["doc_id"].dataType.simpleString()
    item_kind = "int" if pa.types.is_int32(items.schema.field("item_id").type) else "long"
    return f"doc_id {kind}, item_id {item_kind}, overlap double, answer_found boolean"


def benchmark_leaks(
    documents: DataFrame, items: DataFrame, share: float = 0.7, half_share: float = 0.5
) -> DataFrame:
    """Items of ``items`` (item_id, text) found in ``documents`` (doc_id, text).

    ``overlap`` is the share of the item's words found in order.
    """
    rows = documents.select("doc_id", "text").where("text is not null")
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^ \t-\r]+"), 0))
    counted = items.select("item_id", "text", words.alias("words")).where("words > 0")
    long_items = counted.where(F.col("words") >= LEAST_WORDS)
    parts = F.sum(F.greatest(F.lit(1), F.round(F.col("words") / PASSAGE)))
    blocks = -(-int(long_items.agg(F.coalesce(parts, F.lit(0))).first()[0]) // PARTS_PER_BLOCK)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    found = [
        _search(rows, taken, share, half_share)
        for number in range(blocks)
        if (taken := long_items.where(block == number).toArrow()).num_rows
    ]
    short = counted.where(F.col("words") < LEAST_WORDS).toArrow()
    if short.num_rows or not found:
        found.append(_short_items(rows, short))
    return reduce(DataFrame.union, found)


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or reworded."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return benchmark_leaks(documents, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
