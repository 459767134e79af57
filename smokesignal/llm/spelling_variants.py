"""Spelling variants: words one edit apart, grouped under the more frequent form.

Every word is a path down a tree of word beginnings and, read backwards, down a
tree of word endings.  Once the nodes of both trees are numbered, a pair
(beginning, ending) is two integers that stand for a word with a gap.  Two words
differ by one replaced character exactly if they share a pair that skips one
position, and by one inserted character if the skipping pair of the longer word
is a pair without a gap of the shorter.  An equal join on these pairs finds all
neighbours and nothing else.  A pair has at most as many words as the alphabet
has letters, so no group grows with the table.

Edge cases: null and empty texts have no words; a word's repeated letters count
as one neighbour however they are deleted; equally frequent forms go by
code-point order; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smokesignal.llm.borders import by_range, common_prefix, in_ranges, shared_prefixes
from smokesignal.llm.textbuffer import text_slices
from smokesignal.session import discard, materialize

#: A word: letters of the Latin alphabet with and without marks.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_PAIRS = "id long, n long, prefix long, suffix long, kind byte"
_WHOLE, _SKIPS, _SKIPS_FIRST = 0, 1, 2


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: occurrences of every word, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            words = Counter()
            for value in piece.column("text").to_pylist():
                # Bytes have only A-Z to lower.
                words.update(WORD.findall((value or "").encode().lower().decode()))
            yield pa.RecordBatch.from_pydict(
                {"word": pa.array(words, pa.string()), "n": pa.array(words.values(), pa.int64())}
            )

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _border_numbers(shared: dict[int, tuple[str, str]]) -> dict[int, tuple]:
    """Numbers from 1 on for the nodes that several ranges share, per range and side."""
    numbers: list[int] = []
    count, before, sides = 0, "", {}
    for part, (left, right) in shared.items():
        left_numbers = numbers
        kept = common_prefix(before, right)
        numbers = numbers[:kept] + list(range(count + 1, count + 1 + len(right) - kept))
        count += len(right) - kept
        sides[part] = (left, left_numbers, right, numbers)
        before = right
    return sides


def number_nodes(words: DataFrame, key: str) -> DataFrame:
    """The words with ``place``, their number in sorted order, and ``nodes``.

    ``nodes`` holds one integer for each beginning of the word, from the empty
    one to the whole word; equal beginnings have equal integers everywhere.
    """
    ranges = in_ranges(words, key)
    sides = _border_numbers(shared_prefixes(ranges, key))
    kept_fields = [f for f in ranges.schema if f.name != "part"]
    names = [*(f.name for f in kept_fields), "place", "nodes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            places, nodes = [], []
            rows = zip(batch.column("part").to_pylist(), batch.column(key).to_pylist(), strict=True)
            for at, word in rows:
                if at != part:
                    before, path, right, right_numbers = sides[at]
                    part, made, place, base = at, 0, 0, (at + 1) << 40
                kept = common_prefix(before, word)
                known = common_prefix(right, word)
                path = path[:kept] + right_numbers[kept:known]
                fresh = len(word) - len(path)
                path += range(base + made, base + made + fresh)
                before, made, place = word, made + fresh, place + 1
                places.append(base + place)
                nodes.append([0, *path])
            numbers = [pa.array(places, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))]
            kept_columns = batch.drop_columns(["part"]).columns
            yield pa.RecordBatch.from_arrays([*kept_columns, *numbers], names=names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept_fields)
    numbered = materialize(
        by_range(ranges, key).mapInArrow(run, f"{fields}, place long, nodes array<long>")
    )
    discard(ranges)
    return numbered


def _node_pairs(words: DataFrame) -> DataFrame:
    """Every word's pairs of nodes, around each position and between positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], [], []]
            for row in batch.to_pylist():
                word, starts, ends = row["word"], row["starts"], row["ends"][::-1]
                size = len(word)
                # Deleting any letter of a run gives the same word: the first one stands for all.
                kinds = [_SKIPS_FIRST, *(
                    _SKIPS if a == b else _SKIPS_FIRST for a, b in zip(word, word[1:])
                )]
                columns[0] += [row["id"]] * (2 * size + 1)
                columns[1] += [row["n"]] * (2 * size + 1)
                columns[2] += starts + starts[:-1]
                columns[3] += ends + ends[1:]
                columns[4] += [_WHOLE] * (size + 1) + kinds
            arrays = [pa.array(np.array(c, np.int64)) for c in columns[:4]]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(np.array(columns[4], np.int8))],
                names=["id", "n", "prefix", "suffix", "kind"],
            )

    return words.select("id", "n", "word", "starts", "ends").mapInArrow(run, _PAIRS)


def _nearest(words: DataFrame) -> DataFrame:
    """``(id, n_near, best)``: number of neighbours, and the most frequent one.

    ``best`` may be the word itself, where no neighbour is more frequent.
    """
    pair = Window.partitionBy("prefix", "suffix")
    kind, rated = F.col("kind"), F.struct("n", (-F.col("id")).alias("order"))

    def of(condition):
        return (
            F.count(F.when(condition, 1)).over(pair),
            F.max(F.when(condition, rated)).over(pair),
        )

    wholes, best_whole = of(kind == _WHOLE)
    skips, best_skip = of(kind != _WHOLE)
    firsts, best_first = of(kind == _SKIPS_FIRST)
    near = (
        F.when(kind == _WHOLE, firsts)
        .when(kind == _SKIPS, skips - 1)
        .otherwise(skips - 1 + wholes)
    )
    best = (
        F.when(kind == _WHOLE, best_first)
        .when(kind == _SKIPS, best_skip)
        .otherwise(F.greatest(best_skip, best_whole))
    )
    found = _node_pairs(words).select("id", near.alias("near"), best.alias("best"))
    return (
        found.where("near > 0")
        .groupBy("id")
        .agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(id, root_id)``: where following the forms from each word ends.

    A form is several times as frequent as its word, so chains are short; each
    turn doubles the steps taken.
    """
    roots = materialize(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        ahead = roots.toDF("root_id", "next_id")
        moved = materialize(
            roots.join(ahead, "root_id", "left").select(
                "id", F.coalesce("next_id", "root_id").alias("root_id"), "next_id"
            )
        )
        discard(roots)
        if moved.where("next_id is not null").isEmpty():
            return moved.select("id", "root_id")
        roots = materialize(moved.select("id", "root_id"))
        discard(moved)


def spelling_variants(
    docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent enough word.

    Words have at least ``shortest`` characters and ``least`` occurrences
    (``n``).  ``n_near`` counts the words one edit away.  ``form`` is the most
    frequent of them if it occurs at least ``ratio`` times as often, else null;
    ``root`` is the last form reached from the word.
    """
    counted = count_words(docs, text).where((F.length("word") >= shortest) & (F.col("n") >= least))
    begun = number_nodes(counted, "word").withColumnsRenamed({"place": "id", "nodes": "starts"})
    ended = number_nodes(begun.select("id", F.reverse("word").alias("drow")), "drow")
    words = begun.join(ended.select("id", F.col("nodes").alias("ends")), "id")
    rated = materialize(
        begun.select("id", "word", "n")
        .join(_nearest(words), "id", "left")
        .withColumn("is_form", F.col("best.n") >= F.col("n") * ratio)
        .select(
            "id",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("is_form"), -F.col("best.order")).alias("form_id"),
            F.when(F.col("is_form"), F.col("best.n")).alias("form_n"),
        )
    )
    roots = _last_forms(rated.where("form_id is not null"))
    names = rated.select("id", "word")
    return (
        rated.join(roots, "id", "left")
        .join(names.toDF("form_id", "form"), "form_id", "left")
        .join(names.toDF("root_id", "root"), "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
