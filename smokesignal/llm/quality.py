"""Quality classifier learned from preferences between documents.

Every pair of a good and a poor labelled document is a preference.  A linear
score is fitted so that the better document of a pair scores higher.  Its loss
is exponential in the difference of the scores (as in RankBoost), so that the sum
over all pairs is the product of a sum over the good documents and one over the
poor ones: every pair counts, at the cost of one pass over the documents.  The cut
is the quantile of the training scores that leaves as many documents below it as
are labelled poor.

Features describe the whole text: how words repeat, how long they are, and
which kinds of characters they hold.  Labels, language, source and id are
never features.

Edge cases: a null or empty text has the features of zero words and gets a
score like any other.  Null labels are ignored, and a document labelled twice
counts twice.  With labels of one class only, or none, every document scores
above the cut.  An existing column with the name of a result is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from smokesignal.llm.textbuffer import find_words, hash_words, mix, text_bytes, text_slices
from smokesignal.session import discard, materialize

FEATURES = (
    "log_words", "word_length", "long_words", "repeated_next", "repeated_words",
    "symbol_bytes", "upper_bytes", "digit_bytes", "symbol_words", "symbol_endings",
    "shouted_words", "words_per_line",
)


def _kinds() -> np.ndarray:
    """0 other, 1 symbol, 2 upper case, 3 digit, for every byte."""
    kinds = np.zeros(256, np.uint8)
    kinds[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?"]] = 1
    kinds[65:91], kinds[48:58] = 2, 3
    return kinds


_KINDS = _kinds()


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    rows = len(offsets) - 1
    words = find_words(data, offsets)
    owner, count = words.owner(), np.diff(words.first)
    length = words.end - words.start
    hashes = hash_words(data, words)
    kinds = _KINDS[data]
    sums = np.zeros((3, len(data) + 1), np.int64)
    for kind in (1, 2, 3):
        np.cumsum(kinds == kind, out=sums[kind - 1, 1:])
    in_text = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    in_word = sums[:, words.end] - sums[:, words.start]
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    _, first_seen = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)
    lines = np.add.reduceat(np.append(data == 10, False), offsets[:-1]) * (np.diff(offsets) > 0)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, rows) / np.maximum(count, 1)

    ending = kinds[words.end - 1] == 1 if len(hashes) else same
    return np.column_stack(
        [
            np.log1p(count),
            np.minimum(share(length), 50) / 10,
            share(length > 15),
            share(same),
            1 - np.bincount(owner[first_seen], minlength=rows) / np.maximum(count, 1),
            *in_text,
            share(in_word[0] == length),
            share(ending),
            share((in_word[1] >= 2) & (in_word[1] * 2 > length)),
            np.log1p(count / (lines + 1)),
        ]
    )


@dataclass
class QualityModel:
    """A linear score over standardised features; the cut is at zero.

    Features beyond the range of the labelled documents (``low`` to ``high``)
    count as its end, so one unusual value, such as the repeated words of a
    very long text, does not outweigh all others.
    """

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        inside = np.clip(features, self.low, self.high)
        return ((inside - self.low) / self.scale) @ self.weights - self.cut

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; one half is the cut."""
        return 1 / (1 + np.exp(-np.clip(self.margins(features), -30, 30)))


def _summed(rows: DataFrame, function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``function(quality, features)`` of every batch of labelled documents, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                found = function(batch.column("quality").to_numpy(), features)
                yield pa.RecordBatch.from_pydict({"found": [found.astype(float).tobytes()]})

    table = rows.select("quality", "features").mapInArrow(run, "found binary").toArrow()
    return np.array([np.frombuffer(value) for value in table["found"].to_pylist()])


def _pair_loss(rows: DataFrame, model: QualityModel, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Logarithm of the loss summed over all pairs, its slope and its curvature."""
    size = len(model.weights)

    def sums(quality: np.ndarray, features: np.ndarray) -> np.ndarray:
        inside = (features - model.low) / model.scale
        parts = []
        for label, sign in ((1, -1), (0, 1)):
            own = inside[quality == label]
            doubt = sign * (own @ model.weights)
            most = doubt.max(initial=-np.inf)
            share = np.exp(doubt - most)
            parts += [[most, share.sum()], share @ own, ((own * share[:, None]).T @ own).ravel()]
        return np.concatenate(parts)

    found = _summed(rows, sums).reshape(-1, 2, 2 + size + size * size)
    loss, slope = penalty / 2 * model.weights @ model.weights, penalty * model.weights
    curve = penalty * np.eye(size)
    for part, sign in ((found[:, 0], -1), (found[:, 1], 1)):
        most = part[:, 0].max()
        total = np.exp(part[:, 0] - most) @ part[:, 1:]
        mean = total[1 : size + 1] / total[0]
        loss += most + np.log(total[0])
        slope = slope + sign * mean
        curve = curve + total[size + 1 :].reshape(size, size) / total[0] - np.outer(mean, mean)
    return loss, slope, curve


def _cut(rows: DataFrame, model: QualityModel, below: int) -> float:
    """The margin with ``below`` of the labelled documents under it, amid its neighbours."""
    ends = _summed(rows, lambda _, f: np.array([model.margins(f).min(), model.margins(f).max()]))
    low, high = ends[:, 0].min() - 1e-9, ends[:, 1].max()
    under = 0
    for _ in range(4):
        edges = np.linspace(low, high, 1001)
        places = _summed(
            rows, lambda _, f, e=edges: np.bincount(np.searchsorted(e, model.margins(f)), minlength=1002)
        )
        reached = np.cumsum(places.sum(0)[1:-1])
        at = min(int(np.searchsorted(reached, below - under)), 999)
        under += int(reached[at - 1]) if at else 0
        low, high = edges[at], edges[at + 1]

    def neighbours(_, features: np.ndarray) -> np.ndarray:
        margins = model.margins(features)
        return np.array(
            [margins[margins <= high].max(initial=-np.inf), margins[margins > high].min(initial=np.inf)]
        )

    sides = _summed(rows, neighbours)
    return float((sides[:, 0].max() + sides[:, 1].min()) / 2)


def fit_preferences(rows: DataFrame, penalty: float = 0.3) -> QualityModel:
    """Fit the pairwise model by Newton steps on all pairs of labelled documents.

    ``rows`` has the quality (1 or 0) and the features of each.
    """
    zeros = np.zeros(len(FEATURES))

    def spread(quality: np.ndarray, features: np.ndarray) -> np.ndarray:
        good = np.count_nonzero(quality)
        counts = [good, len(quality) - good]
        return np.concatenate([counts, features.min(0), features.max(0), features.sum(0), (features**2).sum(0)])

    found = _summed(rows, spread)
    good, poor = found[:, :2].sum(0) if len(found) else (0, 0)
    if not good or not poor:
        return QualityModel(zeros, zeros, zeros + 1, zeros, -1.0)
    lows, highs, sums, squares = np.split(found[:, 2:], 4, axis=1)
    mean = sums.sum(0) / (good + poor)
    deviation = np.sqrt(np.maximum(squares.sum(0) / (good + poor) - mean**2, 0))
    model = QualityModel(lows.min(0), highs.max(0), deviation + 1e-6, zeros, 0.0)
    loss, slope, curve = _pair_loss(rows, model, penalty)
    step = np.linalg.solve(curve, -slope)
    for _ in range(40):
        tried = replace(model, weights=model.weights + step)
        new_loss, new_slope, new_curve = _pair_loss(rows, tried, penalty)
        if new_loss > loss:
            step = step / 4
        else:
            gain, model, loss = loss - new_loss, tried, new_loss
            step = np.linalg.solve(new_curve, -new_slope)
            if gain < 1e-4:
                break
    model.cut = _cut(rows, model, int(poor))
    return model


def add_features(df: DataFrame, text: str = "text", features: str = "features") -> DataFrame:
    """Add the feature array of every whole text."""
    df = df.drop(features) if features != text else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            rows = text_features(*text_bytes(part.column(text)))
            borders = np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)
            column = pa.ListArray.from_arrays(pa.array(borders), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, column], names=[*part.schema.names, features]
            )

    kind = StructField(features, ArrayType(DoubleType()))
    return df.mapInArrow(run, StructType([*df.schema.fields, kind]))


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all ``labels`` (doc_id, quality) of ``documents`` (doc_id, text)."""
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    features = add_features(documents.select("doc_id", "text")).select("doc_id", "features")
    rows = materialize(features.join(labels, "doc_id").select("quality", "features"))
    model = fit_preferences(rows)
    discard(rows)
    return model


def add_scores(
    df: DataFrame, model: QualityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add the quality score of every whole text; at least one half is good."""
    df = df.drop(score) if score != text else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            scores = model.scores(text_features(*text_bytes(part.column(text))))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(scores)], names=[*part.schema.names, score]
            )

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(score, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents kept out of the fit: remainder 1 of the id's CRC-32 modulo 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model fitted on the labels that are not held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
    scored = add_scores(documents, fit_quality(documents, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
