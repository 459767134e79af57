"""Byte-level BPE encoding and decoding of document texts.

Texts are cut by the split pattern of the vocabulary; every piece that is not
itself a token is merged pair by pair.  Pieces are merged many at a time: the
distinct pieces of a slice of texts go into padded matrices of similar length,
each round merges the leftmost lowest-ranked pair of every row, and the rows
are compacted by the one place that the merge frees.  Pair ranks come from a
hash table held in numpy arrays.

Edge cases: a null or empty text has no tokens.  Strings that look like
special tokens are encoded as ordinary text.  A null in the token column
decodes to nothing.  An existing column with the name of a result column is
replaced; repeated rows each keep their own result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from smokesignal.llm.textbuffer import (
    Words,
    hash_words,
    ragged_indices,
    text_bytes,
    text_slices,
)

#: Split pattern of the byte-level rank files; each match is encoded by itself.
#: ``split_pieces`` finds its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

_NO_RANK = np.int32(2**31 - 1)
_SLOT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Pieces longer than this are merged one by one, all equal pairs in a round.
_LONG_PIECE = 256
#: Matrix cells merged at once, and distinct pieces a worker remembers.
_MATRIX_CELLS = 1 << 19
_REMEMBERED = 300_000


class PairRanks:
    """Hash table from a pair of token ids to the id of their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys = np.array([p[0] for p in pairs], np.int64)
        merged = np.array([p[1] for p in pairs], np.int32)
        self.bits = max(4, int(len(pairs) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NO_RANK, np.int32)
        slots, pending = self._slots(keys), np.arange(len(keys))
        while len(pending):
            free = pending[self.keys[slots[pending]] < 0]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.merged[slots[placed]] = keys[placed], merged[placed]
            pending = np.setdiff1d(pending, placed, assume_unique=True)
            slots[pending] = (slots[pending] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SLOT_FACTOR) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of every pair; a pair with a padded side or no token has no rank."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self.keys[slots]
        result = np.where(found == keys, self.merged[slots], _NO_RANK)
        open_rows = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while len(open_rows):
            slots[open_rows] = (slots[open_rows] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_rows]]
            hit = found == keys[open_rows]
            result[open_rows[hit]] = self.merged[slots[open_rows[hit]]]
            open_rows = open_rows[~hit & (found >= 0)]
        return result


class BytePairCodec:
    """Encodes and decodes with one vocabulary of byte-string ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.kinds = character_kinds()
        self.pairs = PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.memory: PieceMemory | None = None

    def merge_pieces(self, pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive pieces of bytes: their token ids, and the tokens of each."""
        data = self.byte_ids[pieces]
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        counts = np.zeros(len(lengths), np.int64)
        place = 0
        while place < len(order):
            shortest = int(lengths[order[place]])
            if shortest > _LONG_PIECE:
                row = order[place]
                span = slice(starts[row], starts[row] + lengths[row])
                tokens = self._merge_long(data[span].copy())
                data[span][: len(tokens)], counts[row] = tokens, len(tokens)
                place += 1
                continue
            widest = min(shortest + max(1, shortest // 4), _LONG_PIECE)
            end = int(np.searchsorted(lengths, widest, side="right", sorter=order))
            end = min(end, place + max(1, _MATRIX_CELLS // widest))
            rows = order[place:end]
            self._merge_bucket(data, starts[rows], lengths[rows], rows, counts)
            place = end
        return data[ragged_indices(starts, counts)], counts

    def _merge_bucket(self, data, starts, lengths, rows, counts) -> None:
        """Merge pieces of similar length; results replace the pieces' bytes in ``data``."""
        width = int(lengths.max())
        columns = np.arange(width)
        inside = columns < lengths[:, None]
        tokens = np.full((len(starts), width), -1, np.int32)
        tokens[inside] = data[(starts[:, None] + columns)[inside]]
        ranks = np.full((len(starts), width), _NO_RANK, np.int32)
        if width > 1:
            flat = self.pairs.lookup(tokens[:, :-1].ravel(), tokens[:, 1:].ravel())
            ranks[:, :-1] = flat.reshape(len(starts), width - 1)
        sizes = lengths.copy()
        while len(tokens):
            at = ranks.argmin(axis=1)
            line = np.arange(len(tokens))
            best = ranks[line, at]
            done = best == _NO_RANK
            if done.any():
                ended = tokens[done]
                kept = np.arange(ended.shape[1]) < sizes[done][:, None]
                data[ragged_indices(starts[done], sizes[done])] = ended[kept]
                counts[rows[done]] = sizes[done]
                live = ~done
                tokens, ranks, sizes = tokens[live], ranks[live], sizes[live]
                starts, rows, at, best = starts[live], rows[live], at[live], best[live]
                line = np.arange(len(tokens))
                if not len(tokens):
                    break
            tokens[line, at] = best
            stay = np.ones(tokens.shape, bool)
            stay[line, at + 1] = False
            shape = (len(tokens), tokens.shape[1] - 1)
            tokens, ranks = tokens[stay].reshape(shape), ranks[stay].reshape(shape)
            sizes = sizes - 1
            after = np.where(at + 1 < shape[1], tokens[line, np.minimum(at + 1, shape[1] - 1)], -1)
            ranks[line, at] = self.pairs.lookup(best, after)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.pairs.lookup(
                tokens[inner, at[inner] - 1], best[inner]
            )

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one long piece, taking all equal lowest pairs of a round together.

        That equals merging them one after the other from the left unless a
        merge makes a pair of a still lower rank; then only the leftmost
        pair is merged in this round.
        """
        ranks = self.pairs.lookup(tokens[:-1], tokens[1:])
        while len(ranks) and (best := ranks.min()) != _NO_RANK:
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            nth_in_run = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[nth_in_run % 2 == 0]
            merged, new_ranks, lowest = self._merge_at(tokens, ranks, at, best)
            if lowest < best and len(at) > 1:
                merged, new_ranks, _ = self._merge_at(tokens, ranks, at[:1], best)
            tokens, ranks = merged, new_ranks
        return tokens

    def _merge_at(self, tokens, ranks, at, best):
        stay = np.ones(len(tokens), bool)
        stay[at + 1] = False
        changed = tokens.copy()
        changed[at] = best
        changed = changed[stay]
        at = at - np.arange(len(at))
        new_ranks = np.append(ranks, _NO_RANK)[stay][:-1]
        touched = np.unique(np.concatenate([at - 1, at]))
        touched = touched[(touched >= 0) & (touched < len(changed) - 1)]
        new_ranks[touched] = self.pairs.lookup(changed[touched], changed[touched + 1])
        lowest = new_ranks[touched].min() if len(touched) else _NO_RANK
        return changed, new_ranks, lowest

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each."""
        if self.memory is None or len(self.memory.hashes) > _REMEMBERED:
            self.memory = self._vocabulary_memory()
        pieces = split_pieces(data, offsets, self.kinds)
        distinct, first, number = np.unique(
            hash_words(data, pieces), return_index=True, return_inverse=True
        )
        place, known = self.memory.find(distinct)
        if not known.all():
            new = first[~known]
            lengths = pieces.end[new] - pieces.start[new]
            tokens, counts = self.merge_pieces(
                data[ragged_indices(pieces.start[new], lengths)], lengths
            )
            self.memory.add(distinct[~known], tokens, counts)
            place, _ = self.memory.find(distinct)
        starts, counts = self.memory.starts[place][number], self.memory.counts[place][number]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.memory.tokens[ragged_indices(starts, counts)], np.diff(ends[pieces.first])

    def _vocabulary_memory(self) -> PieceMemory:
        """A piece that is a token itself needs no merging: every token is known at first."""
        ends = self.token_starts + self.token_lengths
        spans = Words(self.token_starts, ends, np.zeros(1, np.int64))
        memory = PieceMemory()
        used = np.flatnonzero(self.token_lengths)
        hashes = hash_words(self.token_bytes, spans)[used]
        order = np.argsort(hashes)
        memory.add(hashes[order], used[order].astype(np.int32), np.ones(len(used), np.int64))
        return memory

    def decode_tokens(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens in a row, and the length of each token."""
        lengths = self.token_lengths[tokens]
        return self.token_bytes[ragged_indices(self.token_starts[tokens], lengths)], lengths


class PieceMemory:
    """Tokens of the distinct pieces that a worker has seen, by 64-bit piece hash."""

    def __init__(self):
        self.hashes = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.tokens = np.empty(0, np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.hashes, hashes)
        place = np.minimum(place, len(self.hashes) - 1)
        return place, self.hashes[place] == hashes

    def add(self, hashes: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Add pieces with ascending hashes, none of them known yet."""
        starts = np.cumsum(counts) - counts + len(self.tokens)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)
        self.tokens = np.concatenate([self.tokens, tokens])


_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def character_kinds() -> np.ndarray:
    """White space, letter, number or other for every code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(low, high)))
        for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for match in regex.finditer(pattern, characters):
                kinds[low + match.start() : low + match.end()] = kind
    return kinds


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Code point of every character of valid UTF-8 that starts at ``lead``."""
    points = data[lead].astype(np.int32)
    if len(lead) == len(data):
        return points
    width = np.diff(lead, append=len(data))
    for size, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        wide = np.flatnonzero(width == size)
        value = points[wide] & mask
        for place in range(1, size):
            value = (value << 6) | (data[lead[wide] + place] & 0x3F)
        points[wide] = value
    return points


def split_pieces(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Words:
    """Byte spans of the matches of ``SPLIT_PATTERN`` in every text.

    A piece is a run of letters, numbers or other characters with one space
    before it, or white space.  Of white space before a run, the last
    character is a piece of its own unless it is the space that joins the run.
    An apostrophe that starts a piece takes a contraction's letters with it.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    count = len(lead)
    points = np.full(count + 4, -1, np.int32)
    points[:count] = _code_points(data, lead)
    kind = np.full(count + 4, 255, np.uint8)
    kind[:count] = kinds[points[:count]]
    fresh = np.zeros(count + 4, bool)
    fresh[np.searchsorted(lead, offsets)] = True
    starts = fresh.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    after_space = np.zeros(count + 4, bool)
    after_space[1:] = (kind[:-1] == _SPACE) & ~fresh[1:]
    run = np.flatnonzero(starts[:count] & (kind[:count] != _SPACE))
    spaced = run[after_space[run]]
    starts[spaced - 1] = True
    joined = spaced[points[spaced - 1] == 32]
    starts[joined] = False
    quote = run[(points[run] == 39) & (kind[run + 1] == _LETTER) & ~fresh[run + 1] & starts[run]]
    second, third = points[quote + 1], np.where(fresh[quote + 2], -1, points[quote + 2])
    one = quote[np.isin(second, [ord(c) for c in "stmd"])]
    two = quote[
        ((third == ord("e")) & np.isin(second, [ord("r"), ord("v")]))
        | ((third == ord("l")) & (second == ord("l")))
    ]
    starts[one + 1] = starts[two + 1] = False
    starts[one + 2] = starts[two + 3] = True
    start = lead[np.flatnonzero(starts[:count])]
    return Words(start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, offsets))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, lines))}


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column of the consecutive parts of ``data``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _with_binary(df: DataFrame, name: str) -> StructType:
    return StructType([*df.schema.fields, StructField(name, BinaryType())])


def encode(
    df: DataFrame, codec: BytePairCodec, text: str = "text", tokens: str = "tokens"
) -> DataFrame:
    """Add the token ids of every text as packed little-endian 32-bit integers.

    The vocabulary goes to the executors as a broadcast; its size does not
    depend on the data.
    """
    df = df.drop(tokens) if tokens != text else df
    shared = df.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            ids, counts = shared.value.encode_texts(*text_bytes(part.column(text)))
            packed = _binary(ids.astype("<u4").view(np.uint8), counts * 4)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, packed], names=[*part.schema.names, tokens]
            )

    return df.mapInArrow(run, _with_binary(df, tokens))


def decode(
    df: DataFrame, codec: BytePairCodec, tokens: str = "tokens", decoded: str = "decoded"
) -> DataFrame:
    """Add the UTF-8 bytes that every row's packed token ids stand for."""
    df = df.drop(decoded)
    shared = df.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, tokens):
            packed = [p or b"" for p in part.column(tokens).to_pylist()]
            ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
            data, lengths = shared.value.decode_tokens(ids)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            borders = ends[np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, _binary(data, np.diff(borders))],
                names=[*part.schema.names, decoded],
            )

    return df.mapInArrow(run, _with_binary(df, decoded))


def token_digests(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Per document: its token count, and digests of its tokens and of their decoding.

    ``tokenizer_dir`` holds the rank file; it defaults to the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = BytePairCodec(read_ranks(os.path.join(folder, RANK_FILE)))
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, codec).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        "tokens",
    )
    return decode(encoded, codec).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
