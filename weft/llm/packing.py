"""Packing tokenised documents into fixed-length training sequences, in stored order.

Sequences are windows over the stream of tokens. Where to cut is chosen by dynamic programming
over the allowed places: a document's end costs nothing, a sentence's end a little (it splits a
document), and any other place, offered only where nothing else comes within a sequence, a lot. The
plan minimises padding plus these penalties. A window whose length is a power of two needs no padding. The
best predecessor of a place is the minimum over the places one sequence length back, which a monotone
queue keeps at hand, or one exactly a power of two back.

Each task packs the documents it reads and keeps at most ``BLOCK_TOKENS`` tokens and one document
in memory: the last, unfinished sequence of a block moves on into the next block. What a task cannot
finish is packed in a second, small pass together with what the others left over, so padding doesn't
depend on how many tasks read the documents.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.common import staged

BLOCK_TOKENS = 1 << 20
KNOWN_PIECES = 400_000
SENTENCE_CUT = 4
FORCED_CUT = 256
# What one more sequence costs, so that free lengths don't cut the stream into crumbs.
SEQUENCE_COST = 24
# Sequences of the second pass are numbered from here; a task of the first one from its number times 2^40.
LEFTOVER_SEQUENCES = 1 << 62

#: Split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class _RunOfSpaces(Exception):
    """A text whose white space cannot be split at single spaces."""


class Encoder(dict):
    """Token ids of texts, as little-endian 32-bit bytes.

    Tokens never span a single space between two words, so a text is split there and the ids of
    each piece, which begins with that space, are looked up; pieces not yet known are encoded.
    Texts with longer runs of white space are encoded whole.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary,
                                           special_tokens={END_OF_TEXT: len(vocabulary)})
        self.cut_prices = np.full(len(vocabulary) + 1, -1, np.int64)
        for token, rank in vocabulary.items():
            if token.endswith((b".", b"!", b"?", b"\n")):
                self.cut_prices[rank] = SENTENCE_CUT

    def _ids(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _RunOfSpaces
        ids = self._ids(" " + piece)
        if len(self) < KNOWN_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *others = text.split(" ")
        try:
            return self._ids(first) + b"".join(map(self.__getitem__, others))
        except _RunOfSpaces:
            return self._ids(text)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def unpadded_windows(at: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """All pairs of places a power of two below ``length`` apart: the later ones, ascending, and the earlier."""
    ends, starts = [], []
    for power in range((length - 1).bit_length()):
        start = np.searchsorted(at, at - (1 << power))
        hit = np.flatnonzero(at[start] == at - (1 << power))
        ends.append(hit)
        starts.append(start[hit])
    order = np.argsort(np.concatenate(ends), kind="stable")
    return np.concatenate(ends)[order].tolist(), np.concatenate(starts)[order].tolist()


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts of a token stream: positions out of ``places`` (ascending, each at most
    ``length`` after the one before; the last one ends the stream), such that no window is longer
    than ``length`` and padding plus the penalties of the cuts and ``SEQUENCE_COST`` for each window is
    smallest."""
    at, cost = [0, *places.tolist()], [0, *(penalties + SEQUENCE_COST).tolist()]
    back, total = [0] * len(at), [0] * len(at)
    ends, starts = unpadded_windows(np.array(at), length)
    ends.append(len(at))
    pair = 0
    # Pairs of a place and its total plus its position, rising; the front is the minimum.
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][0]] < here - length:
            queue.popleft()
        back[i], best = queue[0]
        best += length - here
        while ends[pair] == i:
            if total[starts[pair]] < best:
                back[i], best = starts[pair], total[starts[pair]]
            pair += 1
        total[i] = best + cost[i]
        value = total[i] + here
        while queue and queue[-1][1] >= value:
            queue.pop()
        queue.append((i, value))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = back[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, cut_prices: np.ndarray, length: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and each place's penalty. ``cut_prices`` has the penalty of a
    cut after each token id, -1 where it is not allowed."""
    price = np.concatenate([[0], cut_prices[ids]])
    price[doc_ends] = 0
    price[-1] = 0
    places = np.flatnonzero(price >= 0)
    gaps = np.diff(places)
    for i in np.flatnonzero(gaps > length).tolist():
        price[np.arange(places[i] + length, places[i + 1], length)] = FORCED_CUT
    places = np.flatnonzero(price >= 0)[1:]
    return places, price[places]


class Packer:
    """Packs a stream of documents, or of what is left of them, into sequences numbered from ``sequence``."""

    def __init__(self, cut_prices: np.ndarray, length: int, sequence: int):
        self.cut_prices, self.length, self.sequence = cut_prices, length, sequence
        # Per document waiting to be packed: its row's id value, all its tokens, those packed before.
        self.waiting: list[tuple[object, int, int]] = []
        self.stream: list[bytes] = []
        self.tokens = 0

    def add(self, key: object, total: int, done: int, ids: bytes) -> None:
        self.waiting.append((key, total, done))
        self.stream.append(ids)
        self.tokens += len(ids) // 4

    def pack(self, last: bool) -> list[pa.Array]:
        """The columns of the pieces packed now. The last sequence stays in the stream unless it is the end."""
        data = b"".join(self.stream)
        ids = np.frombuffer(data, dtype="<u4")
        doc_ends = np.cumsum([total - done for _, total, done in self.waiting])
        cuts = choose_cuts(*cut_places(ids, doc_ends, self.cut_prices, self.length), self.length)
        if not last:
            cuts.pop()
        if not cuts:
            return []
        edges = np.union1d(doc_ends[doc_ends < cuts[-1]], cuts)
        starts = np.concatenate([[0], edges[:-1]])
        doc = np.searchsorted(doc_ends, starts, side="right")
        number = np.searchsorted(cuts, starts, side="right")
        doc_first = np.concatenate([[0], doc_ends[:-1]])[doc]
        done = np.array([w[2] for w in self.waiting])[doc]
        checks = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), edges.tolist(), strict=True)]
        columns = [
            pa.array([self.waiting[i][0] for i in doc.tolist()]),
            pa.array(starts - doc_first + done), pa.array(edges - starts), pa.array(checks, pa.int64()),
            pa.array(np.array([w[1] for w in self.waiting])[doc]), pa.array(number + self.sequence),
            pa.array(starts - np.concatenate([[0], cuts])[number])]
        self.sequence += len(cuts)
        packed = cuts[-1]
        first = int(np.searchsorted(doc_ends, packed, side="right"))
        rest = self.waiting[first:]
        if rest:
            key, total, before = rest[0]
            begun = packed - int(doc_ends[first - 1] if first else 0)
            rest[0] = (key, total, before + begun)
        self.waiting, self.stream, self.tokens = rest, [data[4 * packed:]], len(ids) - packed
        return columns

    def left_over(self) -> list[pa.Array]:
        """What is not packed yet, in the same columns, and its token ids."""
        data, at, rows = b"".join(self.stream), 0, []
        for place, (key, total, done) in enumerate(self.waiting):
            ids = data[at:at + 4 * (total - done)]
            rows.append((key, done, total - done, None, total, self.sequence, place, ids))
            at += len(ids)
        return [pa.array(column, kind) for column, kind in zip(zip(*rows), [None, *[pa.int64()] * 6, pa.binary()], strict=True)]


def _pack_texts(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(ranks)
    packer = Packer(encoder.cut_prices, length, TaskContext.get().partitionId() << 40)

    def packed() -> Iterator[pa.RecordBatch]:
        if columns := packer.pack(last=False):
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(columns[0]), pa.binary())], names=names)

    for batch in batches:
        keys, texts = batch.columns
        for key, text in zip(keys.to_pylist(), texts, strict=True):
            ids = encoder.encode(text.as_py() or "") + b"\0\0\0\0"
            packer.add(key, len(ids) // 4, 0, ids)
            if packer.tokens >= BLOCK_TOKENS:
                yield from packed()
    if packer.tokens:
        yield from packed()
        yield pa.RecordBatch.from_arrays(packer.left_over(), names=names)


def _pack_left_over(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    packer = Packer(_encoder(ranks).cut_prices, length, LEFTOVER_SEQUENCES + (TaskContext.get().partitionId() << 40))
    for batch in batches:
        key, start, _, _, total, _, _, ids = batch.columns
        for row in zip(*[column.to_pylist() for column in (key, total, start, ids)], strict=True):
            packer.add(*row)
        if packer.tokens >= BLOCK_TOKENS and (columns := packer.pack(last=False)):
            yield pa.RecordBatch.from_arrays(columns, names=names)
    if packer.tokens:
        yield pa.RecordBatch.from_arrays(packer.pack(last=True), names=names)


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece of a document: ``id, start`` (the document's tokens before it),
    ``length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every document is its token ids followed by id 0; a null or empty text is just that. Pieces
    of a sequence fill it without gaps from offset 0 and never exceed ``length``. ``ranks_path``
    names a byte-level vocabulary as rank lines (base64 token, rank), read on the driver. Repeated
    rows are packed each time, an empty table gives an empty result, other columns are not read.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    schema = T.StructType([rows.schema.fields[0], *[
        T.StructField(name, T.LongType())
        for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]])
    names = [f.name for f in schema.fields]
    with_ids = [*names, "__ids"]
    first = staged(rows.mapInArrow(lambda batches: _pack_texts(batches, ranks, length, with_ids),
                                   T.StructType([*schema.fields, T.StructField("__ids", T.BinaryType())])), "packed")
    # Less than one sequence a task, in the order of the tasks.
    left_over = first.where("__ids IS NOT NULL")
    tokens = left_over.agg(F.sum("length")).first()[0] or 0
    gathered = left_over.repartitionByRange(1 + tokens // BLOCK_TOKENS, "sequence_id").sortWithinPartitions("sequence_id", "offset")
    second = gathered.mapInArrow(lambda batches: _pack_left_over(batches, ranks, length, names), schema)
    return first.where("__ids IS NULL").drop("__ids").unionByName(second)
