"""Near-duplicate texts by SimHash fingerprints, found through a byte-position inverted index.

A text's 64-bit fingerprint takes, bit by bit, the majority over the hashes of its word shingles.
Two fingerprints that differ in at most ``max_bits`` bits agree in at least ``8 - max_bits`` of
their 8 bytes. Postings of a single positional byte would hold a 256th of all fingerprints each,
so a posting is three bytes at fixed positions: 20 choices of positions suffice for any two
fingerprints that agree in four bytes to meet. Fingerprints that meet are compared: their equal
positional bytes are counted, pairs with the guaranteed number are kept, and the bit distance
decides. Equal fingerprints are one entry of the index, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.cells import busy_postings, complete_cells, in_cells, lowest_linked
from weft.llm.common import staged, utf8_batches
from weft.llm.components import connected_components

HASH_SEED = 42
SHARED_BYTES = 4


def byte_triples() -> list[tuple[int, int, int]]:
    """Triples of the positions 0 to 7 such that any four positions contain one.

    The positions form three groups in a ring; a triple lies in one group, or has two positions in
    a group and one in the next.
    """
    group = (0, 0, 0, 1, 1, 1, 2, 2)

    def taken(triple: tuple[int, ...]) -> bool:
        counts = [[group[p] for p in triple].count(g) for g in range(3)]
        return 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(8), 3) if taken(t)]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: A-Z lower-cased, words parted by ASCII white space, shingles
    joined by single spaces and hashed by XXH64. Too few words make one shingle; none give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED)
              for a, b in zip(starts[:len(words) - span].tolist(), ends[span:].tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    table = np.array(hashes, dtype="<u8")
    for i in range(0, len(table), 65536):
        ones += np.unpackbits(table[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit number) of every row's whole text; a null text is empty."""
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("__text"))
    schema = T.StructType([rows.schema.fields[0], T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in utf8_batches(batches, "__text"):
            ends = offsets.tolist()
            prints = np.array([fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(ends, ends[1:])],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=[f.name for f in schema.fields])

    return rows.mapInArrow(compute, schema)


def _link_cells(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the fingerprints of each cell as all its close pairs would."""
    for table, starts in complete_cells(batches):
        prints = table.column("member").to_numpy()
        left, right = [], []
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            own = prints[a:b]
            differ = own[:, None] ^ own[None, :]
            shared = (differ.view(np.uint8).reshape(b - a, b - a, 8) == 0).sum(axis=2, dtype=np.uint8)
            linked = shared >= 8 - max_bits
            # The distance is measured only where enough bytes are equal. Of a signed number numpy
            # would count the bits of its absolute value.
            linked[linked] = np.bitwise_count(differ[linked].view(np.uint64)) <= max_bits
            first = lowest_linked(linked)
            moved = first != np.arange(b - a)
            left.append(own[moved])
            right.append(own[first[moved]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b``: links between the distinct ``fingerprint`` values of a table, enough to connect
    all that are joined by a chain of pairs at most ``max_bits`` apart."""
    if not 0 <= max_bits <= 8 - SHARED_BYTES:
        raise ValueError("the index finds pairs that differ in at most 4 bits")
    byte = lambda p: F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))
    postings = [((byte(a) * 256 + byte(b)) * 256 + byte(c) + F.lit(i << 24)).cast("int")
                for i, (a, b, c) in enumerate(byte_triples())]
    index = distinct.select(F.explode(F.array(*postings)).alias("posting"), F.col("fingerprint").alias("member"))
    return in_cells(busy_postings(index)).mapInArrow(lambda batches: _link_cells(batches, max_bits), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``id, fingerprint, component_id`` for every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest id reachable over links. Null and empty texts have fingerprint 0 and are linked
    like any other. Repeated rows give repeated results, an empty table an empty one, and other
    columns are not read.
    """
    prints = staged(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    groups = staged(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    root: Column = F.coalesce("component", "fingerprint")
    placed = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", root.alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(id_column, "fingerprint", "component_id")
