"""Packing: the cheapest cuts by brute force, and tokens that come back whole."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import numpy as np
import pytest

from tests.llm.rows import documents, no_documents
from weft.llm.packing import SEQUENCE_COST, Encoder, choose_cuts, pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def _price(window: int, longest: int) -> int:
    """The padding of a window, none at a power of two, and the price of a sequence."""
    return SEQUENCE_COST + (0 if window & (window - 1) == 0 else longest - window)


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        gaps = [rng.randint(1, 7) for _ in range(rng.randint(1, 25))]
        places, prices = np.cumsum(gaps), np.array([rng.choice([0, 1, 5]) for _ in gaps])
        at, best = [0, *places.tolist()], [0.0]
        for i in range(1, len(at)):
            best.append(min(best[j] + _price(at[i] - at[j], 30) + prices[i - 1] for j in range(i) if at[i] - at[j] <= 30))
        cuts = choose_cuts(places, prices, 30)
        price = dict(zip(places.tolist(), prices.tolist()))
        assert max(np.diff([0, *cuts])) <= 30 and cuts[-1] == places[-1]
        assert sum(_price(int(d), 30) for d in np.diff([0, *cuts])) + sum(price[c] for c in cuts) == best[-1]


@needs_vocabulary
def test_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = Encoder(file.read())
    rng = random.Random(2)
    pieces = ["a", "don't", "word", " ", "  ", "\n", "\t", ".", "é", "12", " ", "　", "<|endoftext|>", "漢字", "🙂", "\x1f", "\x85"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert encoder.encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


@needs_vocabulary
def test_pieces_cover_every_document(spark):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    docs = documents(spark).repartition(2)
    rows = pack_documents(docs, ranks, length=64).collect()
    with open(ranks, "rb") as file:
        encoder = Encoder(file.read())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = {i: encoder.encode(t) + b"\0\0\0\0" for i, t in texts.items()}
    assert sum(r["length"] for r in rows) == sum(len(ids[r["doc_id"]]) // 4 for r in docs.select("doc_id").collect())
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"]:4 * (r["start"] + r["length"])]
        assert zlib.crc32(part) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]]) // 4
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert pack_documents(no_documents(spark), ranks).count() == 0


@needs_vocabulary
def test_padding_does_not_depend_on_the_number_of_tasks(spark):
    rng = random.Random(3)
    # Texts made up for the test.
    texts = [(i, " ".join(rng.choice(["tree", "river", "stone."]) for _ in range(rng.randint(5, 70)))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    padding = []
    for tasks in (1, 100):
        pieces = pack_documents(docs.repartition(tasks), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), length=256)
        filled = [r["sum(length)"] for r in pieces.groupBy("sequence_id").sum("length").collect()]
        padding.append(sum(_price(n, 256) - SEQUENCE_COST for n in filled) / sum(filled))
    assert max(padding) < 0.06
