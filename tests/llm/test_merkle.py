"""The manifest's hashes against a plain-Python tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weft.llm import merkle
from weft.llm.merkle import row_hash, verify_rows

SCHEMA = "id bigint, place string, value string, leaf string, root string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(hashes: list[str]) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def _leaf(row: tuple, value: str | None) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], value)))


def expected(rows: list[tuple], changed) -> list[tuple]:
    """Leaf, subroot, root, proof digest, folded root and verdict of every row, in plain Python."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[2])))
    trees = {name: _levels([_leaf(r, r[2]) for r in groups[name]]) for name in names}
    top, out = _levels([trees[name][-1][0] for name in names]), []
    for number, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            folded, proof = _leaf(row, changed(row)), ""
            for tree, at in ((trees[name], i), (top, number)):
                for level in tree[:-1]:
                    first = at - at % 3
                    before, after = "".join(level[first:at]), "".join(level[at + 1:first + 3])
                    folded, proof, at = _hash(before + folded + after), proof + before + after, at // 3
            out.append((row[0], trees[name][0][i], trees[name][-1][0], top[-1][0], _hash(proof), folded, folded == top[-1][0]))
    return out


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "NODES", 3 ** levels)
    rows = [(i, "big", f"text {i}\n") for i in range(100)] + [(i, f"s{i % 12}", "é" * (i % 5)) for i in range(100, 130)]
    rows += [(200, None, None), (201, "", ""), (None, "s1", "x"), (None, "s1", "y"), (7, "s2", "same"), (7, "s2", "same")]
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    now = F.replace(F.col("value"), F.lit("\n"), F.lit(""))
    hashed = lambda value: row_hash("id", "place", value)
    found = verify_rows(frame, "place", "id", hashed("value"), hashed(now))
    want = expected(rows, lambda r: r[2] and r[2].replace("\n", ""))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert sum(w[-1] for w in want) == len(rows) - 100
    assert verify_rows(frame.limit(0), "place", "id", hashed("value"), hashed("value")).count() == 0
