"""Substring search through the index against a search of every line."""

from __future__ import annotations

import random

import pytest

from tests.compare import line_frame
from weft.jobs.text import index_text, search_text
from weft.session import new_output_dir


def _stored(spark, lines: list[str], part_lines: int) -> str:
    data, out = new_output_dir(spark, "search-input"), new_output_dir(spark, "search-test")
    line_frame(spark, lines).write.parquet(f"{data}/text_lines.parquet")
    index_text(spark, data, out, part_lines)
    return out


def test_search_equals_a_full_scan(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choice("ab .🎵é\\EQ*") for _ in range(rng.choice([0, 1, 2, 3, 9, 40]))) for _ in range(400)]
    lines += ["ab" * 30_000 + "b.b", "zen zen zen", "zen zen zen", "ﬁ"]
    terms = ["a", "🎵", "ab", "\\E", "ab.", "aba", "b.b", ".*", "é🎵a", "zen zen", "fi", "a b ", "nowhere", "Q*\\"]
    want = set()
    for i, line in enumerate(lines):
        for term in terms:
            starts = [p for p in range(len(line)) if line.startswith(term, p)]
            if starts:
                want.add((term, i, "f.txt", starts[0] + 1, len(starts)))
    rows = [tuple(r) for r in search_text(spark, _stored(spark, lines, 50), terms).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_only_parts_with_candidates_are_read(spark):
    out = _stored(spark, ["plain words"] * 200 + ["a needle"], 50)
    found = search_text(spark, out, ["needle"])
    assert [(r["line_id"], r["pos"]) for r in found.collect()] == [(200, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan and "PushedFilters: [In(piece" in plan


def test_empty_terms_and_tables(spark):
    out = _stored(spark, [], 50)
    assert search_text(spark, out, ["a"]).count() == 0
    with pytest.raises(ValueError):
        search_text(spark, out, [""])
