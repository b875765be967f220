"""Streams count files however old they are, and skip what an interrupted batch left."""

from __future__ import annotations

import os

from tests.compare import line_frame
from weft.streaming import jobs as S


def _deliver(spark, landing, name: str, line: str, age_days: int) -> None:
    staged = landing.parent / name
    line_frame(spark, [line]).coalesce(1).write.parquet(str(staged))
    file = next(staged.glob("part-*.parquet"))
    os.utime(file, (1_700_000_000 - 86_400 * age_days,) * 2)
    file.rename(landing / f"{name}.parquet")


def test_a_file_two_years_older_arrives_late(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    landing.mkdir()
    for name, age in (("new", 0), ("old", 800)):
        _deliver(spark, landing, name, f"word {name}", age)
        S.await_all(S.start_word_count_stream(spark, str(landing), state, str(tmp_path / "checkpoint")))
    want = {"word": 2, "new": 1, "old": 1}
    assert {r.token: r.n for r in S.current_counts(spark, state).collect()} == want
    assert S.compact_counts(spark, state) == S.compact_counts(spark, state) is not None
    assert {r.token: r.n for r in S.current_counts(spark, state).collect()} == want
    # An interrupted batch, made up for the test: rows without the marker of a finished write.
    spark.createDataFrame([("word", 99)], "token string, n bigint").write.parquet(f"{state}/deltas/batch=7")
    os.remove(f"{state}/deltas/batch=7/_SUCCESS")
    assert {r.token: r.n for r in S.current_counts(spark, state).collect()} == want
