"""Play-log and music jobs: small exact cases, reference SQL, approximate bounds and the binary
split output."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_rows, line_frame
from weft.jobs import plays as jobs
from weft.plans import music as M
from weft.plans import music_sql as MS
from weft.plans import plays as P
from weft.plans import plays_sql as S
from weft.sinks.files import read_sequence_file, write_sequence_file

# Play-log lines made up for the test.
PLAYS = ["u1\tsong1 sing4 sing5", "u2\tsing5\tsing10", "sing9\tsing1 singer", "sing7 has no tab"]


def test_keyword_counts_exact(spark):
    counts = P.by_count(P.keyword_counts(line_frame(spark, PLAYS))).collect()
    assert [(r.token, r.n) for r in counts] == [
        ("sing5", 2), ("sing1", 1), ("sing10", 1), ("sing4", 1), ("singer", 1)]
    parts = {r.token: r.part for r in P.split_part(P.keyword_counts(line_frame(spark, PLAYS))).collect()}
    assert parts == {"sing5": 1, "sing1": 0, "sing10": 1, "sing4": 0, "singer": 1}


def test_split_part_edges(spark):
    counts = spark.createDataFrame([(t, 1) for t in ["sing", "singer", "sing007", "sing3", "sing-2",
                                                     "sing99999999999", "sing+4"]], "token string, n bigint")
    parts = {r.token: r.part for r in P.split_part(counts).collect()}
    assert parts == {"sing": 1, "singer": 1, "sing007": 1, "sing3": 0, "sing-2": 0,
                     "sing99999999999": 1, "sing+4": 0}


def test_user_stats_keep_users_without_keywords(spark):
    # Play-log lines made up for the test.
    lines = ["u1\tsong1", "u1\tsing1 sing1", "u2\t", "nokey line", "u3\tsing2\r"]
    got = {r.user: (r.n_lines, r.n_plays, r.n_keywords) for r in P.user_stats(line_frame(spark, lines)).collect()}
    assert got == {"u1": (2, 2, 1), "u2": (1, 0, 0), "u3": (1, 1, 1)}


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([("sing1", 3), ("sing2", 5), ("sing3", 1)], "token string, n bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="weft-seq-"), "out")
    write_sequence_file(df, path, "token", "n", order_by=[F.col("n").desc(), F.col("token")])
    back = read_sequence_file(spark, path, "token", "n").collect()
    assert sorted((r.token, r.n) for r in back) == [("sing1", 3), ("sing2", 5), ("sing3", 1)]


def test_sequence_file_rejects_counts_beyond_32_bits(spark):
    df = spark.createDataFrame([("sing1", 2**31)], "token string, n bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="weft-seq-"), "out")
    with pytest.raises(Exception, match="does not fit 32 bits"):
        write_sequence_file(df, path, "token", "n")


CASES = [
    (jobs.parse_play_log, S.PARSED_PLAY_LOG_SQL, False),
    (jobs.keyword_count, S.KEYWORD_COUNT_SQL, True),
    (jobs.top_music_split, S.TOP_MUSIC_SPLIT_SQL, True),
    (jobs.top_keywords, S.TOP_KEYWORDS_SQL, False),
    (jobs.keyword_daily_counts, S.KEYWORD_DAILY_COUNTS_SQL, False),
    (jobs.user_keyword_stats, S.USER_KEYWORD_STATS_SQL, False),
    (jobs.keyword_weekly_trend, S.KEYWORD_WEEKLY_TREND_SQL, False),
    (jobs.play_line_quality, S.PLAY_LINE_QUALITY_SQL, False),
    (jobs.keyword_pairs, S.KEYWORD_PAIRS_SQL, False),
    (jobs.listener_retention, S.LISTENER_RETENTION_SQL, False),
    (jobs.plays_with_weather, S.PLAYS_WITH_WEATHER_SQL, False),
    (jobs.song_play_count, MS.SONG_PLAY_COUNT_SQL, True),
    (jobs.song_plays_by_gender, MS.SONG_PLAYS_BY_GENDER_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, exact = duck_rows(S.KEYWORD_COUNT_SQL, data_dir)
    counts = dict(exact)
    total = sum(counts.values())
    got = {r.token: r.n_est for r in jobs.approx_top_keywords(spark, data_dir).collect()}
    for token, n in counts.items():
        if n >= 0.01 * total:
            assert token in got
        if n < 0.005 * total:
            assert token not in got
    for token, est in got.items():
        assert abs(est - counts[token]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_estimate(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = S.PLAY_KEYWORDS_CTE + "SELECT token, count(DISTINCT key) FROM keywords WHERE has_tab GROUP BY token"
    exact = dict(duck_rows(sql, data_dir)[1])
    got = {r.token: r.users_est for r in jobs.approx_distinct_users_per_keyword(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for token, n in exact.items():
        assert abs(got[token] - n) <= max(0.05 * n, 1)


def test_music_counts_exact(spark):
    # A made-up catalogue with missing cells and names whose first word is not a song.
    music = spark.createDataFrame(
        [("r1", "song1 live", "f"), ("r2", "song1", None), ("r3", "intro song2", "m"),
         ("r4", None, "song3"), ("r5", None, None), ("r6", " song4", "f"), ("r7", "", "m")],
        "row_key string, name string, gender string")
    got = {r.song: r.n for r in M.song_play_count(music).collect()}
    assert got == {"song1": 2, "song3": 1}
    by_gender = Counter({(r.song, r.gender): r.n for r in M.song_plays_by_gender(music).collect()})
    assert by_gender == Counter({("song1", "f"): 1, ("song1", None): 1})


def _lines_of(folder: str) -> list[str]:
    import glob
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(line for line in fh.read().split("\n") if line)
    return out


def test_keyword_count_file_is_ordered_by_count(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="weft-kc-"), "job")
    rows = jobs.keyword_count(spark, sf001, out=out).collect()
    lines = _lines_of(f"{out}/counts")
    pairs = [(line.rsplit("\t", 1)[0], int(line.rsplit("\t", 1)[1])) for line in lines]
    assert pairs == [(r.token, r.n) for r in rows]
    assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0].encode("utf-8")))


def test_split_outputs_hold_their_parts_in_order(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="weft-split-"), "job")
    rows = jobs.top_music_split(spark, sf001, out=out).collect()
    for part in (0, 1):
        rdd = spark.sparkContext.sequenceFile(f"{out}/part={part}")
        got = rdd.collect()
        want = [(r.token, r.n) for r in rows if r.part == part]
        assert got == want
