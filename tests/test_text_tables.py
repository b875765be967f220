"""Text, keyed-table and yearly-layout jobs: exact cases, sink round trips and reference SQL."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tests.compare import assert_same_rows, duck_rows, line_frame
from weft.jobs import tables as table_jobs
from weft.jobs import text as text_jobs
from weft.plans import tables_sql as TS
from weft.plans import text as T
from weft.plans import text_sql as XS
from weft.plans import yearly as Y
from weft.plans import yearly_sql as YS
from weft.sinks.files import read_tsv_counts, write_routed_text
from weft.operators.upsert import replace_rows, upsert_columns

# Text lines made up for the test.
TEXT = ["sun sun  moon  star", "mist  moss", " Sun sun 17 été"]


def test_word_count_and_routing_exact(spark):
    lines = line_frame(spark, TEXT)
    counts = {r.token: r.n for r in T.word_count(lines).collect()}
    assert len(counts) == 8 and counts["sun"] == 3 and counts["Sun"] == 1
    buckets = {}
    for r in T.routed_token_counts(lines).collect():
        buckets[r.bucket] = buckets.get(r.bucket, 0) + r.n
    assert buckets == {"s": 5, "m": 3, "other": 2}
    routed = {r.line_id: r.bucket for r in T.routed_lines(lines).collect()}
    assert routed == {0: "s", 1: "m", 2: "other"}


def test_token_delimiters(spark):
    lines = line_frame(spark, ["a\tb\x0cc\rd e\x0bf g　h", "", "  "])
    got = [(r.line_id, r.pos, r.token) for r in T.tokenize_lines(lines).orderBy("line_id", "pos").collect()]
    assert got == [(0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (0, 4, "d"), (0, 5, "e\x0bf"),
                   (0, 6, "g　h")]


def test_word_count_file_round_trip(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="weft-wc-"), "counts")
    counts = text_jobs.count_words(spark, [f"{sf001}/text_lines.parquet"] * 2, out)
    back = {r.token: r.n for r in read_tsv_counts(spark, out, "token", "n").collect()}
    assert back == {r.token: r.n for r in counts.collect()}
    single = {r.token: r.n for r in T.word_count(spark.read.parquet(f"{sf001}/text_lines.parquet")).collect()}
    assert all(back[t] == 2 * n for t, n in single.items())
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys)
    with pytest.raises(Exception):
        text_jobs.count_words(spark, [f"{sf001}/text_lines.parquet"], out)


def test_routed_folders_hold_every_occurrence(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="weft-route-"), "tokens")
    write_routed_text(T.routed_tokens(lines), out, "bucket", "token")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/bucket=*"))
    expected = sorted(f"bucket={r.bucket}" for r in T.bucket_token_counts(lines).collect())
    assert folders == expected
    total = spark.read.text(out).count()
    assert total == sum(r.n_occurrences for r in T.bucket_token_counts(lines).collect())


CASES = [
    (text_jobs.word_count, XS.WORD_COUNT_SQL, False),
    (text_jobs.word_count_route_tokens, XS.ROUTED_TOKEN_COUNTS_SQL, False),
    (text_jobs.word_count_route_lines, XS.ROUTED_LINES_SQL, False),
    (text_jobs.tokenize_lines, XS.TOKENIZED_LINES_SQL, False),
    (text_jobs.top_words, XS.TOP_WORDS_SQL, False),
    (text_jobs.bucket_token_counts, XS.BUCKET_TOKEN_COUNTS_SQL, False),
    (text_jobs.document_key_terms, XS.KEY_TERMS_SQL, False),
    (table_jobs.unpivot_cells, TS.WEATHER_CELLS_SQL, False),
    (table_jobs.scan_table, TS.PROJECTED_SCAN_SQL, True),
    (table_jobs.filter_by_column, TS.ROWS_BY_COLUMN_SQL, False),
    (table_jobs.export_cells, TS.MUSIC_CELL_EXPORT_SQL, True),
    (table_jobs.parse_yearly_readings, YS.PARSED_YEARLY_READINGS_SQL, False),
    (table_jobs.yearly_min_temperature, YS.YEARLY_MIN_TEMPERATURE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_words_estimate(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = duck_rows(XS.TEXT_TOKENS_CTE + "SELECT count(*), sum(n) FROM counts", data_dir)[1][0]
    row = text_jobs.approx_distinct_words(spark, data_dir).first()
    assert abs(row.n_distinct_est - exact[0]) <= 0.02 * exact[0]
    assert row.n_occurrences == exact[1]


def test_yearly_layout_exact(spark):
    # Readings of the second layout made up for the test, two of them broken.
    lines = ["0000000000000011950000000000000000000000000+00022",
             "0000000000000021950000000000000000000000000-00011",
             "0000000000000031951000000000000000000000000+00078",
             "0000000000000031951000000000000000000000000+0007X",
             "000000000000003195100000000",
             ""]
    readings, bad = Y.parse_yearly_readings(line_frame(spark, lines))
    assert sorted((r.year, r.min_temp) for r in Y.yearly_minimum(readings).collect()) == [
        ("1950", -11), ("1951", 78)]
    assert sorted(r.line_id for r in bad.collect()) == [3, 4]


def test_column_upsert_sequence(spark):
    base = spark.createDataFrame([], "month int, max_temp int, min_temp int, avg_temp int")
    updates = [spark.createDataFrame([(1, 40)], "month int, max_temp int"),
               spark.createDataFrame([(1, -61)], "month int, min_temp int"),
               spark.createDataFrame([(1, 44)], "month int, max_temp int")]
    merged = upsert_columns(base, updates, "month")
    assert [tuple(r) for r in merged.collect()] == [(1, 44, -61, None)]
    assert [tuple(r) for r in upsert_columns(merged, updates, "month").collect()] == [(1, 44, -61, None)]


def test_replace_rows_keeps_untouched_rows(spark):
    base = spark.createDataFrame([("a", 1, None), ("b", 2, 3)], "k string, x int, y int")
    updates = spark.createDataFrame([("b", None, 9), ("c", 5, 6)], "k string, x int, y int")
    merged = sorted(tuple(r) for r in replace_rows(base, updates, "k").collect())
    assert merged == [("a", 1, None), ("b", None, 9), ("c", 5, 6)]


def test_raw_text_folders_read_as_one_set_of_lines(spark):
    folder = tempfile.mkdtemp(prefix="weft-raw-")
    for i, content in enumerate(["aa bb\nbb cc\n", "cc\n\ndd aa\r\n"]):
        os.makedirs(f"{folder}/in{i}")
        with open(f"{folder}/in{i}/part.txt", "w", encoding="utf-8") as fh:
            fh.write(content)
    from weft.sources.lines import read_text_files
    lines = read_text_files(spark, [f"{folder}/in0", f"{folder}/in1"])
    assert lines.count() == 5
    assert lines.select("line_id").distinct().count() == 5
    counts = {r.token: r.n for r in T.word_count(lines).collect()}
    assert counts == {"aa": 2, "bb": 2, "cc": 2, "dd": 1}
    with pytest.raises(Exception):
        read_text_files(spark, [f"{folder}/missing"]).count()


def test_yearly_fail_mode(spark):
    # Readings made up for the test; the second is broken.
    lines = ["0000000000000011950000000000000000000000000+00022", "0000000000000021950000000"]
    readings, _ = Y.parse_yearly_readings(line_frame(spark, lines), on_error="fail")
    with pytest.raises(Exception, match="bad reading line"):
        readings.collect()
    ok, _ = Y.parse_yearly_readings(line_frame(spark, lines[:1] + [""]), on_error="fail")
    assert ok.count() == 1
