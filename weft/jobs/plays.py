"""Runnable play-log and music-catalogue jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weft.jobs.common import materialize, output_dir, read_keyed, read_lines
from weft.jobs.weather import import_weather
from weft.plans import music as M
from weft.plans import plays as P
from weft.plans import recommend as R
from weft.sinks.files import write_sequence_file, write_tsv


def count_order() -> list:
    """Most played first, then by token."""
    return [F.col("n").desc(), F.col("token").asc()]


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "play_lines")


def parse_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of every play-log line."""
    return P.parse_play_log(_plays(spark, data_dir))


def keyword_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keyword counts, most played first, also written as ``token<TAB>n`` lines in that order."""
    out = out or output_dir(spark, "keyword_count")
    counts = materialize(P.keyword_counts(_plays(spark, data_dir)))
    write_tsv(counts, f"{out}/counts", ["token", "n"], order_by=count_order())
    return P.by_count(counts)


def top_music_split(spark: SparkSession, data_dir: str, prefix_len: int = 4,
                    bound: int = 5, out: str | None = None) -> DataFrame:
    """Keyword counts split in two by the number after the prefix; each part is written as a
    (token, count) SequenceFile ordered by count."""
    out = out or output_dir(spark, "top_music_split")
    parts = materialize(P.split_part(P.keyword_counts(_plays(spark, data_dir)), prefix_len, bound))
    for part in (0, 1):
        write_sequence_file(parts.where(F.col("part") == part), f"{out}/part={part}", "token", "n",
                            order_by=count_order())
    return parts.orderBy(F.col("part"), *count_order())


def top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played keywords."""
    return P.top_keywords(P.keyword_counts(_plays(spark, data_dir)), k)


def keyword_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword plays per day of the play-log files."""
    return P.daily_counts(_plays(spark, data_dir))


def user_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, keyword plays and distinct keywords per user."""
    return P.user_stats(_plays(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keywords with at least ``share`` of all keyword plays. The counts are exact (one
    partially aggregated shuffle); the total is a single number brought to the driver."""
    counts = materialize(P.keyword_counts(_plays(spark, data_dir)))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return P.heavy_hitters(counts, total, share)


def approx_distinct_users_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per keyword."""
    return P.distinct_users_per_keyword(_plays(spark, data_dir))


def song_play_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Song counts over the name and gender cells of the music table, most frequent first, also
    written as ``song<TAB>n`` lines."""
    out = out or output_dir(spark, "song_play_count")
    counts = materialize(M.song_play_count(read_keyed(spark, data_dir, "music")))
    order = [F.col("n").desc(), F.col("song").asc()]
    write_tsv(counts, f"{out}/counts", ["song", "n"], order_by=order)
    return counts.orderBy(*order)


def song_plays_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs by name first word and gender."""
    return M.song_plays_by_gender(read_keyed(spark, data_dir, "music"))


def keyword_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly plays per keyword and the change against the week before."""
    return P.weekly_trend(_plays(spark, data_dir))


def play_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play-log file: empty, tab-less, double-tab, keyword-play and repeated line counts."""
    return P.line_quality(_plays(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that are played together, and how much more often than by chance."""
    sets = materialize(P.keyword_sets(_plays(spark, data_dir)))
    return P.keyword_pairs(sets, sets.agg(F.sum("n")).first()[0] or 0)


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by month of their first keyword play, and the share still playing in later months."""
    return P.listener_retention(_plays(spark, data_dir))


def keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules such as: who plays these keywords together also plays that one."""
    size = Observation()
    baskets = materialize(R.keyword_baskets(_plays(spark, data_dir)).observe(
        size, F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("keywords")).alias("n_keywords")))
    return R.keyword_rules(baskets, size.get["n_lines"], n_keywords=size.get["n_keywords"] or 0)


def song_recommendations(spark: SparkSession, data_dir: str, out: str | None = None,
                         plays: DataFrame | None = None) -> DataFrame:
    """Five keywords per user that they may like and have not played, best first. One keyword of each
    user is held back from training; how many users find theirs is logged and written to
    ``out/found``, beside the figure for recommending the most played. ``plays`` may be given as
    ``line_id, user, token`` instead of being read from the play log."""
    out = out or output_dir(spark, "song_recommendations")
    split = materialize(R.hold_back_newest(R.user_plays(_plays(spark, data_dir)) if plays is None else plays))
    recommended = materialize(R.recommend_tokens(split.where("NOT held_back").select("user", "token", "n")))
    R.held_back_found(recommended, split).write.mode("overwrite").parquet(f"{out}/found")
    logging.getLogger("weft").info("recommendations: %s", spark.read.parquet(f"{out}/found").first())
    held = split.where("held_back").select("user", F.col("token").alias("held_back"))
    return recommended.join(held, "user", "left")


def plays_with_weather(spark: SparkSession, data_dir: str, station: str = "07315", out: str | None = None) -> DataFrame:
    """Keyword plays of each day beside that day's weather at one station, after the weather import."""
    return P.plays_with_weather(_plays(spark, data_dir), import_weather(spark, data_dir, out=out), station)
