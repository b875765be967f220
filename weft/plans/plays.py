"""Play logs: ``user<TAB>tokens`` lines and the keyword counts built on them.

A line loses one final carriage return, then splits at its first tab into key (the user) and
value. Keywords are the tokens of the value that contain the needle (``sing`` by default),
case-sensitively: ``using`` and ``singer`` count, ``Sing3`` does not. Tokens of the key are
never counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.dates import calendar_date
from weft.functions.numbers import int32_or_null
from weft.functions.text import tokens
from weft.operators.ranking import rank_top_k
from weft.sources.lines import read_key_value_lines

DEFAULT_NEEDLE = "sing"
# The day folder of a play-log file: ``.../plays/<yyyy-MM-dd>/...``.
DAY_IN_PATH = "plays/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"


def parse_play_log(lines: DataFrame) -> DataFrame:
    """``line_id, key, value, has_tab`` for every line, empty lines included."""
    return read_key_value_lines(lines)


def keyword_arrays(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per line: ``line_id, file_name, key, has_tab`` and ``keywords``, the array of the value's
    tokens containing ``needle``, in order. The filter runs inside the array, before any
    explode, so lines never multiply before they are reduced."""
    parsed = read_key_value_lines(lines, extra=["file_name"])
    keywords = F.filter(tokens(F.col("value")), lambda t: t.contains(needle))
    return parsed.select("line_id", "file_name", "key", "has_tab", keywords.alias("keywords"))


def keyword_occurrences(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """One row per keyword occurrence: ``line_id, file_name, key, has_tab, token``."""
    arrays = keyword_arrays(lines, needle)
    return arrays.select("line_id", "file_name", "key", "has_tab",
                         F.explode("keywords").alias("token"))


def keyword_counts(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``token, n``: occurrences of every keyword (partial counts per task, then one shuffle)."""
    return keyword_occurrences(lines, needle).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def by_count(df: DataFrame, name: str = "token") -> DataFrame:
    """Most frequent first, then by text (code point order)."""
    return df.orderBy(F.col("n").desc(), F.col(name).asc())


def split_part(counts: DataFrame, prefix_len: int = 4, bound: int = 5) -> DataFrame:
    """``part, token, n``: part 0 when the text after the first ``prefix_len`` characters is a
    32-bit decimal integer below ``bound``, else part 1."""
    suffix = F.substr("token", F.lit(prefix_len + 1))
    number = int32_or_null(suffix)
    part = F.when(number.isNotNull() & (number < bound), F.lit(0)).otherwise(F.lit(1))
    return counts.select(part.alias("part"), "token", "n")


def top_keywords(counts: DataFrame, k: int) -> DataFrame:
    """``rank, token, n`` for the k most played keywords."""
    ranked = rank_top_k(counts, [], [F.col("n").desc(), F.col("token").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "token", "n")


def day_of_file() -> Column:
    """The date in the file path segment after ``plays/``; NULL without a real date there."""
    text = F.regexp_extract(F.col("file_name"), DAY_IN_PATH, 1)
    return F.when(text != "", calendar_date(text.substr(1, 4).cast("int"), text.substr(6, 2).cast("int"),
                                            text.substr(9, 2).cast("int")))


def daily_counts(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``day, token, n``: keyword occurrences per day, the day taken from the file path. The day
    is read once per line, before the keywords are exploded."""
    arrays = keyword_arrays(lines, needle)
    per_line = arrays.where(F.size("keywords") > 0).select(day_of_file().alias("day"), "keywords")
    occ = per_line.select("day", F.explode("keywords").alias("token"))
    return occ.groupBy("day", "token").agg(F.count(F.lit(1)).alias("n"))


def user_stats(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per user (key of lines holding a tab): lines, keyword occurrences and distinct keywords.

    Each line is exploded once with ``explode_outer`` so lines without keywords still count;
    the first row of each line carries its line count.
    """
    arrays = keyword_arrays(lines, needle).where(F.col("has_tab"))
    exploded = arrays.select("key", F.posexplode_outer("keywords").alias("pos", "token"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy(F.col("key").alias("user")).agg(
        F.count(F.when(first_of_line, F.lit(1))).alias("n_lines"),
        F.count("token").alias("n_plays"),
        F.count_distinct("token").alias("n_keywords"),
    )


def heavy_hitters(counts: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """Keywords making up at least ``share`` of ``total`` plays, with their counts."""
    return counts.where(F.col("n") >= F.lit(share) * F.lit(total)).select(
        "token", F.col("n").alias("n_est"))


def distinct_users_per_keyword(lines: DataFrame, needle: str = DEFAULT_NEEDLE,
                               lg_k: int = 14) -> DataFrame:
    """Per keyword: HyperLogLog estimate of the distinct users (keys of lines with a tab).

    Sketches of 2^lg_k buckets (relative standard error about 0.8% at the default; small
    counts are exact) are built per task and merged per keyword, so a hot user or keyword
    never gathers its rows in one place.
    """
    occ = keyword_occurrences(lines, needle).where(F.col("has_tab"))
    return occ.groupBy("token").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)).alias("users_est"))


def weekly_trend(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per keyword and week (Monday start) of the play-log day folders: plays, plays of the
    calendar week before (0 when there were none) and the change.

    The daily counts are reduced first; each (day, keyword) count then goes once to its own week
    and once, as "previous", to the week after, and one grouped sum over (keyword, week) gives
    both numbers without a self-join. Weeks with no plays of their own are dropped.
    """
    daily = daily_counts(lines, needle).where(F.col("day").isNotNull())
    # Monday on or before the day; plain date arithmetic, so no time zone is involved.
    week = F.date_sub(F.col("day"), (F.dayofweek("day") + 5) % 7)
    targets = F.array(
        F.struct(week.alias("week_start"), F.col("n").alias("cur"), F.lit(0).cast("bigint").alias("prev")),
        F.struct(F.date_add(week, 7).alias("week_start"), F.lit(0).cast("bigint").alias("cur"),
                 F.col("n").alias("prev")),
    )
    spread = daily.select("token", F.inline(targets))
    sums = spread.groupBy("token", "week_start").agg(F.sum("cur").alias("n"), F.sum("prev").alias("prev_n"))
    return sums.where(F.col("n") > 0).select(
        "token", "week_start", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"))


def line_quality(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Per play-log file: lines, empty lines, non-empty lines without a tab, lines whose value
    holds a second tab, keyword plays, and lines repeating an earlier line of the same file.
    Identical lines of a file are counted together before the per-file sums."""
    parsed = read_key_value_lines(lines, extra=["file_name", "line"])
    keywords = F.size(F.filter(tokens(F.col("value")), lambda t: t.contains(needle)))
    per_line = parsed.select(
        "file_name", F.sha2("line", 256).alias("line"),
        (F.col("key") == "").alias("_empty"),
        (~F.col("has_tab") & (F.col("key") != "")).alias("_no_tab"),
        F.col("value").contains("\t").alias("_extra_tab"),
        keywords.alias("_plays"),
    )
    per_text = per_line.groupBy("file_name", "line", "_empty", "_no_tab", "_extra_tab", "_plays") \
                       .agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    return per_text.groupBy("file_name").agg(
        F.sum(n).alias("n_lines"),
        F.sum(F.when(F.col("_empty"), n).otherwise(0)).alias("n_empty"),
        F.sum(F.when(F.col("_no_tab"), n).otherwise(0)).alias("n_no_tab"),
        F.sum(F.when(F.col("_extra_tab"), n).otherwise(0)).alias("n_extra_tab"),
        F.sum(n * F.col("_plays")).cast("bigint").alias("n_plays"),
        F.sum(n - 1).alias("n_repeated"),
    )


def keyword_sets(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``keywords, n``: every set of distinct keywords that lines hold, in code-point order, and
    the number of those lines. Lines without keywords are left out."""
    sets = keyword_arrays(lines, needle).select(F.sort_array(F.array_distinct("keywords")).alias("keywords"))
    return sets.where(F.size("keywords") > 0).groupBy("keywords").agg(F.count(F.lit(1)).alias("n"))


def keyword_pairs(sets: DataFrame, n_lines: int) -> DataFrame:
    """Keywords played together: ``token_a, token_b, n_lines, lift`` for every two keywords that
    share a line. A lift above 1 means that they meet more often than by chance.

    ``sets`` comes from :func:`keyword_sets` and is read three times; ``n_lines`` is the number of
    lines it stands for. Pairs are formed per set, not per line, and counted before any join.
    """
    lines_with = sets.select("n", F.explode("keywords").alias("token")).groupBy("token").agg(F.sum("n").alias("lines"))
    first = sets.select("n", "keywords", F.posexplode("keywords").alias("pos", "token_a"))
    later = F.slice("keywords", F.col("pos") + 2, F.size("keywords"))
    pairs = (first.select("n", "token_a", F.explode(later).alias("token_b"))
             .groupBy("token_a", "token_b").agg(F.sum("n").alias("n_lines")))
    a = lines_with.select(F.col("token").alias("token_a"), F.col("lines").alias("lines_a"))
    b = lines_with.select(F.col("token").alias("token_b"), F.col("lines").alias("lines_b"))
    lift = F.col("n_lines").cast("double") * n_lines / (F.col("lines_a").cast("double") * F.col("lines_b"))
    return pairs.join(a, "token_a").join(b, "token_b").select("token_a", "token_b", "n_lines", lift.alias("lift"))


def listener_retention(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Users grouped by the month of their first keyword play, and how many of them play in each
    later month: ``cohort_month, months_since, n_users, cohort_size, share``.

    Lines are reduced to one row per user and month first, so a busy user weighs no more than the
    months of the calendar.
    """
    played = keyword_arrays(lines, needle).where(F.col("has_tab") & (F.size("keywords") > 0))
    active = (played.select("key", F.trunc(day_of_file(), "month").alias("month"))
              .where(F.col("month").isNotNull()).distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("key")))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_users"))
    # Every user of a cohort is active in its first month, and nobody was before.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_month"))
    return counts.select("*", size.alias("cohort_size")).select("*", (F.col("n_users") / F.col("cohort_size")).alias("share"))


def plays_with_weather(lines: DataFrame, weathers: DataFrame, station: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``day, n_plays, avg_temp, max_temp, min_temp``: the keyword plays of every day beside the stored weather of one
    station, NULL where there is none. Only the station's rows of ``weathers`` are read."""
    played = keyword_arrays(lines, needle).select(day_of_file().alias("day"), F.size("keywords").alias("n"))
    days = played.where(F.col("day").isNotNull() & (F.col("n") > 0)).groupBy("day").agg(F.sum("n").alias("n_plays"))
    weather = weathers.where(F.col("row_key").startswith(station)).select("row_key", "avg_temp", "max_temp", "min_temp")
    key = F.concat(F.lit(station), F.date_format("day", "yyyyMMdd"))
    return days.withColumn("row_key", key).join(weather, "row_key", "left").drop("row_key")
