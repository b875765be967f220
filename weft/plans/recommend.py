"""What listeners may like: rules between keywords of the play log, and recommendations per user."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.ranking import rank_top_k
from weft.plans.plays import DEFAULT_NEEDLE, keyword_arrays, keyword_occurrences
from weft.session import materialize, new_output_dir

MIN_TOKENS_TO_TEST = 5
# About 30 MB as the objects that pattern growth keeps in memory.
KEYWORDS_PER_TASK = 500_000


def keyword_baskets(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``keywords``: the distinct keywords of every line that holds any."""
    return keyword_arrays(lines, needle).select(F.array_distinct("keywords").alias("keywords")).where(F.size("keywords") > 0)


def keyword_rules(baskets: DataFrame, n_lines: int, min_lines: int = 3, one_in: int = 1000,
                  min_confidence: float = 0.2, n_keywords: int | None = None) -> DataFrame:
    """Who plays these keywords also plays that one: ``antecedent, consequent, n_lines, confidence, lift``.

    A rule counts if at least ``min_lines`` lines and one in ``one_in`` hold all its keywords, and
    ``min_confidence`` of the lines with the antecedent hold the consequent too. Sets of any size are
    found by growing frequent-pattern trees (Spark ML), which Spark splits by keyword. ``baskets``
    comes from :func:`keyword_baskets` and has ``n_lines`` rows with ``n_keywords`` keywords in all, which are
    counted if not given. The baskets are dealt out anew first, so that a task holds about as many however large
    the table and its files are.

    Spark ML goes through the baskets several times, so they are kept until the frequent sets are found. The sets
    are stored, as the rules come from joining them with themselves.
    """
    from pyspark.ml.fpm import FPGrowth, FPGrowthModel

    needed = max(min_lines, math.ceil(n_lines / one_in))
    # Half a line less than needed, as the share times the number of lines is rounded up again.
    share = min(1.0, (needed - 0.5) / max(n_lines, 1))
    if n_keywords is None:
        n_keywords = baskets.agg(F.sum(F.size("keywords"))).first()[0] or 0
    dealt = baskets.repartition(1 + n_keywords // KEYWORDS_PER_TASK).persist()
    found = new_output_dir(baskets.sparkSession, "frequent_keyword_sets")
    try:
        FPGrowth(itemsCol="keywords", minSupport=share, minConfidence=min_confidence).fit(dealt).save(found)
    finally:
        dealt.unpersist()
    return FPGrowthModel.load(found).associationRules.select(
        F.array_join(F.array_sort("antecedent"), " ").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n_lines).cast("bigint").alias("n_lines"), "confidence", "lift",
    ).where(F.col("n_lines") >= needed)


def user_plays(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """``line_id, user, token`` for every keyword that a user played."""
    return keyword_occurrences(lines, needle).where("has_tab").select("line_id", F.col("key").alias("user"), "token")


def hold_back_newest(plays: DataFrame) -> DataFrame:
    """``user, token, n, held_back``: how often each user played each keyword. ``held_back`` marks the
    keyword that a user discovered last (by line, then by text), for users with five or more. Plays are counted
    first, so that a user's rows are bounded by the number of keywords."""
    counts = plays.groupBy("user", "token").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first"))
    user = Window.partitionBy("user")
    newest = F.max(F.struct("first", "token")).over(user)["token"]
    return counts.select("user", "token", "n", (
        (F.count(F.lit(1)).over(user) >= MIN_TOKENS_TO_TEST) & (F.col("token") == newest)).alias("held_back"))


def numbered(values: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column with numbers from 0 as ``<column>_id``. Each task numbers its own values, after
    those of the tasks before it, so they never meet in one place."""
    values = materialize(values.select(column).distinct().select(column, F.monotonically_increasing_id().alias("_at")))
    task, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = values.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))  # one row per task
    return values.join(F.broadcast(starts), task == F.col("_task")).select(
        column, (F.col("_start") + place).cast("int").alias(f"{column}_id"))


def recommend_tokens(training: DataFrame, k: int = 5, factors: int = 8, seed: int = 7) -> DataFrame:
    """``user, rank, token``: the ``k`` keywords that each user most likely enjoys among those they have not
    played, or all of these if fewer.

    ``training`` holds ``user, token, n`` once per pair. Matrix factorisation (Spark ML's alternating
    least squares for counts) gives users and keywords a few factors each. A user with p keywords is
    given at least k + p suggestions, so that k remain without those p. For this, users are
    taken in groups within which p differs by less than a factor of two.
    """
    from pyspark.ml.recommendation import ALS

    if training.isEmpty():
        return training.select("user", F.lit(0).alias("rank"), "token")
    users, tokens = materialize(numbered(training, "user")), materialize(numbered(training, "token"))
    ratings = materialize(training.join(users, "user").join(tokens, "token").select(
        "user_id", "token_id", F.log1p("n").cast("float").alias("rating")))
    model = ALS(userCol="user_id", itemCol="token_id", ratingCol="rating", implicitPrefs=True, rank=factors, alpha=10.0,
                regParam=0.1, maxIter=10, seed=seed).fit(ratings)
    sizes = materialize(ratings.groupBy("user_id").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("size")))
    n_tokens = tokens.count()
    suggested = [
        model.recommendForUserSubset(sizes.where(F.col("size") == size), min(n_tokens, k + (2 << size)))
        for (size,) in sizes.select("size").distinct().collect()]  # at most one per power of two
    rows = reduce(DataFrame.unionByName, suggested).select("user_id", F.inline("recommendations"))
    unplayed = rows.join(ratings, ["user_id", "token_id"], "left_anti").select("user_id", "token_id", F.col("rating").alias("score"))
    best = rank_top_k(unplayed, ["user_id"], [F.col("score").desc(), F.col("token_id")], k)
    return best.join(users, "user_id").join(tokens, "token_id").select("user", F.col("rank").cast("int").alias("rank"), "token")


def held_back_found(recommended: DataFrame, split: DataFrame, k: int = 5) -> DataFrame:
    """One row: the users with a held-back keyword, how many find it among their recommendations, and how
    many would if everyone got the ``k`` most played keywords that they have not played.

    The latter follows from ranks: fewer than ``k`` keywords unplayed by the user are more popular.
    """
    held, training = split.where("held_back").select("user", "token"), split.where("NOT held_back")
    widest = training.groupBy("user").count().agg(F.max("count")).first()[0] or 0
    totals = training.groupBy("token").agg(F.sum("n").alias("n"))
    popular = rank_top_k(totals, [], [F.col("n").desc(), "token"], k + widest).select("token", F.col("rank").alias("place"))
    wanted = held.join(popular, "token").select("user", F.col("place").alias("held_place"))
    played_before = training.join(popular, "token").join(wanted, "user").where("place < held_place")
    unplayed_before = wanted.join(played_before.groupBy("user").agg(F.count(F.lit(1)).alias("n")), "user", "left").select(
        "user", (F.col("held_place") - 1 - F.coalesce("n", F.lit(0))).alias("n"))
    hits = recommended.select("user", "token", F.lit(True).alias("hit"))
    return held.join(hits, ["user", "token"], "left").join(unplayed_before, "user", "left").agg(
        F.count(F.lit(1)).alias("n_users"), F.count("hit").alias("found"),
        F.count(F.when(F.col("n") < k, 1)).alias("found_by_most_played"))
