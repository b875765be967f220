"""Free text: tokens, word counts and routing tokens or lines into per-letter buckets.

Tokens are maximal runs of characters other than space, tab, LF, CR and form feed; case and
punctuation stay, so ``Aa``, ``aa`` and ``word,`` are three tokens. A bucket is the first
character lower-cased when that is ``a``..``z``, otherwise ``other``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import initial_bucket, tokens
from weft.operators.ranking import rank_top_k


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """``line_id, pos, token``: one row per token occurrence, ``pos`` counting from 1."""
    exploded = lines.select("line_id", F.posexplode(tokens("line")).alias("p", "token"))
    return exploded.select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


def token_occurrences(lines: DataFrame) -> DataFrame:
    """``token``: one row per occurrence."""
    return lines.select(F.explode(tokens("line")).alias("token"))


def word_count(lines: DataFrame) -> DataFrame:
    """``token, n``: occurrences of every distinct token."""
    return token_occurrences(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def routed_tokens(lines: DataFrame) -> DataFrame:
    """``bucket, token``: one row per token occurrence with its bucket."""
    occ = token_occurrences(lines)
    return occ.select(initial_bucket("token").alias("bucket"), "token")


def routed_token_counts(lines: DataFrame) -> DataFrame:
    """``bucket, token, n``: what each bucket folder receives, counted."""
    return routed_tokens(lines).groupBy("bucket", "token").agg(F.count(F.lit(1)).alias("n"))


def routed_lines(lines: DataFrame) -> DataFrame:
    """``line_id, bucket, line``: every line, untrimmed, with the bucket of its first character
    (empty lines and lines starting with white space go to 'other')."""
    return lines.select("line_id", initial_bucket("line").alias("bucket"), "line")


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``rank, token, n`` for the k most frequent tokens (ties by text, UTF-8 byte order)."""
    ranked = rank_top_k(counts, [], [F.col("n").desc(), F.col("token").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "token", "n")


def bucket_token_counts(lines: DataFrame) -> DataFrame:
    """Per bucket: token occurrences and distinct tokens. Counting per (bucket, token) first
    keeps each bucket's distinct count exact without a global distinct."""
    per_token = routed_token_counts(lines)
    return per_token.groupBy("bucket").agg(F.sum("n").alias("n_occurrences"),
                                           F.count(F.lit(1)).alias("n_distinct"))


def approx_distinct_words(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row: HyperLogLog estimate of distinct tokens and the exact occurrence count.

    Each task builds one sketch of 2^lg_k buckets (relative standard error about
    1.04/sqrt(2^lg_k), 0.4% at the default) and only the sketches are merged, so no token is
    shuffled.
    """
    return token_occurrences(lines).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)).alias("n_distinct_est"),
        F.count(F.lit(1)).alias("n_occurrences"))


def file_token_counts(lines: DataFrame) -> DataFrame:
    """``file_name, token, n``: occurrences of every token in every file."""
    tokens_of_file = lines.select("file_name", F.explode(tokens("line")).alias("token"))
    return tokens_of_file.groupBy("file_name", "token").agg(F.count(F.lit(1)).alias("n"))


def key_terms(counts: DataFrame, n_files: int, k: int = 10) -> DataFrame:
    """What each file is about: ``file_name, rank, token, n, n_docs, score`` for the ``k`` tokens that are frequent in it
    but rare in others. The score is ``n`` times the logarithm of ``n_files`` over the files that hold the token; tokens
    of every file score nothing and are left out. ``counts`` comes from :func:`file_token_counts` and is read twice.
    """
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") < n_files)
    score = F.round(F.col("n") * F.log(F.lit(float(n_files)) / F.col("n_docs")), 9)
    ranked = rank_top_k(counts.join(spread, "token").withColumn("score", score).where("score > 0"), ["file_name"],
                        [F.col("score").desc(), F.col("token").asc()], k)
    return ranked.select("file_name", F.col("rank").cast("int").alias("rank"), "token", "n", "n_docs", "score")
