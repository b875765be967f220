"""Mixing sources to target weights by weighted sampling without replacement, in DataFrame
operations only.

Each source has a word target. A source that must supply more words than it has is repeated in
complete epochs; what remains after them is drawn by Efraimidis-Spirakis sampling: every document
gets an exponential key divided by its quality weight, and documents are taken in key order until
their words fill the remaining budget. The last document is taken in part, so targets are met.

Only the cut matters, not the whole order. Word counts are summed per source and key range, which
finds the range holding the cut. Low weights crowd the last range, so a range with many rows is split
again between the keys found in it; only the few rows left at the end are sorted. A source with a third of
all rows therefore never meets in one task, and the plan of a mix is one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.llm.common import staged, unit_hash

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 1024
SORTED_ROWS = 1000
LOWEST_WEIGHT = 0.1
_UP_TO_HERE = (Window.unboundedPreceding, 0)
_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_weight(text: Column) -> Column:
    """A simple quality weight for texts without a quality score: the share of letters among the
    characters, with the marks that many scripts write as part of them."""
    share = 1 - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(LOWEST_WEIGHT))


def sampling_rows(docs: DataFrame, *kept: Column | str, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source", weight: Column | None = None, seed: int = 1) -> DataFrame:
    """``kept`` columns with each document's ``__source``, ``__size`` in words, sampling key
    ``__key`` (lower is drawn earlier) and ``__tie``, which orders equal keys.

    ``weight`` is the document's quality, up to 1; the higher, the earlier it is drawn. Missing weights
    and those below ``LOWEST_WEIGHT`` count as that. By default it is the text's share of letters.
    """
    text = F.col(text_column)
    quality = letter_weight(text) if weight is None else F.greatest(weight, F.lit(LOWEST_WEIGHT))
    return docs.select(
        *kept, F.col(source_column).alias("__source"), word_count(text).alias("__size"),
        (-F.log(unit_hash(id_column, seed=seed)) / quality).alias("__key"),
        F.xxhash64(id_column, text_column).alias("__tie"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_repeats: int = 3) -> DataFrame:
    """Add ``target``: each source's share of all words.

    Sources in code-point order (null last) take the ``weights`` in turn. No target exceeds
    ``most_repeats`` times its source; the excess goes to the others by weight. Filling sources in
    the order in which they reach their limit finds the common level in one pass: the first source
    that stays below its limit fixes the level of all that follow.
    """
    rank = F.row_number().over(Window.orderBy(F.col("__source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * F.lit(float(most_repeats))
    weighted = sources.select("*", weight.alias("weight"), limit.alias("limit"), rank.alias("rank"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    every = Window.partitionBy(F.lit(0))
    earlier = lambda column: F.coalesce(F.sum(column).over(filling.rowsBetween(*_BEFORE)), F.lit(0.0))
    level = (F.sum("source_size").over(every) - earlier("limit")) / (F.sum("weight").over(every) - earlier("weight"))
    levels = weighted.select("*", level.alias("level"), F.row_number().over(filling).alias("turn"))
    first = F.min(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct("turn", "level"))).over(every)
    target = F.coalesce(F.least("limit", first["level"] * F.col("weight")), F.col("limit"))
    return levels.select("__source", "source_size", target.alias("target"))


def _sums(rows: DataFrame, span: Column) -> DataFrame:
    """Per source and ``span``: words, rows, and the lowest and highest key and tie."""
    tie = F.col("__tie").cast("double")
    return rows.groupBy("__source", span.alias("span")).agg(
        F.sum("__size").alias("words"), F.count("*").alias("n_rows"), F.min("__key").alias("low_key"),
        F.max("__key").alias("high_key"), F.min(tie).alias("low_tie"), F.max(tie).alias("high_tie"))


def _holding_cut(ranges: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source ``s`` of ``budgets``, the range in which its words reach ``left``; ``left``
    becomes what this range must supply."""
    in_order = Window.partitionBy("__source").orderBy("span").rowsBetween(*_UP_TO_HERE)
    found = (ranges.withColumn("end", F.sum("words").over(in_order))
             .join(budgets, F.col("__source").eqNullSafe(F.col("s")))
             .where("end >= left and end - words < left"))
    return staged(found.select("s", (F.col("left") - F.col("end") + F.col("words")).alias("left"), "n_rows",
                               "low_key", "high_key", "low_tie", "high_tie"), "mix-cut")


def _inside(rows: DataFrame, cut_range: DataFrame) -> DataFrame:
    return rows.join(cut_range, F.col("__source").eqNullSafe(F.col("s")) & F.col("__key").between(F.col("low_key"), F.col("high_key"))
                     & F.col("__tie").cast("double").between(F.col("low_tie"), F.col("high_tie")))


def _narrowed(rows: DataFrame, cut_range: DataFrame) -> DataFrame:
    """``cut_range`` split until no source has more than ``SORTED_ROWS`` rows in it, other than
    repeated ones. Rows with one key are split by their ties."""
    place = lambda column, low, high: F.try_divide(column - F.col(low), F.col(high) - F.col(low))
    part = F.coalesce(place(F.col("__key"), "low_key", "high_key"),
                      place(F.col("__tie").cast("double"), "low_tie", "high_tie"), F.lit(0.0))
    large = (F.col("n_rows") > SORTED_ROWS) & ((F.col("low_key") < F.col("high_key")) | (F.col("low_tie") < F.col("high_tie")))
    while cut_range.where(large).limit(1).count():
        inside = _inside(rows, cut_range).select(*rows.columns, F.floor(part * KEY_RANGES).alias("part"))
        cut_range = _holding_cut(_sums(inside, F.col("part")), cut_range.select("s", "left"))
    return cut_range


def mixture_plan(rows: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """One row per source: its size and target in words, how many complete ``epochs`` it gives,
    and the document (``cut_key``, ``cut_tie``) at which the partial epoch ends with ``cut_words``
    of that document. ``rows`` comes from ``sampling_rows`` and is read several times."""
    span = F.floor((1 - F.exp(-F.col("__key"))) * KEY_RANGES)
    ranges = staged(_sums(rows, span), "mix-ranges")
    targets = source_targets(ranges.groupBy("__source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    whole = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(whole / F.greatest("source_size", F.lit(1)))).otherwise(0)
    targets = staged(targets.withColumn("epochs", epochs.cast("long"))
                     .withColumn("budget", whole - F.col("epochs") * F.col("source_size")), "mix-targets")
    cut_range = _narrowed(rows, _holding_cut(ranges, targets.where("budget > 0").select(F.col("__source").alias("s"), F.col("budget").alias("left"))))
    near = _inside(rows, cut_range).groupBy("s", "left", "__key", "__tie").agg(F.sum("__size").alias("words"), F.count("*").alias("copies"))
    by_key = Window.partitionBy("s").orderBy("__key", "__tie").rowsBetween(*_UP_TO_HERE)
    cut = (near.withColumn("end", F.sum("words").over(by_key))
           .where("end >= left and end - words < left")
           .select("s", F.col("__key").alias("cut_key"), F.col("__tie").alias("cut_tie"),
                   F.floor((F.col("left") - F.col("end") + F.col("words")) / F.col("copies")).alias("cut_words")))
    plan = targets.join(cut, F.col("__source").eqNullSafe(F.col("s")), "left").select(
        F.col("__source").alias("plan_source"), "source_size", "target", "epochs", "cut_key", "cut_tie", "cut_words")
    # As a written table its size is known, so Spark sends a small plan to the documents instead of
    # gathering each source's documents.
    return staged(plan, "mix-plan")


def mix_sources(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan, ``__copies`` (complete copies the mix takes) and
    ``__part`` (words taken of one more copy).

    The plan has one row per source. Documents without words are taken once per epoch. Repeated
    rows have equal keys and are taken alike; an empty table gives an empty result.
    """
    earlier = (F.col("__key") < F.col("cut_key")) | ((F.col("__key") == F.col("cut_key")) & (F.col("__tie") < F.col("cut_tie")))
    at_cut = (F.col("__key") == F.col("cut_key")) & (F.col("__tie") == F.col("cut_tie"))
    joined = rows.join(plan, F.col("__source").eqNullSafe(F.col("plan_source")))
    return joined.select(
        "*", (F.col("epochs") + F.coalesce(earlier, F.lit(False)).cast("long")).alias("__copies"),
        F.when(at_cut, F.col("cut_words")).otherwise(0).cast("long").alias("__part"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words, with its white space as it is."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, 1, words.cast("int")), "")
