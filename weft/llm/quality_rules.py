"""Text quality scores from a sparse ensemble of rules.

Statistics of each text (share of letters, symbols, capitals, repeated words and lines, ...) are
Spark column expressions. On a bounded labelled sample of those statistics, shallow regression
trees are grown; every path from a root to a node is a conjunctive rule such as
``symbol_share > 0.06 and distinct_word_share <= 0.7``. A logistic regression with an L1 penalty
keeps the few rules that matter, and the result is compiled back into one Spark expression, so
scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.common import unit_hash
from weft.operators.once import select_once

STATISTICS = ("chars", "mean_word_length", "letter_share", "digit_share", "symbol_share",
              "capital_share", "distinct_word_share", "distinct_line_share")


@dataclass(frozen=True)
class Condition:
    """``statistic <= limit`` or, with ``above``, ``statistic > limit``."""

    statistic: int
    above: bool
    limit: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules that hold add their weight to the log-odds of good quality."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]


def with_statistics(docs: DataFrame, text_column: str, *kept: Column) -> DataFrame:
    """``kept`` columns and one double column per statistic of the whole text. A null text counts
    as empty; shares of an empty text are 0, its distinct shares 1."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = docs.select(*kept, text.alias("__text"), F.regexp_replace(text, r"\p{L}+", "").alias("__rest"),
                        F.split(text, r"\s+").alias("__words"), F.split(text, "\n").alias("__lines"))
    chars = F.length("__text").cast("double")
    size = F.greatest(chars, F.lit(1.0))

    def left(column: str, pattern: str) -> Column:
        return F.length(F.regexp_replace(column, pattern, "")).cast("double")

    def distinct(column: str) -> Column:
        return F.size(F.array_distinct(column)) / F.size(column)

    values = (
        chars,
        size / F.size("__words"),
        (chars - F.length("__rest")) / size,
        left("__rest", r"[^\p{N}]+") / size,
        left("__rest", r"[\s\p{N}\p{M}.,]+") / size,
        left("__text", r"[^\p{Lu}]+") / size,
        distinct("__words"),
        distinct("__lines"),
    )
    names = [c for c in parts.columns if c not in ("__text", "__rest", "__words", "__lines")]
    statistics = [f"__{s}" for s in STATISTICS]
    measured = parts.select(*names, *[v.alias(s) for v, s in zip(values, statistics, strict=True)])
    return select_once(measured, names, statistics)


def _best_split(values: np.ndarray, target: np.ndarray, smallest: int) -> tuple[int, float] | None:
    """The statistic and limit that lower the squared error most, among up to 31 quantiles."""
    best, found = 1e-9, None
    n, total = len(target), target.sum()
    for s in range(values.shape[1]):
        limits = np.unique(np.quantile(values[:, s], np.linspace(0.03, 0.97, 31), method="lower"))
        place = np.searchsorted(limits, values[:, s], side="left")
        count = np.cumsum(np.bincount(place, minlength=len(limits) + 1))[:-1]
        below = np.cumsum(np.bincount(place, weights=target, minlength=len(limits) + 1))[:-1]
        usable = (count >= smallest) & (n - count >= smallest)
        if usable.any():
            gain = np.where(usable, below ** 2 / np.maximum(count, 1)
                            + (total - below) ** 2 / np.maximum(n - count, 1) - total ** 2 / n, -1)
            if gain.max() > best:
                best, found = gain.max(), (s, float(limits[gain.argmax()]))
    return found


def _grow(values: np.ndarray, target: np.ndarray, rows: np.ndarray, path: Rule, depth: int,
          step: np.ndarray, rules: dict[Rule, None]) -> None:
    """Grow one tree from ``rows`` on; every path joins ``rules``, leaf means go to ``step``."""
    if path:
        rules.setdefault(path)
    split = _best_split(values[rows], target[rows], max(5, len(values) // 500)) if depth else None
    if split is None:
        step[rows] = target[rows].mean()
        return
    above = values[rows, split[0]] > split[1]
    for side in (False, True):
        _grow(values, target, rows[above == side], (*path, Condition(split[0], side, split[1])),
              depth - 1, step, rules)


def _holds(rule: Rule, values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(values[:, c.statistic] > c.limit) == c.above for c in rule])


def fit_rules(values: np.ndarray, good: np.ndarray, trees: int = 25, depth: int = 3,
              penalty: float = 0.002, steps: int = 600) -> RuleEnsemble:
    """Grow trees on what the earlier ones left unexplained, then fit L1-penalised logistic
    weights for their paths by accelerated proximal gradient steps."""
    rate = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
    if len(good) == 0 or good.min() == good.max():
        return RuleEnsemble(float(np.log(rate / (1 - rate))), ())
    found: dict[Rule, None] = {}
    left, rng = good - good.mean(), np.random.default_rng(11)
    for _ in range(trees):
        step = np.zeros(len(good))
        drawn = np.flatnonzero(rng.random(len(good)) < 0.7)
        if len(drawn) > 10:
            _grow(values, left, drawn, (), depth, step, found)
        left = left - 0.5 * step
    rules = list(found)
    if not rules:
        return RuleEnsemble(float(np.log(rate / (1 - rate))), ())
    x = np.column_stack([_holds(r, values) for r in rules]).astype(np.float64)
    reach = 4 * len(x) / np.linalg.norm(np.column_stack([x, np.ones(len(x))]), 2) ** 2
    weights, intercept = np.zeros(len(rules)), np.log(rate / (1 - rate))
    ahead, ahead_intercept, pace = weights, intercept, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_intercept))) - good
        moved = ahead - reach * (x.T @ error) / len(x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - reach * penalty, 0)
        new_intercept = ahead_intercept - reach * error.mean()
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / next_pace
        ahead, ahead_intercept = new + push * (new - weights), new_intercept + push * (new_intercept - intercept)
        weights, intercept, pace = new, new_intercept, next_pace
    return RuleEnsemble(float(intercept), tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def train_quality_rules(docs: DataFrame, labels: DataFrame, usable: Column, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality",
                        max_labelled: int = 10_000) -> RuleEnsemble:
    """Fit the ensemble on about ``max_labelled`` labelled documents, drawn by a hash of their id.

    ``usable`` selects the rows of ``labels`` (0 or 1, nulls left out) that may be learned from.
    Without labels of both kinds the ensemble has no rules and gives every text the same score.
    """
    known = labels.where(usable & F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("__id"), F.col(label_column).cast("double").alias("__good"))
    n = known.count()
    if n == 0:
        return fit_rules(np.zeros((0, len(STATISTICS))), np.zeros(0))
    drawn = known.where(unit_hash("__id") < min(1.0, max_labelled / n))
    # At most about max_labelled pairs of an id and a label: small enough for every task.
    sample = docs.join(F.broadcast(drawn), F.col(id_column) == F.col("__id"))
    rows = with_statistics(sample, text_column, F.col("__id"), F.col("__good")).collect()
    rows.sort(key=lambda row: tuple(row))
    table = np.array([tuple(row)[1:] for row in rows], dtype=np.float64).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(table[:, 1:], table[:, 0])


def score_column(ensemble: RuleEnsemble) -> Column:
    """The ensemble as one Spark expression over the statistics columns."""
    def condition(c: Condition) -> Column:
        value = F.col(f"__{STATISTICS[c.statistic]}")
        return value > c.limit if c.above else value <= c.limit

    terms = [F.when(reduce(Column.__and__, map(condition, rule)), F.lit(weight)).otherwise(0.0)
             for rule, weight in ensemble.rules]
    return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(ensemble.intercept))))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, *kept: Column, text_column: str = "text",
                  accept_from: float = 0.3) -> DataFrame:
    """The ``kept`` columns, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``accept_from`` on) for every row.

    Null and empty texts get the score of an empty text, repeated rows repeated results, and an
    empty table an empty result. Columns of ``docs`` that are not in ``kept`` are dropped, so
    their names cannot clash.
    """
    rated = with_statistics(docs, text_column, *kept)
    names = [c for c in rated.columns if c not in {f"__{s}" for s in STATISTICS}]
    return rated.select(*names, score_column(ensemble).alias("score")).select(
        *names, "score", (F.col("score") >= accept_from).cast("int").alias("predicted"))


def with_quality(docs: DataFrame, ensemble: RuleEnsemble, name: str = "__quality", text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns and the score as column ``name``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc")
    return score_quality(docs, ensemble, whole, text_column=text_column).select("__doc.*", F.col("score").alias(name))
