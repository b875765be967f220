"""Secret scanning with linked multipart credentials, in DataFrame operations only.

Some parts of a credential are recognisable alone: labelled assignments, cloud access ids and
long hexadecimal strings. Others are weak candidates that also occur in harmless text: a bare
40-character key, an account name, an endpoint address. Weak candidates count only when the
parts that complete them lie within ``scope`` characters of the same document, which an interval
join over position buckets decides. Each bucket keeps only the first and last position of each
kind of part, so the join stays small however many candidates a document has.

Positions are code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.llm.common import staged


@dataclass(frozen=True)
class Kind:
    """A pattern, what part of a credential it shows, and which other parts must lie near it
    (none: it counts alone). ``value_group`` must have at least ``min_value`` characters."""

    name: str
    pattern: str
    part: str
    needs: tuple[str, ...] = ()
    value_group: int = 0
    min_value: int = 0


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", value_group=2, min_value=6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    Kind("hex", r"[0-9a-f]{24,}", "secret"),
    Kind("bare_key", r"(?<![A-Za-z0-9+/])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
         "secret", ("identifier",)),
    Kind("account", r"""(?i:user_?name|user_?id|login|account_?id|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
         "identifier", ("secret",)),
    Kind("endpoint", r"[a-z]{2,12}://[A-Za-z0-9_.:@-]{4,}(?:/[A-Za-z0-9_./-]*)?", "endpoint",
         ("identifier", "secret")),
)
PIECE = 256
BASE_KINDS = tuple(k.name for k in KINDS if not k.needs)


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """All leftmost non-overlapping matches as structs: their number, the text length since the
    match before, their own length, and whether the value is long enough."""
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.length)
    values = (F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value_group)), F.length)
              if kind.value_group else lengths)
    rows = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), values.alias("value"))
    return F.filter(
        F.transform(rows, lambda m, i: F.struct(
            F.lit(order).alias("kind"), i.alias("number"), m["gap"].alias("gap"),
            m["length"].alias("length"), (m["value"] >= kind.min_value).alias("valid"))),
        lambda m: m["length"].isNotNull())


def _candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per match: document key, kind, start and end. Only documents with a match leave
    the scan, and their text does not."""
    text = F.col(text_column)
    hit = text.rlike("|".join(f"(?:{k.pattern})" for k in KINDS))
    found = docs.where(hit).select(
        F.col(id_column).alias("__id"), text_digest(text_column).alias("__digest"),
        F.concat(*[_matches(text, i, k) for i, k in enumerate(KINDS)]).alias("matches"))
    matches = found.dropDuplicates(["__id", "__digest"]).select("__id", "__digest", F.inline("matches"))
    so_far = Window.partitionBy("__id", "__digest", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (matches.withColumn("end", end).where("valid")
            .select("__id", "__digest", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _linked(candidates: DataFrame, scope: int) -> DataFrame:
    """The weak candidates that have every part they need within ``scope`` characters."""
    part = F.element_at(F.array(*[F.lit(k.part) for k in KINDS]), F.col("kind") + 1)
    bucket = F.floor(F.col("start") / scope)
    parts = (candidates.groupBy(F.col("__id").alias("id"), F.col("__digest").alias("digest"),
                                bucket.alias("near"), part.alias("part"))
             .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    weak = candidates.where(F.col("kind").isin([i for i, k in enumerate(KINDS) if k.needs])).select(
        "*", F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"))
    # Within its own bucket any part is near; in a neighbouring one, the closest is its first or last.
    pairs = weak.join(parts, F.col("__id").eqNullSafe(F.col("id")) & (F.col("__digest") == F.col("digest"))
                      & (F.col("bucket") == F.col("near"))
                      & ((F.abs(F.col("first") - F.col("start")) <= scope)
                         | (F.abs(F.col("last") - F.col("start")) <= scope)))
    complete = reduce(Column.__or__, [
        (F.col("kind") == i) & reduce(Column.__and__, [F.array_contains("parts", n) for n in k.needs])
        for i, k in enumerate(KINDS) if k.needs])
    return (pairs.groupBy("__id", "__digest", "kind", "start", "end").agg(F.collect_set("part").alias("parts"))
            .where(complete).select("__id", "__digest", "kind", "start", "end"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 scope: int = 300) -> DataFrame:
    """Secrets of the documents that have any: ``__id, __digest`` (the document's id and a hash
    of its text) and ``spans``, an array of ``(start, kind, end, reached)`` ordered by start, then kind
    (an index into ``KINDS``). ``reached`` is the greatest end of the spans before, 0 for the first.

    Null and empty texts have no secrets. Rows repeated with the same id and text share one
    result row; an empty table gives an empty result. Other columns are not read.
    """
    candidates = staged(_candidates(docs, id_column, text_column), "secret-candidates")
    strong = candidates.where(F.col("kind").isin([i for i, k in enumerate(KINDS) if not k.needs]))
    earlier = Window.partitionBy("__id", "__digest").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0).cast("long"))
    return (strong.unionByName(_linked(candidates, scope)).withColumn("reached", reached).groupBy("__id", "__digest")
            .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "reached"))).alias("spans")))


def text_digest(text_column: str = "text") -> Column:
    """The hash by which ``find_secrets`` tells texts apart."""
    return F.xxhash64(F.col(text_column))


def join_secrets(docs: DataFrame, secrets: DataFrame, id_column: str = "doc_id",
                 digest_column: str = "__text_digest", spans_column: str = "spans") -> DataFrame:
    """``docs``, which carry ``text_digest`` as ``digest_column``, with the spans of ``find_secrets``
    as ``spans_column`` in its place; null where there are none. Texts need not be among the columns,
    and stay out of the join where they are not."""
    return docs.join(secrets.withColumnRenamed("spans", spans_column), F.col(id_column).eqNullSafe(F.col("__id")) & (F.col(digest_column) == F.col("__digest")),
                     "left").drop("__id", "__digest", digest_column)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in ``pieces`` of ``PIECE`` characters."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
    piece = lambda at: F.coalesce(F.get(pieces, at), F.lit(""))
    skip, rest = (start % PIECE + 1).cast("int"), (end % PIECE).cast("int")
    return F.when(first == last, F.substring(piece(first), skip, (end - start).cast("int"))).otherwise(F.concat(
        F.substring(piece(first), skip, F.lit(PIECE)), F.array_join(F.slice(pieces, first + 2, last - first - 1), ""),
        F.substring(piece(last), F.lit(1), rest)))


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span of ``find_secrets`` (overlapping ones as one) replaced by ``mask``.

    Counting characters from the start of a long text for every span would take quadratic time, so
    the text is first cut into short pieces, and what lies between the spans is put together from those.
    """
    whole = F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))
    apart = F.filter(spans, lambda s: s["start"] >= s["reached"])
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    # A one-element array hands the pieces to the inner function ready made.
    clear = F.transform(whole, lambda pieces: F.array_join(F.concat(
        F.transform(apart, lambda s: _cut(pieces, s["reached"], s["start"])),
        F.array(_cut(pieces, end, F.length(text).cast("long")))), mask))[0]
    return F.when(F.size(spans) > 0, clear).otherwise(text)
