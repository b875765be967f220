"""Runnable free-text jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.jobs.common import materialize, output_dir, read_lines, table_path
from weft.plans import text as T
from weft.plans.search import piece_index, search_lines
from weft.sinks.files import write_routed_text, write_tsv
from weft.sources.lines import read_line_table

SEARCH_TERMS = ("shizen", "quka", "Ka", "zen zen", "fi", "été", "日光", "π", "🎵")


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "text_lines")


def write_word_count(counts: DataFrame, path: str) -> None:
    """``token<TAB>n`` lines in ascending token order (UTF-8 bytes), to a new folder."""
    write_tsv(counts, path, ["token", "n"], order_by=[F.col("token").asc()])


def count_words(spark: SparkSession, inputs: Sequence[str], path: str) -> DataFrame:
    """Word count over one or more line tables read as one set of lines, written to ``path``."""
    counts = materialize(T.word_count(read_line_table(spark, list(inputs))))
    write_word_count(counts, path)
    return counts


def word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Token counts of the text lines, written as tab-separated text."""
    out = out or output_dir(spark, "word_count")
    return count_words(spark, [table_path(data_dir, "text_lines")], f"{out}/word_count")


def word_count_route_tokens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Token counts, plus every token occurrence filed under its bucket folder."""
    out = out or output_dir(spark, "word_count_route_tokens")
    lines = _text(spark, data_dir)
    write_routed_text(T.routed_tokens(lines), f"{out}/tokens", "bucket", "token")
    per_bucket = materialize(T.routed_token_counts(lines))
    counts = per_bucket.groupBy("token").agg(F.sum("n").alias("n"))
    write_word_count(counts, f"{out}/word_count")
    return per_bucket


def word_count_route_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Token counts, plus every whole line filed under the bucket of its first character."""
    out = out or output_dir(spark, "word_count_route_lines")
    lines = _text(spark, data_dir)
    routed = T.routed_lines(lines)
    write_routed_text(routed, f"{out}/lines", "bucket", "line")
    write_word_count(T.word_count(lines), f"{out}/word_count")
    return routed


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences with their positions."""
    return T.tokenize_lines(_text(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens."""
    return T.top_words(T.word_count(_text(spark, data_dir)), k)


def bucket_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct tokens per bucket."""
    return T.bucket_token_counts(_text(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens and exact occurrences."""
    return T.approx_distinct_words(_text(spark, data_dir))


def document_key_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k tokens that tell most about each text file."""
    counts = materialize(T.file_token_counts(_text(spark, data_dir)))
    return T.key_terms(counts, counts.select("file_name").distinct().count(), k)


def index_text(spark: SparkSession, data_dir: str, out: str, part_lines: int = 100_000) -> None:
    """Store the text lines in ``out/lines``, in parts of ``part_lines`` line ids, and the index of
    their pieces in ``out/pieces``. Any number of searches can use them."""
    part = F.floor(F.col("line_id") / part_lines)
    lines = read_lines(spark, data_dir, "text_lines").select("line_id", "file_name", "line", part.alias("part"))
    lines.write.mode("errorifexists").partitionBy("part").parquet(f"{out}/lines")
    piece_index(lines).write.mode("errorifexists").parquet(f"{out}/pieces")


def search_text(spark: SparkSession, out: str, terms: Sequence[str]) -> DataFrame:
    """The lines stored by ``index_text`` that contain any of ``terms``."""
    lines = spark.read.schema("line_id bigint, file_name string, line string, part bigint").parquet(f"{out}/lines")
    pieces = spark.read.schema("piece string, part bigint, line_id bigint").parquet(f"{out}/pieces")
    return search_lines(lines, pieces, terms)


def text_search(spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """Index the text lines and search them for ``terms``."""
    out = output_dir(spark, "text_search")
    index_text(spark, data_dir, out)
    return search_text(spark, out, terms)
