"""From raw documents to packed training sequences, in five stages.

Each stage reads all documents that the one before kept, and is written to the shared folder
before the next one starts, so a failed run loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.jobs.common import read_keyed
from weft.llm.common import fold_of, staged
from weft.llm.mixing import first_words, mix_sources, mixture_plan, sampling_rows
from weft.llm.packing import pack_documents
from weft.llm.quality_rules import RuleEnsemble, score_quality, train_quality_rules, with_quality
from weft.llm.queries import vocabulary_path
from weft.llm.secrets import find_secrets, join_secrets, redacted, text_digest
from weft.llm.simhash_dedup import near_duplicate_groups


def _as_before(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` only."""
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def _quality_rules(spark: SparkSession, sf_dir: str, docs: DataFrame) -> RuleEnsemble:
    return train_quality_rules(docs, read_keyed(spark, sf_dir, "labels"), fold_of("doc_id", 5) != 0)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects.

    Null and empty texts are scored like any other. Rows stay or go by their text alone, so repeated
    rows share their fate.
    """
    rules = _quality_rules(spark, sf_dir, docs)
    kept = score_quality(docs, rules, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc"))
    return kept.where("predicted = 1").select("__doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Ids may be missing or reused: rows are told apart by id and text, missing ids come last, and of
    rows that repeat both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), text_digest().alias("digest"))
    keyed = docs.withColumn("__row", row)
    groups = near_duplicate_groups(keyed, id_column="__row")
    dropped = groups.where("__row <> component_id").select(F.col("__row").alias("__dropped")).distinct()
    kept = keyed.join(dropped, F.col("__row") == F.col("__dropped"), "left_anti")
    repeated = groups.groupBy("__row").count().where("count > 1").limit(1).count()
    return _as_before(docs, kept.dropDuplicates(["__row"]) if repeated else kept)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask.

    Every row stays. Null and empty texts, and texts without a secret, are left as they are.
    """
    found = join_secrets(docs.withColumn("__text_digest", text_digest()), find_secrets(docs), spans_column="__spans")
    text = redacted(F.col("text"), F.col("__spans"))
    return _as_before(docs, _with_text(found, F.col("__spans").isNotNull(), text))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources have the shares of the mix. Documents with a
    high quality score are drawn before others.

    A missing source is a source of its own. Texts without words, null ones included, are kept once per
    complete epoch of their source, and repeated rows are taken alike.
    """
    # Learned from all labelled documents: those left after the first stage are nearly all good ones.
    rules = _quality_rules(spark, sf_dir, read_keyed(spark, sf_dir, "documents"))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc")
    # Written with the documents, so that they are scored once; the plan reads the narrow columns only.
    rows = staged(sampling_rows(with_quality(docs, rules), whole, weight=F.col("__quality")), "mix-rows")
    mixed = mix_sources(rows, mixture_plan(rows))
    copies = F.col("__copies") + (F.col("__part") > 0).cast("long")
    each = mixed.where(copies > 0).select("__doc.*", "__copies", "__part", F.explode(F.sequence(F.lit(1), copies)).alias("__copy"))
    cut = F.col("__copy") > F.col("__copies")
    return _as_before(docs, _with_text(each, cut, first_words(F.col("text"), F.col("__part"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences; a null or empty text is one end mark."""
    return pack_documents(docs, vocabulary_path())


def _with_text(docs: DataFrame, where: Column, text: Column) -> DataFrame:
    """Give the rows where ``where`` holds a new text, and its length where lengths are kept."""
    docs = docs.withColumn("text", F.when(where, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.when(where, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return docs


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the packed pieces."""
    docs = read_keyed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
