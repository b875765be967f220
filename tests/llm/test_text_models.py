"""Language identification and quality rules: accuracy on documents held back, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents, no_documents
from weft.llm.common import fold_of
from weft.llm.language_id import identify_language, train_language_model, windows_of
from weft.llm.quality_rules import score_quality, train_quality_rules


def test_windows_hold_every_byte_once():
    data = np.arange(1200, dtype=np.int64).astype(np.uint8) | 1
    windows, owner = windows_of(data, np.array([0, 0, 513, 1200]))
    assert owner.tolist() == [0, 1, 1, 2, 2]
    assert windows.sum(dtype=np.int64) == data.sum(dtype=np.int64)


def test_languages_of_held_out_documents(spark):
    docs = documents(spark, 200)
    held_out = fold_of("doc_id", 4) == 2
    found = identify_language(docs, train_language_model(docs, ~held_out), "doc_id", "text", held_out.alias("held_out"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == docs.count()
    assert all(rows[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(200))
    assert [rows[200 + i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_no_labelled_text_gives_no_language(spark):
    assert train_language_model(no_documents(spark), F.lit(True)) is None
    assert identify_language(no_documents(spark), None).count() == 0
    assert {r["lang_pred"] for r in identify_language(documents(spark, 4), None).collect()} == {"und"}


def test_rules_tell_junk_from_prose(spark):
    docs = documents(spark, 300)
    # Every third document is made junk for the test: its words are followed by symbols.
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.regexp_replace("text", r"(\w+)", "$1&&&")).otherwise(F.col("text")))
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).distinct()
    rules = train_quality_rules(docs, labels, fold_of("doc_id", 5) != 0)
    rows = score_quality(docs, rules, F.col("doc_id")).collect()
    assert len(rows) == docs.count()
    assert all(r["predicted"] == int(r["doc_id"] % 3 != 0) for r in rows if r["doc_id"] < 300)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_labels_of_one_kind_or_none_give_one_score(spark):
    docs = documents(spark, 20)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for known in (labels, labels.limit(0)):
        rules = train_quality_rules(docs, known, F.lit(True))
        assert len({r["score"] for r in score_quality(docs, rules).select("score").collect()}) == 1
    assert score_quality(no_documents(spark), rules).count() == 0
