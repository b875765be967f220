"""Stages of the corpus pipeline on rows with missing and reused ids."""

from __future__ import annotations

import random

from corpus_pipeline import drop_low_quality, drop_near_duplicates, mask_secrets, mix_to_weights
from tests.llm.rows import document, documents, no_documents


def test_near_duplicates_with_missing_and_reused_ids(spark):
    rng = random.Random(8)
    a, b, c, d, e, f = (document(rng, "en", 60) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (1, c), (2, c.upper()), (2, d), (2, e), (3, f), (3, f), (None, f), (4, None), (5, "")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    want = [(None, a), (None, b), (1, c), (2, d), (2, e), (3, f), (4, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_stages_take_odd_rows_and_clashing_columns(spark, tmp_path):
    docs = documents(spark)
    labels = docs.where("doc_id < 80").selectExpr("doc_id", "1 as quality").distinct()
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for stage in (drop_low_quality, drop_near_duplicates, mask_secrets, mix_to_weights):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        rows = kept.collect()
        assert rows and {r["spans"] for r in rows} == {"z"}
        assert stage(spark, no_documents(spark), str(tmp_path)).count() == 0


def test_secrets_are_masked_and_other_rows_stay(spark):
    docs = documents(spark)
    # A credential made up for the test.
    leaked = docs.where("doc_id = 3").selectExpr("500L as doc_id", "'my password=abcdef99 is' as text", *docs.columns[2:])
    rows = mask_secrets(spark, docs.unionByName(leaked), "").collect()
    texts = [r["text"] for r in rows if r["doc_id"] == 500]
    assert texts == ["my [SECRET] is"] and [r["n_chars"] for r in rows if r["doc_id"] == 500] == [14]
    assert sorted(str(tuple(r)) for r in rows if r["doc_id"] != 500) == sorted(str(tuple(r)) for r in docs.collect())
