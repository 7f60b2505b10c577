"""The corpus pipeline over generated tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_drop_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == columns
        assert 0 < kept.count() <= before, name
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.columns == ["doc_id", "token_ids"]
    assert 0.5 * before < tokens.count() < before
