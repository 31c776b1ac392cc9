"""The filtering stages of the corpus pipeline leave the documents' own columns alone."""

from __future__ import annotations

import random

from churnscope.llm.language import documents_in_known_languages
from churnscope.llm.mixing import mixed_documents
from churnscope.llm.near_duplicates import without_near_duplicates
from churnscope.llm.quality import documents_of_good_quality

DOCS = "doc_id long, text string, lang string, source string, language string, quality_score string, _id string, _text string"


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["the", "house", "river", "with", "thing"], k=40)), "en", "a", f"l{i}", f"q{i}", f"i{i}", f"t{i}")
            for i in range(120)]
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([(i, 1) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (documents_in_known_languages, documents_of_good_quality, without_near_duplicates, mixed_documents):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        found = {tuple(r) for r in left.collect()}
        assert found <= set(rows) and len(found) > 100
