"""Prepare a document corpus for training: filter, remove near-duplicates, mix and pack.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which is written and read again before the next stage.  All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.language import documents_in_known_languages
from churnscope.llm.mixing import mixed_documents
from churnscope.llm.near_duplicates import without_near_duplicates
from churnscope.llm.packing import packed_sequences
from churnscope.llm.quality import documents_of_good_quality
from churnscope.session import work_dir
from churnscope.sources.tables import read_table

STAGES = [
    ("language", documents_in_known_languages),
    ("quality", documents_of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed_documents),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result stays in a new folder below the checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
