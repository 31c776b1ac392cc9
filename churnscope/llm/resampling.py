"""Draw the documents that resemble a target collection, by importance resampling.

A document's features are its runs of one to three words, hashed to buckets.  Each
bucket has a gain: how much more usual it is in the target texts than in the
documents.  The gains form one small array, and a document weighs the sum over its
features.  Random noise, fixed for each doc_id, is added to the weights, and the
highest scores are drawn, which equals drawing without replacement in proportion
to the exponential of the weights.

No ranking of all documents is needed.  A quantile sketch gives a narrow bracket for
the lowest drawn score, exact counts outside of it confirm or widen it, and only
what lies inside is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.joins import checked_small
from churnscope.operators.ordering import global_rank, running_sums
from churnscope.session import work_dir
from churnscope.sources.tables import read_table

BUCKETS = 10_000
SKETCH = 10_000  # the sketch's ranks are right to one part in so many
_RUN_BYTES = 1 << 20
# Digits, letters and everything beyond ASCII form words; A-Z count as a-z.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_runs(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Run by run through a UTF-8 text: the number of words, and the buckets of the features that end there."""
    text = text.translate(_WORD_BYTES)
    before: list[bytes] = []
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _RUN_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        spaced = [b" " + w for w in words]
        # A checksum can be carried on, so longer features start from the shorter ones.
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        old = len(before)
        yield len(words) - old, np.array(one[old:] + two[max(old - 1, 0):] + three, np.int64) % BUCKETS
        before, at = words[-2:], end


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, np.int64)
    for rows in batches:
        for text in rows["text"]:
            for _, buckets in feature_runs(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": seen, "n": counts[seen]})


def _utf8(docs: DataFrame):
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task adds up its own first."""
    found = docs.select(_utf8(docs)).mapInPandas(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares in the target and the corpus, in thousandths, rounded down."""
    of_target, of_corpus = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for t, s in zip(target.tolist(), corpus.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of the documents (doc_id, text); a row without an id has no score."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(out, texts, strict=True):
            for words, buckets in feature_runs(text):
                row += words, len(buckets), gains[buckets].sum()
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    key = F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.log(-F.log(chance)) * -1000.0)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), weigh(_utf8(docs)).alias("w"))
            .select("doc_id", "w.*").withColumn("score", F.col("weight") + noise))


def kth_highest(rows: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The ``k``-th highest value of a whole-number column, and how many rows lie above it."""
    value, total, reach = F.col(column), rows.count(), 2 / SKETCH
    while True:
        ends = [max(0.0, 1 - k / total - reach), min(1.0, 1 - k / total + reach)]
        low, high = rows.agg(F.percentile_approx(value, ends, SKETCH)).first()[0]
        above, reached = rows.agg(F.count_if(value > high), F.count_if(value >= low)).first()
        if above < k <= reached:
            break
        reach *= 8
    inside = rows.where(value.between(low, high)).groupBy(column).agg(F.count("*").alias("n"))
    found = (running_sums(inside, [], [F.desc(column)], ["n"]).where(F.col("cum_n") >= k - above)
             .orderBy(F.desc(column)).first())
    return found[column], above + found["cum_n"] - found["n"]


def draw_highest(scored: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """Add the ``rank`` of the drawn documents to the stored result of ``weigh_documents``.

    Draws the given share, rounded down, of the documents with at least
    ``least_words`` words and an id.  Ties go to the smaller doc_id; rows that repeat
    the last drawn id and score are drawn with it.
    """
    able = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    k = percent * able.count() // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select("*", unranked)
    score, above = kth_highest(able, "score", k)
    level = able.where(F.col("score") == score).select((-F.col("doc_id")).alias("backwards"))
    last, _ = kth_highest(level, "backwards", k - above)
    drawn = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull() & (
        (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= -last)))
    ranked = global_rank(scored.where(drawn), [], [F.desc("score"), F.asc("doc_id")])
    return (ranked.withColumn("rank", F.col("rank") + 1)
            .unionByName(scored.where(~F.coalesce(drawn, F.lit(False))).select("*", unranked)))


def rank_by_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight, score and rank of each document (doc_id, text) after the texts of ``target``; undrawn ones have no rank.

    Null and empty texts have no features and weight 0.  Repeated rows are
    weighed each.  Other columns are not read.
    """
    gains = bucket_gains(feature_counts(target), feature_counts(docs))
    spark = docs.sparkSession
    folder = f"{work_dir(spark, 'resampling')}/scored"
    scored = weigh_documents(docs, gains, seed)
    scored.write.parquet(folder)
    return draw_highest(spark.read.schema(scored.schema).parquet(folder), percent, least_words)


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn documents themselves, with all their columns."""
    drawn = rank_by_target(docs, target, percent, least_words, seed).where("rank is not null").select("doc_id").distinct()
    return docs.join(checked_small(drawn), "doc_id", "left_semi").select(docs.columns)


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts, and the drawn twentieth ranked."""
    return rank_by_target(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
