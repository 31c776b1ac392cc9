"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is the set of its word shingles.  Its signature has ``COORDINATES``
values; each joins the minima of three hash functions, so two documents agree
in one with the cube of their similarity.  Documents are posted under each
coordinate and value, collisions are counted, and pairs that agree often enough
are compared on their full sets.

The number of comparisons follows the number of documents, not the square of a
group's size:

- documents with equal sets form one class and take part once;
- a pair that agrees in ``min_matches`` coordinates also agrees in one of the
  first ``COORDINATES - min_matches + 1``, so only this prefix is posted;
- in each posting list, documents are first compared with the one that shares
  most coordinates with others.  Documents that were compared with the same one
  form its family, and unless a family is connected by then, a second pass looks
  for links between its groups, so none is passed over;
- the second pass posts longer signatures, each document's rarest values first.
  Documents that only share a page template then meet under no common value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.texts import mix64, seeded, text_blocks, word_hashes
from churnscope.operators.joins import attach, checked_small
from churnscope.session import checkpoint_root
from churnscope.sources.tables import read_table

COORDINATES = 24
FINE_COORDINATES = 128
# Documents that share a value of a long signature: below the first number the value
# is rare, from the second on it is too common to compare all that have it.
RARE_VALUE, COMMON_VALUE = 8, 64
FAMILY_BLOCK = 1000
_HASHES = max(3 * COORDINATES, FINE_COORDINATES)
_FACTORS = seeded(11, _HASHES) | np.uint64(1)
_OFFSETS = seeded(12, _HASHES)


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words forms one shingle."""
    for lo, hi in text_blocks(texts):
        hashes, starts = word_hashes(texts[lo:hi])
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            width = min(words, b - a)
            shingles = np.zeros(b - a - width + 1 if width else 0, np.uint64)
            for k in range(width):
                shingles = mix64(shingles * np.uint64(3) + hashes[a + k:a + k + len(shingles)])
            yield np.unique(shingles)


def _minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of each of ``n`` hash functions over a non-empty set."""
    low = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at:at + 1024]
        low = np.minimum(low, (_FACTORS[:n, None] * part + _OFFSETS[:n, None]).min(axis=1))
    return low


def signature(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of one non-empty set."""
    low = mix64(_minima(shingles, 3 * COORDINATES)).reshape(COORDINATES, 3)
    return mix64(low[:, 0] + low[:, 1] * np.uint64(3) + low[:, 2] * np.uint64(5)).view(np.int64)


def _fine_signatures(words: int):
    @F.pandas_udf("array<long>")
    def run(texts: pd.Series) -> pd.Series:
        # Values carry their coordinate, so equal ones always stand at the same place.
        return pd.Series([mix64(mix64(_minima(s, FINE_COORDINATES)) ^ _OFFSETS[:FINE_COORDINATES]).view(np.int64)
                          for s in shingle_sets(texts.tolist(), words)])
    return run


def _signatures(words: int):
    @F.pandas_udf("n_shingles long, digest binary, signature array<long>")
    def run(texts: pd.Series) -> pd.DataFrame:
        out = []
        for s in shingle_sets(texts.tolist(), words):
            if len(s):
                digest = np.array([s.sum(), mix64(s ^ _OFFSETS[0]).sum()]).tobytes()
                out.append((len(s), digest, signature(s)))
            else:
                out.append((0, None, None))
        return pd.DataFrame(out, columns=["n_shingles", "digest", "signature"])
    return run


def _similar(words: int, percent: int):
    @F.pandas_udf("boolean")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        keep = []
        for lo in range(0, len(left), 256):
            pairs = list(zip(left[lo:lo + 256], right[lo:lo + 256], strict=True))
            texts = list(dict.fromkeys(t for pair in pairs for t in pair))
            sets = dict(zip(texts, shingle_sets(texts, words), strict=True))
            for x, y in ((sets[a], sets[b]) for a, b in pairs):
                either = len(np.union1d(x, y))
                keep.append(100 * (len(x) + len(y) - either) >= percent * either)
        return pd.Series(keep, dtype=bool)
    return run


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int,
               min_matches: int) -> DataFrame:
    """The pairs (a, b) that agree in enough coordinates and are similar on their full sets."""
    signed = classes.select("id", "signature")
    matches = F.size(F.filter(F.arrays_zip("sig_a", "sig_b"), lambda p: p["sig_a"] == p["sig_b"]))
    pairs = (pairs.join(signed.toDF("a", "sig_a"), "a").join(signed.toDF("b", "sig_b"), "b")
             .where(matches >= min_matches).select("a", "b").checkpoint())
    # Only the texts of paired documents are moved; while their ids are few, the filter needs no shuffle.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(checked_small(ids), "id", "left_semi").checkpoint()
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .where(_similar(words, percent)("text_a", "text_b")).select("a", "b").checkpoint())


def _linked_groups(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between documents of different groups, as pairs of the groups' roots."""
        rows = rows.drop_duplicates("id")
        sets = list(shingle_sets(rows["text"].tolist(), words))
        sizes, roots = np.array([len(s) for s in sets]), rows["root"].to_numpy()
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles)
        shingles, owners = shingles[order], owners[order]
        names, counts = np.unique(roots, return_counts=True)
        found = set()
        # Every pair between groups has a member outside the largest one.
        for i in np.flatnonzero(roots != names[counts.argmax()]):
            begins = np.searchsorted(shingles, sets[i], "left")
            spans = np.searchsorted(shingles, sets[i], "right") - begins
            at = np.repeat(begins - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            common = np.bincount(owners[at], minlength=len(sets))
            near = (100 * common >= percent * (sizes[i] + sizes - common)) & (roots != roots[i])
            found |= {(int(roots[i]), int(r)) for r in np.unique(roots[near])}
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")
    return run


def rare_postings(signed: DataFrame, min_matches: int) -> DataFrame:
    """The values under which each document (id, root, signature) has to be posted: (id, root, value, common).

    Values are ordered by how many documents have them, with all below
    ``RARE_VALUE`` documents taken as equally rare.  Two documents that agree in
    ``min_matches`` values then agree in one that is among the first
    ``FINE_COORDINATES - min_matches + 1`` of both.
    """
    values = signed.select("id", "root", F.explode("signature").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= RARE_VALUE)
    ordered = (attach(values, counts, ["value"], spread_by=["id"]).groupBy("id", "root")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "value"))).alias("values")))
    first = F.slice("values", 1, FINE_COORDINATES - min_matches + 1)
    return (ordered.select("id", "root", F.explode(first).alias("v"))
            .select("id", "root", "v.value", (F.col("v.n") >= COMMON_VALUE).alias("common")))


def _between_groups(families: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join different groups of a family (head, id): documents that share a posting with its head.

    Families that form one group are skipped.  The documents of the others are
    posted under their rarest values, where fewer than ``COMMON_VALUE`` meet.  Only
    documents that consist almost wholly of common text are left for ``_in_blocks``.
    """
    named = (families.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("head", "id", F.coalesce("root", "id").alias("root")))
    parted = (named.groupBy("head").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low < high and n > 2").select("head"))
    members = attach(named, parted, ["head"], spread_by=["id"], how="inner").checkpoint()
    ids = members.select("id", "root").distinct()
    signed = (texts.join(checked_small(ids), "id").dropDuplicates(["id"])
              .select("id", "root", _fine_signatures(words)("text").alias("signature")).checkpoint())
    # Four standard deviations below the matches expected at the limit: about 1 in 30,000 such pairs has fewer.
    share = percent / 100
    least = int(FINE_COORDINATES * share - 4 * (FINE_COORDINATES * share * (1 - share)) ** 0.5)
    posts = rare_postings(signed, least).checkpoint()
    one = posts.where("not common").select("value", F.col("id").alias("a"), F.col("root").alias("root_a"))
    two = one.toDF("value", "b", "root_b")
    pairs = one.join(two, "value").where("a < b and root_a <> root_b").select("a", "b").distinct()
    links = _confirmed(pairs, signed, texts, words, percent, least)
    rest = checked_small(posts.where("common").select("id").distinct())
    return links.unionByName(_in_blocks(members.join(rest, "id", "left_semi"), texts, words, percent))


def _in_blocks(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the groups of each family (head, id, root), from comparing all its full sets.

    A family is compared in blocks of about ``FAMILY_BLOCK`` documents, two at a time.
    """
    sizes = members.groupBy("head").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    members = attach(members, sizes, ["head"], spread_by=["id"], how="inner")
    texts = texts.join(checked_small(members.select("id").distinct()), "id", "left_semi")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocks = (members.join(texts, "id").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("head", "id", "root", "text", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    return blocks.groupBy("head", "x", "y").applyInPandas(_linked_groups(words, percent), "a long, b long").checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, min_matches: int = 4) -> DataFrame:
    """Group the documents (doc_id, text) that are linked by similar shingle sets.

    Two documents are linked when ``100 * common shingles >= percent * all
    shingles`` of the two; a pair of that similarity is missed only if fewer
    than ``min_matches`` of its coordinates agree (under 1 in 1,000 pairs at 80
    percent, fewer above).  Returns (doc_id, n_shingles, component_id, kept):
    the group is named by its smallest doc_id, and ``kept`` marks that one.

    Texts that are null or hold no words have no shingles and stay alone.  Rows
    without a doc_id are returned with no component and kept.  doc_id is a key;
    rows that repeat one share its result.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.select("id", _signatures(words)("text").alias("s")).select("id", "s.*").checkpoint()
    members = signed.select("id", "n_shingles", "digest")
    first = members.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = first.where("n > 1").select("digest", "first")
    # While the groups of copies are few, a group with very many copies is never brought together.
    repeats = members.join(checked_small(copies), "digest").where("id > first").select("id", "first").distinct().checkpoint()
    classes = signed.where("digest is not null and id is not null").join(repeats, "id", "left_anti")

    prefix = F.slice("signature", 1, COORDINATES - min_matches + 1)
    posts = classes.select("id", F.posexplode(prefix).alias("at", "value")).select(
        "id", F.xxhash64("at", "value").alias("post"))
    lists = posts.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    posts = posts.join(lists, "post").checkpoint()
    # The document that shares most with others stands nearest to the text that the others were made from.
    shared = posts.groupBy("id").agg(F.sum("n").alias("shared"))
    posts = posts.select("post", "id").join(shared, "id")
    heads = posts.groupBy("post").agg(F.max(F.struct("shared", (-F.col("id")).alias("id")))["id"].alias("head"))
    posts = posts.select("post", "id").join(heads.select("post", (-F.col("head")).alias("head")), "post").checkpoint()

    families = posts.select("head", "id").distinct().checkpoint()
    pairs = families.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    links = _confirmed(pairs, classes, texts, words, percent, min_matches)
    more = _between_groups(families, connected_components(links), texts, words, percent)
    groups = connected_components(links.unionByName(more)
                                  .unionByName(repeats.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    return (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles at 85 percent."""
    return near_duplicates(read_table(spark, base, "documents"), words=3, percent=85, min_matches=5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    A document without a doc_id takes part under a number made from its text, above
    2**62, so one with a doc_id is kept rather than it.  Rows that repeat both
    the doc_id and the text are reduced to one.
    """
    text = F.coalesce("text", F.lit(""))
    made = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = docs.select(F.when(F.col("doc_id").isNull(), made).otherwise(F.col("doc_id").cast("long")).alias("_id"),
                        F.md5(text.cast("binary")).alias("_text"), F.struct("*").alias("document"))
    gone = (near_duplicates(keyed.select(F.col("_id").alias("doc_id"), "document.text")).where("not kept")
            .select(F.col("doc_id").alias("_id")))
    left = keyed.join(gone, "_id", "left_anti")
    # Only rows that occur more than once are moved.
    repeated = checked_small(keyed.groupBy("_id", "_text").count().where("count > 1").select("_id", "_text"))
    once = left.join(repeated, ["_id", "_text"], "left_anti")
    again = left.join(repeated, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"])
    return once.unionByName(again).select("document.*")
