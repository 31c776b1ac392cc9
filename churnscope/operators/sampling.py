"""Reproducible stratified split, stratified folds and SMOTE class balancing.

Row order comes from a seeded md5 hash of the key, so the split and folds do
not depend on partitioning.  The split only needs the last test row of each
class, which is found by counting hash prefixes; folds need every position, from
the range-partitioned running count in ``ordering`` (never a one-task window).
SMOTE interpolates between exact nearest minority rows, see ``neighbours``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.functions.columns import seeded_hash, unit_uniform
from churnscope.operators.neighbours import neighbour_lists
from churnscope.operators.ordering import global_rank
from churnscope.session import checkpoint_root

HASH_BITS = 60
PREFIX_BITS = 12
SORTED_ROWS = 10_000


def class_quotas(counts: dict[int, int], fraction: float = spec.TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: floor(f n_c) each, the rest of ceil(f n) by largest remainder.

    Ties in the remainder go to the larger class.  Exact rational arithmetic
    for f = p / q avoids float surprises.
    """
    from fractions import Fraction
    f = Fraction(fraction).limit_denominator(1_000_000)
    n = sum(counts.values())
    total = math.ceil(f * n)
    base = {c: math.floor(f * k) for c, k in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(f * counts[c] - base[c]), -counts[c], c))
    for c in order[:rest]:
        base[c] += 1
    return base


def _keyed(df: DataFrame, key: str, salt: str) -> DataFrame:
    """Add the order of the split: hash of the key, key, and a hash of the whole row for ties."""
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.withColumn("_place", F.struct(
        F.coalesce(seeded_hash(key, salt), F.lit(0)).alias("h"), F.col(key).alias("k"), tie.alias("t")))


def _cut(rows: DataFrame, position: int, bits: int) -> Row:
    """The ``_place`` at a 0-based position, found by counting ever longer prefixes of the hash.

    Each pass counts ``2 ** PREFIX_BITS`` prefixes and goes on with the rows of one,
    until so few are left that they can be sorted at once.
    """
    while bits < HASH_BITS:
        bits = min(HASH_BITS, bits + PREFIX_BITS)
        prefix = F.shiftright("_place.h", HASH_BITS - bits)
        counts = rows.groupBy(prefix.alias("prefix")).agg(F.count("*").alias("n")).collect()
        for chosen, n in sorted(counts):
            if position < n:
                break
            position -= n
        rows = rows.where(prefix == chosen)
        if n <= SORTED_ROWS:
            break
    return rows.orderBy("_place").offset(position).select("_place").first()[0]


def split_rows(df: DataFrame, key: str = spec.KEY, label: str = "label", fraction: float = spec.TEST_FRACTION,
               salt: str = spec.SPLIT_SALT) -> DataFrame:
    """Add ``split`` ('test' / 'train') to the rows with a label, without sorting them.

    Within each class the first quota rows in hash order are test.  The last of
    them is found by counting, and every row is compared with it where it stands.
    """
    rows = _keyed(df.where(F.col(label).isNotNull()), key, salt)
    first = F.shiftright("_place.h", HASH_BITS - PREFIX_BITS)
    counts: dict[int, dict[int, int]] = {}
    for value, prefix, n in rows.groupBy(label, first.alias("prefix")).agg(F.count("*").alias("n")).collect():
        counts.setdefault(value, {})[prefix] = n
    quotas = class_quotas({value: sum(found.values()) for value, found in counts.items()}, fraction)
    is_test = F.lit(False)
    for value, quota in quotas.items():
        if quota:
            position = quota - 1
            for prefix, n in sorted(counts[value].items()):
                if position < n:
                    break
                position -= n
            inside = rows.where((F.col(label) == value) & (first == prefix))
            last = _cut(inside, position, HASH_BITS if n <= SORTED_ROWS else PREFIX_BITS)
            cut = F.struct(F.lit(last.h).alias("h"), F.lit(last.k).cast(df.schema[key].dataType).alias("k"), F.lit(last.t).alias("t"))
            is_test = is_test | ((F.col(label) == value) & (F.col("_place") <= cut))
    return rows.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_place")


def stratified_split(df: DataFrame, key: str = spec.KEY, label: str = "label",
                     fraction: float = spec.TEST_FRACTION, folds: int = spec.N_FOLDS) -> DataFrame:
    """Add ``split`` ('test' / 'train') and, for train rows, ``fold`` (0..folds-1).

    Rows with a null label are dropped.  Within each class the first quota
    rows in hash order are test; the train rows continue the same order, so
    their fold is their train position modulo ``folds``.
    """
    labelled = df.where(F.col(label).isNotNull())
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, fraction)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas \
        else F.create_map(F.lit(0), F.lit(0))
    keyed = _keyed(labelled, key, spec.SPLIT_SALT)
    ranked = global_rank(keyed, [label], [F.asc("_place")], rank_col="_r").drop("_place")
    q = F.element_at(quota, F.col(label))
    return (ranked.withColumn("split", F.when(F.col("_r") < q, F.lit("test")).otherwise(F.lit("train")))
            .withColumn("fold", F.when(F.col("_r") >= q, F.pmod(F.col("_r") - q, F.lit(folds)).cast("int")))
            .drop("_r"))


# ---------------------------------------------------------------- SMOTE

def smote(train: DataFrame, features: Sequence[str], label: str = "label", k: int = 5,
          key: str = spec.KEY, seed: str = "smote") -> DataFrame:
    """Add synthetic minority rows until both classes have the majority's count.

    Each synthetic row is x + u (y - x) for a minority row x, one of its k
    nearest minority neighbours y and one u in [0, 1) shared by all columns.
    Base rows are used round-robin; neighbour and u are drawn from seeded
    hashes of the synthetic row number, so the draw is reproducible.  All
    train rows are kept with ``is_synthetic`` false.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select(key, F.lit(False).alias("is_synthetic"), F.col(label).cast("int").alias(label),
                        *[F.col(c).cast("double").alias(c) for c in features])
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return base
    # Materialised once: it is read twice (minority rows and the final union), and
    # the plans built on it stay small enough for the optimizer.
    base = base.checkpoint(eager=True)
    minority = min(counts, key=lambda c: (counts[c], c))
    m = counts[minority]
    if m < 2:
        return base
    minority_rows = base.where(F.col(label) == minority).drop("is_synthetic")
    ids = global_rank(minority_rows.withColumn("_tb", F.xxhash64(*[F.col(c) for c in minority_rows.columns])),
                      [], [F.asc(key), F.asc("_tb")], rank_col="_id").drop("_tb")
    lists = neighbour_lists(ids, features, k).checkpoint(eager=True)
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("_j")), F.size("_neighbours").cast("long")).cast("int")
    draws = (spark.range(max(counts.values()) - m).withColumnRenamed("id", "_j")
             .withColumn("_id", F.col("_j") % F.lit(m)).join(lists, "_id")
             .select("_x", F.get("_neighbours", pick).alias("_nbr"), unit_uniform("_j", salt=seed).alias("_u")))
    # The joined pairs are materialised before interpolating: wide lists of renamed
    # columns would make the optimizer's constraint inference blow up.
    pairs = (draws.join(lists.select(F.col("_id").alias("_nbr"), F.col("_x").alias("_y")), "_nbr")
             .select("_u", "_x", "_y").checkpoint(eager=True))
    synth = pairs.select(F.lit(None).cast("string").alias(key), F.lit(True).alias("is_synthetic"),
                         F.lit(minority).cast("int").alias(label),
                         *[(F.col("_x")[i] + F.col("_u") * (F.col("_y")[i] - F.col("_x")[i])).alias(c)
                           for i, c in enumerate(features)])
    return base.unionByName(synth)
