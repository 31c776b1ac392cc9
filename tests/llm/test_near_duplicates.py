"""Near-duplicate groups against comparing all pairs of documents."""

from __future__ import annotations

import random
import re

import pytest

from churnscope.llm import near_duplicates as module
from churnscope.llm.components import connected_components
from churnscope.llm.near_duplicates import near_duplicates, without_near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def made_up_texts() -> list[tuple]:
    """Invented texts: copies, copies with edited words, odd rows and unrelated texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE  two", "Ünder ünder", "same", "same"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            near = list(base)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("\n".join(near))
    texts.append(" ".join(rng.choices(words, k=60_000)))
    rng.shuffle(texts)
    return [(7 * i + 3, t, None, "s", None, "clash") for i, t in enumerate(texts)]


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            x, y = sets[a], sets[b]
            if a < b and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_groups_match_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, DOCS)
    for words, percent in ((3, 85), (5, 80)):
        got = near_duplicates(docs, words, percent).collect()
        assert len(got) == len(rows)
        assert {tuple(r) for r in got} == brute_force(rows, words, percent)


def template_pages(n: int) -> list[tuple]:
    """Invented pages: half of each text is a common template; every tenth page has a copy with one edited word."""
    rng = random.Random(9)
    template = " ".join(f"t{i}" for i in range(100))
    rows = []
    for i in range(n):
        own = [f"p{i}w{j}" for j in range(100)]
        rows.append((len(rows), template + " " + " ".join(own), None, "s", None, ""))
        if i % 10 == 0:
            own[rng.randrange(100)] = "edited"
            rows.append((len(rows), template + " " + " ".join(own), None, "s", None, ""))
    return rows


def test_pages_with_a_common_template_are_not_all_compared(spark, monkeypatch):
    compared = []
    confirmed, in_blocks = module._confirmed, module._in_blocks

    def count_pairs(pairs, *rest):
        pairs = pairs.checkpoint()
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    def count_members(members, *rest):
        members = members.checkpoint()
        compared.append(members.count() ** 2)
        return in_blocks(members, *rest)
    monkeypatch.setattr(module, "_confirmed", count_pairs)
    monkeypatch.setattr(module, "_in_blocks", count_members)
    for n in (300, 1200):
        compared.clear()
        rows = template_pages(n)
        got = near_duplicates(spark.createDataFrame(rows, DOCS), 3, 85, 5)
        assert got.where("not kept").count() == n // 10
        # The number of comparisons follows the number of pages.
        assert sum(compared) < 12 * len(rows)


@pytest.mark.parametrize("common", [2, 10**9])
def test_groups_match_all_pairs_whatever_counts_as_common(spark, monkeypatch, common):
    monkeypatch.setattr(module, "RARE_VALUE", min(common, module.RARE_VALUE))
    monkeypatch.setattr(module, "COMMON_VALUE", common)
    monkeypatch.setattr(module, "FAMILY_BLOCK", 20)
    rng = random.Random(3)
    base = [f"b{i}" for i in range(150)]
    rows = []
    for i in range(60):  # invented chains: each text edits the one before, so links run between families
        base = list(base)
        for _ in range(rng.choice((1, 2, 4, 9))):
            base[rng.randrange(150)] = f"n{rng.randrange(10**6)}"
        rows.append((i, " ".join(base), None, "s", None, ""))
    got = near_duplicates(spark.createDataFrame(rows, DOCS), 3, 85, 5)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 3, 85)


def test_empty_tables_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    odd = spark.createDataFrame([(None, "a b c", "", "", 1, ""), (4, "a b c", "", "", 1, "")], DOCS)
    assert {tuple(r) for r in near_duplicates(odd).collect()} == {(None, 1, None, True), (4, 1, 4, True)}


def test_one_document_of_a_group_stays(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, DOCS)
    left = without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _, _, kept in brute_force(rows, 5, 80) if kept}


def test_repeated_rows_and_missing_ids_leave_one_document(spark):
    words = " ".join(f"w{i}" for i in range(60))
    texts = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, words), (None, words),
             (None, words + " end"), (3, "x y"), (3, "x y"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, None, "s", None, "clash") for i, t in texts], DOCS).repartition(4)
    left = [(r.doc_id, r.text) for r in without_near_duplicates(spark, docs, "").collect()]
    assert sorted((i, t) for i, t in left if i) == [(1, "a b c d e f"), (3, "x y"), (4, ""), (5, None)]
    assert len(left) == 5 and [t for i, t in left if i is None][0] in (words, words + " end")


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (205, 201), (205, 203)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == ({(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)}
                   | {(i, 201) for i in (201, 203, 205)})
