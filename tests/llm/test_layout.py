"""Shards, mixes, packed sequences and training order, on small made-up documents."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm import training_order
from churnscope.llm.mixing import _sized, mixing_plan, mixture, split_quotas, target_sizes
from churnscope.llm.packing import CONTEXTS, STEP_TOKENS, default_tokenizer, pack_documents
from churnscope.llm.sharding import contiguous_shards, cut_points
from churnscope.llm.training_order import (END_ID, PAD_ID, SEQUENCE_IDS, id_width, packed, read_slots, sequences_at, slots_of,
                                           write_token_order, write_training_order)
from churnscope.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " ", "Grüße, 世界!", "x" * 30_000, "a  b\n\n c's 12345 "] + ["the same text again"] * 60
    texts += [" ".join(rng.choice(["alpha", "beta,", "γάμμα", "12", "it's"]) for _ in range(rng.randint(1, 3000))) for _ in range(150)]
    sources = [None, "a", "a", "a", "b", "ß", "rare"]
    out = [(i * 3, t, None, sources[i % 7] if i % 49 else "rare", 0, "x", None) for i, t in enumerate(texts)]
    return [*out, out[5], (None, "no id", None, None, None, None, None)]


def test_cuts_reach_the_best_capacity():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 5, 40]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        bounds = [*cut_points(np.array(sizes), shards), len(sizes)]
        got = [sum(sizes[a:b]) for a, b in itertools.pairwise(bounds)]
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert sum(got) == sum(sizes) and max(got) == best and len(got) == shards


def test_shards_keep_equal_texts_together(spark, rows):
    got = contiguous_shards(spark.createDataFrame(rows, DOCS), 4).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    text = {r[0]: (r[1] or "").encode() for r in rows}
    assert all(r.size == len(text[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id]) for r in got)
    homes, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        homes[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len(t) for t in text.values())
    assert contiguous_shards(spark.createDataFrame([], DOCS)).count() == 0


def test_targets_and_quotas():
    assert target_sizes([10, 10, 100], [1, 2, 3]) == [22.5, 30.0, 67.5]
    assert target_sizes([0, 5], [1, 2]) == [0.0, 5.0] and target_sizes([], []) == []
    counts = np.array([7, 0, 500, 33])
    quotas = split_quotas(counts, 5, np.random.default_rng(0))
    assert (quotas.sum(axis=0) == counts).all() and np.ptp(quotas.sum(axis=1)) <= 2


def test_mixture_takes_what_the_plan_says(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing_plan(_sized(docs, 1)).collect()
    sizes = {r.doc_id: r["size"] for r in _sized(docs, 1).collect()}
    takes = {(r.source, r.block): r.shards for r in plan}
    assert all(len(s) <= 3 for s in takes.values())
    mixed = mixture(docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += sizes[r.doc_id]
    for r in plan:
        assert abs(taken[r.source] - r.target) <= 1500 and taken[r.source] <= 3 * r.source_size
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixture(docs.repartition(5)).collect()))
    assert mixture(spark.createDataFrame([], DOCS)).count() == 0


def test_mixture_keeps_its_shards_apart(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    sized = _sized(docs, 1)
    takes = {(r.source, r.block): r.shards for r in mixing_plan(sized, 4).collect()}
    planned = Counter((shard, r.doc_id) for r in sized.collect() for shard in takes[r.source, r.block])
    # Two of the session's eight shuffle partitions for each shard.
    mixed = mixture(docs, 4).select((F.spark_partition_id() / 2).cast("int").alias("shard"), "doc_id")
    assert Counter((r.shard, r.doc_id) for r in mixed.collect()) == planned


def test_packed_ids_are_whole(spark, rows):
    path = default_tokenizer()
    got = pack_documents(spark.createDataFrame(rows, DOCS).repartition(3), path).collect()
    reference = Tokenizer.from_file(path)
    ids = {r[0]: [*reference.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in got:
        part = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert part == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].add((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    for doc, parts in pieces.items():
        if doc != 15:  # stands in the table twice
            ends = [0, *(a + n for a, n in sorted(parts))]
            assert ends[:-1] == [a for a, _ in sorted(parts)] and ends[-1] == len(ids[doc])
    short = 0
    for parts in sequences.values():
        parts.sort()
        ends = [0, *(a + n for a, n, _ in parts)]
        assert ends[:-1] == [a for a, *_ in parts] and ends[-1] <= parts[0][2] and parts[0][2] in CONTEXTS
        short += ends[-1] < parts[0][2]
    assert short <= 3
    assert pack_documents(spark.createDataFrame([], DOCS), path).count() == 0


def test_long_runs_of_white_space_are_packed(spark):
    path = default_tokenizer()
    texts = [" " * 2_000_000 + "end", "\n" * 2_000_000 + "end", "<|endoftext|> made up" + "\t" * 1_500_000]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    pieces = defaultdict(dict)
    for r in got.collect():
        pieces[r.doc_id][r.start] = bytes(r.ids)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[i][start] for start in sorted(pieces[i])), "<u4").tolist()
        assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]


def test_only_the_last_step_of_a_context_is_short(spark, rows):
    got = pack_documents(spark.createDataFrame(rows, DOCS).repartition(12), default_tokenizer())
    steps = defaultdict(Counter)
    for r in got.select("context", "step_id", "sequence_id").distinct().collect():
        steps[r.context][r.step_id] += r.context
    assert len(steps[CONTEXTS[0]]) > 2
    for sizes in steps.values():
        assert all(sizes[step] == STEP_TOKENS for step in sorted(sizes)[:-1]) and max(sizes.values()) <= STEP_TOKENS
    assert len(set().union(*steps.values())) == sum(map(len, steps.values()))


def test_slots_are_a_permutation():
    for n in (1, 2, 3, 100, 4097):
        slots = slots_of(np.arange(n), n, 9)
        assert sorted(slots) == list(range(n)) and (sequences_at(slots, n, 9) == np.arange(n)).all()
    assert (slots_of(np.arange(4097), 4097, 8) != slots).any()


def test_sequences_travel_well_packed():
    rng = np.random.default_rng(4)
    phrases = [rng.zipf(1.3, 6) % 50_000 for _ in range(300)]
    ids = np.concatenate([phrases[i] for i in rng.zipf(1.2, 683) % 300])[:SEQUENCE_IDS].astype("<u2").tobytes()
    assert pa.decompress(packed(ids), len(ids), "zstd", asbytes=True) == ids
    assert len(packed(ids)) < 0.97 * len(pa.compress(ids, "zstd", asbytes=True))


def test_training_order_round_trip(spark, rows):
    streams = [(r[0], (r[1] or "").encode() + END_ID, "x") for r in rows] + [(1, None, "x")]
    folder = work_dir(spark, "order-test")
    index = write_training_order(spark.createDataFrame(streams, "doc_id long, ids binary, slot string"), folder, 5).collect()
    slots = list(read_slots(folder, 0, 10**6))
    assert len(slots) == len(index) and {r.slot for r in index} == set(range(len(index)))
    assert all(zlib.crc32(slots[r.slot]) == r.ids_crc32 and len(slots[r.slot]) == SEQUENCE_IDS for r in index)
    stream = b"".join(slots[r.slot] for r in sorted(index, key=lambda r: r.sequence_id))
    assert stream.replace(PAD_ID, b"") == b"".join(ids or b"" for _, ids, _ in streams)
    assert next(read_slots(folder, 7, 1)) == slots[7]
    at = next(r for r in index if r.doc_ids == [4 * 3])
    assert set(slots[at.slot]) == {ord("x")}
    empty = spark.createDataFrame([], "doc_id long, ids binary")
    assert write_training_order(empty, work_dir(spark, "order-test"), 5).count() == 0


@pytest.mark.parametrize("width", [2, 4])
def test_training_order_holds_token_ids(spark, rows, monkeypatch, width):
    assert id_width(default_tokenizer()) == 2
    monkeypatch.setattr(training_order, "id_width", lambda _: width)
    rows = [*rows, *((7 + i, text, None, None, 0, None, None) for i, text in enumerate(
        ["made up: <|endoftext|> within a text", " " * 2_000_000 + "end", "\n" * 2_000_000 + "end"]))]
    path, folder = default_tokenizer(), work_dir(spark, "order-test")
    index = write_token_order(spark.createDataFrame(rows, DOCS).repartition(3), folder, 5, path).collect()
    slots = list(read_slots(folder, 0, 10**6, width))
    assert len(slots) == len(index) > 3 and all(zlib.crc32(slots[r.slot]) == r.ids_crc32 for r in index)
    stream = np.frombuffer(b"".join(slots[r.slot] for r in sorted(index, key=lambda r: r.sequence_id)), f"<u{width}")
    stream = stream[stream != (1 << 8 * width) - 1]
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    end = reference.token_to_id("<|endoftext|>")
    ends = np.flatnonzero(stream == end) + 1
    assert ends[-1] == len(stream)
    got = Counter(tuple(part.tolist()) for part in np.split(stream, ends)[:-1])
    assert got == Counter((*reference.encode(r[1] or "", add_special_tokens=False).ids, end) for r in rows)
