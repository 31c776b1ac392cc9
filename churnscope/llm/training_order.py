"""Write token ids as fixed-length sequences in a keyed random order.

The documents' ids form one stream that is cut into sequences of equal length.
A keyed Feistel network with cycle-walking gives every sequence a slot: a
permutation that needs no table, so any slot can be traced back by the key alone.
Shards hold consecutive slots.  As every sequence takes equally many bytes, a
reader finds a slot by seeking, reads on sequentially and resumes anywhere.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.files import shared_address
from churnscope.llm.packing import TextEncoder, default_tokenizer
from churnscope.llm.texts import mix64, seeded
from churnscope.session import work_dir
from churnscope.sources.tables import read_table

SEQUENCE_IDS = 4096
SHARD_SEQUENCES = 8192
END_ID = b"\xff"  # never occurs in UTF-8, nor does the padding
PAD_ID = b"\xfe"
_ROUNDS = 4
# Ids are stored once and moved once; this level makes both copies about 7 percent smaller than the usual ones.
_PACKING = 6
_INDEX = "slot long, sequence_id long, shard int, position long, ids_crc32 long, doc_ids array<long>"
_INDEX_COLUMNS = [column.split()[0] for column in _INDEX.split(", ")]


def _walk(values: np.ndarray, n: int, key: int, backwards: bool) -> np.ndarray:
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = seeded(key, _ROUNDS)
    out = np.asarray(values, np.uint64).copy()
    moving = np.arange(len(out))
    while len(moving):
        left, right = out[moving] >> half, out[moving] & mask
        for k in keys[::-1] if backwards else keys:
            if backwards:
                left, right = right ^ (mix64(left ^ k) & mask), left
            else:
                left, right = right, left ^ (mix64(right ^ k) & mask)
        out[moving] = (left << half) | right
        moving = moving[out[moving] >= n]
    return out.astype(np.int64)


def slots_of(sequences: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each of the sequences 0 to n - 1, a permutation of the same numbers."""
    return _walk(sequences, n, key, False)


def sequences_at(slots: np.ndarray, n: int, key: int) -> np.ndarray:
    """The sequences that stand in the given slots; undoes ``slots_of``."""
    return _walk(slots, n, key, True)


def packed(ids: bytes) -> bytes:
    """The ids of one sequence, compressed for the way to their shard."""
    return pa.Codec("zstd", compression_level=_PACKING).compress(ids, asbytes=True)


def _shard_file(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return system, f"{path}/shard-{shard:06d}.bin"


def read_slots(folder: str, first: int, count: int, id_bytes: int = 1) -> Iterator[bytes]:
    """The ids of ``count`` consecutive slots from ``first`` on, or as far as the last shard goes."""
    stride = SEQUENCE_IDS * id_bytes
    for slot in range(first, first + count):
        shard, at = divmod(slot, SHARD_SEQUENCES)
        if slot == first or not at:
            system, path = _shard_file(folder, shard)
            if system.get_file_info(path).type == fs.FileType.NotFound:
                return
            file = system.open_input_file(path)
            file.seek(at * stride)
        ids = file.read(stride)
        if not ids:
            return
        yield ids


def _cut(sizes: dict[int, int], offsets: dict[int, int], n: int, key: int, stride: int, pad: bytes):
    """Cut the stream of a task's documents into numbered sequences with their slots."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        number, seen, rest, docs = offsets.get(task, 0), 0, b"", []

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["sequence_id", "ids", "doc_ids"])
            slots = slots_of(out["sequence_id"].to_numpy(np.int64), n, key)
            return out.assign(slot=slots, shard=slots // SHARD_SEQUENCES, ids=[packed(x) for x in out["ids"]])

        for rows in batches:
            done = []
            for doc, ids in zip(rows["doc_id"].astype("Int64"), rows["ids"], strict=True):
                seen += len(ids)
                at = stride - len(rest)
                rest += ids[:at]
                docs.append(doc)
                while len(rest) == stride:
                    done.append((number, rest, [int(d) for d in docs if d is not pd.NA]))
                    number += 1
                    rest = ids[at:at + stride]
                    docs = [doc] if rest else []
                    at += stride
            yield frame(done)
        if seen != sizes.get(task, 0):
            raise RuntimeError("the documents are split into other tasks than when they were counted; write them first")
        if rest:
            full = rest + pad * ((stride - len(rest)) // len(pad))
            yield frame([(number, full, [int(d) for d in docs if d is not pd.NA])])
    return run


def _written(folder: str, stride: int):
    """Write a shard's sequences, which come in the order of their slots, one after the other."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for rows in batches:
            if out is None and len(rows):
                system, path = _shard_file(folder, int(rows["shard"].iloc[0]))
                temporary = f"{path}.{uuid.uuid4().hex}"
                out = system.open_output_stream(temporary)
            checksums = []
            for packed in rows["ids"]:
                ids = pa.decompress(packed, stride, "zstd", asbytes=True)
                out.write(ids)
                checksums.append(zlib.crc32(ids))
            yield rows.assign(position=rows["slot"] % SHARD_SEQUENCES * stride, ids_crc32=checksums)[_INDEX_COLUMNS]
        if out is not None:
            out.close()
            system.move(temporary, path)
    return run


def write_training_order(streams: DataFrame, folder: str, key: int, id_bytes: int = 1, pad: bytes = PAD_ID) -> DataFrame:
    """Write the ids of all documents (doc_id, ids binary) below ``folder`` in training order.

    ``id_bytes`` is the width of one id and ``pad`` the id that fills up the last
    sequence of each input task.  ``folder`` must be new, and a path or address
    that all executors reach.  Returns one row per sequence: slot, number in the
    stream, shard, byte position there, checksum and doc_ids.

    Null ids add nothing; null doc_ids are left out of the lists, and repeated
    ones are kept.  Other columns are not read.  The documents are read twice,
    first to count their ids, and moved once, compressed.  Both passes must meet them in the
    same tasks, as the scan of a table does; the second one checks that.  Shards
    get their name when they are complete, so a repeated task does no harm.
    """
    spark, stride = streams.sparkSession, SEQUENCE_IDS * id_bytes
    streams = streams.select(F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids"))
    counted = streams.groupBy(F.spark_partition_id().alias("task")).agg(F.sum(F.length("ids").cast("long")).alias("size"))
    sizes = {r.task: r["size"] for r in counted.collect()}
    offsets, n = {}, 0
    for task in sorted(sizes):
        offsets[task] = n
        n += -(-sizes[task] // stride)
    sequences = streams.mapInPandas(_cut(sizes, offsets, n, key, stride, pad),
                                    "sequence_id long, ids binary, doc_ids array<long>, slot long, shard int")
    shards = sequences.repartitionById(max(1, -(-n // SHARD_SEQUENCES)), F.col("shard")).sortWithinPartitions("slot")
    shards.mapInPandas(_written(shared_address(spark, folder), stride), _INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path, names_as_text=True)


def id_width(tokenizer: str) -> int:
    """Bytes of one token id: 2 while the vocabulary leaves room for the padding id, else 4."""
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    return 2 if max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"])]) < 0xFFFF else 4


def token_streams(docs: DataFrame, tokenizer: str, id_bytes: int) -> DataFrame:
    """The token ids of each document (doc_id, text) as (doc_id, ids), little-endian with ``id_bytes`` each.

    The tokenizer's end id follows each document and stands nowhere else: its name
    in a text is ordinary text.  A null text counts as an empty one.
    """
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encoder = _encoder(tokenizer)
        end = encoder.fast.eot_token.to_bytes(id_bytes, "little")
        return pd.Series([encoder.ids(t).astype(f"<u{id_bytes}").tobytes() + end for t in texts], dtype=object)
    return docs.select("doc_id", ids(F.coalesce("text", F.lit(""))).alias("ids"))


def write_token_order(docs: DataFrame, folder: str, key: int, tokenizer: str) -> DataFrame:
    """Tokenise the documents and write them below ``folder`` as ``write_training_order`` does.

    Texts are tokenised once: their ids are stored first, then counted and cut from
    there.  Ids take ``id_width`` bytes, and one with all bits set fills up sequences.
    """
    spark, width = docs.sparkSession, id_width(tokenizer)
    stored = f"{work_dir(spark, 'token-ids')}/ids"
    streams = token_streams(docs, tokenizer, width)
    streams.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": _PACKING}).parquet(stored)
    return write_training_order(spark.read.schema(streams.schema).parquet(stored), folder, key, width, b"\xff" * width)


def token_training_order(spark: SparkSession, base: str) -> DataFrame:
    """All documents' token ids, each with an end id, written in training order."""
    return write_token_order(read_table(spark, base, "documents"), work_dir(spark, "training-order"), 20_231, default_tokenizer())
