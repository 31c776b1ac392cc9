"""Pack tokenised documents into training sequences of several context sizes.

Whole windows of the longest context are cut from each document; what is left
of it is routed to the smallest context that holds it.  Windows are then packed
from the longest context down: each starts with a document of its own tier and
its gap is filled from the shorter ones, the last filler being cut to fit.
Sequences of one context are counted off into steps with equally many tokens.

Every task packs its own documents as it reads them, so nothing is shuffled and
only what doesn't fill a window yet is held over to the next rows.  The pieces are
stored once, so that steps count on from task to task.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm.texts import text_blocks
from churnscope.session import work_dir
from churnscope.sources.tables import read_table

CONTEXTS = (2048, 1024, 512, 256, 128, 64)
STEP_TOKENS = 64 * CONTEXTS[0]
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
           "context int, step_id long")
_TASK_BITS = 33  # from here on, a sequence_id holds its task


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, run by the faster of the two libraries.

    Such a file writes each byte as a printable character: those that print
    stand for themselves, the others follow from code point 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printed}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printed))}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Turns texts into the ids of a ``tokenizers`` JSON file, with the faster of the two libraries.

    That one gives up on about a million white-space characters in a row; such a
    text goes to the other, which gives the same ids.  With ``names_as_text`` the
    name of a special token in a text is ordinary text.
    """

    def __init__(self, path: str, names_as_text: bool = False) -> None:
        self.path, self.names_as_text = path, names_as_text
        self.fast = load_encoding(path)
        self._special = set() if names_as_text else "all"
        self._thorough: Tokenizer | None = None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
        except ValueError:
            if self._thorough is None:
                self._thorough = Tokenizer.from_file(self.path)
                self._thorough.encode_special_tokens = self.names_as_text
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids, np.uint32)


class Packer:
    """Packs pieces (document number, start, length) as they come; see the module's text."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS) -> None:
        self.contexts = sorted(contexts)
        self.waiting: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
        self.sequences = 0
        self.packed = dict.fromkeys(contexts, 0)

    def _tier(self, length: int) -> int:
        return next(c for c in self.contexts if c >= length)

    def _close(self, context: int, pieces: list[tuple[int, int, int]]) -> Iterator[tuple]:
        offset = 0
        for length, document, start in pieces:
            yield document, start, length, self.sequences, offset, context, self.packed[context]
            offset += length
        self.sequences += 1
        self.packed[context] += 1

    def add(self, document: int, length: int) -> Iterator[tuple]:
        """Cut the whole windows of a document; its rest waits for ``pack``."""
        longest = self.contexts[-1]
        for start in range(0, length - longest + 1, longest):
            yield from self._close(longest, [(longest, document, start)])
        if length % longest:
            insort(self.waiting, (length % longest, document, length - length % longest))

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Full sequences of the waiting pieces; with ``last``, all the rest as well."""
        waiting = self.waiting
        left = sum(w[0] for w in waiting)
        while waiting:
            context = self._tier(waiting[-1][0])
            while last and context > left and context > self.contexts[0]:
                context = self.contexts[self.contexts.index(context) - 1]
            if context > left and not last:
                return
            gap, pieces = context, []
            while gap and waiting:
                # The longest piece that fits; if none does, the shortest is cut.
                at = max(bisect_right(waiting, gap, key=lambda w: w[0]) - 1, 0)
                length, document, start = waiting.pop(at)
                if length > gap:
                    insort(waiting, (length - gap, document, start + gap))
                    length = gap
                pieces.append((length, document, start))
                gap -= length
                left -= length
            yield from self._close(context, pieces)


def _packed(path: str, end: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = TextEncoder(path), Packer()
        base = TaskContext.get().partitionId() << _TASK_BITS
        held: dict[int, tuple] = {}  # doc_id and ids of the documents that are not fully packed
        number = 0

        def frame(pieces: Iterator[tuple]) -> pd.DataFrame:
            rows = [(held[d][0], start, length, held[d][1][start:start + length].tobytes(), len(held[d][1]),
                     base + sequence, offset, context, nth)
                    for d, start, length, sequence, offset, context, nth in pieces]
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for rows in batches:
            keys, texts = rows["doc_id"].astype("Int64").tolist(), rows["text"].tolist()
            for lo, hi in text_blocks(texts):
                pieces = []
                for key, text in zip(keys[lo:hi], texts[lo:hi], strict=True):
                    ids = np.append(encoder.ids(text), np.uint32(end))
                    held[number] = key, ids.astype("<u4", copy=False)
                    pieces += packer.add(number, len(ids))
                    number += 1
                pieces += packer.pack()
                yield frame(iter(pieces))
                held = {w[1]: held[w[1]] for w in packer.waiting}
        yield frame(packer.pack(last=True))
    return run


def _pieces(docs: DataFrame, tokenizer: str, end: int = 1) -> DataFrame:
    """The packed pieces; step_id still numbers a task's sequences of one context."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(_packed(tokenizer, end), _PIECES)


def _with_steps(pieces: DataFrame) -> DataFrame:
    """Store the pieces and number their steps over all tasks, so only the last step of each context is short."""
    spark = pieces.sparkSession
    folder = f"{work_dir(spark, 'packed')}/pieces"
    pieces.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(pieces.schema).parquet(folder)
    task = F.shiftright("sequence_id", _TASK_BITS)
    counts = stored.groupBy(task.alias("task"), "context").agg((F.max("step_id") + 1).alias("sequences")).collect()
    before, rows = dict.fromkeys(CONTEXTS, 0), []
    for r in sorted(counts):
        rows.append((r.task, r.context, before[r.context], STEP_TOKENS // r.context, CONTEXTS.index(r.context)))
        before[r.context] += r.sequences
    # At most one row for each task and context.
    offsets = F.broadcast(spark.createDataFrame(rows, "_task long, _context int, _before long, _per_step long, _place long"))
    step = F.expr(f"(_before + step_id) div _per_step * {len(CONTEXTS)} + _place")
    return (stored.join(offsets, (task == F.col("_task")) & (F.col("context") == F.col("_context")))
            .withColumn("step_id", step).select(pieces.columns))


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1) -> DataFrame:
    """Pack the documents (doc_id, text), each followed by the id ``end``, into sequences.

    Returns one row per piece: its document, where it starts there, its length
    and ids (little-endian, 32 bits each), the document's number of ids, and its
    sequence, offset, context size and step.  Every id lies in exactly one
    piece.  Sequences are full but for one at the end of each task.  A null text
    counts as an empty one, which still has its end id; null and repeated
    doc_ids are kept.  Other columns are not read.  ``tokenizer`` is the path of
    a byte-level BPE file that every executor can read.
    """
    return _with_steps(_pieces(docs, tokenizer, end))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of up to 2,048 tokens, with a checksum of each piece's ids."""
    pieces = _pieces(read_table(spark, base, "documents"), default_tokenizer())
    return _with_steps(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                     "sequence_id", "offset", "context", "step_id"))


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token ids, packed into sequences."""
    return pack_documents(docs, default_tokenizer())
