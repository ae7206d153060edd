"""Asking, for very many substrings, whether they occur elsewhere in a corpus.

The corpus is first cut into blocks: runs of whole documents in key order,
a few megabytes each. Every block then hashes the substrings in question
and sends each distinct hash once to the bucket that its leading bits name.
A bucket sees all blocks that hold a hash and answers with a few bits: does
an earlier block hold it, does any other, do more than so many? Blocks hash again to know
what the bits stand for, so neither places nor texts travel, and however
common a passage is, a bucket receives it at most once from each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateprep.llm.text import text_or_empty, written

BLOCK_BYTES = 1 << 21
# Text per bucket; its hashes take about as much memory while they are sorted.
BUCKET_BYTES = 1 << 23
LEAST_BUCKET_BITS = 6
_NONE = np.empty(0, bool)


@dataclass
class Block:
    """Whole documents end to end; ``ends`` are where each one ends in ``body``."""

    ids: pa.Array
    ends: np.ndarray
    body: np.ndarray
    answers: dict[str, list[np.ndarray]] = field(default_factory=dict)


def make_blocks(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Cut documents into a written table of (block, ids, ends, body).

    Blocks are numbered in the order of ``key``; rows with equal keys follow
    in the order of a hash of their text. A null text is empty. Bodies are
    compressed, as they are shuffled when answers are joined to them.
    """
    kind = documents.schema[key].dataType.simpleString()
    ordered = (
        documents.select(F.col(key).alias("id"), text_or_empty(F.col("text")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    schema = f"block long, ids array<{kind}>, ends array<int>, body binary"
    return written(ordered.mapInArrow(_pack, schema), "blocks")


def cut_batch(batch: pa.RecordBatch, ids: str) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Slices of a batch of texts with the blocks they make, of BLOCK_BYTES or one document."""
    text = batch.column("text").fill_null("").cast(pa.binary())
    ends = np.cumsum(np.array(pa.compute.binary_length(text), np.int64))
    first = 0
    while first < len(text):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_BYTES, "right")))
        body = np.frombuffer(b"".join(text.slice(first, last - first).to_pylist()), np.uint8)
        part = batch.slice(first, last - first)
        yield part, Block(part.column(ids), ends[first:last] - start, body)
        first = last


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for _, block in cut_batch(batch, "id"):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(block.ids)], pa.int32()), block.ids),
                    pa.array([block.ends.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([pa.compress(block.body.tobytes(), "zstd", asbytes=True)], pa.binary()),
                ],
                ["block", "ids", "ends", "body"],
            )
            number += 1


def read_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    """The blocks of an Arrow batch, with the answers joined to them."""
    asked = [name for name in batch.schema.names if name.startswith("answers_")]
    for i in range(batch.num_rows):
        ends = np.asarray(batch.column("ends")[i].values, np.int64)
        body = np.frombuffer(pa.decompress(batch.column("body")[i].as_buffer(), int(ends[-1]), "zstd"), np.uint8)
        block = Block(batch.column("ids")[i].values, ends, body)
        for name in asked:
            buckets = [
                [np.unpackbits(np.frombuffer(x, np.uint8), count=row["n"]) for x in row["bits"]]
                for row in batch.column(name)[i].as_py() or []
            ]
            block.answers[name[8:]] = [np.concatenate(x).astype(bool) for x in zip(*buckets)]
        yield batch.column("block")[i].as_py(), block


def bucket_bits(blocks: DataFrame) -> int:
    """Leading bits that name a bucket, so that buckets keep their size as the corpus grows."""
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    return max(LEAST_BUCKET_BITS, int(size // BUCKET_BYTES).bit_length())


def ask(
    blocks: DataFrame,
    name: str,
    keys_of: Callable[[Block], np.ndarray],
    bits: int,
    width: int,
    more_than: tuple[int, ...] = (),
) -> DataFrame:
    """The answers to ``keys_of`` each block, as (block, answers_<name>).

    Join them to the blocks to read them there. ``keys_of`` returns 64-bit hashes; their first ``bits`` bits and the
    ``width`` bytes after them are compared. The answers for the sorted
    distinct hashes are arrays of booleans: found in an earlier block, found
    in another one, and found in more than each of ``more_than`` blocks.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in batches:
            for number, block in read_blocks(batch):
                keys = np.unique(keys_of(block))
                cuts = np.append(np.searchsorted(keys, edges), len(keys))
                used = np.flatnonzero(np.diff(cuts))
                tails = (keys << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)
                data = pa.py_buffer(np.ascontiguousarray(tails[:, :width]).tobytes())
                places = np.append(cuts[used], len(keys)).astype(np.int32) * width
                packed = pa.Array.from_buffers(
                    pa.binary(), len(used), [None, pa.py_buffer(places.tobytes()), data]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used.astype(np.int32)),
                        pa.array(np.full(len(used), number, np.int64)),
                        packed,
                    ],
                    ["bucket", "block", "keys"],
                )

    def answer(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block")
        tails = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, width) for x in messages["keys"]]
        sizes = [len(x) for x in tails]
        whole = np.zeros((sum(sizes), 8), np.uint8)
        whole[:, :width] = np.concatenate(tails)
        keys = whole.view(">u8").ravel().astype(np.uint64)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        fresh = np.concatenate([[True], ~same])
        group = np.cumsum(fresh) - 1
        holders = np.empty(len(keys), np.int64)
        holders[order] = np.bincount(group)[group]
        earlier = np.empty(len(keys), bool)
        earlier[order] = ~fresh
        cuts = np.cumsum(sizes)[:-1]
        planes = [earlier, holders > 1, *(holders > n for n in more_than)]
        packed = zip(*[[np.packbits(x).tobytes() for x in np.split(of, cuts)] for of in planes])
        return pa.table(
            {
                "block": messages["block"],
                "bucket": messages["bucket"],
                "n": pa.array(sizes, pa.int32()),
                "bits": pa.array([list(x) for x in packed], pa.list_(pa.binary())),
            }
        )

    sent = blocks.mapInArrow(send, "bucket int, block long, keys binary")
    answers = sent.groupBy("bucket").applyInArrow(
        answer, "block long, bucket int, n int, bits array<binary>"
    )
    answers = written(answers, "answers")
    in_order = F.sort_array(F.collect_list(F.struct("bucket", "n", "bits")))
    return answers.groupBy("block").agg(in_order.alias(f"answers_{name}"))


def known(
    keys: np.ndarray, earlier: np.ndarray = _NONE, other: np.ndarray = _NONE
) -> tuple[np.ndarray, np.ndarray]:
    """Which of a block's keys, in order, came earlier and which occur elsewhere.

    ``earlier`` and ``other`` are the answers for the sorted distinct keys. A
    block that asked for nothing has none.
    """
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order[1:]] != keys[order[:-1]]
    last = np.append(fresh[1:], True)
    index = np.cumsum(fresh) - 1
    came, elsewhere = np.empty(len(keys), bool), np.empty(len(keys), bool)
    came[order] = ~fresh | earlier[index]
    elsewhere[order] = ~(fresh & last) | other[index]
    return came, elsewhere


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie inside any of the spans."""
    depth = np.bincount(np.maximum(starts, 0), minlength=size + 1)
    depth -= np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def runs(mask: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values, one row per run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return edges.reshape(-1, 2)


def kept_rows(block: Block, removed: np.ndarray, key: str) -> pa.RecordBatch:
    """One row per document: its removed runs and remaining bytes."""
    spans, kept, start = [], [], 0
    for end in block.ends:
        gone = removed[start:end]
        spans.append([{"start": int(a), "end": int(b)} for a, b in runs(gone)])
        kept.append(block.body[start:end][~gone].tobytes())
        start = end
    sizes = np.diff(block.ends, prepend=0)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [block.ids, pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
        [key, "n_bytes", "spans", "kept"],
    )
