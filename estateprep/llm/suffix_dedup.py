"""Removing passages that a corpus has already had, at byte precision.

A byte goes when it lies in a string of ``length`` bytes that starts earlier
in the corpus as well. That asks for the order of all suffixes by their
first ``length`` bytes, which is far larger than the corpus. It is found
blockwise, in bounded memory:

1. A difference cover picks 8 of every 57 places such that any two places
   reach a pair of picked ones by the same step of at most 56. The strings
   at picked places are compared first. A suffix from which no repeated
   one is in reach is unique, and is never sorted.
2. Stretches between content-defined cuts are compared along with them. All
   suffixes in a stretch that came before are settled at once.
3. The remaining suffixes are sorted one range of buckets at a time, by
   64-bit digests of their first ``length`` bytes, since only equality counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estateprep.llm.blocks import (
    Block,
    ask,
    bucket_bits,
    covered,
    kept_rows,
    known,
    make_blocks,
    read_blocks,
)
from estateprep.llm.fingerprints import Hasher
from estateprep.llm.text import written

# Every difference modulo 57 occurs between two of these.
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
CYCLE = 57

# Leading bits of a suffix's hash that name its range; ranges are sorted one after
# another, which bounds the disk that they take.
RANGE_BITS = 1

_ANSWERS = pa.list_(
    pa.struct([("bucket", pa.int32()), ("n", pa.int32()), ("bits", pa.list_(pa.binary()))])
)


class _Suffixes:
    """The suffixes of one block and what is known about them."""

    def __init__(self, block: Block, length: int) -> None:
        self.block, self.length, size = block, length, len(block.body)
        self.hasher = Hasher(block.body)
        starts = np.concatenate([[0], block.ends[:-1]]).astype(np.int64)
        spans = np.maximum(block.ends - starts, 0)
        self.end = np.repeat(block.ends, spans)
        picked = np.zeros(CYCLE, bool)
        picked[COVER] = True
        places = np.flatnonzero(np.resize(picked, size))
        self.reach = CYCLE - 1
        name = length - self.reach
        self.cover = places[places + name <= self.end[places]]
        self.cover_end = self.cover + name
        cut = np.zeros(size, bool)
        mixed = block.body[:-3].astype(np.uint32) * np.uint32(0x9E3779B1)
        for i, factor in enumerate((0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F), 1):
            mixed += block.body[i : size - 3 + i].astype(np.uint32) * np.uint32(factor)
        cut[: max(size - 3, 0)] = (mixed ^ (mixed >> np.uint32(15))) % np.uint32(61) == 0
        cut[starts[spans > 0]] = True
        begins = np.flatnonzero(cut)
        ends = np.minimum(np.append(begins[1:], size) + length - 1, self.end[begins])
        long = ends - begins >= length
        self.stretch, self.stretch_end = begins[long], ends[long]

    @cached_property
    def cover_keys(self) -> np.ndarray:
        return self.hasher.hashes(self.cover, self.cover_end)

    @cached_property
    def stretch_keys(self) -> np.ndarray:
        return self.hasher.digests(self.stretch, self.stretch_end)

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """(came earlier, still open) for each place, after the first answers."""
        size = len(self.block.body)
        _, other = known(self.cover_keys, *self.block.answers["cover"])
        again, _ = known(self.stretch_keys, *self.block.answers["stretches"])
        repeated = self.cover[other]
        near = covered(repeated - self.reach, repeated + 1, size)
        came = covered(self.stretch[again], self.stretch_end[again] - self.length + 1, size)
        whole = np.arange(size) + self.length <= self.end
        return came, near & whole & ~came


class _Open:
    """The suffixes of one block that the first answers leave open, range by range."""

    def __init__(self, block: Block, length: int) -> None:
        self.came, still_open = block.answers["settled"]
        self.places, self.length = np.flatnonzero(still_open), length
        self.hasher = Hasher(block.body)
        # Equal strings have equal hashes, and so lie in one range.
        self.range = self.hasher.hashes(self.places, self.places + length) >> np.uint64(64 - RANGE_BITS)

    def keys(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """The places in a range, and the digests of the strings there."""
        places = self.places[self.range == part]
        return places, self.hasher.digests(places, places + self.length)


def remove_repeats(documents: DataFrame, length: int = 100, key: str = "doc_id") -> DataFrame:
    """Remove what repeats an earlier string of ``length`` bytes.

    Returns ``key``, n_bytes, spans (removed runs as start and end in bytes)
    and kept (the remaining UTF-8 bytes, which may begin or end inside a
    character). Earlier means in a document with a smaller key, or further
    up in the same one; strings are judged on the input and never cross
    documents. Null and empty texts have no bytes. Documents that repeat a
    key come in the order of a hash of their text.
    """
    if length < 2 * CYCLE - 14:
        raise ValueError(f"length must be {2 * CYCLE - 14} or more")
    blocks = make_blocks(documents, key)
    bits = bucket_bits(blocks)
    # Cover strings only select candidates; a stretch is settled by its hash alone,
    # which therefore is compared in nearly full length.
    cover = ask(blocks, "cover", lambda block: _Suffixes(block, length).cover_keys, bits, 5)
    stretches = ask(
        blocks, "stretches", lambda block: _Suffixes(block, length).stretch_keys, bits, 7
    )
    asked = blocks.join(cover, "block", "left").join(stretches, "block", "left")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in read_blocks(batch):
                bits = [np.packbits(x).tobytes() for x in _Suffixes(block, length).settle()]
                answer = [{"bucket": 0, "n": len(block.body), "bits": bits}]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([answer], _ANSWERS)], ["block", "answers_settled"]
                )

    # Written, so that the ranges don't repeat it.
    settled = asked.mapInArrow(settle, "block long, answers_settled array<struct<bucket:int,n:int,bits:array<binary>>>")
    asked = blocks.join(written(settled, "settled"), "block")

    def in_range(part: int) -> Callable[[Block], np.ndarray]:
        return lambda block: _Open(block, length).keys(part)[1]

    ranges = [ask(asked, f"range{i}", in_range(i), bits, 7) for i in range(1 << RANGE_BITS)]
    for answers in ranges:
        asked = asked.join(answers, "block", "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in read_blocks(batch):
                yield kept_rows(block, _removed(block, length), key)

    kind = documents.schema[key].dataType.simpleString()
    return asked.mapInArrow(
        finish, f"`{key}` {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    )


def _removed(block: Block, length: int) -> np.ndarray:
    """Which bytes of a block repeat, once all answers are in."""
    suffixes = _Open(block, length)
    came = suffixes.came.copy()
    for part in range(1 << RANGE_BITS):
        places, keys = suffixes.keys(part)
        came[places[known(keys, *block.answers[f"range{part}"])[0]]] = True
    again = np.flatnonzero(came)
    return covered(again, again + length, len(block.body))
