"""Removing repeated passages by content-defined chunks.

A gear hash rolls over the text and cuts it wherever the last bytes hash to
a certain pattern. Cuts therefore move along with the text: after an
insertion the next cuts fall where they did before, and equal passages give
equal chunks wherever they stand. A chunk whose digest came earlier in the
corpus is a repeat, and longer runs of repeats are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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

# One random value per byte, for the rolling hash.
GEAR = np.random.RandomState(7).randint(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WINDOW = 16
# A cut after one window in 2**CUT_BITS: chunks of 16 bytes on average.
CUT_BITS = 4
LONGEST_CHUNK = 1024


def chunks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every chunk; chunks end at characters and documents."""
    body, size = block.body, len(block.body)
    rolled = GEAR[body]
    step = 1
    while step < WINDOW:
        rolled[step:] += rolled[:-step] << np.uint64(step)
        step *= 2
    cut = rolled >> np.uint64(64 - CUT_BITS) == 0
    starts = np.concatenate([[0], block.ends[:-1]]).astype(np.int64)
    # The first bytes of a document are no full window.
    early = (starts[:, None] + np.arange(WINDOW - 1)).ravel()
    cut[early[early < size]] = False
    begins, ends = _spans(block, np.flatnonzero(cut) + 1)
    long = np.flatnonzero(ends - begins > LONGEST_CHUNK)
    if len(long):
        more = [np.arange(begins[i], ends[i], LONGEST_CHUNK) for i in long]
        begins, ends = _spans(block, np.concatenate([ends, *more]))
    return begins, ends


def _spans(block: Block, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans between cuts and document ends, with cuts moved to the next character."""
    size = len(block.body)
    for _ in range(3):
        cuts = cuts + ((cuts < size) & (block.body[np.minimum(cuts, size - 1)] & 0xC0 == 0x80))
    ends = np.unique(np.concatenate([cuts, block.ends]))
    ends = ends[ends > 0]
    return np.concatenate([[0], ends[:-1]]).astype(np.int64), ends


def stretches(block: Block, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest stretches of whole chunks with ``least`` bytes.

    There is one from the start of each chunk and one up to the end of each,
    unless the document has too few bytes there. Those up to an end are needed
    for the last chunks of a passage, from which no stretch fits into it.
    """
    if not len(block.body):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts, ends = chunks(block)
    last = np.searchsorted(ends, starts + least)
    first = np.searchsorted(starts, ends - least, "right") - 1
    onward = last < len(ends)
    # Stretches that are the shortest from both sides are listed once.
    back = (first >= 0) & (last[first] != np.arange(len(ends)))
    begins = np.concatenate([starts[onward], starts[first[back]]])
    stops = np.concatenate([ends[last[onward]], ends[back]])
    inside = stops <= block.ends[np.searchsorted(block.ends, begins, "right")]
    return begins[inside], stops[inside]


def remove_repeated_chunks(
    documents: DataFrame, least: int = 100, key: str = "doc_id"
) -> DataFrame:
    """Remove stretches of chunks, ``least`` bytes long or more, that came earlier as a whole.

    Returns ``key``, n_bytes, spans (removed runs as start and end in UTF-8
    bytes) and text (what remains). The first copy in the order of ``key``
    stays; later ones go. A passage is found when it is long enough to hold
    ``least`` bytes of whole chunks. Null and empty texts have no bytes.
    """

    def digests(block: Block) -> np.ndarray:
        return Hasher(block.body).digests(*stretches(block, least))

    blocks = make_blocks(documents, key)
    answers = ask(blocks, "stretches", digests, bucket_bits(blocks), 7)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in read_blocks(batch):
                yield kept_rows(block, _repeated(block, least), key)

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    kept = blocks.join(answers, "block", "left").mapInArrow(finish, schema)
    return kept.select(key, "n_bytes", "spans", F.decode("kept", "UTF-8").alias("text"))


def _repeated(block: Block, least: int) -> np.ndarray:
    starts, ends = stretches(block, least)
    keys = Hasher(block.body).digests(starts, ends)
    came, _ = known(keys, *block.answers["stretches"])
    return covered(starts[came], ends[came], len(block.body))
