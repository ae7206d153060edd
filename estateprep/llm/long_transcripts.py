"""Recovering the turns of transcripts of any length.

A transcript comes in parts, such as the messages of an export. Its lines
are put in order and cut into blocks, so that a long transcript is spread
over many tasks:

1. Each block finds the best score from every state that the line before it
   may have to every state of its own last line.
2. Chained per transcript, these scores tell in which states the likeliest
   path through all lines enters and leaves each block.
3. Each block finds its stretch of that path, and so where turns begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estateprep.llm.chat_format import ROLES, STATES, RoleModel, features, fit_roles, split_marker
from estateprep.llm.text import text_or_empty, written

# Lines in a block, as a power of two.
BLOCK_BITS = 12

# What stands for the state before a transcript's first line.
START = len(STATES)

SPACE = " \t\n\x0b\x0c\r"


def place_lines(parts: DataFrame, key: str = "conv_id", part: str = "turn") -> DataFrame:
    """The lines of all transcripts, in order, as a written table.

    ``parts`` has ``key``, ``part``, text and role (the true role of the
    part's lines, or null). Parts follow each other by ``part``, nulls first,
    and equal ones by a hash of their text. Blank lines are dropped, so a null or blank
    part has none. Parts with a null key are one transcript.
    """
    kind = parts.schema[key].dataType.simpleString()
    pieces = parts.select(
        F.col(key).alias("key"),
        F.col(part).alias("part"),
        F.col("role").cast("string").alias("role"),
        text_or_empty(F.col("text")).alias("text"),
        F.monotonically_increasing_id().alias("tie"),
    )
    lines = pieces.select(
        "key", "part", "role", F.xxhash64("text").alias("digest"), "tie", F.posexplode(F.split("text", "\n")).alias("place", "line")
    ).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    order = ["key", "part", "digest", "tie", "place"]
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "role", "line")
    described = placed.mapInArrow(_describe, f"key {kind}, role string, line string, traits array<string>, marker int")
    return written(described.withColumn("at", F.monotonically_increasing_id()), "lines")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the features of each line and the length of its marker."""
    for batch in batches:
        lines = batch.column("line").to_pylist()
        traits = [features([line], opens=False)[0] for line in lines]
        markers = [len(line) - len(split_marker(line)[1]) for line in lines]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(traits, pa.list_(pa.string())), pa.array(markers, pa.int32())],
            [*batch.schema.names, "traits", "marker"],
        )


def _in_order(*columns: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(*columns)))


def fit_on_lines(lines: DataFrame) -> RoleModel:
    """Fit the model on placed lines with known roles.

    All lines are counted. The first line of a later block counts as one that
    begins a turn, and what it follows isn't counted.
    """
    block = F.shiftright("at", BLOCK_BITS)
    opening = lines.groupBy("key").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("opens"))
    blocks = lines.groupBy("key", block).agg(F.min("at").alias("at"), _in_order("at", "traits", "role").alias("all"))
    labelled = blocks.join(opening, "at", "left").select(
        F.col("all.traits").alias("traits"), F.col("all.role").alias("roles"), F.coalesce("opens", F.lit(False)).alias("opens")
    )
    return fit_roles(labelled, described=True)


class _Blocks:
    """Blocks of lines to find paths through, all of a batch at once."""

    def __init__(self, traits: pa.ListArray, model: RoleModel) -> None:
        self.model = model
        self.sizes = np.asarray(traits.value_lengths(), np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.longest_first = np.argsort(-self.sizes, kind="stable")
        kinds = traits.flatten().dictionary_encode()
        seen = [x.split("\n") for x in kinds.dictionary.to_pylist()]
        scores = np.array([model.score(x) for x in seen]).reshape(-1, START)
        opening = np.array([model.score([x[0].replace("marker", "marker first", 1), *x[1:]]) for x in seen])
        which = np.asarray(kinds.indices)
        self.emit = scores[which]
        self.opening = opening.reshape(-1, START)[which[self.begins]]

    def reaching(self, place: int) -> np.ndarray:
        """The blocks that have a line at ``place``."""
        return self.longest_first[: np.count_nonzero(self.sizes > place)]

    def first_scores(self) -> np.ndarray:
        """By block, state before it (START last) and state of its first line."""
        follows = self.model.step + self.emit[self.begins][:, None]
        return np.concatenate([follows, (self.model.start + self.opening)[:, None]], axis=1)

    def best(self) -> np.ndarray:
        """Best scores by block, state before it and state of its last line."""
        score = self.first_scores()
        for place in range(1, self.sizes.max(initial=0)):
            on = self.reaching(place)
            ways = score[on][..., None] + self.model.step
            score[on] = ways.max(axis=2) + self.emit[self.begins[on] + place][:, None]
        return score

    def path(self, enters: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """The state of every line on the best way between the given states."""
        score = self.first_scores()[np.arange(len(enters)), enters]
        back = np.zeros(self.emit.shape, np.int8)
        longest = self.sizes.max(initial=0)
        for place in range(1, longest):
            on = self.reaching(place)
            ways = score[on][..., None] + self.model.step
            back[self.begins[on] + place] = ways.argmax(axis=1)
            score[on] = ways.max(axis=1) + self.emit[self.begins[on] + place]
        state, states = leaves.copy(), np.empty(len(self.emit), np.int64)
        for place in range(longest - 1, -1, -1):
            on = self.reaching(place)
            states[self.begins[on] + place] = state[on]
            state[on] = back[self.begins[on] + place, state[on]]
        return states


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per transcript: the states before each block and at its end on the likeliest path."""
    kind = pa.list_(pa.struct([("at", pa.int64()), ("enters", pa.int32()), ("leaves", pa.int32())]))
    for batch in batches:
        found = []
        for blocks in batch.column("blocks").to_pylist():
            score, back = None, []
            for block in blocks:
                best = np.array(block["best"]).reshape(START + 1, START)
                if score is None:
                    score = best[START]
                    back.append(np.full(START, START))
                else:
                    ways = score[:, None] + best[:START]
                    score = ways.max(axis=0)
                    back.append(ways.argmax(axis=0))
            state, ends = int(score.argmax()), []
            for block, before in zip(reversed(blocks), reversed(back)):
                ends.append({"at": block["at"], "enters": int(before[state]), "leaves": state})
                state = int(before[state])
            found.append(ends)
        yield pa.RecordBatch.from_arrays([pa.array(found, kind)], ["blocks"])


def parse_lines(lines: DataFrame, model: RoleModel, key: str = "conv_id") -> DataFrame:
    """The turns of placed lines: ``key``, turn (from 0), role, text and rendered.

    There is one row for each turn, so a transcript without lines has none.
    ``rendered`` gives the turn as a line with its role, its text and an end line.
    """
    kind = lines.schema["key"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = _Blocks(batch.column("traits"), model).best().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("at"), pa.array(list(best), pa.list_(pa.float64()))],
                ["key", "at", "best"],
            )

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = _Blocks(batch.column("traits"), model)
            enters, leaves = (np.asarray(batch.column(x), np.int64) for x in ("enters", "leaves"))
            states = blocks.path(enters, leaves)
            before = np.roll(states, 1)
            before[blocks.begins] = enters
            begins = (states % 2 == 0) | (states // 2 != before // 2)
            cuts = blocks.begins[1:]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("at"),
                    pa.array(np.split(states, cuts) if len(states) else [], pa.list_(pa.int64())),
                    pa.array([np.cumsum(x) for x in np.split(begins, cuts)] if len(states) else [], pa.list_(pa.int64())),
                ],
                ["key", "at", "states", "turns"],
            )

    joined = F.array_join("traits", "\n").alias("traits")
    blocks = (
        lines.select("key", "at", joined)
        .groupBy("key", F.shiftright("at", BLOCK_BITS))
        .agg(F.min("at").alias("at"), _in_order("at", "traits").alias("all"))
        .select("key", "at", F.col("all.traits").alias("traits"))
    )
    blocks = written(blocks, "blocks-of-lines")
    measured = blocks.mapInArrow(measure, f"key {kind}, at long, best array<double>")
    chained = (
        measured.groupBy("key")
        .agg(_in_order("at", "best").alias("blocks"))
        .select("blocks")
        .mapInArrow(_chain, "blocks array<struct<at:long,enters:int,leaves:int>>")
        .select(F.inline("blocks"))
    )
    traced = blocks.join(chained, "at").mapInArrow(trace, f"key {kind}, at long, states array<long>, turns array<long>")
    traced = written(traced, "states")
    # Turns are numbered within each block, and shifted by those of earlier ones.
    count = F.element_at("turns", -1)
    earlier = F.sum(count).over(Window.partitionBy("key").orderBy("at")) - count
    starts = traced.select("key", "at", earlier.alias("earlier"))
    marked = traced.join(starts.select("at", "earlier"), "at").select(
        "at", "earlier", F.posexplode(F.arrays_zip("states", "turns")).alias("place", "line")
    )
    marked = marked.select(
        (F.col("at") + F.col("place")).alias("at"),
        F.col("line.states").alias("state"),
        (F.col("earlier") + F.col("line.turns") - 1).alias("turn"),
    )
    role = F.element_at(F.array(*map(F.lit, ROLES)), (F.shiftright("state", 1) + 1).cast("int"))
    said = F.when(F.col("state") % 2 == 0, F.substring("line", F.col("marker") + 1, F.length("line"))).otherwise(F.col("line"))
    turns = (
        lines.select("key", "at", "line", "marker")
        .join(marked, "at")
        .select("key", "turn", role.alias("role"), "at", said.alias("said"))
        .groupBy("key", "turn", "role")
        .agg(F.array_join(F.transform(_in_order("at", "said"), lambda x: x["said"]), "\n").alias("text"))
        .withColumn("text", F.btrim("text", F.lit(SPACE)))
    )
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>"))
    return turns.select(F.col("key").alias(key), "turn", "role", "text", rendered.alias("rendered"))
