"""Telling the language of a text by how well known texts describe it.

A text is cut, from left to right, into the longest phrases that occur
somewhere in a sample of a language (cross-parsing). The better the sample
knows the language, the longer and fewer the phrases. Each phrase costs the
bits that it takes to say where in the sample it stands; the language with
the fewest bits for a letter wins.

A suffix automaton of each sample holds all of its phrases, and takes one
lookup for each letter of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estateprep.llm.blocks import Block, cut_batch
from estateprep.llm.text import written
from estateprep.operators.joins import broadcast_if_small

# How much is learned of each language: this many texts, and this many
# characters of each. An automaton takes about 300 bytes for each character.
SAMPLE_TEXTS = 200
SAMPLE_CHARACTERS = 300

# Letters told apart; rarer ones are one symbol that no sample holds.
MOST_LETTERS = 60
UNKNOWN = "und"

# Texts are parsed in stretches of this many letters side by side.
STRETCH = 256

_PHRASE = 1 << 30


@dataclass
class Languages:
    """The automata of several languages, over one alphabet.

    ``symbols`` gives the symbol of each code point: 0 for what isn't a letter.
    ``tables`` gives for each state and symbol the next state, with the bit
    ``_PHRASE`` set where a new phrase begins.
    """

    names: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray

    def parse(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Letters and spaces in each document of a block, and its bits per one in each language.

        Documents without a letter have none.
        """
        points = np.frombuffer(block.body.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.cumsum((block.body & 0xC0) != 0x80)
        ends = np.concatenate([[0], begins])[block.ends]
        text = self.symbols[points]
        document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        kept = text > 0
        # Of other characters, the first after a letter stays, as the end of a word.
        kept[1:] |= kept[:-1] & (document[1:] == document[:-1])
        text, document = text[kept], document[kept]
        sizes = np.bincount(document, minlength=len(ends))
        rows = -(-sizes // STRETCH)
        first_row, first = np.cumsum(rows) - rows, np.cumsum(sizes) - sizes
        place = np.arange(len(text)) - first[document]
        # One column for each stretch; what is left over at its end changes nothing.
        idle = int(self.symbols.max()) + 1
        lanes = np.full((STRETCH, rows.sum()), idle, np.uint8)
        lanes[place % STRETCH, first_row[document] + place // STRETCH] = text
        owner = np.repeat(np.arange(len(ends)), rows)
        costs = np.zeros((len(self.names), len(ends)))
        for i, table in enumerate(self.tables):
            state = np.zeros(lanes.shape[1], np.int32)
            phrases = np.ones(lanes.shape[1], np.int32)
            flat, width = table.ravel(), table.shape[1]
            for symbols in lanes:
                state = flat[state * width + symbols]
                phrases += state >> 30
                state &= _PHRASE - 1
            costs[i] = np.bincount(owner, phrases, len(ends)) * self.bits[i]
        return sizes, costs / np.maximum(sizes, 1)


def suffix_table(text: np.ndarray, width: int) -> np.ndarray:
    """The suffix automaton of a text of symbols under ``width``, as a table for parsing.

    Where a phrase can't go on with a symbol, the table leads to the state
    after that symbol alone, as a new phrase. Its last column leaves each
    state as it is.
    """
    following: list[list[int]] = [[0] * width]
    link, length = [-1], [0]
    last = 0
    for symbol in text.tolist():
        state = len(following)
        following.append([0] * width)
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and not following[at][symbol]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            known = following[at][symbol]
            if length[known] > length[at] + 1:
                # The shorter runs that end in this state get a state of their own.
                short = len(following)
                following.append(following[known].copy())
                link.append(link[known])
                length.append(length[at] + 1)
                link[known] = short
                while at >= 0 and following[at][symbol] == known:
                    following[at][symbol] = short
                    at = link[at]
                known = short
            link[state] = known
        last = state
    table = np.array(following, np.int32)
    table = np.where(table, table, table[0] | _PHRASE)
    return np.column_stack([table, np.arange(len(table), dtype=np.int32)])


def alphabet(texts: list[str]) -> np.ndarray:
    """The symbol of each code point, upper and lower case alike.

    0 stands for all that isn't a letter, 1 for the rarer letters, and the
    most frequent ones have a symbol each.
    """
    letters = Counter(c for text in texts for c in text.lower() if c.isalpha())
    frequent = sorted(letters, key=lambda c: (-letters[c], c))[:MOST_LETTERS]
    number = {c: i + 2 for i, c in enumerate(frequent)}
    points = map(chr, range(0x110000))
    return np.array([number.get(c.lower(), 1) if c.isalpha() else 0 for c in points], np.uint8)


def sample_texts(
    labelled: DataFrame, language: str = "lang", texts: int = SAMPLE_TEXTS, characters: int = SAMPLE_CHARACTERS
) -> DataFrame:
    """Up to ``texts`` different texts of each language, and ``characters`` from the middle of each.

    Texts are picked by a hash, so the same rows always give the same sample.
    No task gathers a language: the share to take follows from its count.
    """
    place = (F.length("text") - characters) / 2
    rows = labelled.where(F.col(language).isNotNull() & F.col("text").isNotNull()).select(
        F.col(language).alias("language"),
        F.xxhash64("text").alias("hash"),
        F.substring("text", F.greatest(place.cast("int"), F.lit(0)) + 1, F.lit(characters)).alias("part"),
    )
    counts = rows.groupBy("language").agg(F.approx_count_distinct("hash").alias("count"))
    counts = broadcast_if_small(written(counts, "language-counts"))
    share = F.pmod("hash", F.lit(1 << 20)) / (1 << 20)
    some = rows.join(counts, "language").where(share * F.col("count") < 2 * texts + 50)
    some = some.groupBy("language", "hash").agg(F.min("part").alias("part"))
    order = Window.partitionBy("language").orderBy(F.pmod("hash", F.lit(1 << 20)), "hash")
    return some.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)


def fit_languages(
    labelled: DataFrame, language: str = "lang", texts: int = SAMPLE_TEXTS, characters: int = SAMPLE_CHARACTERS
) -> Languages:
    """Learn every language that labels a text.

    The driver gets the samples only, whose size :func:`sample_texts` bounds.
    """
    samples: dict[str, list[str]] = {}
    for row in sample_texts(labelled, language, texts, characters).orderBy("language", "place").collect():
        samples.setdefault(row["language"], []).append(row["part"])
    symbols = alphabet([text for parts in samples.values() for text in parts])
    # A symbol that no text has stands between the parts of a sample.
    between = int(symbols.max()) + 1
    tables, bits = [], []
    for parts in samples.values():
        learned = []
        for part in parts:
            text = symbols[np.frombuffer(part.encode("utf-32-le"), np.uint32)]
            kept = text > 0
            kept[1:] |= kept[:-1]
            learned += [np.where(text[kept] == 1, between, text[kept]), [between]]
        learned = np.concatenate(learned).astype(np.uint8)
        table = suffix_table(learned, between + 1)
        tables.append(np.delete(table, between, axis=1))
        bits.append(np.log2(len(learned)))
    return Languages(list(samples), symbols, tables, np.array(bits))


def identify_languages(documents: DataFrame, model: Languages, drop_text: bool = False) -> DataFrame:
    """Add ``language`` and ``score`` to every document, from its text alone.

    The score tells how much shorter the winner describes the text than the
    next language, from 0 (equally long) to 1. A text that is null or has no
    letter is 'und' with score 0, and so is every text if no language is
    known. With a single known language, the score is 1. Of equally short
    ones, the first by name wins. Other columns stay, or all but the text with
    ``drop_text``; the result replaces columns named language or score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = documents.drop("language", "score")
    first = others.columns[0]
    names = [c for c in others.columns if not (drop_text and c == "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part, block in cut_batch(batch, first):
                found, scores = _winners(model, block)
                columns = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*columns, found, scores], [*names, "language", "score"])

    schema = others.select(names).withColumns({"language": F.lit(""), "score": F.lit(0.0)}).schema
    return others.mapInArrow(run, schema)


def _winners(model: Languages, block: Block) -> tuple[pa.Array, pa.Array]:
    sizes, costs = model.parse(block)
    if not model.names:
        return pa.array([UNKNOWN] * len(sizes)), pa.array(np.zeros(len(sizes)))
    best = costs.argmin(axis=0)
    scores = np.ones(len(sizes))
    if len(model.names) > 1:
        two = np.partition(costs, 1, axis=0)[:2]
        scores = 1 - two[0] / np.maximum(two[1], 1e-300)
    known = sizes > 0
    found = [model.names[i] if ok else UNKNOWN for i, ok in zip(best, known)]
    return pa.array(found, pa.string()), pa.array(np.where(known, scores, 0.0))
