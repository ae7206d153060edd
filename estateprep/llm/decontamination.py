"""Finding and removing benchmark text in documents with a suffix automaton.

One automaton holds every run of words of all benchmark items. Fed with a
document's words, it always knows the longest run ending at the current
word that some item holds, and thereby which windows of items end there.
Stretches whose word pairs occur in no item cannot hold a window and are
skipped at once.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateprep.llm.blocks import Block, cut_batch
from estateprep.llm.fingerprints import ALPHANUMERIC, mixed, word_hashes
from estateprep.llm.text import text_or_empty, written

# Benchmark text per automaton. A larger benchmark is split into several,
# which the documents pass one after another.
AUTOMATON_BYTES = 8 << 20

LEAKS = (
    "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _pairs(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(3) + mixed(words[1:]))


class ItemAutomaton:
    """The generalised suffix automaton of items, given as arrays of word hashes.

    States and transitions lie in flat arrays, as every Python worker holds a
    copy. Windows that end in one state and are equally long form a group,
    with the items they come from.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int) -> None:
        items = [(name, words) for name, words in items if len(words)]
        self.names = [name for name, _ in items]
        self.least = min((min(len(words), window) for _, words in items), default=0)
        pairs = [_pairs(words) for _, words in items]
        self.pairs = np.unique(np.concatenate([np.empty(0, np.uint64), *pairs]))
        self.link, self.length = array("i", [-1]), array("i", [0])
        self._connect([words for _, words in items])
        self._mark([words for _, words in items], window)

    def _connect(self, items: list[np.ndarray]) -> None:
        """Build all states, then lay out their transitions state by state, in order of words."""
        following: list[dict[int, int]] = [{}]
        for words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(following, last, word)
        self.first = array("i", [0, *accumulate(map(len, following))])
        self.word, self.target = array("Q"), array("i")
        for state, own in enumerate(following):
            for word in sorted(own):
                self.word.append(word)
                self.target.append(own[word])
            following[state] = None

    def _extend(self, following: list[dict[int, int]], last: int, word: int) -> int:
        """Add a word after state ``last`` and return the new last state."""
        known = following[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(following, last, word, known)
        state = self._add(following, {}, self.length[last] + 1, 0)
        while last >= 0 and word not in following[last]:
            following[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = following[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(following, last, word, known)
        return state

    def _split(self, following: list[dict[int, int]], last: int, word: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        state = self._add(following, dict(following[known]), self.length[last] + 1, self.link[known])
        self.link[known] = state
        while last >= 0 and following[last].get(word) == known:
            following[last][word] = state
            last = self.link[last]
        return state

    def _add(self, following: list[dict[int, int]], own: dict[int, int], length: int, link: int) -> int:
        following.append(own)
        self.length.append(length)
        self.link.append(link)
        return len(following) - 1

    def _mark(self, items: list[np.ndarray], window: int) -> None:
        """Note in which states windows of items end."""
        ends = array("i")
        for item, words in enumerate(items):
            size = min(len(words), window)
            for _, state, length in self._walk(words.tolist()):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    ends.extend((state, size, item))
        marks = np.unique(np.frombuffer(ends, np.int32).reshape(-1, 3), axis=0)
        new = np.ones(len(marks), bool)
        new[1:] = (marks[1:, :2] != marks[:-1, :2]).any(axis=1)
        starts = np.flatnonzero(new)
        self.items = marks[:, 2].copy()
        self.group_items = np.append(starts, len(marks))
        self.group_size = array("i", marks[starts, 1].tobytes())
        states = np.arange(len(self.length) + 1)
        self.groups = array("i", np.searchsorted(marks[starts, 0], states).astype(np.int32).tobytes())
        # The longest run ending in a state, itself included, that ends a window.
        self.marked = array("i", bytes(4 * len(self.length)))
        for state in np.argsort(np.frombuffer(self.length, np.int32), kind="stable")[1:].tolist():
            own = self.groups[state] < self.groups[state + 1]
            self.marked[state] = state if own else self.marked[self.link[state]]

    def _next(self, state: int, word: int) -> int | None:
        last = self.first[state + 1]
        at = bisect_left(self.word, word, self.first[state], last)
        return self.target[at] if at < last and self.word[at] == word else None

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length of the longest run ending there) for each word."""
        state = length = 0
        for place, word in enumerate(words):
            following = self._next(state, word)
            while state and following is None:
                state = self.link[state]
                length = self.length[state]
                following = self._next(state, word)
            if following is not None:
                state, length = following, length + 1
            yield place, state, length

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(start, end, group) of each window of an item among a document's words."""
        if not self.least or not len(words):
            return
        if self.least == 1:
            stretches = [(0, len(words))]
        else:
            pairs = _pairs(words)
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            edges = np.diff(np.concatenate([[False], self.pairs[at] == pairs, [False]]).astype(np.int8))
            first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + 1
            long = last - first >= self.least
            stretches = zip(first[long].tolist(), last[long].tolist())
        for first, last in stretches:
            for place, state, length in self._walk(words[first:last].tolist()):
                state = self.marked[state]
                while state:
                    for group in range(self.groups[state], self.groups[state + 1]):
                        size = self.group_size[group]
                        if size <= length:
                            yield first + place + 1 - size, first + place + 1, group
                    state = self.marked[self.link[state]]

    def items_of(self, groups: set[int]) -> set[str]:
        """The items that windows of these groups come from."""
        found = [self.items[self.group_items[g] : self.group_items[g + 1]] for g in groups]
        return {self.names[i] for i in np.unique(np.concatenate(found)).tolist()} if found else set()


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching spans made one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, item: str = "item_id"
) -> DataFrame:
    """Add the struct column ``_leaks`` to documents with a ``text``.

    Fields: n_words, spans (runs of words, end exclusive, that lie in windows
    of benchmark items) and items (whose windows occur, sorted). A window is
    ``window`` consecutive words of an item, or a shorter item as a whole.
    Words are letters, digits and characters beyond ASCII, compared without
    regard to the case of A-Z. Null texts have no words; items without words
    or id are ignored; repeated items count once.
    """
    items = benchmark.where(F.col(item).isNotNull()).select(
        F.col(item).cast("string").alias("id"), text_or_empty(F.col("text")).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // AUTOMATON_BYTES + 1
    marked = documents.withColumn("_leaks", F.lit(None).cast(LEAKS))
    for part in range(parts):
        if part:
            marked = written(marked, "leaks")
        own = items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).collect()
        automaton = ItemAutomaton([(row.id, _words(row.text)) for row in own], window)
        held = documents.sparkSession.sparkContext.broadcast(automaton)
        marked = marked.mapInArrow(_marker(held), marked.schema)
    return marked


def _words(text: str) -> np.ndarray:
    body = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(Block(None, np.array([len(body)]), body), ALPHANUMERIC)[0]


def _marker(held):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in cut_batch(batch, "text"):
                words, document, _ = word_hashes(block, ALPHANUMERIC)
                cuts = np.searchsorted(document, np.arange(len(block.ends) + 1))
                spans, items = [], []
                for before, first, last in zip(part.column("_leaks").to_pylist(), cuts, cuts[1:]):
                    found = list(held.value.windows(words[first:last]))
                    old = before or {"spans": [], "items": []}
                    own = [(s["start"], s["end"]) for s in old["spans"]]
                    spans.append(_merged(own + [(start, end) for start, end, _ in found]))
                    items.append(sorted(held.value.items_of({group for *_, group in found}).union(old["items"])))
                leaks = pa.StructArray.from_arrays(
                    [
                        pa.array(np.diff(cuts), pa.int64()),
                        pa.array(spans, _SPANS),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    ["n_words", "spans", "items"],
                )
                columns = [leaks if n == "_leaks" else part.column(n) for n in part.schema.names]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return mark


def remove_leaks(documents: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Cut the spans found by :func:`find_leaks` out of the texts.

    Documents of whose words more than ``coverage`` are benchmark text go
    entirely. Texts without a span stay as they are.
    """
    spans = F.col("_leaks.spans")
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    clean = documents.where(hit <= coverage * F.col("_leaks.n_words"))
    return clean.mapInArrow(_cut, clean.schema).drop("_leaks")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, leaks in zip(batch.column("text"), batch.column("_leaks")):
            spans = leaks["spans"].as_py()
            if spans:
                body = np.frombuffer(text.as_py().encode(), np.uint8)
                places = word_hashes(Block(None, np.array([len(body)]), body), ALPHANUMERIC)[2]
                kept = np.ones(len(body), bool)
                for span in spans:
                    kept[places[span["start"], 0] : places[span["end"] - 1, 1]] = False
                texts.append(body[kept].tobytes().decode())
            else:
                texts.append(text.as_py())
        columns = [
            pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names
        ]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
