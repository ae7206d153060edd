"""Recovering the turns of chat transcripts with a hidden Markov model.

A transcript is plain text: speakers may be marked ("User:", "Q:", "> "),
marked in a way of their own, or not at all. Each line has a hidden state:
its speaker's role, and whether it begins a turn. How a line begins, how long
it is and how it ends make some states likelier than others, and states
follow each other in typical ways; the Viterbi algorithm finds the likeliest
states of all lines together. Lines of one turn are then joined and rendered
in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# A line begins a turn or carries one on; markers stand where turns begin.
STATES = tuple(f"{role} {part}" for role in ROLES for part in ("begins", "goes on"))

MARKER = re.compile(r"\s*(?:[#*\[<|]*\s*([A-Za-z][\w .-]{0,20}?)\s*[\]>|*]*\s*[:：]|(>+))[*\s]*")

# Words that mark a speaker; any other marker counts as a name.
MARKER_KINDS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "client", "me", "prompt"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model", "response"),
}
_KIND = {word: kind for kind, words in MARKER_KINDS.items() for word in words}


def split_marker(line: str) -> tuple[str, str]:
    """The kind of speaker marker that a line begins with, and the rest of the line."""
    found = MARKER.match(line)
    if not found:
        return "none", line
    kind = "quote" if found[2] else _KIND.get(found[1].lower(), "name")
    return kind, line if kind == "name" else line[found.end() :]


def features(lines: list[str], opens: bool = True) -> list[tuple[str, str, str]]:
    """Marker kind, length class and last character class of each line.

    ``opens`` tells whether the first line is the first of its transcript.
    """
    out = []
    for place, line in enumerate(lines):
        kind, said = split_marker(line)
        end = said.rstrip()[-1:]
        last = end if end in "?!.:" else "other"
        first = "first " if opens and place == 0 else ""
        out.append((f"marker {first}{kind}", f"length {len(said).bit_length()}", f"end {last}"))
    return out


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities of the first state, of the next one, and of features by state."""

    start: np.ndarray
    step: np.ndarray
    emit: dict[str, np.ndarray]
    unseen: np.ndarray

    def score(self, values: Sequence[str]) -> np.ndarray:
        """Log probabilities of a line's features in each state."""
        return sum(self.emit.get(value, self.unseen) for value in values)

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest state of each line, by the Viterbi algorithm."""
        if not lines:
            return []
        score, back = self.start, []
        for place, values in enumerate(features(lines)):
            if place:
                ways = score[:, None] + self.step
                back.append(ways.argmax(axis=0))
                score = ways.max(axis=0)
            score = score + self.score(values)
        path = [int(score.argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return path[::-1]


def fit_roles(labelled: DataFrame, described: bool = False) -> RoleModel:
    """Fit the model on transcripts with known roles: (lines, roles), two arrays of a length.

    All rows are counted; only the counts, a few dozen, reach the driver.
    Lines with a null or unknown role, and rows whose arrays differ in
    length, are left out. If ``described``, rows are stretches of transcripts
    instead: (traits, roles, opens), the features of the lines in place of the
    lines, and whether the stretch is a transcript's first.
    """
    columns = ["traits", "roles", "opens"] if described else ["lines", "roles"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                lines, roles = row[columns[0]] or [], row["roles"] or []
                if len(lines) != len(roles):
                    continue
                before = "start" if row.get("opens", True) else ""
                if not described:
                    lines = features([x or "" for x in lines])
                elif before and lines:
                    lines[0][0] = lines[0][0].replace("marker", "marker first", 1)
                for values, role in zip(lines, roles):
                    if role in ROLES:
                        state = f"{role} {'goes on' if before.startswith(role) else 'begins'}"
                        seen.update((value, state) for value in values)
                        if before:
                            seen[f"after {before}", state] += 1
                        before = state
        yield pa.RecordBatch.from_pylist(
            [{"value": value, "state": state, "n": n} for (value, state), n in seen.items()],
            pa.schema([("value", pa.string()), ("state", pa.string()), ("n", pa.int64())]),
        )

    counts = labelled.select(*columns).mapInArrow(count, "value string, state string, n long")
    table: dict[str, np.ndarray] = {}
    for row in counts.groupBy("value", "state").agg(F.sum("n").alias("n")).collect():
        table.setdefault(row["value"], np.ones(len(STATES)))[STATES.index(row["state"])] += row["n"]
    flat = np.ones(len(STATES))
    follow = np.array([table.pop(f"after {state}", flat) for state in STATES])
    start = table.pop("after start", flat)
    lines = sum((n for value, n in table.items() if value.startswith("marker")), flat) + len(table)
    return RoleModel(
        np.log(start / start.sum()),
        np.log(follow / follow.sum(axis=1, keepdims=True)),
        {value: np.log(n / lines) for value, n in table.items()},
        np.log(1 / lines),
    )


TURNS = "array<struct<role:string,text:string>>"


def parse_transcripts(transcripts: DataFrame, model: RoleModel, key: str = "conv_id") -> DataFrame:
    """Turns of each transcript (``key``, text), as ``key``, turns and rendered.

    ``rendered`` gives each turn as a line with its role, its text and an end
    line. Blank lines separate nothing and are dropped; a null or blank
    transcript has no turns. Every row is parsed by itself.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [_turns(text or "", model) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(turns, kind)], ["id", "turns"])

    schema = f"id {transcripts.schema[key].dataType.simpleString()}, turns {TURNS}"
    parsed = transcripts.select(F.col(key).alias("id"), "text").mapInArrow(parse, schema)
    lines = F.transform(
        "turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))
    )
    return parsed.select(F.col("id").alias(key), "turns", F.array_join(lines, "\n").alias("rendered"))


def _turns(text: str, model: RoleModel) -> list[dict[str, str]]:
    lines = [line for line in text.split("\n") if line.strip()]
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.states(lines)):
        role, begins = ROLES[state // 2], state % 2 == 0
        if not turns or begins or turns[-1][0] != role:
            turns.append((role, []))
        turns[-1][1].append(split_marker(line)[1] if begins else line)
    return [{"role": role, "text": "\n".join(said).strip()} for role, said in turns]
