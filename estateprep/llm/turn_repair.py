"""Repairing the structure of conversations with the fewest edits.

A sound conversation may open with a system turn; then user and assistant
turns alternate, and an assistant has the last word. Turns are kept, given
another role, deleted or inserted, at a cost each. Among the cheapest
repairs the one whose audit (a letter for each edit, in order) is least is
taken, so that equal conversations are always repaired alike.

The work is done in blocks of consecutive turns, so that a conversation of
any length is spread over many tasks:

1. Dynamic programming gives each block's cost from every state it may be
   entered in to every state it may be left in. Chained per conversation,
   these give the cost that remains after each block.
2. Knowing that, a block keeps the edits that are part of a cheapest repair.
   They are ranked by the audit that starts with them: first by one letter,
   then, from the ranks of both halves, by two, four, eight and so on. The
   pointers that were doubled on the way lead along the least repair.
3. Chained once more, the blocks learn in which state they are entered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateprep.llm.text import text_or_empty, written

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Turns in a block, as a power of two.
BLOCK_BITS = 13

SPACE = " \t\n\x0b\x0c\r"
ROLES = ("system", "user", "assistant")

# States: at the start, and after a system, user or assistant turn.
STATES = 4
START, SYSTEM, USER, ASSISTANT = range(STATES)
# The state after the turn that a state asks for: a user's, or an assistant's after it.
NEXT = np.array([USER, USER, ASSISTANT, USER])
# What ends a conversation from each state: nothing, or one or two inserted turns.
FINISH = np.array([0, 2, 1, 0]) * INSERT

LETTERS = "DIKR"
_FAR = 1 << 60


def _edits() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state for each letter but I, kind of turn and state.

    A kind is three times the role, plus 1 for a truncated turn, or 2 for one that has to go.
    """
    cost = np.full((4, 12, STATES), _FAR)
    to = np.zeros((4, 12, STATES), np.int64)
    for role in range(4):
        for fault in range(3):
            kind, extra = 3 * role + fault, TRUNCATED * (fault == 1)
            cost[0, kind], to[0, kind] = DELETE, np.arange(STATES)
            if fault < 2:
                cost[3, kind], to[3, kind] = REROLE + extra, NEXT
                fits = [START] if role == 0 else np.flatnonzero(NEXT == role + 1) if role < 3 else []
                cost[2, kind, fits], to[2, kind, fits] = extra, role + 1
    return cost, to


_COST, _TO = _edits()


def turn_faults(role: Column, text: Column) -> dict[str, Column]:
    """Each turn's role (0 system, 1 user, 2 assistant, 3 another; by its initial) and whether
    its text is blank or truncated, that is, doesn't end in a full stop or the like."""
    initial = F.left(role, F.lit(1))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return {
        "initial": F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3),
        "blank": last == "",
        "truncated": ~last.isin("", ".", "!", "?"),
    }


def costs_to_go(kinds: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least cost from each place and state to the end of its block.

    ``kinds`` holds the turns of all blocks end to end, ``sizes`` their
    numbers, ``ends`` the cost in each state after a block's last turn. The
    result has a row for each turn, and one more at the end of each block.
    """
    first = np.cumsum(sizes + 1) - sizes - 1
    turn = np.cumsum(sizes) - sizes
    costs = np.empty((len(kinds) + len(sizes), STATES), np.int64)
    costs[first + sizes] = ends
    order = np.argsort(-sizes, kind="stable")
    longest = sizes[order]
    for step in range(1, longest[0] + 1 if len(sizes) else 0):
        active = order[: np.searchsorted(-longest, -step, "right")]
        at = first[active] + sizes[active] - step
        kind = kinds[turn[active] + sizes[active] - step]
        after = costs[at + 1]
        best = np.full(after.shape, _FAR)
        for letter in (0, 2, 3):
            best = np.minimum(best, _COST[letter, kind] + np.take_along_axis(after, _TO[letter, kind], 1))
        once = np.minimum(best, INSERT + best[:, NEXT])
        costs[at] = np.minimum(np.minimum(once, INSERT + once[:, NEXT]), _FAR)
    return costs


def least_audits(
    kinds: np.ndarray, sizes: np.ndarray, ends: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """The least audit of a cheapest repair for each block and state to enter it in.

    Takes the arguments of :func:`costs_to_go`. Returns the audits, ``STATES``
    for each block in a row, and the states in which they leave their blocks.
    """
    costs = costs_to_go(kinds, sizes, ends)
    first = np.cumsum(sizes + 1) - sizes - 1
    inner = np.ones(len(costs), bool)
    inner[first + sizes] = False
    rows = np.flatnonzero(inner)
    # Edits that are part of a cheapest repair, in order of (place, state, letter).
    heads = np.zeros((len(rows), STATES, len(LETTERS)), np.int64)
    cheapest = np.zeros(heads.shape, bool)
    for letter in range(len(LETTERS)):
        if LETTERS[letter] == "I":
            to, after, cost = np.broadcast_to(NEXT, (len(rows), STATES)), rows, INSERT
        else:
            to, after, cost = _TO[letter, kinds], rows + 1, _COST[letter, kinds]
        cheapest[:, :, letter] = cost + costs[after[:, None], to] == costs[rows]
        heads[:, :, letter] = after[:, None] * STATES + to
    place, state, letter = np.nonzero(cheapest)
    tails = rows[place] * STATES + state
    # An end of a block is an edit of its own, which no letter stands for.
    leaves = ((first + sizes)[:, None] * STATES + np.arange(STATES)).ravel()
    tails, heads = np.append(tails, leaves), np.append(heads[cheapest], leaves)
    ranks = np.append(letter + 1, np.zeros(len(leaves), np.int64))
    letters = ranks.copy()
    order = np.argsort(tails, kind="stable")
    nodes, begins = np.unique(tails[order], return_index=True)

    def least(ranks: np.ndarray) -> np.ndarray:
        """The least-ranked edit of each node that has any."""
        by_rank = np.lexsort([ranks, tails])
        return by_rank[begins]

    # No two edits of a node have the same letter, so an audit names one way only.
    jump = least(ranks)[np.searchsorted(nodes, heads)]
    steps = (ranks > 0).astype(np.int64)
    jumps = []
    while True:
        jumps.append(jump)
        pairs = ranks * (ranks.max(initial=0) + 1) + ranks[jump]
        ranks = np.unique(pairs, return_inverse=True)[1]
        steps = steps + steps[jump]
        if not letters[jump].any():
            break
        jump = jump[jump]
    entered = (first[:, None] * STATES + np.arange(STATES)).ravel()
    start = least(ranks)[np.searchsorted(nodes, entered)]
    # Every edit of a path at once: so many steps from its start, by doubled pointers.
    count = steps[start]
    cuts = np.cumsum(count)
    edit = np.repeat(start, count)
    step = np.arange(len(edit)) - np.repeat(cuts - count, count)
    for bit, jump in enumerate(jumps):
        edit = np.where(step >> bit & 1, jump[edit], edit)
    spelled = np.frombuffer(b"." + LETTERS.encode(), np.uint8)[letters[edit]].tobytes().decode()
    audits = [spelled[end - n : end] for end, n in zip(cuts.tolist(), count.tolist())]
    return audits, tails[jumps[-1][start]] % STATES


@dataclass
class Repairs:
    """What :func:`repair_turns` returns.

    ``report`` has one row per conversation: its key, gaps (missing turn
    numbers), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbours whose roles can't follow each other), cost and audit.
    ``turns`` has the repaired turns: key, part and place (their order), edit
    (K, R or I), role and text.
    """

    report: DataFrame
    turns: DataFrame


def _may_follow(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Whether roles (0 system, 1 user, 2 assistant) may be neighbours."""
    return (before == 0) & (after == 1) | (before == 1) & (after == 2) | (before == 2) & (after == 1)


def _kinds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The kinds of turns of all blocks end to end, and the number in each."""
    texts = batch.column("kinds").to_pylist()
    flat = np.frombuffer("".join(texts).encode(), np.uint8).astype(np.int64) - ord("a")
    return flat, np.array([len(x) for x in texts], np.int64)


def _with(batch: pa.RecordBatch, kept: tuple[str, ...], **more: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(batch.column, kept), *more.values()], [*kept, *more])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's costs between states, and which of its neighbours are illegal."""
    for batch in batches:
        if not batch.num_rows:
            continue
        kinds, sizes = _kinds(batch)
        lanes = np.repeat(np.arange(len(sizes)), STATES)
        begins = np.cumsum(sizes) - sizes
        each = np.concatenate([kinds[begins[i] : begins[i] + sizes[i]] for i in lanes])
        to_one_end = np.where(np.eye(STATES, dtype=bool), 0, _FAR)
        costs = costs_to_go(each, sizes[lanes], np.tile(to_one_end, (len(sizes), 1)))
        first = np.cumsum(sizes[lanes] + 1) - sizes[lanes] - 1
        by_end = costs[first].reshape(-1, STATES * STATES)
        roles = kinds // 3
        wrong = np.append(~_may_follow(roles[:-1], roles[1:]), False)
        wrong[begins + sizes - 1] = False
        yield _with(
            batch,
            ("key", "at", "blank", "duplicate", "truncated", "turns", "first_turn", "last_turn"),
            costs=pa.array(list(by_end), pa.list_(pa.int64())),
            illegal=pa.array(np.add.reduceat(wrong.astype(np.int64), begins)),
            opens=pa.array(roles[begins]),
            closes=pa.array(roles[begins + sizes - 1]),
        )


def _chain_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation: its counts, its cost, and the cost that remains after each block."""
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    ends_of = pa.list_(pa.struct([("at", pa.int64()), ("ends", pa.list_(pa.int64()))]))
    for batch in batches:
        found, ends = {name: [] for name in counts}, []
        for blocks in batch.column("blocks").to_pylist():
            left, after = FINISH, []
            for block in reversed(blocks):
                after.append({"at": block["at"], "ends": left.tolist()})
                by_end = np.array(block["costs"]).reshape(STATES, STATES)
                left = (by_end + left[:, None]).min(axis=0)
            ends.append(after)
            seams = list(zip(blocks, blocks[1:]))
            for name in ("blank", "duplicate", "truncated", "illegal"):
                found[name].append(sum(block[name] for block in blocks))
            found["illegal"][-1] += sum(not _may_follow(a["closes"], b["opens"]) for a, b in seams)
            found["cost"].append(int(left[START]))
            numbered = [b for b in blocks if b["turns"]]
            turns = sum(b["turns"] for b in numbered)
            turns -= sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
            whole = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 if numbered else 0
            found["gaps"].append(whole - turns)
        new = {name: pa.array(values, pa.int64()) for name, values in found.items()}
        yield _with(batch, ("key", "conversation"), **new, ends=pa.array(ends, ends_of))


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        audits, leaves = least_audits(*_kinds(batch), np.array(batch.column("ends").to_pylist(), np.int64))
        yield _with(
            batch,
            ("key", "conversation", "at", "kinds"),
            audits=pa.array([audits[i : i + STATES] for i in range(0, len(audits), STATES)], pa.list_(pa.string())),
            leaves=pa.array(list(leaves.reshape(-1, STATES)), pa.list_(pa.int64())),
        )


def _chain_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation: the state that each block is entered in, and what is missing after it."""
    kind = pa.list_(pa.struct([("at", pa.int64()), ("state", pa.int32()), ("missing", pa.int32())]))
    for batch in batches:
        entered = []
        for blocks in batch.column("blocks").to_pylist():
            state, states = START, []
            for block in blocks:
                states.append({"at": block["at"], "state": state, "missing": 0})
                state = block["leaves"][state]
            states[-1]["missing"] = int(FINISH[state]) // INSERT
            entered.append(states)
        yield pa.RecordBatch.from_arrays([pa.array(entered, kind)], ["blocks"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that an audit leaves, each with the place of its text.

    Inserted turns have none. They get places below 0, all different ones, so
    that a join spreads them.
    """
    names = ("at", "kinds", "state", "audit")
    for batch in batches:
        block, places, edits, roles, texts = [], [], [], [], []
        for i, (at, kinds, state, audit) in enumerate(zip(*[batch.column(n).to_pylist() for n in names])):
            turn = 0
            for place, edit in enumerate(audit):
                if edit != "D":
                    block.append(i)
                    places.append(place)
                    edits.append(edit)
                    texts.append(~(at + turn) if edit == "I" else at + turn)
                    if edit == "K":
                        state = int(_TO[2, ord(kinds[turn]) - ord("a"), state])
                    else:
                        state = int(NEXT[state])
                    roles.append(None if edit == "K" else ROLES[state - 1])
                turn += edit != "I"
        rows = batch.take(pa.array(block, pa.int64()))
        yield _with(
            rows,
            ("key", "at"),
            place=pa.array(places, pa.int64()),
            edit=pa.array(edits, pa.string()),
            new_role=pa.array(roles, pa.string()),
            text_at=pa.array(texts, pa.int64()),
        )


def _in_order(*columns: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(*columns)))


def repair_turns(turns: DataFrame, key: str = "conv_id") -> Repairs:
    """Repair every conversation of a table with ``key``, turn, role and text.

    Turns come in the order of their numbers, those without one first; of
    equal numbers by role, then by text. Null roles and texts are empty. A
    turn is blank without anything but white space, a duplicate if its role
    and text came earlier in the conversation, and truncated if its text
    doesn't end in ``.``, ``!`` or ``?``. The first two have to be deleted;
    keeping a truncated turn costs extra. Turns with a null key are one
    conversation. Other columns are ignored.
    """
    kind = turns.schema[key].dataType.simpleString()
    rows = turns.select(
        F.col(key).alias("key"),
        F.col("turn").cast("long").alias("turn"),
        text_or_empty(F.col("role")).alias("role"),
        text_or_empty(F.col("text")).alias("text"),
        F.monotonically_increasing_id().alias("tie"),
    )
    # Only the beginnings of texts are compared, as Spark samples the ordering columns.
    order = ["key", "turn", "role", F.left("text", F.lit(100)), F.xxhash64("text"), "tie"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    placed = written(placed.withColumn("at", F.monotonically_increasing_id()), "turns")

    fresh = placed.groupBy("key", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
    faults = turn_faults(F.col("role"), F.col("text"))
    marked = (
        placed.select("key", "turn", "at", *[c.alias(n) for n, c in faults.items()])
        .join(fresh.select("at", F.lit(True).alias("fresh")), "at", "left")
        .withColumn("duplicate", ~F.col("blank") & F.col("fresh").isNull())
        .withColumn("truncated", F.col("truncated") & ~F.col("duplicate"))
    )
    fault = F.when(F.col("blank") | F.col("duplicate"), 2).when(F.col("truncated"), 1).otherwise(0)
    kinds = marked.withColumn("kind", F.char(F.lit(ord("a")) + 3 * F.col("initial") + fault))
    blocks = kinds.groupBy("key", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.transform(_in_order("at", "kind"), lambda x: x["kind"]), "").alias("kinds"),
        F.min("at").alias("at"),
        *[F.count_if(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.size(F.collect_set("turn")).cast("long").alias("turns"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
    )
    blocks = written(blocks, "blocks-of-turns")

    counts = "blank long, duplicate long, truncated long"
    measured = blocks.mapInArrow(
        _measure,
        f"key {kind}, at long, {counts}, turns long, first_turn long, last_turn long, "
        "costs array<long>, illegal long, opens long, closes long",
    )
    whole = measured.groupBy("key").agg(
        F.min("at").alias("conversation"), _in_order(*[c for c in measured.columns if c != "key"]).alias("blocks")
    )
    chained = whole.mapInArrow(
        _chain_costs,
        f"key {kind}, conversation long, gaps long, {counts}, illegal long, cost long, "
        "ends array<struct<at:long,ends:array<long>>>",
    )
    chained = written(chained, "repair-costs")
    ranked = blocks.join(chained.select("conversation", F.inline("ends")), "at").mapInArrow(
        _rank, f"key {kind}, conversation long, at long, kinds string, audits array<string>, leaves array<long>"
    )
    ranked = written(ranked, "audits")
    states = (
        ranked.groupBy("conversation")
        .agg(_in_order("at", "leaves").alias("blocks"))
        .select("blocks")
        .mapInArrow(_chain_states, "blocks array<struct<at:long,state:int,missing:int>>")
        .select(F.inline("blocks"))
    )
    audit = F.concat(F.get("audits", F.col("state")), F.repeat(F.lit("I"), F.col("missing")))
    chosen = ranked.join(states, "at").select("key", "conversation", "at", "kinds", "state", audit.alias("audit"))
    chosen = written(chosen, "chosen-audits")

    audits = chosen.groupBy("conversation").agg(
        F.array_join(F.transform(_in_order("at", "audit"), lambda x: x["audit"]), "").alias("audit")
    )
    report = chained.drop("ends").join(audits, "conversation").drop("conversation")
    edited = chosen.mapInArrow(
        _edited, f"key {kind}, at long, place long, edit string, new_role string, text_at long"
    )
    texts = placed.select(F.col("at").alias("text_at"), "role", "text")
    repaired = edited.join(texts, "text_at", "left").select(
        F.col("key").alias(key),
        F.col("at").alias("part"),
        "place",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        text_or_empty(F.col("text")).alias("text"),
    )
    return Repairs(report.withColumnRenamed("key", key), repaired)
