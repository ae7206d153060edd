"""Conversation repair against a search through all edits."""

import heapq
import random
import re

import numpy as np
import pytest

from estateprep.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def by_search(turns):
    """The cheapest repair with the least audit: (cost, audit, repaired turns)."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\x0b\x0c\r")
        gone = not said or (role, text) in seen
        faults.append(2 if gone else 1 if said[-1] not in ".!?" else 0)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, form, out = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", form):
            return cost, audit, [list(turn) for turn in out]
        if (i, form[-2:]) in done:
            continue
        done.add((i, form[-2:]))
        edits = [(5, "I", i, x, "") for x in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            edits.append((2, "D", i + 1, "", ""))
            if faults[i] < 2:
                extra = 5 * faults[i]
                edits.append((extra, "K", i + 1, role or "?", text))
                edits += [(1 + extra, "R", i + 1, x, text) for x in ("user", "assistant")]
        for price, letter, after, role, text in edits:
            longer = form + role[:1]
            if re.fullmatch("s?(ua)*u?", longer):
                turn = ((role, text),) if role else ()
                heapq.heappush(queue, (cost + price, audit + letter, after, longer, out + turn))


def damaged_turns(seed):
    """Made-up conversations with turns missing, repeated, out of role, blank or cut short."""
    rng = random.Random(seed)
    rows = []
    for conversation in range(25):
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", f"Turn {turn}.", f"Number {turn}!", "cut sho", " \n", None])
            number = rng.choice([turn, turn, turn, turn + 1, None])
            rows += [(conversation, number, role, text, "clash")] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("bits", [turn_repair.BLOCK_BITS, 1])
def test_matches_a_search_through_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", bits)
    rows = damaged_turns(bits)
    repairs = turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: r for r in repairs.report.collect()}
    repaired = {}
    for r in repairs.turns.orderBy("conv_id", "part", "place").collect():
        repaired.setdefault(r.conv_id, []).append([r.role, r.text])
    assert len(report) == 25
    for conversation, row in report.items():
        turns = [(t, role or "", text or "") for c, t, role, text, _ in rows if c == conversation]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, out = by_search(turns)
        assert (row.cost, row.audit, repaired.get(conversation, [])) == (cost, audit, out)
        numbers = {t[0] for t in turns} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        blank = [not t[2].strip() for t in turns]
        again = [not b and t[1:] in [u[1:] for u in turns[:i]] for i, (t, b) in enumerate(zip(turns, blank))]
        short = [not b and not a and t[2].strip()[-1] not in ".!?" for t, b, a in zip(turns, blank, again)]
        assert (row.blank, row.duplicate, row.truncated) == (sum(blank), sum(again), sum(short))


def test_long_runs_of_equally_cheap_repairs():
    """Every role is wrong in the same way, so that audits agree for thousands of letters."""
    kinds = np.tile(np.array([9], np.int64), 3001)
    audits, leaves = turn_repair.least_audits(kinds, np.array([3001]), turn_repair.FINISH[None])
    # An odd turn can go or be joined by another; deleting is cheaper, and first comes first.
    assert audits[0] == "D" + "R" * 3000
    assert leaves[0] == turn_repair.ASSISTANT


def test_empty_table_and_missing_key(spark):
    empty = turn_repair.repair_turns(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == 0 and empty.turns.count() == 0
    rows = [(None, 0, "user", "Hi.", ""), (None, 1, "assistant", "Hello.", "")]
    one = turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA))
    assert [(r.conv_id, r.audit, r.cost) for r in one.report.collect()] == [(None, "KK", 0)]
