"""Recovering turns from transcripts in parts. All chats here are made up for the test."""

import itertools
import random

import pytest

from estateprep.llm import chat_format, long_transcripts
from estateprep.llm.long_transcripts import fit_on_lines, parse_lines, place_lines

SCHEMA = "conv_id long, turn long, role string, text string, line string, at string"
SAID = ("where is the key?", "it is here.", "about ten coins", "yes: now", "what does it cost?\nand when?")


def chat(number, turns):
    """Parts of one chat; a third of them lack the speaker's marker."""
    rng = random.Random(number)
    rows = []
    for turn in range(turns):
        role = ("user", "assistant")[turn % 2]
        marker = "" if rng.random() < 0.3 else f"{role.title()}: "
        rows.append((number, turn, role, marker + rng.choice(SAID), "x", "y"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [row for number in range(100) for row in chat(number, 6)]
    return fit_on_lines(place_lines(spark.createDataFrame(rows, SCHEMA)))


def path_score(model, lines, path):
    total = 0
    for place, (values, state) in enumerate(zip(chat_format.features(lines), path)):
        total += (model.step[path[place - 1], state] if place else model.start[state]) + model.score(values)[state]
    return total


def test_blocks_find_the_likeliest_of_all_paths(spark, model, monkeypatch):
    monkeypatch.setattr(long_transcripts, "BLOCK_BITS", 1)
    chats = {number: chat(number, 4) for number in range(200, 212)}
    rows = [row for parts in chats.values() for row in parts]
    random.Random(1).shuffle(rows)
    found = {}
    for r in sorted(parse_lines(place_lines(spark.createDataFrame(rows, SCHEMA)), model).collect()):
        assert r.turn == len(found.setdefault(r.conv_id, []))
        assert r.rendered == f"<|{r.role}|>\n{r.text}\n<|end|>"
        found[r.conv_id].append((r.role, r.text))
    for number, parts in chats.items():
        text = "\n".join(row[3] for row in parts)
        lines = text.split("\n")[:6]
        best = max(path_score(model, lines, p) for p in itertools.product(range(6), repeat=len(lines)))
        assert path_score(model, lines, model.states(lines)) == pytest.approx(best)
        assert found[number] == [(t["role"], t["text"]) for t in chat_format._turns(text, model)]


def test_a_long_transcript_is_parsed_in_several_tasks(spark, model, monkeypatch):
    monkeypatch.setattr(long_transcripts, "BLOCK_BITS", 8)
    rows = chat(7, 6_000)
    lines = place_lines(spark.createDataFrame(rows, SCHEMA).repartition(4), "conv_id", "turn")
    assert lines.selectExpr("at >> 8").distinct().count() > 20
    turns = [(r.role, r.text) for r in sorted(parse_lines(lines, model).collect())]
    whole = chat_format._turns("\n".join(row[3] for row in rows), model)
    assert turns == [(t["role"], t["text"]) for t in whole]


def test_odd_parts_have_a_result(spark, model):
    rows = [
        (1, 0, None, None, "", ""),
        (1, 1, "user", " \n\t", "", ""),
        (None, None, None, "User: hello?\n\nAssistant: yes.", "", ""),
        (2, 1, "user", "User: same?", "", ""),
        (2, 1, "user", "User: same?", "", ""),
        (3, 0, "other", "Assistant: " + "word " * 100_000, "", ""),
    ]
    turns = parse_lines(place_lines(spark.createDataFrame(rows, SCHEMA)), model).collect()
    # Both copies of a repeated part stay; no user spoke twice in a row in the fitted chats, so they are one turn.
    assert sorted((r.conv_id or 0, r.turn, r.text[:20]) for r in turns) == [
        (0, 0, "hello?"),
        (0, 1, "yes."),
        (2, 0, "same?\nUser: same?"),
        (3, 0, "word word word word "),
    ]
    empty = place_lines(spark.createDataFrame([], SCHEMA))
    assert parse_lines(empty, fit_on_lines(empty)).count() == 0
