"""Recovering turns from transcripts. All chats here are made up for the test."""

import random

import pytest

from estateprep.llm import chat_format

ASKS = ("where is the key?", "what does it cost?", "can you open the door?")
ANSWERS = ("it is under the mat.", "about ten coins.", "yes, the door is open now.")
SCHEMA = "conv_id long, text string, lines array<string>, roles array<string>, turns string"


def chat(seed):
    """Lines, roles and turns of one chat; some answers take a second line without a marker."""
    rng = random.Random(seed)
    lines, roles, turns = [], [], []
    for _ in range(rng.randrange(1, 4)):
        ask, answer = rng.choice(ASKS), rng.choice(ANSWERS)
        lines += [f"User: {ask}", f"Assistant: {answer}"]
        roles += ["user", "assistant"]
        if rng.random() < 0.3:
            lines.append("that is all i know.")
            roles.append("assistant")
            answer += "\nthat is all i know."
        turns += [("user", ask), ("assistant", answer)]
    return lines, roles, turns


@pytest.fixture(scope="module")
def model(spark):
    chats = [chat(i) for i in range(200)]
    rows = [(i, "", lines, roles, "x") for i, (lines, roles, _) in enumerate(chats)]
    rows += [(None, None, None, None, None), (1, "", ["a", None], ["user", None], ""), (2, "", ["a"], [], "")]
    return chat_format.fit_roles(spark.createDataFrame(rows, SCHEMA))


def test_marked_turns_are_recovered_exactly(spark, model):
    chats = {i: chat(i) for i in range(1_000, 1_060)}
    rows = [(i, "\n\n".join(lines), None, None, "x") for i, (lines, *_) in chats.items()]
    parsed = chat_format.parse_transcripts(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in parsed} == {
        i: turns for i, (*_, turns) in chats.items()
    }
    for r in parsed:
        assert r.rendered == "\n".join(f"<|{t.role}|>\n{t.text}\n<|end|>" for t in r.turns)


def test_odd_transcripts_have_a_result(spark, model):
    long = "\n".join(f"{'User' if i % 2 else 'Assistant'}: word {i}" for i in range(20_000))
    rows = [(1, None), (1, ""), (1, " \n\t\n"), (None, "User: hello?"), (2, "User:"), (3, long)]
    parsed = chat_format.parse_transcripts(spark.createDataFrame(rows, "conv_id long, text string"), model)
    sizes = sorted((r.conv_id or 0, len(r.turns)) for r in parsed.collect())
    assert sizes == [(0, 1), (1, 0), (1, 0), (1, 0), (2, 1), (3, 20_000)]
    empty = spark.createDataFrame([], SCHEMA)
    assert chat_format.parse_transcripts(empty, chat_format.fit_roles(empty)).count() == 0
