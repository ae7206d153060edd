"""Removal of repeated passages: all of them go, and new text stays."""

import random

import numpy as np

from estateprep.llm.blocks import Block
from estateprep.llm.chunk_dedup import chunks, remove_repeated_chunks


def pieces(text):
    body = text.encode()
    block = Block(None, np.array([len(body)]), np.frombuffer(body, np.uint8))
    return [body[a:b].decode() for a, b in zip(*chunks(block))]


def invented(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))


def test_new_text_made_of_known_chunks_stays(spark):
    rng = random.Random(5)
    old = invented(rng, 400)
    # The last piece ends with the text, and shorter ones than a hash window are cut elsewhere.
    known = [piece for piece in pieces(old)[:-1] if len(piece) >= 16]
    new = ""
    for piece in rng.sample(known, len(known)):
        if set(pieces(new + piece)) <= set(known):
            new += piece
    assert len(new) > 300
    rows = spark.createDataFrame([(1, old), (2, new)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_chunks(rows).collect()} == {1: old, 2: new}


def test_every_stretch_that_came_earlier_goes(spark):
    rng = random.Random(6)
    shared = [invented(rng, k) for k in (20, 30, 60, 90)]
    texts = [
        " ".join([invented(rng, rng.randrange(1, 40)), rng.choice(shared), invented(rng, 5)])
        for _ in range(30)
    ]
    seen, expected = set(), {}
    for key, text in enumerate(texts):
        parts = pieces(text)
        gone = [False] * len(parts)
        for last in range(len(parts)):
            for first in range(last + 1):
                stretch = "".join(parts[first : last + 1])
                if len(stretch) >= 100 and stretch in seen:
                    gone[first : last + 1] = [True] * (last + 1 - first)
                seen.add(stretch)
        expected[key] = "".join(part for part, g in zip(parts, gone) if not g)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_chunks(rows).collect()}
    assert found == expected
    assert sum(map(len, expected.values())) < 0.7 * sum(map(len, texts))


def test_texts_too_short_for_a_stretch_stay(spark):
    rows = spark.createDataFrame([(1, "short"), (2, "short"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_chunks(rows).collect()}
    assert found == {1: "short", 2: "short", 3: ""}
