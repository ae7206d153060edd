"""Language identification: phrases against a direct search, accuracy, and odd texts."""

import random

import numpy as np
import pytest

from estateprep.llm import languages

# Made-up languages: each strings its own syllables together.
SYLLABLES = {
    "north": ["ska", "fjo", "und", "ber", "gen", "ström", "lig", "het"],
    "south": ["que", "lla", "mos", "cion", "ara", "está", "por", "dad"],
    "east": ["при", "вет", "сло", "ение", "ость", "ный", "за", "ко"],
}


def text_in(language, words, rng):
    parts = SYLLABLES[language]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def labelled_texts(count, seed):
    rng = random.Random(seed)
    return [(text_in(name, rng.randint(5, 80), rng), name) for name in SYLLABLES for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*labelled_texts(40, 1), (None, "north"), ("ska fjo", None), ("", "south")]
    return languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts_are_recognised(spark, model):
    rows = [(i, text, name, "clash") for i, (text, name) in enumerate(labelled_texts(30, 2))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = languages.identify_languages(documents, model).collect()
    assert len(found) == len(rows)
    assert np.mean([r.language == r.lang for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.text for r in found} == {i: text for i, text, *_ in rows}


def test_odd_texts(spark, model):
    rng = random.Random(3)
    long = text_in("south", 60_000, rng)
    texts = [None, "", " \n", "123 !?", "SKA FJO UND BERGEN", long, "漢字"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify_languages(documents, model, drop_text=True).collect()}
    assert [found[i].language for i in range(6)] == ["und"] * 4 + ["north", "south"]
    assert [found[i].score for i in range(4)] == [0.0] * 4
    assert found[6].language in SYLLABLES
    assert "text" not in found[0]


def test_nothing_learned(spark):
    nothing = languages.fit_languages(spark.createDataFrame([], "text string, lang string"))
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.language for r in languages.identify_languages(documents, nothing).collect()] == ["und"]


def test_table_finds_the_longest_phrases():
    rng = np.random.default_rng(5)
    learned = rng.integers(0, 4, 300).astype(np.uint8)
    table = languages.suffix_table(learned, 5)
    known = learned.tobytes()
    for _ in range(50):
        text = rng.integers(0, 5, 200).astype(np.uint8)
        state, phrases = 0, 1
        for symbol in text:
            state = table[state, symbol]
            phrases += state >> 30
            state &= (1 << 30) - 1
        expected, start = 1, 0
        for end in range(1, len(text) + 1):
            # A symbol that is nowhere in the sample is a phrase of its own.
            if text[start:end].tobytes() not in known:
                expected += 1
                start = end - 1 if text[end - 1 : end].tobytes() in known else end
        assert phrases == expected
