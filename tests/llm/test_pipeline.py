"""The corpus pipeline over small, made-up documents with odd rows."""

import random
from collections import Counter

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string"
LEAK = " ".join(f"leak{i}" for i in range(30))


def say(seed, words=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(3_000)}" for _ in range(words))


def table(spark, texts):
    """Documents of (doc_id, text), with two columns named like the operators' own."""
    rows = [(i, t, "en", "ab"[n % 2], len(t or ""), "x", "y") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([("i", LEAK), (None, None)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet"
    )
    spark.createDataFrame([(1, 1), (None, None)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet"
    )
    return scratch


def test_one_row_of_each_group_stays_though_ids_repeat(spark, folder):
    texts = [(1, say(1)), (1, say(1)), (1, say(2)), (None, say(2) + " end"), (None, say(3)), (2, say(4)), (3, None)]
    documents = table(spark, texts)
    kept = corpus_pipeline.keep_distinct(spark, documents, folder)
    assert kept.columns == documents.columns
    found = Counter((r.text or "").removesuffix(" end") for r in kept.collect())
    assert found == Counter([say(1), say(2), say(3), say(4), ""])


def test_the_first_of_near_copies_stays(spark, folder):
    documents = table(spark, [(5, say(1)), (3, say(1) + " end"), (4, say(2))])
    kept = corpus_pipeline.keep_distinct(spark, documents, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_mix_repeats_no_row_more_than_twice(spark, folder):
    documents = table(spark, [(i // 4 if i % 5 else None, say(i)) for i in range(40)])
    taken = Counter(r.text for r in corpus_pipeline.mix(spark, documents, folder).collect())
    assert 50 <= sum(taken.values()) <= 70 and max(taken.values()) <= 2


def test_all_stages(spark, folder):
    texts = [(i, say(i)) for i in range(20)]
    texts += [(20, say(3)), (21, say(30) + " " + LEAK + " " + say(31)), (22, LEAK + " " + LEAK), (23, None), (24, "short")]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "shard"]
    rows = result.collect()
    assert {r.doc_id for r in rows} <= {*range(20), 21}
    assert all(LEAK not in r.text and 0 <= r.shard < 24 and r.n_chars == len(r.text) for r in rows)


def test_stages_take_empty_tables(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
