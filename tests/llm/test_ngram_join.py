"""The similarity join against a comparison of all pairs."""

import random
from glob import glob

import pytest
from pyspark.sql import functions as F

from estateprep.llm import ngram_join
from estateprep.session import work_dir

WORDS = [f"w{i}" for i in range(400)]


def shingle_set(text, words=5):
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


def by_brute_force(rows, percent=75):
    sets = {key: shingle_set(text) for key, text in rows}
    root = {key: key for key in sets}
    keys = sorted(sets)
    for a in keys:
        for b in keys:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {key: (len(sets[key]), root[key]) for key in keys}


def near_copies(seed):
    """Made-up documents: families of edited copies, chains of edits and odd rows."""
    rng = random.Random(seed)
    texts = []
    for _ in range(8):
        base = [rng.choice(WORDS) for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
            if rng.random() < 0.4:
                base = copy
    texts += [None, "", "  \n ", "one", "One", "one two three", "Ünï çödé", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("tile_sets", [1_000, 3])
def test_components_match_all_pairs(spark, monkeypatch, tile_sets):
    monkeypatch.setattr(ngram_join, "TILE_SETS", tile_sets)
    rows = near_copies(tile_sets)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.similar_documents(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_brute_force(rows)
    assert len(found) == len(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, root string")
    assert ngram_join.similar_documents(empty).count() == 0


def test_similar_sets_take_no_more_space_than_their_texts(spark, monkeypatch):
    """Made-up documents that all have near copies, so that each must be compared."""
    written, sizes = ngram_join.written, {}

    def weighed(df, name):
        table = written(df, name)
        if "text" in table.columns:
            sizes[name] = table.agg(F.sum(F.octet_length("text"))).first()[0]
        return table

    monkeypatch.setattr(ngram_join, "written", weighed)
    rng = random.Random(5)
    bases = [[rng.choice(WORDS) for _ in range(200)] for _ in range(20)]
    rows = [(i, " ".join([*bases[i % 20], f"end{i}"])) for i in range(100)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 20 for i in range(100)}
    whole = sum(len(text) for _, text in rows)
    assert sizes == {"sets": whole, "members": whole}


def test_tables_on_the_way_are_removed(spark):
    """Blocks hold every text once more; they go when the sets are known."""
    before = set(glob(f"{work_dir(spark).removeprefix('file:')}/*"))
    rows = [(i, f"one two three four five six {i // 2}") for i in range(10)]
    assert ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).count() == 10
    left = {path.rsplit("/", 1)[1].split("-")[0] for path in set(glob(f"{work_dir(spark).removeprefix('file:')}/*")) - before}
    assert "sets" in left and not left & {"blocks", "tokens", "meeting", "members"}
