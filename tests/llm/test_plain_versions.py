"""Operators against the same rules written plainly in Python, over made-up rows."""

import random
import re
import struct

import pytest
import xxhash

from estateprep.llm import licenses, mixing, quality, sharding


def plain_targets(sizes, weights, share, most):
    """Divide by weight; whoever has too much keeps the most it may, and the rest is divided anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        whole = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / whole >= most * sizes[s]}
        if not over:
            return targets | {s: left * weight[s] / whole for s in open_}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return targets


@pytest.mark.parametrize("seed", range(6))
def test_targets_are_divided_until_none_is_too_large(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "B", "a", "é", "z", "Z1", "😀"][: rng.randrange(1, 9)]
    sizes = {name: rng.choice((0, 1, 50, 1_000, 70_000)) for name in names}
    share = rng.choice((0.5, 1.5, 2.0))
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, (5, 2, 1), share, 2.0).collect()}
    assert found == pytest.approx(plain_targets(sizes, (5, 2, 1), share, 2.0))


def plain_shard(key, shards):
    """Jump from shard to shard until the next jump would pass the last one."""
    own = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
    shard, following = 0, 0
    while following < shards:
        shard = following
        draw = ((xxhash.xxh64_intdigest(struct.pack("<q", shard), own) >> 11) + 1) / (1 << 53)
        following = int((shard + 1) / draw)
    return shard


def test_keys_jump_to_their_shards(spark):
    keys = [0, 1, -1, 2**62, *random.Random(3).sample(range(10**12), 500)]
    rows = spark.createDataFrame([(k, "x") for k in keys], "doc_id long, text string")
    for shards in (1, 2, 24):
        found = {r.doc_id: (r.shard, r.grown_shard) for r in sharding.shard_documents(rows, shards).collect()}
        assert found == {k: (plain_shard(k, shards), plain_shard(k, shards + 1)) for k in keys}


def test_quality_counts(spark):
    rng = random.Random(4)
    parts = ["#tag", "a|b", "<x>", "wörd", "😀", "$5", "\n", "\n", "\n \t\n", "same line\n", "\nsame line\n", "\x0b", " "]
    texts = [None, "", "\n\n", *[" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(60)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.measure(rows).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        m = r["_measures"]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines) == counts


def test_licenses_match_by_their_words_alone(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license: r.text for r in known.collect() if len(r.text) > 600 and "opyright (" not in r.text}
    rng, rows = random.Random(5), []
    for name, text in texts.items():
        words = re.findall(r"\w+", text)
        marked = "".join(rng.choice((w, w.upper(), w.title())) + rng.choice((" ", ", ", " - ", ".  ")) for w in words)
        other = list(words)
        other[rng.randrange(len(other))] = "herring"
        rows += [(name, True, marked), (name, False, " ".join(other)), (name, False, " ".join(words[:-1]))]
    keyed = spark.createDataFrame([(i, row[2]) for i, row in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(keyed, known).collect()}
    assert rows and found == {i: name if same else None for i, (name, same, _) in enumerate(rows)}
