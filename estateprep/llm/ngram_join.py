"""Joining documents whose word n-grams overlap, exactly and without all pairs.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches a threshold. The links are found in narrowing
steps, none of which can lose one:

1. A document with a link shares most of its shingles with another, so one
   whose shingles are mostly found nowhere else is put aside. Equal sets
   are linked at once and stand in for each other.
2. The rest is keyed by a few of each set's shingles, rarest first: linked
   sets have one of these in common. Sets that meet form families.
3. A family is laid out by size in tiles. Within reach in size, hashed
   bitmaps bound each overlap from above; only pairs that pass have their
   sorted shingle arrays intersected. Sets already connected are not
   compared again. Tiles are sent as texts and hashed again where they are
   compared, since the hashes of a text take several times its space.
4. Families of several tiles compare each tile with one set of every tile's
   largest group, and finally with all sets outside the family's largest
   group. Any link still missing touches one of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateprep.llm.blocks import Block, ask, bucket_bits, cut_batch, known, make_blocks, read_blocks
from estateprep.llm.components import connected
from estateprep.llm.fingerprints import SPACE, mixed, word_hashes
from estateprep.llm.text import discard, written
from estateprep.operators.joins import broadcast_if_small

TILE_SETS = 1_000
BITMAP_WORDS = 16

# Shingles are ordered by rarity in these steps of blocks that hold them.
RARITY = (2, 4, 8, 16, 64)

_PLACES = np.array([0x9E3779B97F4A7C15 * (2 * i + 3) % (1 << 64) | 1 for i in range(64)], np.uint64)


def shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's documents, and the document of each.

    Sorted by document, then hash. A document of fewer words has one shingle
    of them all; one without words has none.
    """
    if not len(block.body):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, document, _ = word_hashes(block, ~SPACE)
    if not len(hashes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = np.bincount(document, minlength=len(block.ends))
    left = np.cumsum(count)[document] - np.arange(len(hashes))
    keys, of = np.zeros(len(hashes), np.uint64), document
    for i in range(words):
        part = hashes[i:] * _PLACES[i]
        keys[: len(part)] += np.where(left[: len(part)] > i, part, np.uint64(0))
    # A short document's only shingle starts at its first word.
    whole = (left >= words) | ((count[document] < words) & (left == count[document]))
    keys, of = mixed(keys[whole]), of[whole]
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return keys[fresh], of[fresh]


def _sets(block: Block, words: int, percent: int) -> pa.RecordBatch:
    """One row per document: its set's size and digest, and more if it can have links."""
    keys, of = shingles(block, words)
    common, rank = np.empty(0, bool), np.empty(0, np.int64)
    if len(keys):
        earlier, other, *more = block.answers["shingles"]
        common = known(keys, earlier, other)[1]
        rank = np.sum(more, axis=0)[np.unique(keys, return_inverse=True)[1]]
    cuts = np.searchsorted(of, np.arange(len(block.ends) + 1))
    sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]) for x in (keys, mixed(~keys))]
    digests = [(x[cuts[1:]] - x[cuts[:-1]]).view(np.int64) for x in sums]
    texts, starts = [], []
    for first, last, begin, end in zip(cuts[:-1], cuts[1:], [0, *block.ends[:-1]], block.ends):
        own, kept = keys[first:last], common[first:last]
        shared = own[kept][np.argsort(rank[first:last][kept], kind="stable")]
        spare = len(shared) - -(-percent * len(own) // 100)
        possible = len(own) > 0 and spare >= 0
        texts.append(block.body[begin:end].tobytes() if possible else None)
        starts.append(shared[: spare + 1].view(np.int64) if possible else None)
    return pa.RecordBatch.from_arrays(
        [
            block.ids,
            pa.array(np.diff(cuts), pa.int64()),
            pa.array(digests[0]),
            pa.array(digests[1]),
            pa.array(texts, pa.binary()),
            pa.array(starts, pa.list_(pa.int64())),
        ],
        ["id", "n", "low", "high", "text", "starts"],
    )


class _Tile:
    """Sets to compare: ids, groups they are in so far, sorted arrays and bitmaps."""

    def __init__(self, rows: pa.Table, words: int) -> None:
        self.ids = rows["id"].to_numpy()
        self.group = rows["root"].to_numpy().copy()
        self.grams = []
        for batch in rows.to_batches():
            for _, block in cut_batch(batch, "id"):
                keys, of = shingles(block, words)
                self.grams += np.split(keys, np.searchsorted(of, np.arange(1, len(block.ends))))
        self.size = np.array([len(x) for x in self.grams], np.int64)
        bits = np.zeros((len(self.grams), BITMAP_WORDS * 64), np.uint8)
        for row, grams in zip(bits, self.grams):
            places = (grams % np.uint64(len(row))).astype(np.int64)
            row[:] = np.bincount(places, minlength=len(row)) & 1
        self.bitmap = np.packbits(bits, axis=1).view(np.uint64)


def _similar(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (sizes - overlap)


def _link(left: _Tile, right: _Tile, percent: int) -> list[tuple[int, int]]:
    """Links that connect groups of two tiles, or of one with itself; groups merge as they go.

    Bits of two bitmaps differ at most where the sets do, so half of what
    the differing bits leave of both sizes bounds the overlap.
    """
    links = []
    for i in range(len(right.ids)):
        sizes = left.size + right.size[i]
        differing = np.bitwise_count(left.bitmap ^ right.bitmap[i]).sum(axis=1, dtype=np.int64)
        bound = np.minimum((sizes - differing) // 2, np.minimum(left.size, right.size[i]))
        possible = _similar(bound, sizes, percent) & (left.group != right.group[i])
        for j in np.flatnonzero(possible):
            old, new = left.group[j], right.group[i]
            if old == new:
                continue
            overlap = len(np.intersect1d(left.grams[j], right.grams[i], assume_unique=True))
            if _similar(overlap, sizes[j], percent):
                links.append((int(left.ids[j]), int(right.ids[i])))
                for tile in (left, right):
                    tile.group[tile.group == max(old, new)] = min(old, new)
    return links


def _within(percent: int, words: int):
    def label(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows, words)
        _link(tile, tile, percent)
        return pa.table({"id": rows["id"], "family": rows["family"], "tile": rows["tile"], "root": tile.group})

    return label


def _across(percent: int, words: int):
    def links(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _link(_Tile(left, words), _Tile(right, words), percent) if len(left) and len(right) else []
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return links


def _compare(members: DataFrame, others: DataFrame, percent: int, words: int) -> DataFrame:
    """Links between the tiles of ``members`` and those of ``others`` in reach of their sizes."""
    spans = [
        side.groupBy("family", "tile").agg(F.min("n").alias(f"{p}_min"), F.max("n").alias(f"{p}_max"))
        .withColumnRenamed("tile", f"{p}_tile")
        for side, p in ((members, "l"), (others, "r"))
    ]
    reach = (100 * F.col("l_max") >= percent * F.col("r_min")) & (
        100 * F.col("r_max") >= percent * F.col("l_min")
    )
    pairs = spans[0].join(spans[1], "family").where(reach).select("family", "l_tile", "r_tile")
    pairs = written(pairs, "tile_pairs")
    sides = []
    for side, p in ((members, "l"), (others, "r")):
        keyed = side.withColumnRenamed("tile", f"{p}_tile").join(pairs, ["family", f"{p}_tile"])
        # toDF gives both sides columns of their own, as they come from the same table.
        columns = ["family", "l_tile", "r_tile", "id", "root", "text"]
        sides.append(keyed.select(*columns).toDF(*columns))
    keys = ["family", "l_tile", "r_tile"]
    compared = sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys))
    return written(compared.applyInArrow(_across(percent, words), "a long, b long"), "found")


def similar_documents(
    documents: DataFrame, percent: int = 75, words: int = 5, key: str = "doc_id"
) -> DataFrame:
    """Groups of documents connected by shingle similarity of ``percent`` or more.

    Returns ``key``, n_shingles (the size of the set) and component_id (the
    smallest key that can be reached by links, itself included). Words are
    separated by ASCII white space and compared without regard to the case
    of A-Z. A text of fewer words has one shingle; a null or blank text has
    none and no links. Keys must be whole numbers; a null key has no links.
    """
    blocks = make_blocks(documents, key)
    asked = ask(blocks, "shingles", lambda b: shingles(b, words)[0], bucket_bits(blocks), 5, RARITY)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in read_blocks(batch):
                yield _sets(block, words, percent)

    sets = written(
        blocks.join(asked, "block", "left").mapInArrow(
            profile, "id long, n long, low long, high long, text binary, starts array<long>"
        ),
        "sets",
    )
    discard(blocks)
    same = ["n", "low", "high"]
    filled = sets.where("n > 0 and id is not null")
    classes = written(filled.groupBy(*same).agg(F.min("id").alias("id"), F.count("id").alias("copies")), "classes")
    # One set stands for all its equals.
    alone = filled.where("text is not null").join(classes.select("id"), "id", "left_semi")
    roots = connected(_links(alone.select("id", "n", "text", "starts"), percent, words))
    changed = (
        classes.join(roots, "id", "left")
        .withColumn("component_id", F.coalesce("root", "id"))
        .where("copies > 1 or component_id != id")
        .select(*same, "component_id")
    )
    placed = sets.select("id", *same).join(broadcast_if_small(written(changed, "changed")), same, "left")
    return placed.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _links(sets: DataFrame, percent: int, words: int) -> DataFrame:
    """Links (a, b) that connect whatever is similar among distinct sets."""
    tokens = written(sets.select("id", F.explode("starts").alias("token")), "tokens")
    meeting = tokens.groupBy("token").agg(F.min("id").alias("first"), F.count("id").alias("sets"))
    meeting = written(meeting.where("sets > 1").select("token", "first"), "meeting")
    met = tokens.join(meeting, "token").select(F.col("id").alias("a"), F.col("first").alias("b"))
    families = written(connected(met).withColumnRenamed("root", "family"), "families")
    discard(tokens, meeting)
    counts = families.groupBy("family").agg(F.count("id").alias("members"))
    band = F.floor(F.log("n") / np.log(100 / percent)).cast("int")
    parts = F.ceil(F.col("members") / TILE_SETS)
    tile = F.when(parts == 1, F.lit("all")).otherwise(
        F.concat_ws(":", band, F.pmod(F.xxhash64("id"), parts))
    )
    members = (
        sets.select("id", "n", "text")
        .join(families, "id")
        .join(broadcast_if_small(counts), "family")
        .select("family", tile.alias("tile"), "id", "n", "text", F.col("id").alias("root"))
    )
    members = written(members, "members")
    labels = written(
        members.groupBy("family", "tile").applyInArrow(
            _within(percent, words), "id long, family long, tile string, root long"
        ),
        "labels",
    )
    links = labels.select(F.col("id").alias("a"), F.col("root").alias("b"))
    large = members.where("tile != 'all'").drop("root")
    if large.isEmpty():
        discard(members)
        return links
    grouped = large.join(labels.select("id", "root"), "id")
    groups = grouped.groupBy("family", "tile", "root").agg(F.count("id").alias("members"))
    largest = groups.groupBy("family", "tile").agg(F.max_by("root", F.struct("members", "root")).alias("id"))
    chosen = grouped.join(largest.select("id"), "id").withColumn("tile", F.split_part("tile", F.lit(":"), F.lit(1)))
    links = links.union(_compare(grouped, chosen.select(grouped.columns), percent, words))
    joined = large.join(connected(links), "id", "left").withColumn("root", F.coalesce("root", "id"))
    sizes = joined.groupBy("family", "root").agg(F.count("id").alias("members"))
    main = sizes.groupBy("family").agg(F.max_by("root", F.struct("members", "root")).alias("main"))
    outside = joined.join(broadcast_if_small(written(main, "main")), "family").where("root != main")
    links = links.union(_compare(joined, outside.drop("main"), percent, words))
    discard(members)
    return links
