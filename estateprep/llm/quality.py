"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents in which one measure is too high. How high is
too high is decided per stratum (such as a language) on documents known to
be good: cutoffs may be used only if an exact binomial test shows that all
of them together reject at most a stated share of good documents. Settings
of all cutoffs are tested in a fixed order, each stricter than the one
before, up to the first that fails. Such a sequence needs no correction for
the number of settings, so that a few hundred labels are enough; the test's
level is divided by the number of strata only. Strata with too few labels
for any setting are tested together and share the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estateprep.llm.text import text_or_empty, words_of, written
from estateprep.operators.joins import broadcast_if_small

SYMBOLS = r"[#*$%&|<>]"

MEASURES = ("symbol_share", "word_length", "repeated_line_share", "repeated_word_share")

# The cutoffs tried, in the order of MEASURES, loosest first; a later setting
# rejects all that an earlier one does. They are fixed in advance, because
# cutoffs chosen from the labels would void the test. Symbols come first and
# repetition last, as good texts repeat themselves too (lists, refrains).
SETTINGS = (
    (0.4, math.inf, 1.0, 1.0),
    (0.2, math.inf, 1.0, 1.0),
    (0.1, math.inf, 1.0, 1.0),
    (0.05, math.inf, 1.0, 1.0),
    (0.05, 30.0, 1.0, 1.0),
    (0.05, 15.0, 0.7, 0.5),
    (0.05, 10.0, 0.5, 0.4),
    (0.05, 8.0, 0.3, 0.3),
    (0.02, 8.0, 0.3, 0.3),
    (0.01, 7.0, 0.3, 0.3),
    (0.01, 7.0, 0.2, 0.2),
    (0.01, 7.0, 0.1, 0.1),
    (0.01, 6.0, 0.05, 0.05),
)


@dataclass(frozen=True)
class Risk:
    """At most ``rejected`` of a stratum's good documents go, with this confidence."""

    rejected: float = 0.02
    confidence: float = 0.95


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def _shifted(way: str, value: Column, bits: Column) -> Column:
    return F.call_function(way, value, bits)


def measure(documents: DataFrame) -> DataFrame:
    """Add the struct column ``_measures`` to documents with a ``text``.

    Fields: n_words, word_chars, n_symbols, n_lines (lines with a word),
    n_dup_lines (of those, lines equal to an earlier one), n_repeat_words
    (words in three-word windows that occur twice or more) and one share
    for each rule. A null or blank text measures 0 throughout.

    Repeated windows are found by sorting window hashes, each with its place
    in the low bits, which brings equal windows side by side. The more words,
    the fewer bits of a hash are left, so those found are compared again by
    their whole hashes.
    """
    text = text_or_empty(F.col("text"))
    words, bits, keys, at = (F.col(c) for c in ("_words", "_bits", "_keys", "_at"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def window_hash(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def packed(i: Column) -> Column:
        return _shifted("shiftleft", window_hash(i), bits).bitwiseOR(i.cast("long"))

    def repeats(key: Column, j: Column) -> Column:
        window = _shifted("shiftright", key, bits)
        return (window == _shifted("shiftright", F.get(keys, j + 1), bits)) | (
            window == _shifted("shiftright", F.get(keys, j - 1), bits)
        )

    place = _shifted("shiftleft", F.lit(1).cast("long"), bits) - 1

    def whole(key: Column) -> Column:
        i = key.bitwiseAND(place)
        return F.struct(window_hash(i.cast("int")).alias("window"), i.alias("at"))

    def same(x: Column, j: Column) -> Column:
        before, after = F.get(at, j - 1)["window"], F.get(at, j + 1)["window"]
        return F.coalesce(x["window"] == before, F.lit(False)) | F.coalesce(x["window"] == after, F.lit(False))

    fresh = F.transform(
        at, lambda x, j: F.when(j == 0, 3).otherwise(F.least(F.lit(3), x - F.get(at, j - 1)))
    )
    n = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(
            F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0)
        ),
    }
    counted = (
        documents.withColumns({"_words": words_of(F.col("text")), "_lines": lines})
        .withColumn("_bits", F.ceil(F.log2(F.size(words) + 1)).cast("int"))
        .withColumn(
            "_keys",
            F.when(
                F.size(words) > 3,
                F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), packed)),
            ),
        )
        .withColumn("_at", F.filter(keys, repeats))
        .withColumn("_at", F.sort_array(F.transform(at, whole)))
        .withColumn("_at", F.sort_array(F.transform(F.filter(at, same), lambda x: x["at"])))
        .withColumn("_n", F.struct(*[value.cast("long").alias(name) for name, value in n.items()]))
    )
    shares = {
        "symbol_share": _share(F.col("_n.n_symbols"), F.col("_n.word_chars")),
        "repeated_line_share": _share(F.col("_n.n_dup_lines"), F.col("_n.n_lines")),
        "repeated_word_share": _share(F.col("_n.n_repeat_words"), F.col("_n.n_words")),
        "word_length": _share(F.col("_n.word_chars"), F.col("_n.n_words")),
    }
    fields = [F.col(f"_n.{name}") for name in n] + [v.alias(k) for k, v in shares.items()]
    return counted.withColumn("_measures", F.struct(*fields)).drop(
        "_words", "_lines", "_bits", "_keys", "_at", "_n"
    )


def binomial_tail(rejected: Column, trials: Column, rate: float) -> Column:
    """P(X <= ``rejected``) for X binomial with ``trials`` and ``rate``, summed in logarithms.

    Counts at or above the expected number give 1: they can't show a lower rate.
    """
    odds = math.log(rate) - math.log1p(-rate)
    first = trials * math.log1p(-rate)

    def add(at: Column, k: Column) -> Column:
        term = at["term"] + F.log((trials - k + 1) / k) + odds
        high, low = F.greatest(at["sum"], term), F.least(at["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(
        F.array().cast("array<bigint>")
    )
    total = F.aggregate(
        terms, F.struct(first.alias("term"), first.alias("sum")), add, lambda at: F.exp(at["sum"])
    )
    return F.when(rejected >= trials * rate, 1.0).otherwise(total)


def base_failed() -> Column:
    """Whether a measured document is under 50 words or mostly repeated windows."""
    words, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def certified_cutoffs(good: DataFrame, stratum: str, risk: Risk) -> DataFrame:
    """The strictest certified setting of the cutoffs, one row per stratum.

    ``good`` holds measured documents known to be good. Strata in which even
    a setting without rejections would fail the test are pooled; the promise
    then holds for the good documents of the pool as a whole. Cutoffs are
    null where the pool is too small as well.
    """

    def rejects(setting: tuple[float, ...]) -> Column:
        over = [F.col(f"_measures.{m}") > c for m, c in zip(MEASURES, setting)]
        return reduce(or_, over)

    counts = good.groupBy(F.col(stratum).alias("_stratum")).agg(
        F.count(F.lit(1)).alias("trials"),
        *[F.count_if(rejects(setting)).alias(f"over_{i}") for i, setting in enumerate(SETTINGS)],
    )
    strata = F.count(F.lit(1)).over(Window.partitionBy())
    counts = counts.withColumn("level", (1 - risk.confidence) / strata)
    few = F.pow(F.lit(1 - risk.rejected), F.col("trials")) > F.col("level")
    counts = counts.withColumn("few", few)
    pool = Window.partitionBy("few")

    def pooled(name: str) -> Column:
        return F.when(F.col("few"), F.sum(name).over(pool)).otherwise(F.col(name)).alias(name)

    tests = [
        F.struct(
            F.col(f"over_{i}").alias("rejected"),
            F.struct(F.lit(i).alias("place"), *[F.lit(c).alias(m) for m, c in zip(MEASURES, setting)]).alias("setting"),
        )
        for i, setting in enumerate(SETTINGS)
    ]
    rows = counts.select(
        "_stratum", "level", pooled("trials"), *[pooled(f"over_{i}") for i in range(len(SETTINGS))]
    ).select("_stratum", "level", "trials", F.inline(F.array(*tests)))
    # Rejections only grow along the settings, so none passes after the first that fails.
    tail = binomial_tail(F.col("rejected"), F.col("trials"), risk.rejected)
    strictest = F.max(F.when(tail <= F.col("level"), F.col("setting"))).alias("strictest")
    return (
        rows.groupBy("_stratum")
        .agg(strictest)
        .select("_stratum", *[F.col(f"strictest.{m}").alias(f"_{m}") for m in MEASURES])
    )


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: Risk = Risk(),
    key: str = "doc_id",
    drop_text: bool = False,
) -> DataFrame:
    """Add ``_measures``, ``_base_failed`` and ``_kept`` to every document.

    ``labels`` holds (``key``, quality), 1 for good; a document labelled both
    ways counts as not good, and labels of unknown documents are ignored. The
    base rule rejects texts under 50 words and texts of which over half the
    words lie in repeated three-word windows; the certified cutoffs decide
    on the rest, and are certified on good documents that pass the base rule.
    A stratum without any of these has no cutoffs. A null stratum is a stratum of its own; repeated rows are
    judged alike. ``drop_text`` leaves the text out of the result and of the
    table written on the way. Column names that start with an underscore are
    reserved.
    """
    measured = measure(documents)
    measured = written(measured.drop("text") if drop_text else measured, "measured")
    good = labels.groupBy(F.col(key).alias("_good")).agg(F.min("quality").alias("_quality"))
    good = good.where(F.col("_quality") == 1)
    known = measured.where(~base_failed()).select(key, stratum, "_measures").join(
        good, F.col(key) == F.col("_good"), "left_semi"
    )
    cutoffs = broadcast_if_small(written(certified_cutoffs(known, stratum, risk), "cutoffs"))
    over = F.lit(False)
    for name in MEASURES:
        over = over | F.coalesce(F.col(f"_measures.{name}") > F.col(f"_{name}"), F.lit(False))
    return (
        measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("_base_failed", base_failed())
        .withColumn("_kept", ~F.col("_base_failed") & ~over)
        .drop("_stratum", *[f"_{name}" for name in MEASURES])
    )
