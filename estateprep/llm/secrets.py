"""Finding credentials with a trigram index.

Searching every text for every rule is slow when rules are many and matches
are rare. Each rule's regular expression therefore yields the three-letter
sequences that any match must hold. An inverted index lists the documents
of each such sequence; combining the lists by "and" and "or" gives the few
documents that can match, and only those are searched. Rules that imply no
sequence are searched in every document.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateprep.llm.text import bound, running_sums, text_or_empty, written

# Documents per list of the index, so that a common trigram's list stays short.
PART_ROWS = 1_000

# Alternative strings followed while deriving a query; beyond it the part is left out.
MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are maximal, so the least length can stand in the pattern itself.
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Public token formats with a fixed prefix.
TOKEN_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

# A trigram query in three levels: all of the clauses, any alternative of a
# clause, all trigrams of an alternative.
Query = list[frozenset[frozenset[str]]]


def _strings(part: Iterable) -> set[str] | None:
    """All strings a part of a parsed pattern can match, or None if too many."""
    found = {""}
    for op, value in part:
        name = str(op)
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "SUBPATTERN":
            more = _strings(value[-1])
        elif name == "BRANCH":
            ways = [_strings(way) for way in value[1]]
            more = None if None in ways else set().union(*ways)
        elif name == "IN" and all(str(x) == "LITERAL" for x, _ in value):
            more = {chr(x).lower() for _, x in value}
        elif name == "MAX_REPEAT" and value[1] == 1 and (once := _strings(value[2])) is not None:
            more = once | ({""} if value[0] == 0 else set())
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` holds.

    An empty query means that the pattern implies none.
    """
    clauses: Query = []
    run = {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            clauses.append(
                frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run)
            )

    for item in regex_parser.parse(pattern):
        more = _strings([item])
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
        else:
            close()
            run = more or {""}
    close()
    return clauses


def build_index(documents: DataFrame, trigrams: Iterable[str], key: str = "doc_id") -> DataFrame:
    """An inverted index of (part, trigram, documents) for the given trigrams.

    Documents are dealt into parts by a hash of their key, so a trigram that
    every document holds has many short lists instead of one long one.
    """
    text = F.lower(text_or_empty(F.col("text")))
    present = F.array(*[F.when(F.contains("_text", F.lit(g)), F.lit(g)) for g in sorted(trigrams)])
    parts = documents.count() // PART_ROWS + 1
    return (
        documents.select(F.col(key), text.alias("_text"))
        .select(F.col(key).alias("_id"), F.explode(F.array_compact(present)).alias("trigram"))
        .groupBy(F.pmod(F.xxhash64("_id"), F.lit(parts)).alias("part"), "trigram")
        .agg(F.collect_set("_id").alias("documents"))
    )


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(_id, kinds): the documents that can match, by combining the index's lists."""
    trigrams = sorted({g for query in queries.values() for clause in query for way in clause for g in way})
    names = {g: f"_list{i}" for i, g in enumerate(trigrams)}
    empty = F.array_except(F.first("documents"), F.first("documents"))
    lists = index.groupBy("part").agg(
        *[
            F.coalesce(F.first(F.when(F.col("trigram") == g, F.col("documents")), True), empty).alias(n)
            for g, n in names.items()
        ]
    )

    def all_of(columns: list[Column]) -> Column:
        out = columns[0]
        for column in columns[1:]:
            out = F.array_intersect(out, column)
        return out

    def any_of(columns: list[Column]) -> Column:
        return F.array_distinct(F.flatten(F.array(*columns)))

    def tagged(kind: str, query: Query) -> Column:
        ways = [[all_of([F.col(names[g]) for g in sorted(way)]) for way in clause] for clause in query]
        ids = all_of([any_of(clause) for clause in ways])
        return F.transform(ids, lambda x: F.struct(x.alias("_id"), F.lit(kind).alias("kind")))

    found = [tagged(kind, query) for kind, query in queries.items()]
    return (
        lists.select(F.explode(F.concat(*found)).alias("hit"))
        .groupBy("hit._id")
        .agg(F.collect_set("hit.kind").alias("_kinds"))
    )


def matches(text: Column, rule: SecretRule, order: int) -> Column:
    """The rule's matches as (start, order, end, kind), in code points, end exclusive.

    Matches are leftmost and don't overlap; those that are too short are dropped.
    """
    pattern = F.lit(rule.pattern)
    # The text after the last match comes without a match.
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"),
    )
    found = F.filter(found, lambda x: x["size"].isNotNull())

    def spans(found: Column) -> Column:
        ends = running_sums(F.transform(found, lambda x: (x["before"] + x["size"]).cast("long")))
        return F.transform(
            F.filter(F.arrays_zip(found.alias("match"), ends.alias("end")), lambda x: x["match"]["secret"] >= rule.least),
            lambda x: F.struct(
                (x["end"] - x["match"]["size"]).cast("int").alias("start"),
                F.lit(order).alias("order"),
                x["end"].cast("int").alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )

    return F.when(text.rlike(rule.pattern), bound(found, spans)).otherwise(F.array().cast(_SPANS))


_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def find_secrets(
    documents: DataFrame,
    rules: Iterable[SecretRule] = BASE_RULES + TOKEN_RULES,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``_secrets``, an array of (start, order, end, kind), to every document.

    Spans are sorted by start, then by the order of the rules; spans of
    different kinds may overlap. A null or empty text has none. Rows with the
    same key, or without one, are each searched by themselves.
    """
    rules = list(rules)
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = {g for query in queries.values() for clause in query for way in clause for g in way}
    if queries:
        index = written(build_index(documents, trigrams, key), "trigrams")
        found = written(candidates(index, queries), "candidates")
        searched = documents.join(found, F.col(key) == F.col("_id"), "left")
    else:
        searched = documents.withColumn("_kinds", F.lit(None).cast("array<string>"))
    text = text_or_empty(F.col("text"))
    found = []
    for order, rule in enumerate(rules):
        spans = matches(text, rule, order)
        if rule.kind in queries:
            # The index holds no row without a key, so those are searched in full.
            possible = F.array_contains("_kinds", rule.kind) | F.col(key).isNull()
            spans = F.when(possible, spans).otherwise(F.array().cast(_SPANS))
        found.append(spans)
    return searched.withColumn("_secrets", F.array_sort(F.concat(*found))).drop("_id", "_kinds")
