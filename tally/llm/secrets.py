"""Finding secrets in texts through a trigram index.

From each rule's pattern a Boolean trigram query is derived: the trigrams
that every match must hold. Postings of those trigrams are intersected, and
only the remaining documents are matched with the pattern. A pattern whose
matches need no trigram is matched with every document. All of it is
DataFrame functions; positions come from the lengths of the text between
matches.
"""

from __future__ import annotations

import re._constants as kind_of
import re._parser as pattern_parser
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import BROADCAST_IDS, read_table, stored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]+", least=24),
)

#: A pattern with more alternatives than this is matched with every document.
MOST_ALTERNATIVES = 64


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every match contains in full.

    None if some match may hold no trigram at all.
    """

    def follow(items, found: list[tuple[frozenset[str], str]]) -> list[tuple[frozenset[str], str]]:
        # Each way through the pattern so far: its trigrams, and the literal text it ends with.
        for op, value in items:
            if op is kind_of.LITERAL:
                longer = [(have, (tail + chr(value).lower())[-3:]) for have, tail in found]
                found = [(have | {tail} if len(tail) == 3 else have, tail) for have, tail in longer]
            elif op is kind_of.SUBPATTERN:
                found = follow(value[-1], found)
            elif op is kind_of.BRANCH:
                found = list(dict.fromkeys(way for branch in value[1] for way in follow(branch, found)))
            elif op not in (kind_of.AT, kind_of.ASSERT, kind_of.ASSERT_NOT):
                found = [(have, "") for have, _ in found]
        return found

    ways = {have for have, _ in follow(pattern_parser.parse(pattern), [(frozenset(), "")])}
    return None if frozenset() in ways or len(ways) > MOST_ALTERNATIVES else sorted(ways, key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index ``(trigram, id)`` of ``trigrams`` over lower-case texts."""
    lower = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kinds)``: the rules whose trigram query a document meets; stored."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = sorted({t for q in queries.values() for way in q for t in way})
    if not wanted:
        return docs.select(F.col(id_col).alias("id"), F.array().cast("array<string>").alias("kinds")).limit(0)
    held = postings(docs, wanted, id_col, text_col).groupBy("id").agg(F.collect_set("trigram").alias("_held"))

    def meets(query: list[frozenset[str]]) -> Column:
        ways = [F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "_held")) == 0 for way in query]
        return reduce(lambda a, b: a | b, ways)

    kinds = F.array_compact(F.array(*[F.when(meets(q), F.lit(kind)) for kind, q in queries.items()]))
    return stored(held.select("id", kinds.alias("kinds")).filter(F.size("kinds") > 0), "secret-candidates")


#: Matches of which the positions are added up together.
BLOCK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's spans in ``text``, leftmost first and not overlapping, as ``(start, order, end, kind)``.

    Positions count code points; the end is exclusive.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.filter(
        F.arrays_zip(between.alias("gap"), found.alias("size"), values.alias("value")), lambda m: m["size"].isNotNull()
    )
    span = "struct<start:int,order:int,end:int,kind:string>"

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["size"]
        one = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(
            end.alias("at"),
            F.when(m["value"] >= rule.least, F.concat(state["spans"], one.cast(f"array<{span}>")))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    # Adding to a list copies it. So spans are gathered in short blocks, and each block is then moved to its place.
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def in_blocks(matches: Column) -> Column:
        begins = F.sequence(F.lit(0), F.size(matches), F.lit(BLOCK))
        return F.transform(begins, lambda begin: F.aggregate(F.slice(matches, begin + 1, BLOCK), start, add))

    def in_place(blocks: Column) -> Column:
        ends = F.aggregate(
            blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + block["at"]))
        )
        moved = F.zip_with(
            blocks,
            F.slice(ends, 1, F.size(blocks)),
            lambda block, by: F.transform(
                block["spans"],
                lambda s: F.struct(
                    (s["start"] + by).alias("start"), s["order"].alias("order"), (s["end"] + by).alias("end"), s["kind"].alias("kind")
                ),
            ),
        )
        return F.flatten(moved)

    return bound(bound(steps, in_blocks), in_place)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, spans)`` for every row: all secrets in order of start, then of the rules.

    A null text counts as empty. Rows without an id are matched with every rule.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    matching = candidates(docs, rules, id_col, text_col).toDF("_candidate", "_kinds")
    if matching.count() <= BROADCAST_IDS:
        matching = F.broadcast(matching)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.join(matching, F.col("id") == F.col("_candidate"), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        if rule.kind in indexed:
            possible = F.col("id").isNull() | F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
        else:
            # A single pass tells whether there is any match long enough to look at.
            possible = F.col("_text").rlike(f"(?:{rule.pattern})")
            if rule.pattern.endswith("]+") and rule.group == 0 and rule.pattern.startswith("["):
                possible = F.col("_text").rlike(f"{rule.pattern[:-1]}{{{rule.least}}}")
        found.append(F.when(possible, rule_spans(F.col("_text"), rule, order)).otherwise(none))
    return rows.select("id", F.array_sort(F.concat(*found)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, and all spans with their digest."""
    found = find_secrets(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    spans = span_list(F.col("spans"))
    return found.select(
        F.col("id").alias("doc_id"),
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )
