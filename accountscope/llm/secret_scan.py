"""Finds credentials in texts with an index of the three-letter strings that rules need.

Each rule's pattern is read for strings that every match must hold.  Their trigrams form
a query: some alternative must have all its trigrams in the text.  Postings of just
these trigrams are gathered from all texts and intersected, and a rule's pattern runs only on
texts that remain.  Rules without such strings run on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountscope.llm.exact_dedup import md5_bytes
from accountscope.llm.keys import key_bucket


@dataclass(frozen=True)
class SecretRule:
    """A pattern, and the least length of one of its groups; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
#: Keys with a fixed form of their own.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"ghp_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("chat_service", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match has in full; empty if none are certain."""
    queries = []
    for fixed in _fixed_strings(re._parser.parse(pattern)):
        grams = {part[i:i + 3] for part in fixed.lower().split("\0") for i in range(len(part) - 2)}
        if not grams:
            return []
        queries.append(frozenset(grams))
    return list(dict.fromkeys(queries))


def _fixed_strings(parsed: re._parser.SubPattern) -> set[str]:
    """What each way through a pattern spells; a zero character stands for unknown text."""
    ways = [""]
    for name, value in parsed:
        kind = str(name)
        if kind == "LITERAL":
            found = {chr(value)}
        elif kind == "SUBPATTERN":
            found = _fixed_strings(value[3])
        elif kind == "BRANCH":
            found = set().union(*map(_fixed_strings, value[1]))
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            found = {"", *_fixed_strings(value[2])}
        elif kind == "MAX_REPEAT" and value[0] > 0:
            found = {way + "\0" for way in _fixed_strings(value[2])}
        else:
            found = {"\0"}
        ways = sorted({a + b for a, b in product(ways, found)})
    return set(ways)


def rule_bit(number: int) -> int:
    """The bit that stands for a rule; rules 62 apart share one, which only costs a needless look at some texts."""
    return 1 << number % 62


def candidate_buckets(texts: DataFrame, rules: dict[int, SecretRule]) -> DataFrame:
    """(bucket, rules): for each key bucket the bits of the rules of which a text in it has all trigrams of an alternative."""
    asking: dict[tuple[str, ...], int] = {}
    for number, rule in rules.items():
        for grams in trigram_query(rule.pattern):
            query = tuple(sorted(grams))
            asking[query] = asking.get(query, 0) | rule_bit(number)
    grams = sorted({gram for query in asking for gram in query})
    lower = texts.select(md5_bytes(F.col("text")).alias("text_md5"), F.lower("text").alias("lower"))
    present = F.array_compact(F.array(*[F.when(F.col("lower").contains(gram), F.lit(i)) for i, gram in enumerate(grams)]))
    postings = lower.select("text_md5", F.explode(present).alias("gram")).distinct()
    needed = [(n, grams.index(gram), len(query), bits) for n, (query, bits) in enumerate(sorted(asking.items())) for gram in query]
    query = texts.sparkSession.createDataFrame(needed, "query int, gram int, size int, rules long")
    met = postings.join(F.broadcast(query), "gram").groupBy("text_md5", "query", "size", "rules").count()
    return met.where("count = size").groupBy(key_bucket(F.col("text_md5")).alias("bucket")).agg(F.bit_or("rules").alias("rules"))


def find_secrets(documents: DataFrame, id_col: str, text_col: str, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(id, spans): for each input row the places of its secrets, as an array of start, rule, kind and end.

    Places count characters, the end is exclusive.  Spans are sorted by start, then by the
    order of the rules.  Null and empty texts have none.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    indexed = {number: rule for number, rule in enumerate(rules) if trigram_query(rule.pattern)}
    found = [matches(F.col("text"), number, rule) for number, rule in enumerate(rules) if number not in indexed]
    if indexed:
        buckets = candidate_buckets(texts, indexed).select(F.col("bucket").alias("_bucket"), F.col("rules").alias("_rules"))
        texts = texts.join(F.broadcast(buckets), key_bucket(md5_bytes(F.col("text"))) == F.col("_bucket"), "left")
        for number, rule in indexed.items():
            asked = F.col("_rules").bitwiseAND(F.lit(rule_bit(number)).cast("long")) != 0
            found.append(F.when(asked, matches(F.col("text"), number, rule)).otherwise(F.array().cast(SPANS)))
    return texts.select("id", F.array_sort(F.concat(*found)).alias("spans"))


SPANS = "array<struct<start:int,rule:int,kind:string,end:int>>"


def matches(text: Column, number: int, rule: SecretRule) -> Column:
    """All matches of one rule.  Places add up from the lengths of the matches and of the text between them."""
    between, whole = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), judged.alias("judged"))

    def add(state: Column, part: Column) -> Column:
        start = state["place"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(F.length(part["judged"]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("place"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("place"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(F.array().cast(SPANS))
