"""Allows or blocks URLs by fixed rules and by rules mined from labelled URLs.

Fixed rules name a host, with its subdomains, and the beginning of a path.  Where none
fits, association rules decide: FP-growth finds combinations of URL tokens that mostly
come with one label.  Each mined rule is indexed under its rarest token, so a URL meets
only the rules that it has a token for.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A mined rule needs this share of labelled URLs, and this share of them with its label.
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
LABELS = ("allow", "block")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for all URLs at ``host`` or below whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, query or fragment, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def url_query(url: Column) -> Column:
    """What stands between the first question mark and the fragment."""
    return F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)


def _after_scheme(url: Column) -> Column:
    place = F.instr(url, "://")
    return F.when(place > 0, F.substr(url, place + 3)).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """Distinct tokens: last label of the host, last two labels, each label before them, first path segment, file type,
    each word of the path and each parameter of the query."""
    labels = F.split(host, r"\.")
    segment = F.regexp_extract(path, "^/([^/]*)/", 1)
    kind = F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1)

    def each(prefix: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(prefix), p))

    whole = F.array_compact(
        F.array(
            F.when(host != "", F.concat(F.lit("top:"), F.element_at(labels, -1))),
            F.when(F.size(labels) > 1, F.concat(F.lit("site:"), F.substring_index(host, ".", -2))),
            F.when(segment != "", F.concat(F.lit("in:"), segment)),
            F.when(kind != "", F.concat(F.lit("type:"), F.lower(kind))),
        )
    )
    before = F.slice(labels, F.lit(1), F.greatest(F.size(labels) - 2, F.lit(0)))
    words = F.split(F.lower(path), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.concat(whole, each("host:", before), each("word:", words), each("query:", F.split(query, "&"))))


def token_groups(labelled: DataFrame, tokens: str, label: str, support: float = MIN_SUPPORT) -> DataFrame:
    """One row with a map ``groups``: each token that enough labelled URLs have -> the name of its group.

    Tokens of exactly the same labelled URLs form a group.  Rules about one of them hold for all,
    while each on its own would double the number of combinations.  Rarer tokens are in no rule.
    """
    sets = labelled.where(F.col(label).isin(*LABELS)).groupBy(F.col(tokens).alias("tokens")).agg(F.count(F.lit(1)).alias("n"))
    marks = [F.xxhash64("tokens").alias("mark"), F.xxhash64(F.lit(1), "tokens").alias("other_mark")]
    places = [F.bit_xor(c).alias(c) for c in ("mark", "other_mark")]
    counted = sets.select(F.explode("tokens").alias("token"), "n", *marks).groupBy("token").agg(F.sum("n").alias("n"), *places)
    frequent = counted.crossJoin(F.broadcast(sets.agg(F.sum("n").alias("total")))).where(F.col("n") >= F.col("total") * support)
    groups = frequent.groupBy("n", "mark", "other_mark").agg(F.min("token").alias("name"), F.collect_list("token").alias("members"))
    named = groups.select(F.explode("members").alias("token"), "name")
    return named.agg(F.map_from_entries(F.collect_list(F.struct("token", "name"))).alias("groups"))


def mine_rules(labelled: DataFrame, tokens: str, label: str, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support, key): token combinations that mostly come with one label.

    ``key`` is the rule's rarest token.  No labelled rows give no rules.
    """
    baskets = labelled.where(F.col(label).isin(*LABELS)).select(
        F.concat(F.col(tokens), F.array(F.concat(F.lit("label:"), F.col(label)))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    conclusion = F.element_at("consequent", 1)
    rules = model.associationRules.where(
        conclusion.startswith("label:") & ~F.exists("antecedent", lambda t: t.startswith("label:"))
    ).select(F.col("antecedent").alias("tokens"), F.substr(conclusion, F.lit(7)).alias("verdict"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("key"), "freq")
    by_token = rules.select("*", F.explode("tokens").alias("key")).join(single, "key")
    return by_token.groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("key", F.struct("freq", "key")).alias("key"))


def judge_urls(urls: DataFrame, url_col: str, rules: list[UrlRule], default: str = "allow", label_col: str | None = None) -> DataFrame:
    """All input columns and one struct ``judged``: host, path, rule, verdict.

    Rules are mined from the labels in ``label_col``, "allow" or "block", and where it has
    none from the verdicts of the fixed rules.  Of several mined rules that fit, the surest
    wins, then the one with more support and more tokens.  Where no rule fits, ``default``
    holds.  Null URLs have an empty host and path.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    given = F.lit(None).cast("string") if label_col is None else F.when(F.col(label_col).isin(*LABELS), F.col(label_col))
    row = F.struct(*urls.columns) if urls.columns else F.struct()
    parsed = urls.select(row.alias("row"), url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query"), given.alias("given"))
    fixed = matching_rule(F.col("host"), F.col("path"), rules)
    split = parsed.select("row", "host", "path", "given", fixed.alias("fixed"), url_tokens(F.col("host"), F.col("path"), F.col("query")).alias("all_tokens"))
    label = F.coalesce("given", "fixed.verdict").alias("label")
    groups = token_groups(split.select("all_tokens", label), "all_tokens", "label")
    grouped = F.array_sort(F.array_distinct(F.array_compact(F.transform("all_tokens", lambda t: F.try_element_at("groups", t)))))
    known = split.crossJoin(F.broadcast(groups)).select("row", "host", "path", "given", "fixed", grouped.alias("tokens"))
    mined = mine_rules(known.select("tokens", label), "tokens", "label")

    open_sets = known.where("fixed is null").select("tokens").distinct()
    met = open_sets.select("tokens", F.explode("tokens").alias("key")).join(mined.withColumnRenamed("tokens", "needed"), "key")
    fitting = met.where(F.size(F.array_except("needed", "tokens")) == 0)
    best = F.max_by("verdict", F.struct("confidence", "support", F.size("needed"), "verdict"))
    verdicts = fitting.groupBy("tokens").agg(best.alias("mined"))
    judged = F.struct("host", "path", F.col("fixed.rule").alias("rule"), F.coalesce("fixed.verdict", "mined", F.lit(default)).alias("verdict"))
    return known.join(verdicts, "tokens", "left").select("row.*", judged.alias("judged"))
