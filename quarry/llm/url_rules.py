"""Filtering urls by fixed rules and, where none fits, by association rules mined from labelled urls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import settle

_VERDICTS = ("verdict:allow", "verdict:block")


def url_host(url: Column) -> Column:
    """Host of a url with A-Z in lower case: what stands between ``://`` and the path; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Longest of the (host, path, verdict) rules that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    longest = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in longest]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_tokens(url: Column) -> Column:
    """Distinct letter tokens of a url's host, path and query in order; digits alone say nothing."""
    after = F.lower(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    tokens = F.filter(F.split(F.coalesce(after, F.lit("")), r"[^\p{L}\p{N}-]+"), lambda t: t.rlike(r"\p{L}"))
    return F.sort_array(F.array_distinct(tokens))


def mine_rules(labelled: DataFrame, least_urls: int = 3, least_confidence: float = 0.9) -> DataFrame:
    """Association rules from ``tokens`` and ``verdict`` rows: ``tokens, verdict, confidence, support``.

    FP-growth finds token combinations in at least ``least_urls`` of the urls. Those that lead to a
    verdict with ``least_confidence`` stay, unless a part of them does so as surely.
    """
    items = settle(labelled.where("verdict is not null").select(
        F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items")))
    if items.isEmpty():
        return items.sparkSession.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least_urls / items.count()), minConfidence=least_confidence).fit(items)
    rules = settle(model.associationRules.where(F.col("consequent")[0].isin(*_VERDICTS)).select(
        F.sort_array("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], F.lit(9), F.lit(99)).alias("verdict"),
        "confidence", "support"))
    part = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    return rules.join(part, (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
                      & (F.col("same") == F.col("verdict")) & (F.col("sure") >= F.col("confidence")), "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with ``mined``, the verdict of the surest rule whose tokens all occur; null without one.

    Ties go to the rule with more support, then more tokens. An inverted index leads from each token to
    the rules that hold it; urls with equal sets of indexed tokens are matched once.
    """
    rules = settle(rules.withColumn("rule_id", F.xxhash64("tokens", "verdict")))
    index = rules.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("needed"),
                         F.struct("confidence", "support", F.size("tokens"), "verdict").alias("rank"))
    indexed = sorted(row.token for row in index.select("token").distinct().collect())
    reduced = urls.withColumn("known", F.array_intersect("tokens", F.array(*map(F.lit, indexed)).cast("array<string>")))
    best = (reduced.select("known").distinct().select("known", F.explode("known").alias("token")).join(index, "token")
            .groupBy("known", "rule_id", "needed", "rank").count().where(F.col("count") == F.col("needed"))
            .groupBy("known").agg(F.max("rank").alias("rank")))
    return reduced.join(best, "known", "left").withColumn("mined", F.col("rank.verdict")).drop("known", "rank")


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str, str]], labelled: DataFrame, url: str = "url", key: str = "page_id",
               least_urls: int = 3, least_confidence: float = 0.9, most_labels: int = 100_000) -> DataFrame:
    """``key, host, path, rule, verdict, mined`` for every row.

    ``labelled`` has urls (``url``) with a ``verdict``, ``allow`` or ``block``; association rules mined from them judge the urls
    that no fixed rule decides. About ``most_labels`` of them are used, chosen by a hash of the url, so that the number of
    rules is bounded. A url that no rule of either kind fits is allowed, as are null urls and those without
    ``://``, whose host and path are empty. Repeated rows are judged alike and all kept; repeated
    labels count as often as they occur. Without labels only the fixed rules judge. Very long urls are judged whole. Other columns are not used.
    """
    known = labelled.where(F.col(url).isNotNull() & F.col("verdict").isin("allow", "block"))
    share = min(1.0, most_labels / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(url), F.lit(1 << 20)) < share * (1 << 20))
    mined = mine_rules(known.select(url_tokens(F.col(url)).alias("tokens"), "verdict"), least_urls, least_confidence)
    address = df.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                        url_tokens(F.col(url)).alias("tokens"))
    decided = address.withColumn("fixed", fixed_rule(F.col("host"), F.col("path"), rules))
    return match_rules(decided, mined).select(
        key, "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", "mined", F.lit("allow")).alias("verdict"), "mined")
