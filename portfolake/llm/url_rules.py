"""Allow and block rules for URLs, matched by hashes of URL expressions.

A rule names a host and a path; it holds for the host, all its subdomains and
every path that starts with the rule's.  A URL is expanded into expressions:
each suffix of its host at a dot, combined with each prefix of its path at a
slash, as far as any rule reaches.  Expressions and rules meet in an equi-join
on the first four bytes of their SHA-256 digests; the full digests then decide,
and the longest rule that fits wins.

Each distinct URL is expanded once.  The join needs no broadcast: adaptive
execution picks one when the rules are few, and splits a frequent expression
when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z lower-cased; '' without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with path prefixes of up to ``slashes`` slashes."""
    hosts = F.array(*[F.substring_index(host, ".", -n) for n in range(1, labels + 1)])
    paths = F.array(*[F.concat(F.substring_index(path, "/", n), F.lit("/")) for n in range(1, slashes + 1)])
    # A prefix that is longer than the path, or does not start it, comes from a path with fewer slashes.
    paths = F.array_distinct(F.filter(paths, lambda p: F.startswith(path, p)))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id and url).

    ``rules`` has rule (a host and a path that ends in a slash, like
    ``example.org/en/``) and verdict.  If a rule is listed with several
    verdicts, ``block`` wins over ``allow``.  URLs without a fitting rule, null
    ones among them, have a null rule and the default verdict.  Repeated pages
    give repeated results; other columns are ignored.
    """
    rules = rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    digest = F.sha2("rule", 256)
    rules = rules.withColumns({"digest": digest, "prefix": F.substring(digest, 1, PREFIX_DIGITS)})
    host = F.substring_index("rule", "/", 1)
    reach = rules.agg(
        F.max(F.size(F.split(host, r"\."))).alias("labels"), F.max(F.size(F.split("rule", "/")) - 1).alias("slashes")
    ).first()
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if reach["labels"] is None:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    expressions = _expressions(F.col("host"), F.col("path"), reach["labels"], reach["slashes"])
    urls = parts.select("host", "path").distinct()
    expanded = urls.select("host", "path", F.explode(expressions).alias("expression"))
    expanded = expanded.withColumn("own_digest", F.sha2("expression", 256))
    expanded = expanded.withColumn("prefix", F.substring("own_digest", 1, PREFIX_DIGITS))
    fitting = expanded.join(rules, "prefix").filter(F.col("own_digest") == F.col("digest"))
    # Of rules of the same length, the one with the longer host is the more specific.
    rank = F.struct(F.length("rule").alias("n"), F.length(host).alias("h"), "rule", "verdict")
    best = fitting.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
