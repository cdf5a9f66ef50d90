"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule's regular expression runs only on the URLs that contain the token the rule is
filed under, so a list of many thousand rules costs each URL a handful of matches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm.storage import ascii_lower, sized, stored

RULE_COLUMNS = "rule string, pattern string, tokens array<string>, verdict string, rank int"

# Words that mark a host as unwanted wherever one of its labels holds them between dots
# and hyphens: gambling, pill shops, adult content, link farms, advert and tracking hosts.
UNWANTED_HOST_WORDS = (
    "ads", "adserver", "bet", "betting", "casino", "doubleclick", "escort", "jackpot", "linkfarm", "pills", "poker",
    "porn", "roulette", "sex", "slots", "spam", "track", "tracker", "tracking", "viagra", "warez", "xxx",
)


def site_rules(rules: Sequence[tuple[str, str]]) -> list[tuple]:
    """Rules from (verdict, site) pairs such as ``("block", "example.com/en/")``.

    A site rule fits its host and all subdomains when the URL's path starts with the rule's path.
    """
    out = []
    for verdict, site in rules:
        host, slash, path = site.partition("/")
        pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
        out.append((site, pattern, re.findall(r"[a-z0-9]+", host), verdict, 1))
    return out


def word_rules(words: Sequence[str] = UNWANTED_HOST_WORDS, verdict: str = "block") -> list[tuple]:
    """Rules that fit hosts with one of ``words`` between dots and hyphens; site rules outrank them."""
    return [(word, rf"^([^/]*[.-])?{re.escape(word)}([.-][^/]*)?(/|$)", [word], verdict, 0) for word in words]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.filter(F.split(ascii_lower(address), "[^a-z0-9]+"), lambda t: t != ""))


def filter_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The best fitting rule of each distinct (host, path) in ``urls``, for those that any rule fits.

    ``rules`` has the columns of ``RULE_COLUMNS``. ``pattern`` is matched against host and
    path joined; ``tokens`` are words of ASCII letters and digits that every match contains whole. The
    highest ``rank`` wins, then the longest ``rule``, then the first in alphabetical order.
    Rules without tokens or pattern never fit. Returns host, path, rule, verdict, rank.
    """
    address = F.concat("host", "path")
    tokens = stored(
        urls.select("host", "path").distinct().select("host", "path", F.explode(_tokens(address)).alias("token")),
        "url-tokens",
    )
    frequency = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    keyed = rules.where(F.col("pattern").isNotNull()).select("*", F.explode("tokens").alias("token"))
    index = stored(
        keyed.join(frequency, "token", "left")
        .groupBy("rule", "pattern", "verdict", "rank")
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")),
        "url-rules",
    )
    return (
        tokens.join(sized(index), "token")
        .where(F.regexp_like(address, F.col("pattern")))
        .groupBy("host", "path")
        .agg(
            F.min_by(
                F.struct("rule", "verdict", "rank"), F.struct(-F.col("rank"), -F.length("rule"), "rule")
            ).alias("best")
        )
        .select("host", "path", "best.*")
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple]) -> DataFrame:
    """(page_id, host, path, rule, verdict, word) for every row of ``pages``, by its ``url``.

    ``rule`` is the site rule that decided and ``word`` the host word that did; a URL that
    no rule fits is allowed. Null URLs and those without ``://`` have an empty host and
    path and are allowed. Repeated rows stay repeated; other columns are ignored.
    """
    spark: SparkSession = pages.sparkSession
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    fits = filter_urls(parts, spark.createDataFrame(rules, RULE_COLUMNS))
    return parts.join(fits, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rank") == 1, F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rank") == 0, F.col("rule")).alias("word"),
    )
