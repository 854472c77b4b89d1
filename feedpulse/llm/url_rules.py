"""Judge URLs by fixed site rules and by association rules mined from labelled URLs.

A URL is a set of words: its host's labels, words of its host, path segments and
query fields. FP-growth finds word combinations that go with blocked URLs; a URL
is blocked if it holds all words of such a rule. Rules are looked up by one of
their words, so a URL meets only rules it shares a word with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.store import broadcast_if_small, stored

#: Host, path and verdict of the fixed rules.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.7
#: A rule rests on at least so many labelled URLs, however few there are.
MIN_ROWS = 25
_BLOCKED = "!blocked"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_words(url: Column) -> Column:
    """The distinct words of a URL, marked by where they stand."""
    host, path = host_of(url), path_of(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    marked = [
        F.transform(F.split(text, cut), lambda w, mark=mark: F.when(w != "", F.concat(F.lit(mark), w)))
        for mark, text, cut in (("host:", host, r"\."), ("word:", host, r"[.-]"), ("path:", path, "/"), ("field:", query, "&"))
    ]
    return F.array_compact(F.array_distinct(F.concat(*marked)))


def mine_rules(
    labelled: DataFrame, url: str = "url", blocked: str = "blocked",
    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Word combinations (``words``) that block, with ``confidence`` and ``support``.

    ``labelled`` holds URLs and whether they are to be blocked; rows with a null
    in either are left out. A rule holds for at least a share of ``min_support``
    and ``min_rows`` of them, and stays only if no part of it is as sure.
    """
    rows = labelled.where(F.col(url).isNotNull() & F.col(blocked).isNotNull()).select(url_words(F.col(url)).alias("words"), F.col(blocked).alias("bad"))
    items = rows.select(F.when(F.col("bad"), F.concat("words", F.array(F.lit(_BLOCKED)))).otherwise(F.col("words")).alias("items"))
    items = stored(items, "url_rules")
    support = min(1.0, max(min_support, min_rows / max(1, items.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = stored(
        model.associationRules.where(F.col("consequent")[0] == _BLOCKED)
        .select(F.array_sort("antecedent").alias("words"), "confidence", "support"),
        "url_rules",
    )
    shorter = rules.select(F.col("words").alias("part"), F.col("confidence").alias("sure"), F.explode("words").alias("word"))
    covered = (
        rules.withColumn("word", F.explode("words")).join(shorter, "word")
        .where((F.size("part") < F.size("words")) & (F.size(F.array_except("part", "words")) == 0) & (F.col("sure") >= F.col("confidence")))
        .select("words").distinct()
    )
    return rules.join(covered, "words", "left_anti")


def matching_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The distinct URLs that hold all words of some rule."""
    index = rules.select(F.element_at("words", -1).alias("word"), F.col("words").alias("needed"))
    held = urls.select(F.col(url).alias("url")).where("url IS NOT NULL").distinct().withColumn("words", url_words(F.col("url")))
    return (
        held.withColumn("word", F.explode("words")).join(broadcast_if_small(index), "word")
        .where(F.size(F.array_except("needed", "words")) == 0).select("url").distinct()
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
    site_rules: Sequence[tuple[str, str, str]] = SITE_RULES,
) -> DataFrame:
    """The key, ``host``, ``path``, the site ``rule`` that fits best, and the ``verdict``.

    A site rule fits its host and all subdomains if the path starts with its
    own; the longest wins. Without one, the mined rules decide. A null URL or
    one without ``://`` has an empty host and path and is allowed.
    """
    blocked = stored(matching_urls(pages, rules, url), "url_rules")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("bad").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    for host, path, says in sorted(site_rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return rows.join(broadcast_if_small(blocked.select(F.col("url").alias("bad"))), F.col("url") == F.col("bad"), "left").select(
        F.col("key").alias(key), "host", "path", rule.alias("rule"), verdict.alias("verdict")
    )
