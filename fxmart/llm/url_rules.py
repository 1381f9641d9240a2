"""URL filter: fixed host and path rules, completed by association rules over URL tokens."""

from __future__ import annotations

import re
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table, written

#: Host and path of the fixed rules, with their verdicts; a rule holds for all subdomains.
FIXED_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; both are empty without ``://``."""
    part = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part, string.ascii_uppercase, string.ascii_lowercase) if group == 1 else part


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fixed rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path; plain numbers say nothing and are left out."""
    words = F.split(F.concat_ws("/", host, F.lower(path)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: (w != "") & ~w.rlike(r"^\p{N}+$")))


def blocking_rules(labelled: DataFrame, support: float = 0.005, confidence: float = 0.95, factor: float = 2.0, least_surprise: float = 20) -> DataFrame:
    """Token combinations that mean ``block``: ``tokens``, ``key`` (the rarest one) and ``confidence``.

    ``labelled`` has ``tokens`` and ``verdict``.  Frequent combinations are
    mined by FP-growth.  Those below the support or confidence go, those that
    do not lower the share of allowed URLs by ``factor``, which can be met
    however many URLs are blocked, those that chance may explain, and those
    that hold a shorter rule.
    """
    items = written(labelled.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items")), "url-items")
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    blocked = F.col("confidence") / F.col("lift")
    # Log-likelihood ratio of a rule's verdicts against those of all URLs; chance alone seldom reaches 20.
    part = lambda share, usual: F.when(share > 0, share * F.log(share / usual)).otherwise(0.0)
    surprise = 2 * items.count() * F.col("support") / F.col("confidence") * (part(F.col("confidence"), blocked) + part(1 - F.col("confidence"), 1 - blocked))
    telling = (blocked < 1 - 1e-9) & ((1 - F.col("confidence")) * factor <= 1 - blocked)
    rules = written(
        mined.where(F.array_contains("consequent", "=block")).where(telling).where(surprise >= least_surprise)
        .where(~F.exists("antecedent", lambda t: t.startswith("=")))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence").withColumn("rule", F.xxhash64("tokens")),
        "url-rules",
    )
    each = rules.select("rule", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    other = each.select(F.col("rule").alias("part"), F.col("n").alias("part_n"), "token")
    longer = each.join(other, "token").where("part_n < n").groupBy("rule", "part", "part_n").count().where("count = part_n").select("rule").distinct()
    counts = items.select(F.explode("items").alias("token")).groupBy("token").count()
    keys = each.join(counts, "token").groupBy("rule").agg(F.min_by("token", F.struct("count", "token")).alias("key"))
    return rules.join(longer, "rule", "left_anti").join(keys, "rule").select("tokens", "key", "confidence")


def evidence(known: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The labelled URLs as evidence on words that the fixed rules do not name.

    Those words make the labels, so they would only carry a rule over to
    hosts or languages that it does not cover.  Where all labelled URLs of a
    top-level domain have one verdict, every word looks one-sided, so these
    URLs are left out.
    """
    labelled = known.where("verdict is not null").withColumn("top", F.substring_index("host", ".", -1))
    both = labelled.groupBy("top").agg(F.min("verdict").alias("low"), F.max("verdict").alias("high")).where("low < high").select("top")
    named = sorted({word for rule in rules for word in re.findall(r"[^\W_]+", rule.lower())})
    return labelled.join(both, "top").select(F.array_except("tokens", F.array(*map(F.lit, named)).cast("array<string>")).alias("tokens"), "verdict")


def judged_urls(pages: DataFrame, rules: dict[str, str] = FIXED_RULES) -> DataFrame:
    """Verdict on every URL, by the longest fixed rule, else by learned token rules.

    ``pages`` has ``page_id`` (unique) and ``url``; other columns are
    ignored.  The URLs that fixed rules decide are the labels that token
    rules are mined from, see ``evidence``.  A learned rule is found through its rarest token,
    an inverted index, and blocks the URLs that hold all its tokens.  A URL
    without any rule, also a null or empty one, is allowed.
    """
    host, path = url_part(F.col("url"), 1), url_part(F.col("url"), 2)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(say)) for rule, say in rules.items())) if rules else F.lit(None).cast("string")
    known = written(
        parts.withColumn("rule", fixed_rule(F.col("host"), F.col("path"), rules)).withColumn("verdict", verdict)
        .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))),
        "urls",
    )
    learned = blocking_rules(evidence(known, rules)).select(F.col("key").alias("token"), F.col("tokens").alias("needed"))
    rest = known.where("verdict is null").select("page_id", "tokens", F.explode("tokens").alias("token"))
    blocked = rest.join(learned, "token").where(F.size(F.array_except("needed", "tokens")) == 0).select("page_id").distinct()
    rows = known.join(blocked.withColumn("learned", F.lit("block")), "page_id", "left")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", "learned", F.lit("allow")).alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages``."""
    return judged_urls(table(spark, folder, "pages"))
