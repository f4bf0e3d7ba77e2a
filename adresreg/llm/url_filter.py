"""URL filters: a rule list, and boosted trees for the URLs it leaves open.

The trees see lexical features only: lengths, depth, shares of digits and
other characters, entropy, parameters, and how the rules judged the URLs that
share the host's last label.  They learn from the URLs that a rule decides.
Everything runs as built-in functions and MLlib.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.tables import read_table, store_table

# verdict, host with its subdomains, start of the path
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TRAINING_URLS = 50_000   # at most about so many labelled URLs train the trees
FEATURES = ("length", "host_length", "path_length", "depth", "labels", "digits", "marks", "hyphens",
            "parameters", "query_length", "entropy", "suffix_blocked", "suffix_seen")


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of ``url``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(start)
        name = F.when(fits, rule_host + start).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters of ``text`` in bits."""
    size = F.length(text).cast("double")

    def part(c):
        share = (size - F.length(F.replace(text, c, F.lit("")))) / size
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda s, c: s + F.when(F.length(c) > 0, part(c)).otherwise(0.0))


def with_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features of (url, host, path) and the host's last label."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)

    def count(text, pattern):
        return F.length(F.regexp_replace(text, f"[^{pattern}]", "")).cast("double")

    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": count(F.col("path"), "/"),
        "labels": count(F.col("host"), "."),
        "digits": count(url, "0-9") / size,
        "marks": count(url, "%_=&+~") / size,
        "hyphens": count(F.col("host"), r"\-"),
        "parameters": F.when(query == "", 0.0).otherwise(count(query, "&") + 1),
        "query_length": F.length(query).cast("double"),
        "entropy": F.when(F.length("host") > 0, _entropy(F.col("host"))).otherwise(0.0),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules=RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    A null URL or one without ``://`` has an empty host and path and is judged
    like any other.  If the rules decide no URL, or all alike, there is
    nothing to learn: the open ones then get that verdict, or ``allow``.
    """
    lower = F.translate(url_part(F.col("url"), 1), string.ascii_uppercase, string.ascii_lowercase)
    split = pages.select("page_id", "url").withColumns({"host": lower, "path": url_part(F.col("url"), 2)})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = with_features(split.withColumns({"rule": rule, "ruled": verdict}))
    blocked = F.when(F.col("ruled") == "block", 1.0).when(F.col("ruled") == "allow", 0.0)

    # How the rules judged each suffix, drawn towards the overall share.
    suffixes = store_table(urls.groupBy("suffix").agg(
        F.count("ruled").alias("n"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("blocked"),
        F.log1p(F.count("*")).alias("suffix_seen")), "suffixes")
    seen = suffixes.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    if not seen.n or seen.blocked in (0, seen.n):
        only = "block" if seen.n and seen.blocked else "allow"
        return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(only)).alias("verdict"))
    share = seen.blocked / seen.n
    rated = suffixes.select("suffix", "suffix_seen",
                            ((F.col("blocked") + 10 * share) / (F.col("n") + 10)).alias("suffix_blocked"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls.join(rated, "suffix"))

    part = min(1.0, training_urls / seen.n)
    chosen = F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_000)) < int(part * 1_000_000)
    training = store_table(rows.filter(F.col("ruled").isNotNull() & chosen)
                           .select("features", blocked.alias("label")), "labelled-urls")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(training)
    return trees.transform(rows).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_table(spark, folder, "pages"))
