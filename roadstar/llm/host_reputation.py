"""Judging web pages by host: fixed rules first, and an empirical-Bayes reputation where no rule fits.

Labelled pages give each host a count of bad pages. Small counts say little by themselves, so each
host's rate is shrunk towards that of its registered domain, the domain's towards its suffix's, and
the suffix's towards that of all pages. Every level is a beta-binomial model whose strength follows
from how much the rates at that level differ (method of moments). A host is blocked if even the lower
bound of its posterior rate is above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.shared import stored, table

# Host and path of a rule, and what it says of the pages below them.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BLOCK_RATE = 0.25
# A host with more than one page in so many is met by broadcast; there can't be more such hosts than this.
BUSY_SHARE = 1000
Z = 1.64
# Second-level names that belong to the suffix below a country's domain, as in co.uk.
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def domain_parts(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without user name and port."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.")
    last, second, n = F.element_at(labels, -1), F.try_element_at(labels, F.lit(-2)), F.size(labels)
    width = F.when((n > 2) & (F.length(last) == 2) & second.isin(*SHARED_SECOND_LEVEL), 2).otherwise(1)
    tail = lambda k: F.array_join(F.slice(labels, F.greatest(n - k + 1, F.lit(1)), k), ".")
    return tail(width + 1), tail(width)


def reputations(hosts: DataFrame) -> DataFrame:
    """Posterior ``rate`` and ``spread`` of each host from ``host``, ``domain``, ``suffix``, ``bad`` and ``labelled``.

    Without any label all rates are one half, with the widest spread. What holds for all hosts, a few sums
    for each level, comes to the driver, so that no task has to see every host.
    """
    known = hosts.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    rows = hosts.withColumn("prior", F.lit(((known["bad"] or 0) + 0.5) / ((known["labelled"] or 0) + 1)))
    for depth, level in enumerate(LEVELS):
        names = LEVELS[:depth + 1]
        counts = stored(rows.groupBy(*names, "prior").agg(F.sum("bad").alias("b"), F.sum("labelled").alias("n")), f"{level}-outcomes")
        mean, n = F.col("prior"), F.col("n")
        # Pearson's statistic over its expectation shows how much more rates differ than chance allows.
        excess = F.sum(F.when(n > 0, F.pow(F.col("b") - n * mean, 2) / (mean * (1 - mean)) - n))
        seen = counts.agg(excess.alias("excess"), F.sum(n * (n - 1)).alias("weight")).first()
        alike = max(min(seen["excess"] / seen["weight"], 0.5), 0.002) if seen["weight"] else 0.5
        strength = (1 - alike) / alike
        rate = (F.col("b") + strength * mean) / (n + strength)
        counts = counts.select(*names, rate.alias("rate"), F.sqrt(rate * (1 - rate) / (n + strength + 1)).alias("spread"))
        if level == "host":
            return counts.select("host", "rate", "spread")
        rows = rows.drop("prior").join(counts.select(*names, F.col("rate").alias("prior")), list(names))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``: the rules whose host it is or lies below, longest first."""
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("_of"), "path", "verdict", F.concat("host", "path").alias("rule"))
    fits = hosts.select("host", F.explode(tails).alias("_of")).join(rules, "_of")
    ranked = F.struct((-F.length("rule")).alias("rank"), "rule", "path", "verdict")
    return fits.groupBy("host").agg(F.sort_array(F.collect_list(ranked)).alias("rules"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: DataFrame, block_rate: float = BLOCK_RATE, z: float = Z) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``rate`` and ``bound`` of every row of ``pages``.

    ``outcomes`` has a ``page_id`` and ``bad`` (true or false); rows with nulls, and further rows of a
    page, don't count. A page without host, or on one that no label touches, is judged by its priors.
    """
    host, path = url_parts(F.col("url"))
    domain, suffix = domain_parts(F.col("host"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.dropna(subset=["page_id", "bad"]).groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("_bad"))
    hosts = (parsed.join(known, "page_id", "left").groupBy("host").agg(F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad"), F.count("_bad").alias("labelled"),
                                                                          F.count(F.lit(1)).alias("pages"))
             .withColumns({"domain": domain, "suffix": suffix}))
    hosts = stored(hosts, "hosts")
    judged = reputations(hosts).withColumn("bound", F.greatest(F.col("rate") - z * F.col("spread"), F.lit(0.0)))
    judged = stored(judged.join(hosts.select("host", "pages"), "host").join(host_rules(hosts, rules), "host", "left"), "judged-hosts")
    # The pages of a busy host stay where they are, so that none of them crowd into one task.
    busy = F.col("pages") * BUSY_SHARE > (judged.agg(F.sum("pages")).first()[0] or 0)
    often = F.broadcast(judged.where(busy))
    rows = parsed.join(often, "host").unionByName(parsed.join(often.select("host"), "host", "left_anti").join(judged.where(~busy), "host"))
    fitting = F.try_element_at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(1))
    reputation = F.when(F.col("bound") > block_rate, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", fitting["rule"].alias("rule"), F.coalesce(fitting["verdict"], reputation).alias("verdict"), "rate", "bound")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page; a page counts as bad where the label of its id says low quality."""
    labels = table(spark, root, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return judge_pages(table(spark, root, "pages"), outcomes, spark.createDataFrame(RULES, "host string, path string, verdict string"))
