"""Judging page addresses by rules and by the reputation of their hosts.

Rules name a host and a path prefix and decide wherever one fits. Other pages
are judged by labelled outcomes of pages on the same host, shrunk by
beta-binomial priors: a host starts from its registered domain, a domain from
its suffix and a suffix from the whole table. The strength of each prior is
estimated from the data, by how much the groups of a level differ. A page is
blocked when even the lower bound of its host's posterior is above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.session import read_table

# (verdict, host and path prefix)
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Second-level labels under which countries register domains.
SHARED_SUFFIX = r"(?:^|\.)(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def site_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    def last(labels: int) -> Column:
        return F.substring_index(host, ".", -labels)

    shared = host.rlike(SHARED_SUFFIX)
    return F.when(shared, last(3)).otherwise(last(2)), F.when(shared, last(2)).otherwise(last(1))


def prior_strength(groups: DataFrame, parent_mean: str, most: float) -> float:
    """How many outcomes a prior is worth, by the method of moments.

    ``groups`` has ``n`` outcomes and ``bad`` ones per group and the mean of
    the group's parent. Groups that differ no more than chance explains give a
    prior of strength ``most``, very different ones a weak one (1 at least).
    """
    n, mean = F.col("n"), F.col(parent_mean)
    row = groups.where(n > 0).agg(
        F.sum(n * (F.col("bad") / n - mean) ** 2).alias("spread"),
        F.sum(mean * (1 - mean)).alias("chance"),
        F.sum(mean * (1 - mean) * (n - 1)).alias("room")).first()
    excess = (row.spread or 0.0) - (row.chance or 0.0)
    if excess <= 0 or not row.room:
        return most
    return min(most, max(1.0, row.room / excess - 1))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages per host, with its lower bound.

    ``outcomes`` has ``host`` and a boolean ``bad``, null where a page has no
    label; a host without labels gets its domain's posterior. Returns one row
    per host with ``share`` and ``low``, the mean less ``z`` standard
    deviations.
    """
    domain, suffix = site_levels(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
             .withColumns({"domain": domain, "suffix": suffix}))
    hosts = hosts.checkpoint()  # one row per host, read by each level below
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    mean = ((total.bad or 0) + 0.5) / ((total.n or 0) + 1)
    most = float(min(1000, max(1, total.n or 0)))  # no prior is worth more than all outcomes

    def shrink(groups: DataFrame, out: str) -> DataFrame:
        strength = prior_strength(groups, "parent", most)
        return groups.withColumns({
            out: (F.col("bad") + strength * F.col("parent")) / (F.col("n") + strength),
            "weight": F.col("n") + strength})

    def total_by(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    suffixes = shrink(total_by("suffix").withColumn("parent", F.lit(mean)), "suffix_share")
    domains = shrink(total_by("domain", "suffix").join(
        suffixes.select("suffix", F.col("suffix_share").alias("parent")), "suffix"), "domain_share")
    judged = shrink(hosts.join(domains.select(
        "domain", F.col("domain_share").alias("parent")), "domain"), "share")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return judged.select("host", "share", (F.col("share") - z * deviation).alias("low"))


def filter_urls(pages: DataFrame, rules=RULES, url_col: str = "url", bad_col: str | None = None,
                limit: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` to each page.

    ``bad_col`` names a boolean column of labelled outcomes (null: no label);
    without it, the pages that a rule decides are the labelled ones. A page
    that no rule fits is blocked when the lower bound for its host exceeds
    ``limit``. A null address or one without ``://`` has an empty host and
    path and is judged like any other host. Columns of these names are
    replaced; rows are neither dropped nor merged.
    """
    host, path = split_url(F.col(url_col))
    split = pages.withColumns({"host": host, "path": path})
    found = split.withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))
    bad = F.col(bad_col) if bad_col else F.col("_rule.verdict") == "block"
    hosts = host_reputation(found.select("host", bad.alias("bad"))).select(
        F.col("host").alias("_host"), F.col("share").alias("_share"), F.col("low").alias("_low"))
    # A host with very many pages is a large partition of this join, which
    # adaptive execution splits (spark.sql.adaptive.skewJoin.enabled).
    judged = found.join(hosts, F.col("host") == F.col("_host"), "left")
    own = F.when(F.col("_low") > limit, "block").otherwise("allow")
    return judged.withColumns({
        "rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", own),
        "bad_share": F.col("_share")}).drop("_rule", "_host", "_share", "_low")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "bad_share")
