"""URL filter: an allow and block list, and host reputation for all other pages.

A host's share of good pages is shrunk towards its registered domain's, that
towards its suffix's, and that towards the share of all pages (beta-binomial
priors).  Each prior leaves out what the level below it counts already, so no
page weighs twice.  How strongly is estimated from how much hosts differ.  A
page is allowed if the lower posterior bound of its host's share is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from hubpulse.llm.words import ascii_lower
from hubpulse.session import checkpoint_root

# The list of publicsuffix.org, unchanged.
SUFFIX_FILE = Path(__file__).with_name("public_suffix_list.dat")
LEAST_SHARE = 0.5
# Standard deviations below the mean: about 95 % of the posterior lies above.
BOUND = 1.645
STRONGEST, WEAKEST = 1000.0, 1.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is the page's or a parent of it and whose path starts the page's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at = rule.find("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, rule).otherwise(found)
    return found


@cache
def suffix_rules() -> frozenset[str]:
    """The rules of the public suffix list, international ones also in their ASCII form."""
    lines = SUFFIX_FILE.read_text(encoding="utf-8").splitlines()
    rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    return frozenset(rules | {".".join(
        part if part.isascii() else "xn--" + part.encode("punycode").decode() for part in rule.split(".")) for rule in rules})


def split_host(host: str, rules: frozenset[str]) -> tuple[str, str]:
    """Public suffix and registered domain of a host; a suffix is its own domain."""
    labels = host.split(".")
    first = len(labels) - 1  # without a rule, the last label is the suffix
    for i in range(len(labels)):
        rest = ".".join(labels[i:])
        if "!" + rest in rules:
            first = i + 1
            break
        if rest in rules or ".".join(["*", *labels[i + 1 :]]) in rules:
            first = i
            break
    return ".".join(labels[first:]), ".".join(labels[max(0, first - 1) :])


def _placed(hosts: DataFrame) -> DataFrame:
    """``host``, ``n`` and ``k`` with each host's ``suffix`` and ``domain``."""
    rules = suffix_rules()

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [split_host(host or "", rules) for host in frame["host"]]
            yield frame.assign(suffix=[p[0] for p in parts], domain=[p[1] for p in parts])

    return hosts.select("host", "n", "k").mapInPandas(batches, "host string, n long, k long, suffix string, domain string")


def _strength(hosts: DataFrame) -> tuple[float, float]:
    """The share of good pages overall, and how many pages a prior weighs, by the method of moments."""
    share = F.try_divide("k", "n")
    row = hosts.where("n > 0").agg(
        F.sum("k").alias("k"), F.sum("n").alias("n"), F.var_pop(share).alias("spread"), F.avg(F.try_divide(F.lit(1), F.col("n"))).alias("noise")
    ).first()
    if not row.n:
        return 0.5, WEAKEST
    mean = (row.k + 1) / (row.n + 2)
    between = row.spread - mean * (1 - mean) * row.noise  # what chance alone doesn't explain
    strength = mean * (1 - mean) / between - 1 if between > 0 else STRONGEST
    return mean, min(STRONGEST, max(WEAKEST, strength))


def reputation(pages: DataFrame) -> DataFrame:
    """(host, share, bound) per host from ``host`` and ``good`` (true, false or NULL for unlabelled pages).

    Hosts without labelled pages get their domain's share, with a wide bound.
    """
    counts = pages.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("k"))
    hosts = _placed(counts)
    mean, strength = _strength(counts)

    def shrunk(level: str, below: str, prior: Column) -> Column:
        """The share at ``level`` without the pages counted ``below`` it."""
        good, pages = (F.col(f"{level}_{x}") - F.col(f"{below}{x}") for x in "kn")
        return (good + strength * prior) / (pages + strength)

    def totals(level: str) -> DataFrame:
        return hosts.groupBy(level).agg(F.sum("k").alias(f"{level}_k"), F.sum("n").alias(f"{level}_n"))

    domain_share = shrunk("domain", "", shrunk("suffix", "domain_", F.lit(mean)))
    placed = hosts.join(totals("suffix"), "suffix").join(totals("domain"), "domain")
    share = (F.col("k") + strength * domain_share) / (F.col("n") + strength)
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1))
    return placed.select("host", "n", share.alias("share")).select(
        "host", "share", (F.col("share") - BOUND * error).alias("bound"))


def judge(pages: DataFrame, rules: dict[str, str], good: Column) -> DataFrame:
    """Per page row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bound``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; ``good`` labels a
    page from its columns, NULL where nothing is known.  A NULL url or one
    without ``://`` has an empty host and path; such pages share one
    reputation.  Copies of a page count as often as they occur.
    """
    url = F.col("url")
    found = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), good.alias("good"))
    # Labels may be costly to derive; what follows needs them several times.
    checkpoint_root(pages.sparkSession)
    found = found.checkpoint()
    hosts = reputation(found)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    listed = F.lit(None).cast("string")
    for name, verdict in rules.items():
        listed = F.when(F.col("rule") == name, verdict).otherwise(listed)
    learned = F.when(F.col("bound") >= LEAST_SHARE, "allow").otherwise("block")
    return (
        found.drop("good").withColumn("rule", rule).join(hosts, "host")
        .select("page_id", "host", "path", "rule", F.coalesce(listed, learned).alias("verdict"), "bound")
    )
