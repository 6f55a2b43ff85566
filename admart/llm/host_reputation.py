"""URL filtering by Empirical-Bayes host reputation.

Labelled page outcomes say how often the pages of a host turned out bad. Few
labels say little, so each host's share is shrunk towards that of its
registered domain, which is shrunk towards its suffix, and that towards all
pages. Each step is a beta-binomial update whose prior strength comes from how
much the shares differ at that level. A host is blocked when even the lower
posterior bound of its bad share is high.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.storage import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A fixed verdict for a host with its subdomains, and the paths that begin with ``path``."""
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def _strength(counts: DataFrame, mean: float) -> float:
    """Prior observations of a level, by moments: how far its shares vary beyond what their sizes explain."""
    sums = counts.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2)).alias("spread"), F.count("*").alias("groups"),
        F.sum("n").alias("n"), F.sum(F.pow("n", F.lit(2))).alias("squares")).first()
    if not sums["groups"] or sums["groups"] < 2 or not 0 < mean < 1:
        return 10.0
    noise = mean * (1 - mean)
    between = (sums["spread"] - (sums["groups"] - 1) * noise) / max(sums["n"] - sums["squares"] / sums["n"], 1e-9)
    return min(max(noise / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def host_reputation(outcomes: DataFrame, bounds_sd: float = 1.64) -> DataFrame:
    """(host, pages, bad_share, bad_at_least) for every host in ``outcomes`` (host string, bad boolean).

    The registered domain is the last two labels of a host, the suffix its last.
    Null hosts and outcomes are left out.
    """
    scratch = Scratch(outcomes.sparkSession, "host-reputation")
    domain, suffix = F.substring_index("host", ".", -2), F.substring_index("host", ".", -1)
    hosts = scratch.keep(outcomes.where("host is not null and bad is not null").groupBy("host")
                         .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
                         .withColumns({"domain": domain, "suffix": suffix}))
    total = lambda rows, by: rows.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = scratch.keep(total(hosts, ["domain", "suffix"]))
    suffixes = scratch.keep(total(domains, ["suffix"]))
    all_ = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    mean = ((all_["bad"] or 0) + 1) / ((all_["n"] or 0) + 2)

    shrunk = lambda prior, k: (F.col("bad") + prior * k) / (F.col("n") + k)
    top = suffixes.select("suffix", shrunk(F.lit(mean), _strength(suffixes, mean)).alias("suffix_share"))
    middle = domains.join(top, "suffix").select("domain", shrunk(F.col("suffix_share"), _strength(domains, mean)).alias("domain_share"))
    k = _strength(hosts, mean)
    share = shrunk(F.col("domain_share"), k)
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + k + 1))
    return hosts.join(middle, "domain").select("host", F.col("n").alias("pages"), share.alias("bad_share"),
                                               F.greatest(share - bounds_sd * deviation, F.lit(0.0)).alias("bad_at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], most_bad: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every row of ``pages`` (page_id, url).

    ``outcomes`` holds labelled pages: host string, bad boolean. A rule that
    fits decides; else a host is blocked if its bad share is above ``most_bad``
    with the posterior's certainty. Hosts without a label, and urls without
    ``://``, are allowed unless a rule blocks them.
    """
    scratch = Scratch(pages.sparkSession, "judged-hosts")
    known = scratch.keep(host_reputation(outcomes).select("host", "bad_share", "bad_at_least"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    return (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .join(known, "host", "left").withColumn("found", found)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", verdict).alias("verdict"), "bad_share"))
