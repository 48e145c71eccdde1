"""URL rules for hosts and paths, looked up through a blocked Bloom filter.

A rule names a host and the beginning of a path.  It fits a URL on that host
or any of its subdomains whose path begins with the rule's; of several, the
longest decides.  First each host, and every domain above it, is looked up among
the hosts of the rules, which also says how long the paths of their rules are.
A URL then has one possible rule for each of these lengths.  Both look-ups go
through a Bloom filter, whose blocks are single 64-bit numbers.  Only what passes
is joined to the rules themselves, which removes false positives.

The filters have a fixed size, whatever the number of rules, and are the only
things that are broadcast.  Each distinct host and URL is judged once.

URLs that are null or have no ``://`` have an empty host and path and fit no
rule; URLs without a rule get the verdict that the caller names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of the filter: 1 MB with their numbers.
BLOCKS = 1 << 16


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _bits(key: str) -> Column:
    """Four of the 64 bits of a block."""
    spread = f"xxhash64({key}, 'bits')"
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned({spread}, {6 * i}) & 63 as int))" for i in range(4)))


def _passing(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose key is in ``listed``, and a few more."""
    bloom = listed.groupBy(_block(key).alias("block")).agg(F.bit_or(_bits(key)).alias("bits"))
    hits = rows.join(F.broadcast(bloom), _block(key) == F.col("block")).where(F.col("bits").bitwiseAND(_bits(key)) == _bits(key))
    return hits.drop("block", "bits")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (page_id, url) with host, path, the rule that decides and its verdict.

    ``rules`` has the columns host, path and verdict; a rule is shown as host
    and path together.  Of equal rules with different verdicts, the greatest
    verdict in text order counts, so that ``block`` outdoes ``allow``.
    """
    listed = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.col("host").alias("domain"), F.length("path").alias("chars"))
    domains = listed.groupBy("domain").agg(F.collect_set("chars").alias("lengths"))

    urls = pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    above = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")
    hosts = _passing(urls.select("host").distinct().select("host", F.explode(above).alias("domain")), domains, "domain")
    hosts = hosts.join(domains, "domain").groupBy("host").agg(F.collect_list(F.struct("domain", "lengths")).alias("domains"))
    starts = F.expr("""
        flatten(transform(domains, d -> transform(
            filter(d.lengths, n -> n <= length(path)), n -> concat(d.domain, substring(path, 1, n)))))""")
    hits = _passing(urls.join(hosts, "host").select("url", F.explode(starts).alias("rule")), listed, "rule")
    decided = (
        hits.join(listed.select("rule", "verdict"), "rule")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    return (
        pages.select("page_id", "url")
        .join(decided, "url", "left")
        .select(
            "page_id",
            "url",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
        )
    )
