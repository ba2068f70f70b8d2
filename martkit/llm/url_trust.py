"""Judge page URLs by rules, and by trust and distrust spread over the host graph.

The longest rule that fits a URL decides.  Hosts where no rule fits are judged by
their neighbours: trust flows along links from hosts with allowed pages
(personalised PageRank), distrust flows against them from hosts with blocked
pages, since who links to a bad host is suspect.  A host is blocked when its
distrust exceeds its trust by a margin.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING, ROUNDS, ROUNDS_PER_CHECKPOINT = 0.85, 12, 4
# Distrust must exceed this multiple of trust to block a host.
MARGIN = 2.0


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths with this start."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The lower-case host after the first ``://``; empty if there is none."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path that follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        this = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, this).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between different hosts: ``source``, ``target``, ``weight``.

    Absolute links in the pages count once each.  A host and the domain above it
    are under one owner, so they are linked both ways.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?([a-z]+://[^\s"'>]*)"""), 1)
    linked = pages.select("host", F.explode(targets).alias("link")).select(
        F.col("host").alias("source"), host_of(F.col("link")).alias("target")
    )
    linked = linked.groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    hosts = linked.select("source").union(linked.select("target")).union(pages.select("host")).distinct()
    above = hosts.select(
        F.col("source"), F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1).alias("target"), F.lit(1.0).alias("weight")
    ).filter("target <> ''")
    below = above.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    return (
        linked.union(above).union(below).filter("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``seeds`` has ``host``, ``trust`` and ``distrust``.  Both are spread at once,
    as two kinds of one personalised PageRank: distrust over reversed links.
    """
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "weight")
    reverse = links.select(
        F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"
    )
    both = forward.union(reverse)
    out = both.groupBy("kind", "source").agg(F.sum("weight").alias("out"))
    shares = both.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("weight") / F.col("out")).alias("share")
    ).checkpoint()
    start = seeds.select(
        "host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")
    ).filter("seed > 0")
    total = start.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = start.join(total, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("rank")).checkpoint()
    ranks = start
    for number in range(1, ROUNDS + 1):
        passed = ranks.join(shares, (ranks["kind"] == shares["kind"]) & (ranks["host"] == shares["source"])).select(
            ranks["kind"], F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank")
        )
        returned = start.select("kind", "host", ((1 - DAMPING) * F.col("rank")).alias("rank"))
        ranks = passed.union(returned).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if number % ROUNDS_PER_CHECKPOINT == 0:
            ranks = ranks.checkpoint()
    return ranks.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Allow or block every page of ``pages`` (``page_id``, ``url``, ``html``).

    The result has one row per input row with ``host``, ``path``, the deciding
    ``rule`` (null if none fits) and the ``verdict``, as well as the host's
    ``trust`` and ``distrust``.  A URL that is null or has no ``://`` has an empty
    host and path.  Hosts that neither trust nor distrust reaches are allowed.
    Other input columns are left out.
    """
    checkpoint_root(pages.sparkSession)
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("found.verdict")
    seeds = ruled.filter("found is not null").groupBy("host").agg(
        F.count_if(verdict == ALLOW).cast("double").alias("trust"),
        F.count_if(verdict == BLOCK).cast("double").alias("distrust"),
    )
    judged = spread(host_links(split), seeds)
    by_host = F.when(F.col("distrust") > MARGIN * F.col("trust"), BLOCK).otherwise(ALLOW)
    return ruled.drop("html").join(judged, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(verdict, by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
