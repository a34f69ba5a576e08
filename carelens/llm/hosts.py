"""Page filter by url rules, and by trust that spreads over links between hosts where no rule fits.

Hosts with allowed pages are trusted seeds, hosts with blocked pages distrusted ones. Trust follows the
links; distrust runs against them, to hosts that link to bad ones. Both are personalised PageRanks over
host edges. A host and a domain above it count as linked to each other where that domain is a host of the table
too: a suffix that unrelated sites share mostly is none. All work is DataFrame operations.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import stored
from carelens.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
# Scores are passed on until what is left to pass on is less than this share of them all.
TOLERANCE = 0.001
# A host without a fitting rule is blocked when distrust makes up more than this share of its scores.
DISTRUST_SHARE = 0.5


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``place``: a host with its subdomains, and a beginning of the path."""

    verdict: str
    place: str


RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
         Rule("block", "net/es/"), Rule("block", "net/fr/"))


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowered; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct, or null."""
    found = F.lit(None).cast("struct<verdict:string,place:string>")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        host, _, path = rule.place.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.place).alias("place"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links ``source, target, weight`` between hosts, from columns ``host`` and ``html``.

    The weight is the number of linking pages, or one between a host and a domain above it.
    """
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("to"))
    links = (links.select(F.col("host").alias("source"), F.translate("to", _UPPER, _LOWER).alias("target"))
             .groupBy("source", "target").agg(F.count("*").alias("weight")))
    hosts = pages.select("host").unionByName(links.select(F.col("target").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    above = F.when(F.size(labels) > 2, F.transform(
        F.sequence(F.lit(2), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    family = hosts.select(F.col("host").alias("low"), F.explode(above).alias("high")).join(
        hosts.select(F.col("host").alias("high")), "high", "left_semi")
    both = family.select(F.col("low").alias("source"), F.col("high").alias("target")).unionByName(
        family.select(F.col("high").alias("source"), F.col("low").alias("target")))
    return (links.unionByName(both.withColumn("weight", F.lit(1).cast("long")))
            .where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def spread_trust(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust per host: ``host, trust, distrust``.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``share``, the shares of a kind summing to one.
    Every round passes on ``damping`` of what the last one did, which gives the number of rounds for ``tolerance``.
    """
    ways = edges.withColumn("kind", F.lit("trust")).unionByName(edges.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("distrust").alias("kind")))
    leaving = ways.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    ways = stored(ways.join(leaving, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("part")), "hosts")
    seeds = stored(seeds, "hosts")
    restart = seeds.select("kind", "host", (F.col("share") * (1 - damping)).alias("score"))
    scores = seeds.select("kind", "host", F.col("share").alias("score"))
    for turn in range(math.ceil(math.log(tolerance) / math.log(damping))):
        passed = ways.join(scores, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
        scores = passed.unionByName(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if turn % 4 == 3:
            scores = stored(scores, "hosts")
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k)
                                        for k in ("trust", "distrust")])


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page, from its ``url`` and the links in ``html``.

    The longest fitting rule decides. Pages that no rule fits follow their host: blocked when distrust
    outweighs trust, else allowed, also when the host is unknown to the graph or empty. A null html has no
    links. Repeated rows stay repeated; other columns are not read.
    """
    parsed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "html")
    ruled = parsed.withColumn("found", match_rule(rules))
    counts = (ruled.where("found is not null and host <> ''")
              .groupBy(F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").count())
    totals = counts.groupBy("kind").agg(F.sum("count").alias("total"))
    seeds = counts.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("count") / F.col("total")).alias("share"))
    scores = spread_trust(host_edges(parsed), seeds)
    blocked = scores.where(F.col("distrust") > DISTRUST_SHARE * (F.col("trust") + F.col("distrust"))).select(
        "host", F.lit("block").alias("by_host"))
    return ruled.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("found.place").alias("rule"),
        F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    return judge_pages(read_table(spark, source, "pages"))
