"""URL filtering by rules and by trust that spreads over links between hosts.

Rules on host and path decide where one fits. Elsewhere a host is judged by two personalised
PageRank scores over the host graph: trust starts at hosts whose pages the rules allow and
follows links; distrust starts at hosts whose pages they block and follows links backwards,
to those that link there. A host is blocked where its distrust is above its trust.

Hosts link through absolute addresses in their pages, and each host is tied to the domain it
belongs to, in both directions, since one owner stands behind both.

Everything is DataFrame functions. Links are counted per pair of hosts on the map side, so a
host with a third of all pages stays one row per task; each step of the ranking is written to
the shared checkpoint folder.

Defined results: a null url, or one without ``://``, has an empty host and path, fits no rule
and is allowed; a host that neither score reaches is allowed; repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.session import cut_lineage

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, nulls where none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """(source, target) host pairs: links between hosts and ties to the parent domain."""
    target = lower_ascii(F.regexp_replace("link", r"^.*@|:[0-9]*$", ""))
    linked = (pages.select(F.col(host).alias("source"), F.explode(
        F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))).alias("link"))
        .select("source", target.alias("target")).distinct())
    hosts = pages.select(F.col(host).alias("source")).distinct().union(linked.select("target")).distinct()
    parent = F.regexp_extract("source", r"^[^.]+\.(.+\..+)$", 1)
    up = hosts.select("source", parent.alias("target")).where("target != ''")
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return linked.union(up).union(down).where("source != target AND source != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame, keep: float = 0.5, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of (kind, host, seed) seeds over (kind, source, target) links.

    Each step passes ``keep`` of what reached a host last on in equal shares. Steps end once
    every host has got less than ``tolerance`` of its own score in the last one. As hosts pass
    on all they get, that holds for all later steps too; a host reached for the first time has
    got all of its score, so the most distant hosts are scored as well.
    """
    shares = links.join(links.groupBy("kind", "source").agg(F.count("*").alias("n")), ["kind", "source"])
    shares = cut_lineage(shares.select("kind", F.col("source").alias("host"), "target", (keep / F.col("n")).alias("share")))
    first = F.col("seed") * (1 - keep)
    scores = cut_lineage(seeds.select("kind", "host", first.alias("score"), first.alias("moving")))
    while not scores.where(F.col("moving") > F.col("score") * tolerance).isEmpty():
        passed = F.col("moving") * F.col("share")
        moved = (scores.where("moving > 0").join(shares, ["kind", "host"])
                 .select("kind", F.col("target").alias("host"), passed.alias("score"), passed.alias("moving")))
        scores = cut_lineage(scores.withColumn("moving", F.lit(0.0)).unionByName(moved)
                             .groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("moving").alias("moving")))
    return scores.drop("moving")


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html",
          id_col: str = "page_id") -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust) of every page."""
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(id_col), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))

    seeds = (parsed.where("ruled IS NOT NULL")
             .groupBy(F.col("ruled.verdict").alias("kind"), "host").agg(F.count("*").alias("pages")))
    seeds = cut_lineage(seeds)
    total = seeds.groupBy("kind").agg(F.sum("pages").alias("total"))  # two rows at most
    seeds = seeds.join(F.broadcast(total), "kind").withColumn("seed", F.col("pages") / F.col("total"))
    links = cut_lineage(host_links(parsed, "host", "html"))
    both = links.select(F.lit("allow").alias("kind"), "source", "target").union(
        links.select(F.lit("block"), "target", "source"))
    scores = (spread(both, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("score"))).alias("distrust")))

    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust > trust, "block").otherwise("allow")
    return (parsed.drop("html").join(scores, "host", "left")
            .select(id_col, "host", "path", F.col("ruled.rule").alias("rule"),
                    F.coalesce("ruled.verdict", by_host).alias("verdict"),
                    trust.alias("trust"), distrust.alias("distrust")))
