"""Allow and block decisions for web pages from rules and the link graph between hosts.

Pages that no rule fits get the verdict of their host: trust flows from hosts
with allowed pages along links, and distrust flows from hosts with blocked pages
back to those that link to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.tables import load_table

# Possessive, and never past the next "<", so that no text is scanned twice.
LINKS = r"""(?i)<[^<>]*?\b(?:href|src)\s*+=\s*+["']?+\s*+(?:[a-z][a-z0-9+.-]*+:)?+//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: -len(r.name))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _spread(edges: DataFrame, seeds: DataFrame, source: str, target: str, rounds: int, keep: float) -> DataFrame:
    """Personalised PageRank: (host, score) after ``rounds`` steps from weighted seeds."""
    out = edges.groupBy(F.col(source).alias("host")).agg(F.sum("links").alias("all_links"))
    shares = edges.join(out, edges[source] == out["host"]).select(
        F.col(source).alias("host"), F.col(target).alias("to"), (F.col("links") / F.col("all_links")).alias("share")).checkpoint()
    start = seeds.select("host", (F.col("weight") * (1 - keep)).alias("score"))
    score = seeds.select("host", F.col("weight").alias("score"))
    if shares.isEmpty():
        return score
    for _ in range(rounds):
        moved = shares.join(score, "host").select(F.col("to").alias("host"), (F.col("share") * F.col("score") * keep).alias("score"))
        score = start.unionByName(moved).groupBy("host").agg(F.sum("score").alias("score")).checkpoint()
    return score


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, rounds: int = 10, keep: float = 0.85,
                threshold: float = 1.0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust) of every page.

    The host is what stands between the first ``://`` and the next ``/``,
    ``?`` or ``#``, with A-Z in lower case; the path runs on to ``?`` or ``#``.
    Both are empty for a url that is null or has no ``://``.  The longest
    fitting rule decides.  Other pages follow their host: it is blocked where
    its distrust exceeds ``threshold`` times its trust, else allowed, also when
    nothing is known of it.  Each seed weighs its share of all allowed or
    blocked pages.  Repeated pages stay; other columns are left out.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parts = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    located = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"),
                           lower_ascii(F.regexp_extract(url, parts, 1)).alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    judged = located.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    counted = judged.where("host != ''").groupBy("host").agg(*(
        F.count_if(F.col("fit.verdict") == v).alias(v) for v in ("allow", "block"))).checkpoint()
    total = counted.agg(F.sum("allow"), F.sum("block")).first()
    edges = located.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINKS), F.lit(1))).alias("dst")) \
        .select("src", lower_ascii(F.col("dst")).alias("dst")).where("src != dst and src != ''") \
        .groupBy("src", "dst").agg(F.count("*").alias("links")).checkpoint()
    seeds = [counted.where(F.col(v) > 0).select("host", (F.col(v) / F.lit(n or 1)).alias("weight"))
             for v, n in zip(("allow", "block"), total, strict=True)]
    trust = _spread(edges, seeds[0], "src", "dst", rounds, keep).withColumnRenamed("score", "trust")
    distrust = _spread(edges, seeds[1], "dst", "src", rounds, keep).withColumnRenamed("score", "distrust")
    hosts = reduce(lambda a, b: a.join(b, "host", "full"), [trust, distrust])
    zero = F.lit(0.0)
    return judged.drop("html").join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(
            F.coalesce("distrust", zero) > F.coalesce("trust", zero) * threshold, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", zero).alias("trust"), F.coalesce("distrust", zero).alias("distrust"))


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict."""
    return judge_pages(load_table(spark, base_dir, "pages"))
