"""URL allow and block rules that also reach a page's aliases.

A page's own rule decides first.  A page no rule fits takes the decision of the
pages it is equivalent to: those joined to it by redirects or canonical links,
in any number of steps.  There an explicit allow outweighs every block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.workspace import materialize

CANONICAL = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["']?\s*\d+\s*;\s*url=([^"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str     # also fits every subdomain
    path: str     # without its leading slash; the page's path must start with it

    @property
    def name(self) -> str:
        return f"{self.host}/{self.path}"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path (from its slash on) of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(
        F.regexp_extract(rest, r"(?s)/.*$", 0), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; null if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith("/" + rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def declared_links(pages: DataFrame) -> DataFrame:
    """Edges ``url, target`` from the canonical links and immediate refreshes in ``pages(url, html)``."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    return pages.where("url is not null and html is not null").select(
        "url", F.explode(targets).alias("target")).where("target != ''")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, alias_rule`` for every row of ``pages(page_id, url)``.

    ``links(url, target)`` are redirects and canonical links; either end may be a
    URL outside ``pages``, whose rule counts too.  ``verdict`` is that of the page's
    own ``rule``, else allow if any equivalent URL has an allow rule, else block if
    any has a block rule, else ``default``.  ``alias_rule`` names the rule that
    decided through an alias.  A null URL has no aliases.  Repeated rows repeat.
    """
    groups = materialize(connected_components(links), "aliases")
    host, path = host_and_path(F.col("node"))
    decided = groups.withColumn("hit", matching_rule(host, path, rules)).where("hit is not null").groupBy("component").agg(
        F.min(F.struct("hit.verdict", "hit.rule")).alias("alias"))  # "allow" sorts before "block"
    aliases = groups.join(decided, "component").select(F.col("node").alias("url"), "alias")
    host, path = host_and_path(F.col("url"))
    own = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    own = own.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return own.join(aliases, "url", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "alias.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("own").isNull(), F.col("alias.rule")).alias("alias_rule"))
