"""URL filtering by rules and by a tree of path templates learned from them.

Rules decide the pages they fit. Those pages are the labelled examples for all
others: per host, a tree over the path's segments keeps a segment as it is only
where it has enough pages to tell and they are labelled unlike those of its
siblings; tiny branches and those that don't differ become one wildcard. A page is
blocked if its template's labelled pages are nearly all blocked, counted with
some neutral ones so that a few examples prove nothing.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.llm.storage import Workspace


@dataclass(frozen=True)
class TreeSettings:
    """How the tree generalises and when a template is rejected."""

    depth: int = 3              # segments that have their own level; the rest of a path is one more
    least_pages: int = 20       # for a segment to stay as it is, however many its siblings have
    deviations: float = 3.0     # between a branch and its siblings, to tell them apart
    neutral: float = 10.0       # pages, half of them blocked, added to each template
    blocked_share: float = 0.9  # above which a template is rejected


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is a verdict and a text such as ``example.com/de/``: a host, which
    stands for its subdomains too, and the start of a path.
    """
    rule = verdict = None
    for outcome, text in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = text.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{domain}")) & path.startswith(slash + rest)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, outcome) if verdict is None else verdict.when(fits, outcome)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def _differs(part: Column, whole: Column, n: Column, total: Column, deviations: float) -> Column:
    """Whether ``part`` of ``n`` is another share than that of the pages beside them."""
    others = total - n
    share, rest = part / n, (whole - part) / others
    pooled = whole / total
    return F.when(others > 0, F.abs(share - rest) > deviations * F.sqrt(
        pooled * (1 - pooled) * (1 / n + 1 / others))).otherwise(False)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], *, id_column: str = "page_id",
                url_column: str = "url", settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The verdict on every page's URL.

    Returns a row per row of ``pages``: the id column, ``host``, ``path``,
    ``rule``, ``verdict`` (``allow`` or ``block``) and ``template``. URLs that
    are null or lack ``://`` have an empty host and path and are judged like
    others of their kind.
    """
    work = Workspace(pages.sparkSession, "urls")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select(
        "id", host.alias("host"), path.alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", settings.depth + 1)
    placed = work.save(rows.withColumns({
        "rule": rule, "ruled": ruled, "segments": segments, "template": F.col("host")}))
    for level in range(settings.depth + 1):
        segment = F.get("segments", F.lit(level))
        own = [F.count("*").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked"),
               F.count_if(F.col("ruled") == "allow").alias("allowed")]
        branches = placed.where(segment.isNotNull()).groupBy("template", segment.alias("segment")).agg(*own)
        parents = branches.groupBy("template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("n", "blocked", "allowed")))
        unlike = [_differs(F.col(c), F.col(f"all_{c}"), F.col("n"), F.col("all_n"), settings.deviations)
                  for c in ("blocked", "allowed")]
        stays = (branches.join(parents, "template")
                 .where((F.col("n") >= settings.least_pages) & (unlike[0] | unlike[1]))
                 .select(F.col("template").alias("parent"), F.col("segment").alias("literal")))
        joined = placed.join(stays, (placed.template == stays.parent) & (segment == stays.literal), "left")
        step = F.when(segment.isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("literal", F.lit("*"))))
        after = work.save(joined.withColumn("template", F.concat("template", step)).drop("parent", "literal"))
        work.drop(placed)
        placed = after
    blocked, labelled = F.count_if(F.col("ruled") == "block"), F.count("ruled")
    purity = (blocked + settings.neutral / 2) / (labelled + settings.neutral)
    rejected = (placed.groupBy("template").agg(purity.alias("purity"))
                .where(F.col("purity") > settings.blocked_share).select(F.col("template").alias("rejected")))
    learned = F.when(F.col("rejected").isNotNull(), "block").otherwise("allow")
    return placed.join(rejected, placed.template == rejected.rejected, "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template")
