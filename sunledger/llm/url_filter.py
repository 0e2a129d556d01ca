"""Judge pages by URL rules, and hosts without a rule by who links to whom.

Trust flows from hosts that a rule allows along their links; distrust flows
from hosts that a rule blocks back to those that link to them.  Both are
personalised PageRanks over the links between hosts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path, such as ``net/es/``) that fits, else NULL.

    A rule fits its host and every subdomain where the path starts with the
    rule's.  ``rules`` become one expression, so keep them to a few hundred.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(on_host & path.startswith(slash + rule_path), rule).otherwise(found)
    return found


def spread_rank(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank from ``seeds`` (host) over ``edges`` (source, target).

    Returns (host, arrived): the rank that links bring to a host, without what
    it holds as a seed.  A host passes its rank on in equal parts; what a host
    without links holds is not passed on.  Each round moves what the one
    before it brought one link further, until no host gains more than
    ``tolerance`` of what has arrived there.  So every host that links reach is
    found, however many seeds share the rank and however far away they are.
    """
    seeds = stored(seeds.select("host"), "seeds")
    share = (1 - damping) / max(seeds.count(), 1)
    degrees = edges.groupBy("source").agg(F.count("*").alias("links"))
    parts = edges.join(degrees, "source").select("source", "target", (damping / F.col("links")).alias("part"))
    parts = stored(parts, "edges")
    ranks = seeds.select("host", F.lit(share).alias("moving"), F.lit(0.0).alias("arrived"))
    growing = not parts.isEmpty()
    while growing:
        moving = ranks.where("moving > 0").select(F.col("host").alias("source"), "moving")
        passed = parts.join(moving, "source").select(F.col("target").alias("host"), (F.col("moving") * F.col("part")).alias("moving"))
        both = passed.withColumn("arrived", F.col("moving")).union(ranks.select("host", F.lit(0.0), "arrived"))
        ranks = stored(both.groupBy("host").agg(F.sum("moving").alias("moving"), F.sum("arrived").alias("arrived")), "ranks")
        growing = not ranks.where(F.col("moving") > tolerance * F.col("arrived")).isEmpty()
    return ranks.select("host", "arrived")


def judge_pages(pages: DataFrame, rules: dict[str, str], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of ``pages``.

    ``rules`` map a host and path to its verdict; the longest fitting one
    decides.  Without one, a page is blocked if links bring its host more
    distrust than trust; hosts that no link ties to a ruled host are allowed.  A NULL
    url or one without ``://`` has an empty host and path.  Repeated rows are
    judged each, an empty table gives no rows, and other columns are ignored.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    judged = pages.select(
        "page_id", _lower(F.regexp_extract(url, URL_PARTS, 1)).alias("host"),
        F.regexp_extract(url, URL_PARTS, 2).alias("path"), F.col(html_col).alias("html"),
    )
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    judged = judged.withColumn("ruled", verdict)
    hosts = stored(judged.where("host != ''").groupBy("host", "ruled").count(), "hosts")
    linked = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1)), _lower)))
    edges = stored(
        judged.where("host != ''").select(F.col("host").alias("source"), linked.alias("target")).where("source != target").distinct(), "edges"
    )
    trust = spread_rank(edges, hosts.where("ruled = 'allow'").select("host").distinct())
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"))
    distrust = spread_rank(back, hosts.where("ruled = 'block'").select("host").distinct())
    bad = distrust.withColumnRenamed("arrived", "bad").join(trust, "host", "left")
    bad = bad.where("bad > coalesce(arrived, 0)").select("host", F.lit("block").alias("by_links"))
    decided = judged.drop("html").join(bad, "host", "left")
    return decided.select("page_id", "host", "path", "rule", F.coalesce("ruled", "by_links", F.lit("allow")).alias("verdict"))
