"""URL filtering by rules and by path templates learned from the rules' verdicts.

Explicit rules decide the URLs they cover. For the others, each host's paths are generalised
into templates: where a branch goes on with many different segments, these become a wildcard.
Templates form a tree, from all URLs through a path shape and a host to a host's own branches, and every
node counts the URLs that a rule has allowed or blocked. Everything here is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.shared import ascii_lower, stored

#: Verdict, host and path start. A rule covers its host and all subdomains; the longest wins.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Host (and port, if any) after the first ``://``, A-Z lower-cased; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; may be empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=None) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that covers a URL, or nulls.

    The list of rules is a parameter of the job and becomes one expression. Of equally long
    rules a block goes first.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for word, rule_host, rule_path in sorted(rules or RULES, key=lambda r: (len(r[1] + r[2]), r[0] == "block")):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(word)).otherwise(verdict)
    return text, verdict


def with_branches(urls: DataFrame, depth: int, min_kinds: int = 10, min_share: float = 0.1) -> DataFrame:
    """``urls`` (with ``host`` and ``segments``) and ``branch_path``: the first ``depth`` segments,
    with ``*`` where a branch of the host varies.

    The tree is built from the top. A branch varies if its URLs go on with at least
    ``min_kinds`` different segments, and with at least ``min_share`` different ones per URL."""
    tree = urls.withColumn("branch_path", F.lit(""))
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        kinds = tree.where(segment.isNotNull()).groupBy("host", "branch_path", segment.alias("segment"))
        spread = kinds.agg(F.count("*").alias("n")).groupBy("host", "branch_path")
        spread = spread.agg(F.count("*").alias("kinds"), F.sum("n").alias("n"))
        varied = spread.where((F.col("kinds") >= min_kinds) & (F.col("kinds") >= min_share * F.col("n")))
        varied = stored(varied.select("host", "branch_path", F.lit("*").alias("any")), "variable-branches")
        longer = F.concat("branch_path", F.lit("/"), F.coalesce("any", segment))
        tree = tree.join(varied, ["host", "branch_path"], "left")
        tree = tree.withColumn("branch_path", F.coalesce(F.when(segment.isNotNull(), longer), "branch_path")).drop("any")
    return tree


def blocked_share(nodes: Column, prior_weight: float = 10.0, z: float = 1.96) -> Column:
    """Estimated share of blocked URLs at the end of a chain of nodes, from the root down.

    A branch that does not differ significantly from its parent merges with it and keeps its
    estimate. Otherwise its own share is smoothed with the parent's.
    """

    def descend(parent: Column, node: Column) -> Column:
        expected = node["n"] * parent
        unlike = F.abs(node["blocked"] - expected) > z * F.sqrt(expected * (1 - parent)) + 0.5
        smooth = (node["blocked"] + prior_weight * parent) / (node["n"] + prior_weight)
        return F.when(unlike & (node["n"] > 0), smooth).otherwise(parent)

    return F.aggregate(F.array_sort(nodes), F.lit(0.5).cast("double"), descend)


def judge_urls(pages: DataFrame, rules=None, depth: int = 3, max_blocked: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share``.

    Segments beyond ``depth`` share one wildcard. A template is blocked if its estimated share
    of blocked URLs exceeds ``max_blocked``. Null URLs and URLs without ``://`` have an empty
    host and path and are judged like any other; repeated rows get the same verdict.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumns({"rule": rule, "ruled": verdict, "segments": segments})
    first = F.coalesce(F.get(F.split("branch_path", "/"), F.lit(1)), F.lit(""))
    shape = F.concat(
        F.when(F.col("branch_path") == "", "/").otherwise(F.col("branch_path")),
        F.when(F.size("segments") > depth, "/**").otherwise(""),
    )
    urls = with_branches(urls, depth).select(
        "page_id", "host", "path", "rule", "ruled", first.alias("branch"), shape.alias("template")
    )
    urls = stored(urls, "url-templates")
    blocked = F.sum((F.col("ruled") == "block").cast("bigint"))
    leaves = stored(
        urls.groupBy("host", "branch", "template").agg(
            F.count("ruled").alias("n"), F.coalesce(blocked, F.lit(0)).alias("blocked")
        ), "template-counts")
    levels = [["branch"], ["host"], ["host", "branch"], ["host", "branch", "template"]]
    every = leaves.agg(F.sum("n"), F.sum("blocked")).first()
    root = [F.lit(x or 0).cast("bigint").alias(name) for x, name in zip(every, ("n", "blocked"), strict=True)]
    chain = leaves.select("host", "branch", "template", F.struct(F.lit(0).alias("level"), *root).alias("node0"))
    for level, keys in enumerate(levels, 1):
        sums = leaves.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        node = F.struct(F.lit(level).alias("level"), "n", "blocked").alias(f"node{level}")
        sums = stored(sums.select(*keys, node), "template-tree")
        chain = chain.join(sums, keys)
    share = blocked_share(F.array(*[F.col(f"node{k}") for k in range(len(levels) + 1)]))
    judged = stored(chain.select("host", "branch", "template", share.alias("blocked_share")), "judged-templates")
    own = F.when(F.col("blocked_share") > max_blocked, "block").otherwise("allow")
    return urls.join(judged, ["host", "branch", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "template", "blocked_share"
    )
