"""URL filtering by path templates.

Rules of host and path decide the urls that they fit.  They also label them, and those labels judge the rest:

1. For each host the paths form a tree.  A segment with too few of its parent's urls is a wildcard, so
   ``/en/48213.html`` becomes ``/en/*``.  The tree grows until no branch has enough urls to name another segment.
2. Branches under one parent whose blocked shares don't differ beyond chance are merged.
3. A branch is blocked if its blocked share is high.  The share is smoothed by that of the same template on all
   hosts, where each host counts once; so hosts without labels are judged by what is known of others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.storage import stored
from pricelake.session import new_run_dir


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z in lower case; empty without one."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path with its first slash, without query and fragment."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null.  Hosts fit with their subdomains, paths by their start."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        own = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(own & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _with_templates(paths: DataFrame, folder: str, least_share: float, least_urls: int) -> DataFrame:
    """``paths`` (host, parts, n, ...) with the ``template`` of every path.

    Each level of the tree names its frequent segments.  A path is finished when it ends, or when all
    branches are too small to name anything more; what is left of it is then wildcards.
    """
    finished, level = [], 0
    growing = paths.withColumn("template", F.lit(""))
    while True:
        at = growing.withColumn("part", F.get("parts", F.lit(level)))
        parents = at.groupBy("host", "template").agg(F.sum("n").alias("all"))
        children = at.where("part is not null").groupBy("host", "template", "part").agg(F.sum("n").alias("own"))
        named = (
            children.join(parents, ["host", "template"])
            .where((F.col("own") >= least_urls) & (F.col("own") >= least_share * F.col("all")))
            .select("host", "template", "part", F.lit(True).alias("named"))
        )
        step = F.when(F.col("part").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.when(F.col("named"), F.col("part")).otherwise("*")))
        deeper = at.join(named, ["host", "template", "part"], "left").withColumn("template", F.concat("template", step))
        reached = stored(deeper.drop("part", "named"), f"{folder}/level-{level}")
        level += 1
        growing = reached.where(F.size("parts") > level)
        finished.append(reached.where(F.size("parts") <= level))
        if growing.groupBy("host", "template").agg(F.sum("n").alias("all")).where(F.col("all") >= least_urls).isEmpty():
            rest = F.expr(f"repeat('/*', size(parts) - {level})")
            return reduce(DataFrame.unionByName, finished, growing.withColumn("template", F.concat("template", rest)))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
    least_share: float = 0.02, least_urls: int = 5, smoothing: float = 5.0, blocked_share: float = 0.8,
) -> DataFrame:
    """One row per row of ``pages``: ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``blocked_share``.

    ``rules`` maps rules to ``allow`` or ``block``.  Null urls and urls without ``://`` have an empty host and path
    and are judged like others.  Repeated rows are kept, and an empty table gives an empty one.  Urls of any length and
    depth count whole.  Only ``key`` and ``url`` are read.  Templates without labelled urls on any host get the overall
    share, at most one half, which never blocks by itself.
    """
    folder = new_run_dir(pages.sparkSession, "url-templates")
    blocks = [r for r, verdict in rules.items() if verdict == "block"]
    parsed = pages.select(pages[key].alias("id"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = (
        ruled.select("host", parts.alias("parts"), "rule").groupBy("host", "parts")
        .agg(F.count("*").alias("n"), F.count("rule").alias("labelled"), F.count(F.when(F.col("rule").isin(blocks), 1)).alias("blocked"))
        .withColumn("template", F.lit(""))
    )
    counted = _with_templates(paths, folder, least_share, least_urls)

    parent = F.regexp_replace("template", "/[^/]*((?:/[*])*)$", "$1")  # the last named segment goes
    branches = counted.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")).withColumn("parent", parent)
    pooled = branches.groupBy("host", "parent").agg(F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("share"))
    chance = 1.96 * F.sqrt(F.col("labelled") * F.col("share") * (1 - F.col("share"))) + 0.5
    alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") - F.col("labelled") * F.col("share")) <= chance)
    merged = branches.join(pooled, ["host", "parent"]).withColumn("branch", F.when(alike, F.concat("parent", F.lit("/~"))).otherwise(F.col("template")))
    overall = ruled.agg(F.count(F.when(F.col("rule").isin(blocks), 1)).alias("b"), F.count("rule").alias("l")).select(
        F.coalesce(F.try_divide("b", "l"), F.lit(0.0))
    )
    telling = (F.col("labelled") > 0) & F.col("template").rlike("[^/*]")  # wildcards alone say nothing of other hosts
    similar = branches.where(telling).groupBy("template").agg(F.count("*").alias("hosts"), F.sum(F.col("blocked") / F.col("labelled")).alias("against"))
    least_known = F.least(overall.scalar(), F.lit(0.5))
    expected = (F.coalesce("against", F.lit(0.0)) + smoothing * least_known) / (F.coalesce("hosts", F.lit(0)) + smoothing)
    judged = (
        merged.join(similar, "template", "left").groupBy("host", "branch")
        .agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b"), F.avg(expected).alias("expected"))
        .withColumn("blocked_share", (F.col("b") + smoothing * F.col("expected")) / (F.col("l") + smoothing))
    )
    by_template = merged.select("host", "template", "branch").join(judged, ["host", "branch"]).select("host", "template", "blocked_share")
    by_path = counted.select("host", "parts", "template").join(by_template, ["host", "template"])
    decided = F.when(F.col("rule").isin(blocks) | F.col("rule").isNull() & (F.col("blocked_share") >= blocked_share), "block").otherwise("allow")
    return (
        ruled.withColumn("parts", parts).join(by_path, ["host", "parts"], "left")
        .select(F.col("id").alias(key), "host", "path", "rule", decided.alias("verdict"), "template", "blocked_share")
    )
