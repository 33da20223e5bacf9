"""URL verdicts from host and path rules, and from path templates for the rest.

URLs that a rule fits are labelled by it.  All URLs form a tree of their path
segments, and one that begins with site and host, where segments that vary
freely are wildcards.  A branch whose share of blocked labels doesn't differ
from its parent's merges into it; otherwise it has a share of its own, smoothed
towards the parent's.  Branches with labels of both kinds go on to the next
segment, however deep; in the others there is nothing left to tell apart.  A URL
is blocked when the share of its deepest branch is high.  Everything is
DataFrame operations; the statistics have one row per branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import saved

BLOCKED_SHARE = 0.8    # templates with at least this smoothed share of blocked labels are rejected
SMOOTHING = 5.0        # labels that the parent's share counts for
DIFFERENT = 2.0        # standard errors by which a branch must differ to stand alone
VARIETY = 20           # a branch with more children than this, mostly rare, has a wildcard below it

Rule = tuple[str, str]  # verdict (allow or block), and host and path together, like "example.org/es/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for null or without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: (len(r[1]), r)):  # the last one asked is the longest
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _with_wildcards(rows: DataFrame) -> DataFrame:
    """Replace ``child``, the next segment, by ``*`` below branches where it varies freely."""
    children = rows.groupBy("branch", "child").agg(F.sum("n").alias("n"))
    varied = (children.groupBy("branch").agg(F.count("*").alias("kinds"), F.sum("n").alias("all"))
              .where((F.col("kinds") > VARIETY) & (F.col("kinds") * 2 > F.col("all")))
              .select("branch", F.lit(True).alias("varied")))
    return (rows.join(varied, "branch", "left")
            .withColumn("child", F.when(F.col("varied"), "*").otherwise(F.col("child"))).drop("varied"))


def _descend(urls: DataFrame, steps: Column, fixed: int = 0) -> DataFrame:
    """Follow the tree of ``steps`` from each URL's ``share`` to the share of its deepest branch.

    The first ``fixed`` steps are never wildcards.  Each round takes one step
    with the URLs of branches that have labels of both kinds.
    """
    rows = urls.withColumns({"steps": steps, "branch": F.lit("")})
    done, level = [], 0
    while True:
        longer = F.size("steps") > level
        done.append(rows.where(~longer))
        rows = rows.where(longer).withColumn("child", F.get("steps", F.lit(level)))
        if level >= fixed:
            rows = _with_wildcards(rows)
        # A branch is named by a hash of its steps, so names stay short however deep it is.
        rows = saved(rows.withColumn("branch", F.sha2(F.concat_ws("/", "branch", "child"), 256)).drop("child"), "branches")
        own = saved(rows.groupBy("branch").agg(F.sum("labelled").alias("seen"), F.sum("blocked").alias("bad")), "shares")
        share, seen = F.col("share"), F.col("seen")
        gap = F.abs(F.col("bad") - seen * share)
        differs = gap > DIFFERENT * F.sqrt(seen * share * (1 - share)) + 0.5
        smoothed = (F.col("bad") + SMOOTHING * share) / (seen + SMOOTHING)
        told = rows.join(own, "branch").withColumn("share", F.when(differs, smoothed).otherwise(share))
        mixed = (F.col("bad") > 0) & (F.col("bad") < seen)
        level += 1
        # Sites and hosts may speak for labels below them, so those steps are always taken.
        go_on = mixed if level >= fixed else F.lit(True)
        done.append(told.where(~go_on).drop("seen", "bad"))
        rows = told.where(go_on).drop("seen", "bad")
        if own.where(go_on).isEmpty():
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(*urls.columns)


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict; existing columns of these names are replaced.

    The verdict is the rule's, or else the template tree's, in which a run of
    digits counts as one sign.  Rows repeat as in the input; a null URL has an
    empty host and path like any without a scheme.
    """
    host, path = host_and_path(F.col(url))
    added = ("host", "path", "rule", "verdict")
    own = [c for c in pages.columns if c.lower() not in added]
    named = pages.select(F.struct(*own).alias("row"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    named = named.withColumns({"rule": rule, "verdict": verdict, "template": F.regexp_replace("path", "[0-9]+", "#")})
    urls = (named.groupBy("host", "template")
            .agg(F.count("*").alias("n"), F.count("verdict").alias("labelled"),
                 F.count_if(F.col("verdict") == "block").alias("blocked")))
    total = urls.agg(F.coalesce((F.sum("blocked") + 0.5) / (F.sum("labelled") + 1), F.lit(0.0)).alias("share"))
    segments = F.slice(F.split("template", "/"), 2, 1 << 20)
    # Paths alone, whatever the host, speak for hosts without labels.
    shares = _descend(urls.crossJoin(F.broadcast(total)), segments)  # one row
    site = F.array(F.substring_index("host", ".", -2), F.col("host"))
    shares = saved(_descend(shares, F.concat(site, segments), fixed=2).select("host", "template", "share"), "url-shares")
    learnt = F.when(F.col("share") >= BLOCKED_SHARE, "block").otherwise("allow")
    return (named.join(shares, ["host", "template"], "left")
            .select("row.*", "host", "path", "rule", F.coalesce("verdict", learnt).alias("verdict")))
