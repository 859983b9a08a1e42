"""URL rules, and verdicts for hosts without one from the links between hosts.

A rule such as `example.com/en/` fits a host, its subdomains and all paths that start alike;
the longest fitting rule decides. Other pages follow their host. Hosts start with the shares of
their pages that rules allow and block. Trust follows links from trusted hosts (personalised
PageRank); distrust runs against them, to hosts that link to blocked ones. Everything is
DataFrame code over host pairs, so its cost grows with the links, not with their squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell import session

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
#: Rounds of propagation at most, and the largest change that ends it earlier.
ROUNDS, TOLERANCE = 50, 1e-4
#: Distrust from which a host is blocked; 1 is a host that rules block entirely.
BLOCK_FROM = 0.5
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does."""
    found = []
    for rule, verdict in rules.items():
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        entry = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found.append(F.when(fits, entry))
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    return F.greatest(none, none, *found)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and n, from `host` and `html` of pages."""
    targets = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = targets.withColumn("target", _lower(F.col("target"))).where("source != '' and source != target")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def propagated(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host (host, kind, rank) from seeds of the same columns.

    In each round a host hands DAMPING of its trust to the hosts it links to, split by its links,
    and takes on DAMPING of their distrust in the same shares. A seed alone keeps its rank.
    """
    session.checkpoint_root(seeds.sparkSession)
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = links.join(totals, "source").withColumn("share", DAMPING * F.col("n") / F.col("total"))
    forward = shares.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "share")
    backward = shares.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"), "share")
    steps = forward.unionByName(backward).checkpoint()
    seeds = seeds.where("rank > 0").checkpoint()
    ranks = seeds
    for _ in range(0 if steps.isEmpty() else ROUNDS):
        passed = ranks.join(steps, ["kind", "host"]).select(F.col("target").alias("host"), "kind", (F.col("rank") * F.col("share")).alias("rank"))
        new = seeds.unionByName(passed).groupBy("host", "kind").agg(F.sum("rank").alias("rank"))
        old = ranks.select("host", "kind", F.col("rank").alias("before"))
        ranks = new.join(old, ["host", "kind"], "left").checkpoint()
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0))))).first()[0]
        ranks = ranks.drop("before")
        if not change or change < TOLERANCE:
            break
    return ranks


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Judge every page: page_id, host, path, rule (null if none fits) and verdict (allow or block).

    `rules` maps `host/path` to a verdict. Without a rule a page is blocked if the distrust of its
    host reaches BLOCK_FROM and exceeds its trust. A null URL, or one without `://`, has an empty
    host and path, which only rules for it could block. Null html has no links; repeated rows are
    judged alike.
    """
    host = _lower(url_part(F.col(url), 1))
    known = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), url_part(F.col(url), 2).alias("path"), F.col(html).alias("html"))
    ruled = known.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))

    seeds = (
        ruled.where("host != ''")
        .groupBy("host")
        .agg(F.create_map(F.lit("trust"), share(ALLOW), F.lit("distrust"), share(BLOCK)).alias("shares"))
        .select("host", F.explode("shares").alias("kind", "rank"))
    )
    ranks = propagated(seeds, host_links(known))

    def rank(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))

    blocked = ranks.groupBy("host").agg(rank("trust").alias("trust"), rank("distrust").alias("distrust"))
    blocked = blocked.where((F.col("distrust") >= BLOCK_FROM) & (F.col("distrust") > F.col("trust")))
    by_host = blocked.select("host", F.lit(BLOCK).alias("of_host"))
    verdict = F.coalesce("found.verdict", "of_host", F.lit(ALLOW)).alias("verdict")
    return ruled.drop("html").join(by_host, "host", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict)
