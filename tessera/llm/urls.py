"""Judge urls by host and path rules, and hosts without one by trust that flows over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import lower_ascii, written

#: Steps of the propagation between two written tables.
STEPS = 4


def host_and_path(url) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host, path, rules: dict[str, str]):
    """The longest rule (``host/path``) whose host or subdomain and path prefix fit; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        fits.append(F.when(((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + of_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct ``source, target`` pairs of hosts: a page of the one names the other, which has pages too."""
    name = r"(?<![A-Za-z0-9.-])[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    host, _ = host_and_path(F.col("url"))
    named = pages.select(host.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(name), F.lit(0)))).alias("target"))
    links = named.select("source", lower_ascii(F.col("target")).alias("target")).filter("source != target AND source != ''").distinct()
    hosts = pages.select(host.alias("target")).distinct()
    return links.join(hosts, "target").select("source", "target")


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of trust along links, and of distrust against them.

    ``seeds`` holds ``host, trust, distrust``, the shares at which the walks start again. A host passes its
    trust on in equal parts to the hosts it links to, and its distrust to those that link to it. Ends when a
    step moves at most ``tolerance`` of all weight. Returns ``host, trust, distrust``; a host without links
    has what it was seeded with. ``trust_in`` and ``distrust_in`` are the parts that arrived over links,
    ``trust_faded_in`` and ``distrust_faded_in`` the same damped once more for every link on the way.
    """
    flows = ("trust", "distrust", "trust_faded", "distrust_faded")
    parts = (*flows, *(f"{c}_in" for c in flows))
    start = written(seeds.select("host", *[F.col(c.removesuffix("_faded")).alias(c) for c in flows]), "seeds")
    out = links.groupBy("source").agg(F.count("*").alias("outward"))
    into = links.groupBy("target").agg(F.count("*").alias("inward"))
    edges = written(links.join(out, "source").join(into, "target"), "edges")
    passed = lambda c, among: [(F.col(c) / F.col(among) * damping).alias(c), (F.col(f"{c}_faded") / F.col(among) * damping**2).alias(f"{c}_faded")]
    score = start
    while True:
        last = score
        for _ in range(STEPS):
            last = score
            down = edges.join(score, edges.source == score.host).select(F.col("target").alias("host"), *passed("trust", "outward"))
            up = edges.join(score, edges.target == score.host).select(F.col("source").alias("host"), *passed("distrust", "inward"))
            walked = down.unionByName(up, allowMissingColumns=True).select("host", *flows, *[F.col(c).alias(f"{c}_in") for c in flows])
            again = start.select("host", *[(F.col(c) * (1 - damping)).alias(c) for c in flows])
            score = walked.unionByName(again, allowMissingColumns=True).groupBy("host").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in parts])
        both = written(score.join(last.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d")), "host"), "trust")
        score = both.select("host", *parts)
        moved, held = both.agg(F.sum(F.abs(F.col("trust") - F.col("t")) + F.abs(F.col("distrust") - F.col("d"))), F.sum(F.col("trust") + F.col("distrust"))).first()
        if (moved or 0) <= tolerance * (held or 0):
            return score.select("host", *[(F.col(c) / (1 - damping)).alias(c) for c in parts])


def judge(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and ``distrust`` (of the host, net of trust) of every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest one that fits a url decides. Pages
    without a rule go by their host: hosts seed trust with the share of their pages that a rule allows and
    distrust with the share that one blocks, and both flow over the links between hosts. The share of a host's
    pages without a rule counts as distrusted or trusted by which of the two prevails among what arrives there,
    fading with distance; how many hosts share it does not matter. A host is blocked if its distrust exceeds
    its trust by more than ``threshold``.
    """
    host, path = host_and_path(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("ruled", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    share = lambda v: F.avg(F.coalesce((F.col("ruled") == v).cast("double"), F.lit(0.0)))
    seeds = judged.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = written(seeds, "shares")
    arrived = F.col("trust_in") + F.col("distrust_in")
    lean = F.when(arrived > 0, (F.col("distrust_faded_in") - F.col("trust_faded_in")) / arrived).otherwise(0.0)
    flow = propagate(seeds, host_links(pages)).select("host", lean.alias("lean")).join(seeds, "host")
    flow = flow.select("host", (F.col("distrust") - F.col("trust") + (1 - F.col("trust") - F.col("distrust")) * F.col("lean")).alias("distrust"))
    by_host = F.when(F.col("distrust") > threshold, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(flow, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "distrust")
