"""Allows or blocks web pages: by rules on their addresses, else by the company their hosts keep.

Trust spreads along links from hosts whose pages the rules allow, as a personalised PageRank walk set
against one that starts from every page alike. Distrust is the share of blocked pages among those that a
host's links lead to, however many pages the host has itself and however many others link there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import checkpointed, join_dimension
from feedwright.llm.text import ascii_lower, whole_text

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty for null and for texts without ``://``."""
    url = whole_text(url)
    return ascii_lower(F.regexp_extract(url, _ADDRESS, 1)), F.regexp_extract(url, _ADDRESS, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's. Meant for up to a few
    hundred rules. Rules of equal length are tried in alphabetical order.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rule_path = rule.partition("/")
        fits = (host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
        found = F.when(fits & F.startswith(path, F.lit(f"/{rule_path}")), F.lit(rule)).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target``, ``links`` between different hosts.

    Absolute links in ``html`` count once each. Besides, every host and its parent domain (down to two
    labels) count as linked both ways by each page of the host, as one owner runs both.
    """
    targets = F.regexp_extract_all(whole_text(F.col("html")), F.lit(_LINKED_HOST), F.lit(1))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).withColumn(
        "target", F.regexp_replace(ascii_lower(F.col("target")), r"^.*@|:\d*$", "")
    )
    labels = F.split("host", r"\.")
    ups = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 2, F.lit(1))),
        lambda i: F.struct(
            F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("source"),
            F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("target"),
        ),
    )
    parents = (
        pages.groupBy("host").agg(F.count(F.lit(1)).alias("links")).where(F.size(labels) > 2)
        .select(F.explode(ups).alias("up"), "links").select("up.*", "links")
    )
    return (
        links.withColumn("links", F.lit(1).cast("long"))
        .unionByName(parents)
        .unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target"), "links"))
        .where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target")
        .agg(F.sum("links").alias("links"))
    )


def host_scores(pages: DataFrame, steps: int = 12, follow: float = 0.85) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, both from 0 to 1.

    ``pages`` has ``host``, ``html`` and ``rule_verdict`` (allow, block or null). ``trust`` is the share of a
    random walk's visits to the host that began at allowed pages. ``distrust`` is the share of blocked pages
    in what walks from the host find. Pages without a rule count as harmless finds only on hosts that link to
    no other domain: elsewhere the links tell more, and a farm's own pages would hide where it points. Linked
    hosts without pages are harmless finds too. The walks take ``steps`` steps, each along a link with
    probability ``follow``.
    """
    edges = checkpointed(host_edges(pages))
    forward = edges.join(edges.groupBy("source").agg(F.sum("links").alias("all")), "source").select(
        F.col("source").alias("from"), F.col("target").alias("to"), (F.col("links") / F.col("all")).alias("ahead"), F.lit(0.0).alias("back")
    )
    # What a target has found goes back to its sources, weighted by how many of the source's links lead there.
    backward = forward.select(F.col("to").alias("from"), F.col("from").alias("to"), F.lit(0.0).alias("ahead"), F.col("ahead").alias("back"))
    moves = checkpointed(forward.unionByName(backward).groupBy("from", "to").agg(F.sum("ahead").alias("ahead"), F.sum("back").alias("back")))
    verdict = F.col("rule_verdict")
    hosts = pages.groupBy("host").agg(
        F.count(F.when(verdict == "allow", 1)).cast("double").alias("trust"),
        F.avg(F.when(verdict == "block", 1.0).otherwise(0.0)).alias("distrust"),
        F.count(F.lit(1)).cast("double").alias("ahead"),
        F.avg(F.when(verdict.isNotNull(), 1.0).otherwise(0.0)).alias("ruled"),
    )
    outside = F.substring_index("source", ".", -2) != F.substring_index("target", ".", -2)
    linked = (
        edges.select(outside.alias("outside"), F.posexplode(F.array("source", "target")).alias("end", "host"))
        .groupBy("host").agg(F.max(F.when(F.col("end") == 0, F.col("outside"))).alias("outside"))
    )
    known = hosts.join(linked, "host", "full")
    # A host that is only the parent of others has no pages and finds what they find.
    led_on = F.col("outside") | (F.col("ruled").isNull() & F.col("outside").isNotNull())
    starts = checkpointed(
        known.select(
            "host",
            *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust", "ahead")),
            F.when(led_on, F.coalesce("ruled", F.lit(0.0))).otherwise(1.0).alias("back"),
        )
    )
    walks = {"trust": "ahead", "distrust": "back", "ahead": "ahead", "back": "back"}
    ranks = starts
    for step in range(1, steps + 1):
        moved = ranks.join(moves.withColumnsRenamed({"ahead": "_ahead", "back": "_back"}), F.col("host") == F.col("from")).select(
            F.col("to").alias("host"), *((follow * F.col(walk) * F.col(f"_{way}")).alias(walk) for walk, way in walks.items())
        )
        ranks = starts.unionByName(moved).groupBy("host").agg(*(F.sum(walk).alias(walk) for walk in walks))
        if step % 4 == 0:
            ranks = checkpointed(ranks)
    return ranks.select(
        "host",
        F.coalesce(F.try_divide("trust", "ahead"), F.lit(0.0)).alias("trust"),
        F.coalesce(F.try_divide("distrust", "back"), F.lit(0.0)).alias("distrust"),
    )


def filter_urls(pages: DataFrame, rules: dict[str, str], limit: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's scores for each page.

    The longest fitting rule decides. Other pages are blocked where their host's distrust is at least
    ``limit`` and above its trust, and else allowed. Pages with a null or unreadable address have an
    empty host, which takes no part in the graph. Repeated rows get a row each.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    placed = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, said in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(said)).otherwise(by_rule)
    placed = placed.withColumn("rule_verdict", by_rule)
    judged = join_dimension(placed.drop("html"), host_scores(placed), ["host"], spread="page_id")
    distrusted = (F.col("distrust") >= limit) & (F.col("distrust") > F.col("trust"))
    return judged.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("rule_verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )
