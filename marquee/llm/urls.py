"""Judges page addresses by rules and by learned path templates.

A rule names a host and a path prefix, and holds for the host and all its
subdomains; of the rules that fit an address, the longest decides. Addresses
that no rule decides are judged by a tree of path templates. For each host,
paths are read segment by segment. A segment that is a number or identifier, or
one of many rare siblings, becomes a wildcard; so does a segment whose share of
blocked addresses does not differ significantly from that of its siblings. A
template is blocked if the share of blocked addresses among its labelled ones,
smoothed by the same template's share on all hosts, is high enough. What is
known of other hosts never blocks alone: a template without blocked addresses on
its own host is allowed. An address's label is the verdict of its rule; where no
rule fits, it is what the page itself shows: pages with hardly any words, or with
few different ones for their length, count as blocked. Pages without content have
no label. Paths are read to their end; a path that shares its template with no
other one is finished in one step, so long paths cost no extra rounds.

A null address, or one without "://", has an empty host and path and is judged
like others. Repeated rows are each judged; they count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import stored

#: Host, path prefix and verdict of the rules.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: A page with fewer words is poor, and so is one with fewer different words than this times the root of their number.
LEAST_WORDS, DISTINCT_BY_ROOT = 10, 2.0
#: A segment is rare if it has a smaller share of its parent's addresses; siblings are many above this number.
RARE_SHARE, MANY_SIBLINGS = 0.05, 20
#: Standard errors by which a branch must differ from its siblings to stay apart.
DISTINCT_ERRORS = 3.0
#: Weight of the prior, in addresses, and the smoothed share from which a template is blocked.
PRIOR_WEIGHT, BLOCKED_SHARE = 5.0, 0.5

_IDENTIFIER = r"^(?:[0-9._~-]+|[0-9a-fA-F-]{16,}|.*[0-9]{4,}.*)$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark, hash or the end, in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits)


def poor_page(html: Column) -> Column:
    """Whether a page outside its tags has hardly any words or mostly repeats them; null for null."""
    words = F.array_remove(F.split(F.regexp_replace(html, "<[^<>]*>", " "), r"[\x20\x09-\x0D]+"), "")
    distinct = F.size(F.array_distinct(words))
    return (F.size(words) < LEAST_WORDS) | (distinct < DISTINCT_BY_ROOT * F.sqrt(F.size(words)))


def _totals() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]


def _general(segment: Column) -> Column:
    """Whether a child (with its parent's totals as p_...) becomes a wildcard."""
    rare = (F.col("siblings") > MANY_SIBLINGS) & (F.col("n") < RARE_SHARE * F.col("p_n"))
    share = F.col("p_blocked") / F.greatest("p_labelled", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    difference = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - share)
    similar = (F.col("labelled") > 0) & (F.col("siblings") > 1) & (difference <= DISTINCT_ERRORS * error)
    return segment.rlike(_IDENTIFIER) | rare | similar


def path_templates(paths: DataFrame) -> DataFrame:
    """The template of each path.

    `paths` has host, path and the numbers n, labelled and blocked of its
    addresses, one row per host and path; the column template is added.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    named = paths.withColumn("segments", segments).withColumn("template", F.lit(""))
    grown = stored(named.withColumn("growing", F.size("segments") > 0), "path-templates")
    finished, level = grown.where("not growing"), 0
    while not (growing := grown.where("growing")).isEmpty():
        here = growing.withColumn("segment", F.get("segments", F.lit(level)))
        children = here.groupBy("host", "template", "segment").agg(*_totals(), F.count(F.lit(1)).alias("paths"))
        parents = children.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("siblings"),
            (F.sum("paths") == 1).alias("alone"),
            *(F.sum(c).alias(f"p_{c}") for c in ("n", "labelled", "blocked")),
        )
        name = F.when(_general(F.col("segment")), "*").otherwise(F.col("segment"))
        names = children.join(parents, ["host", "template"]).select("host", "template", "segment", "alone", name.alias("name"))
        rest = F.transform(
            F.slice("segments", level + 1, F.size("segments")), lambda s: F.when(s.rlike(_IDENTIFIER), "*").otherwise(s)
        )
        longer = F.when(F.col("alone"), F.array_join(rest, "/")).otherwise(F.col("name"))
        grown = here.join(names, ["host", "template", "segment"]).select(
            *paths.columns,
            "segments",
            F.concat("template", F.lit("/"), longer).alias("template"),
            (~F.col("alone") & (F.size("segments") > level + 1)).alias("growing"),
        )
        grown = stored(grown, "path-templates")
        finished, level = finished.unionByName(grown.where("not growing")), level + 1
    return finished.drop("segments", "growing")


def template_verdicts(paths: DataFrame) -> DataFrame:
    """Template, smoothed share of blocked addresses and verdict for each host and path."""
    templates = path_templates(paths)
    own = templates.groupBy("host", "template").agg(*_totals())
    anywhere = own.groupBy("template").agg(
        (F.sum("blocked") / (F.sum("labelled") + PRIOR_WEIGHT)).alias("prior")
    )
    shares = own.join(anywhere, "template").select(
        "host",
        "template",
        ((F.col("blocked") + PRIOR_WEIGHT * F.col("prior")) / (F.col("labelled") + PRIOR_WEIGHT)).alias("blocked_share"),
        (F.col("blocked") > 0).alias("supported"),
    )
    return templates.join(shares, ["host", "template"]).select(
        "host",
        "path",
        "template",
        "blocked_share",
        F.when(F.col("supported") & (F.col("blocked_share") >= BLOCKED_SHARE), "block").otherwise("allow").alias("learned"),
    )


def url_verdicts(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """The verdict on each page's address.

    Columns: page_id, host, path, rule (the one that decided, or null), verdict
    (allow or block), template and blocked_share (of the learned templates).
    `pages` has page_id, url and html, the page's content.
    """
    url = F.col("url").cast("string")
    read = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.col("html").cast("string"))
    ruled = read.withColumn("decided", rule_for(F.col("host"), F.col("path"), rules))
    label = F.coalesce(F.col("decided.verdict") == "block", poor_page(F.col("html")))
    paths = (
        ruled.select("host", "path", label.alias("label"))
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("n"), F.count("label").alias("labelled"), F.count_if("label").alias("blocked"))
    )
    return ruled.join(template_verdicts(paths), ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        "decided.rule",
        F.coalesce("decided.verdict", "learned").alias("verdict"),
        "template",
        "blocked_share",
    )
