"""URL filter: explicit rules first, then path templates learned per host.

A rule names a host with its subdomains and the start of a path; the longest
rule that fits decides.  URLs no rule covers are judged by a tree of path
templates per host.  Segments that vary (with digits, or of very many kinds) become
wildcards.  A branch whose labelled pages are bad about as often as its parent's is
merged with it; one that differs clearly keeps its own counts.  A template is
rejected if its share of bad labelled pages, smoothed towards the overall share, is
high enough.

Defined results: a null URL, or one without ``://``, has an empty host and path and is
allowed unless a rule fits; repeated rows are judged alike; an empty table gives an empty
result; hosts without labelled pages are judged by the overall share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

# A place in the tree is variable if it has more children than this, each with fewer pages than that on average.
MAX_CHILDREN, MIN_CHILD_PAGES = 20, 5
# Standard errors between a branch and its parent at which they count as different.
DIFFERENT = 2.0
SMOOTHING, REJECT_ABOVE = 10.0, 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (ASCII letters in lower case) and the path of a URL."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest key of ``rules`` (``host/path start``) that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        fits.append(F.when(on_host & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str], bad: Column | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` maps rules to ``allow`` or ``block``: a policy of up to some hundred
    entries.  ``bad`` labels pages (true, false, or null for unknown) to learn
    from; by default what the rules say.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), *([bad.alias("bad")] if bad is not None else []))
    rows = rows.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
    said = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("said", said)
    if bad is None:
        rows = rows.withColumn("bad", F.col("said") == "block")
    rows = generalised(rows)
    rejected = rejected_templates(rows).withColumn("rejected", F.lit(True))
    learned = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    judged = rows.join(rejected, ["host", "template"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("said", learned).alias("verdict"), "template")


def generalised(rows: DataFrame) -> DataFrame:
    """``rows`` with ``template``: all segments of the path, variable ones as ``*``."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.concat(F.lit("/"), F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s)))
    rows = rows.withColumn("_shape", F.array_join(shape, ""))
    return rows.join(shape_templates(rows.select("host", "_shape")), ["host", "_shape"]).drop("_shape")


def shape_templates(shapes: DataFrame) -> DataFrame:
    """``host, _shape, template`` for every path shape in ``shapes`` (``host, _shape``, one row per page).

    The tree grows level by level, down to the last segment.  Below a place where at most :data:`MAX_CHILDREN`
    pages go on nothing can be variable, so their templates are complete at once.
    """
    growing = shapes.groupBy("host", "_shape").agg(F.count(F.lit(1)).alias("n"))
    growing = stored(growing.select("*", F.lit("").alias("template"), F.col("_shape").alias("rest")), "path-shapes")
    complete = growing.limit(0)
    while not growing.isEmpty():
        following = F.regexp_extract("rest", "^/[^/]*", 0)
        children = growing.where("rest != ''").groupBy("host", "template", following.alias("next")).agg(F.sum("n").alias("n"))
        fan = children.groupBy("host", "template").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("pages"))
        variable = (F.col("kinds") > MAX_CHILDREN) & (F.col("pages") < MIN_CHILD_PAGES * F.col("kinds"))
        wide = fan.where(F.col("pages") > MAX_CHILDREN).select("host", "template", variable.alias("variable"))
        goes_on = F.col("variable").isNotNull() & (F.col("rest") != "")
        step = F.when(F.col("variable"), F.lit("/*")).otherwise(following)
        grown = growing.join(wide, ["host", "template"], "left").select(
            "host",
            "_shape",
            "n",
            F.concat("template", F.when(goes_on, step).otherwise(F.col("rest"))).alias("template"),
            F.when(goes_on, F.substr("rest", F.length(following) + 1)).otherwise(F.lit("")).alias("rest"),
        )
        grown = stored(grown, "path-shapes")
        complete, growing = complete.union(grown.where("rest = ''")), grown.where("rest != ''")
    return complete.select("host", "_shape", "template")


def rejected_templates(rows: DataFrame) -> DataFrame:
    """``host, template`` of the templates whose smoothed share of bad pages is too high."""
    known = F.count("bad").alias("known")
    leaves = rows.groupBy("host", "template").agg(known, F.count(F.when(F.col("bad"), 1)).alias("n_bad"))
    # Each template's ancestors: "", "/a", "/a/b" ... as far as it goes.
    depth = F.size(F.split("template", "/")) - 1
    ancestors = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), depth))).withColumn(
        "node", _first_segments("template", "depth")
    )
    nodes = ancestors.groupBy("host", "node").agg(F.sum("known").alias("node_known"), F.sum("n_bad").alias("node_bad"))
    overall = leaves.agg((F.sum("n_bad") / F.greatest(F.sum("known"), F.lit(1))).alias("overall"))
    paths = (
        ancestors.select("host", "template", "depth", "node")
        .join(nodes, ["host", "node"])
        .groupBy("host", "template")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "node_known", "node_bad"))).alias("path"))
        .join(F.broadcast(overall))
    )
    merged = F.aggregate("path", F.element_at("path", 1), lambda parent, node: F.when(_differs(node, parent), node).otherwise(parent))
    smoothed = (F.col("m.node_bad") + SMOOTHING * F.col("overall")) / (F.col("m.node_known") + SMOOTHING)
    return paths.withColumn("m", merged).where(smoothed > REJECT_ABOVE).select("host", "template")


def _first_segments(template: str, depth: str) -> Column:
    return F.array_join(F.slice(F.split(template, "/"), F.lit(1), F.col(depth) + 1), "/")


def _differs(node: Column, parent: Column) -> Column:
    """Whether the node's share of bad pages is clearly another than its parent's."""
    share = lambda s: (s["node_bad"] + 0.5) / (s["node_known"] + 1.0)
    pooled = share(parent)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(node["node_known"], F.lit(1)) + 1 / F.greatest(parent["node_known"], F.lit(1))))
    return (node["node_known"] > 0) & (F.abs(share(node) - pooled) > DIFFERENT * error)
