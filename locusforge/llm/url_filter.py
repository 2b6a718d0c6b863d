"""URL filter: fixed rules first, then a path-template tree learnt from the URLs they decide.

Every host has a tree of path templates as deep as its paths. Segments that vary (those with digits, and
names that few URLs of the host have in that place) become wildcards, so a name's own support decides,
however many siblings it has. Sibling branches whose labelled shares do not differ measurably count as
one. A template is blocked when the share of blocked URLs below it, smoothed toward that of the levels
above, passes a limit. All steps are joins and aggregations of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusforge import session

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
MIN_SUPPORT = 5       # a name that fewer URLs of its host have in its place is a wildcard
MERGE_Z = 2.0         # branches closer than this many standard errors are one branch
PRIOR_WEIGHT = 10.0   # labelled URLs that the level above counts for
BLOCK_SHARE = 0.5


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Host (after the first "://" up to "/", "?", "#" or the end, A-Z lower-cased) and path (then
    up to "?", "#" or the end); both are empty for a null URL or one without "://"."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict. A rule "host/path" fits the host
    and its subdomains where the path starts with the rule's."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) \
            & F.startswith(F.col("path"), F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, shape, labelled, blocked, n) with ``names``: the segments of shape, those without
    support as "*"."""
    steps = paths.select("host", "shape", "n", F.posexplode(F.split("shape", "/")).alias("level", "name"))
    known = steps.groupBy("host", "level", "name").agg(F.sum("n").alias("support")).where(
        F.col("support") >= MIN_SUPPORT).select("host", "level", "name", F.col("name").alias("kept"))
    names = (steps.join(known, ["host", "level", "name"], "left").groupBy("host", "shape")
             .agg(F.array_sort(F.collect_list(F.struct("level", F.coalesce("kept", F.lit("*")).alias("name")))).alias("steps")))
    return paths.join(names.select("host", "shape", F.col("steps.name").alias("names")), ["host", "shape"])


def merge_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes (host, above, node, labelled, blocked) with the counts of all siblings that they don't differ
    from measurably.

    Siblings are lined up by their share, and a new branch starts where two neighbours are more than
    ``MERGE_Z`` standard errors apart. Siblings with equal counts stand in line once, so a line stays
    short however many there are. Nodes without labels have nothing to compare and stay as they are.
    """
    counts = ["host", "above", "labelled", "blocked"]
    kinds = nodes.where("labelled > 0").groupBy(*counts).agg(F.count("*").alias("times"))
    line = Window.partitionBy("host", "above").orderBy(F.col("blocked") / F.col("labelled"), "labelled")
    before = kinds.withColumns({"n0": F.lag("labelled").over(line), "b0": F.lag("blocked").over(line)})
    pooled = (F.col("blocked") + F.col("b0")) / (F.col("labelled") + F.col("n0"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / F.col("n0")))
    apart = F.col("blocked") / F.col("labelled") - F.col("b0") / F.col("n0") > MERGE_Z * error
    branches = before.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("branch", F.sum("apart").over(line))
    whole = Window.partitionBy("host", "above", "branch")
    merged = branches.select(*counts, F.sum(F.col("labelled") * F.col("times")).over(whole).alias("all_labelled"),
                             F.sum(F.col("blocked") * F.col("times")).over(whole).alias("all_blocked"))
    return nodes.join(merged, counts, "left").select(
        "host", "node", F.coalesce("all_labelled", "labelled").alias("labelled"), F.coalesce("all_blocked", "blocked").alias("blocked"))


def block_shares(paths: DataFrame) -> DataFrame:
    """(host, shape, template, block_share) of every distinct path shape."""
    overall = paths.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0)).alias("s")).first().s
    shapes = session.checkpoint(path_templates(paths).withColumn("template", F.array_join("names", "/")), "templates")
    templates = shapes.groupBy("host", "template", "names").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    # Every template counts for each node above it. The first name is empty, for the host itself.
    levels = templates.withColumn("level", F.explode(F.sequence(F.lit(1), F.size("names"))))
    upto = lambda n: F.array_join(F.slice("names", 1, n), "/")
    levels = levels.select("host", "template", "level", "labelled", "blocked", upto(F.col("level")).alias("node"),
                           F.when(F.col("level") > 1, upto(F.col("level") - 1)).otherwise("the host").alias("above"))
    nodes = levels.groupBy("host", "above", "node").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    counted = levels.select("host", "template", "level", "node").join(merge_siblings(nodes), ["host", "node"])
    down = counted.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("level", "labelled", "blocked"))).alias("down"))
    smoothed = F.aggregate("down", F.lit(float(overall)), lambda above, at: (
        at["blocked"] + PRIOR_WEIGHT * above) / (at["labelled"] + PRIOR_WEIGHT))
    return shapes.select("host", "shape", "template").join(
        down.select("host", "template", smoothed.alias("block_share")), ["host", "template"])


def judge(urls: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every URL.

    Reads page_id and url; returns page_id, host, path, rule (the longest fitting one, else null),
    verdict (the rule's, else the tree's), template and block_share. Repeated rows stay. With no
    URL decided by a rule there is nothing to learn from, and the others are allowed.
    """
    rule, says = fitting_rule(rules)
    pages = with_host_and_path(urls.select("page_id", "url")).withColumns({
        "rule": rule, "ruled": says, "shape": F.regexp_replace("path", "[^/]*[0-9][^/]*", "*")})
    paths = session.checkpoint(pages.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked")), "paths")
    learnt = F.when(F.col("block_share") > BLOCK_SHARE, "block").otherwise("allow")
    return pages.join(block_shares(paths), ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"),
        F.concat("host", "template").alias("template"), "block_share")
