"""Judge URLs by fixed rules, and the rest by templates of their host's paths.

A host's paths of one shape (how many segments, and which hold a digit) form a tree.
Segments with a digit are one wildcard.  Others are merged into a wildcard only if both
they and their siblings hold URLs that rules have judged, and blocked ones are about as
common in them.  A template is rejected if the smoothed share of blocked URLs among its
judged ones is high.  A branch that no rule has judged takes the smoothed share of its
siblings, in which each judged branch counts once, however many URLs it has: one blocked
section says little about the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

#: Host and path prefix of each rule, with its verdict; a host's rule holds for its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Standard errors by which a branch differs from its siblings to stay apart.
APART = 3.0
#: Judged URLs or branches that count as half blocked beside the real ones, and the share from which a template is rejected.
SMOOTHING, PURITY = 10.0, 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty for null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def first_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits the columns ``host`` and ``path``, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(own & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _smoothed(blocked: Column, judged: Column) -> Column:
    return (blocked + SMOOTHING / 2) / (judged + SMOOTHING)


def _rejected_paths(urls: DataFrame) -> DataFrame:
    """The ``host`` and ``masked`` path of URLs without a verdict that their templates reject."""
    node = ["host", "shape", "template"]
    level = urls.groupBy("host", "masked").agg(F.count("verdict").alias("n"), F.count(F.when(F.col("verdict") == "block", 1)).alias("b"), F.count("*").alias("urls")) \
        .select("*", F.regexp_replace("masked", "[^/#]+", "w").alias("shape"), F.lit("").alias("template"))
    rejected, depth = [], 0
    while not rejected or not level.isEmpty():
        level = level.withColumn("segment", F.coalesce(F.get(F.split("masked", "/"), F.lit(depth)), F.lit("")))
        branch = level.groupBy(*node, "segment").agg(F.sum("n").alias("bn"), F.sum("b").alias("bb"), F.sum("urls").alias("burls"))
        parent = branch.groupBy(*node).agg(F.sum("bn").alias("pn"), F.sum("bb").alias("pb"), F.sum("burls").alias("purls"),
                                           F.count(F.when(F.col("bn") > 0, 1)).alias("branches"),
                                           F.sum(F.when(F.col("bn") > 0, F.col("bb") / F.col("bn")).otherwise(0.0)).alias("blocked_branches")) \
            .where("pn > 0 and pn < purls")  # else there is nothing to learn from, or nothing to judge
        share = F.col("pb") / F.col("pn")
        others = F.col("pn") - F.col("bn")
        noise = F.sqrt(share * (1 - share) * (1 / F.col("bn") + 1 / others))
        alike = F.when((F.col("bn") > 0) & (others > 0), F.abs(F.col("bb") / F.col("bn") - (F.col("pb") - F.col("bb")) / others) <= APART * noise)
        judged = branch.join(parent, node).select(
            *node, "segment", F.coalesce(alike, F.lit(False)).alias("alike"), (F.col("bn") < F.col("burls")).alias("open"),
            F.when(F.col("segment") == "", _smoothed(F.col("pb"), F.col("pn")))
            .when(F.col("bn") == 0, _smoothed(F.col("blocked_branches"), F.col("branches"))).alias("share"))
        level = materialize(level.join(judged, [*node, "segment"]), "url_paths")
        rejected.append(level.where(F.col("share") >= PURITY).select("host", "masked"))
        level = level.where("share is null and (alike or open)").select(
            "host", "masked", "n", "b", "urls", "shape", F.concat("template", F.lit("/"), F.when(F.col("alike"), "?").otherwise(F.col("segment"))).alias("template"))
        depth += 1
    return reduce(DataFrame.union, rejected)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each ``url``.

    The longest fitting rule decides, else the URL's template; a null URL is allowed unless
    the template of empty hosts is rejected.  Columns of these names are replaced; an empty
    table stays empty.
    """
    names = [f"_column{i}" for i in range(len(pages.columns))]
    kept = [(n, c) for n, c in zip(names, pages.columns) if c.lower() not in ("host", "path", "rule", "verdict")]
    url = next(n for n, c in zip(names, pages.columns) if c.lower() == "url")
    pages = pages.toDF(*names).withColumn("url", F.col(url))
    host, path = host_and_path(F.col("url"))
    # No path holds a "#" of its own.
    masked = F.array_join(F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "#").otherwise(s)), "/")
    urls = pages.withColumns({"host": host, "path": path}).withColumn("rule", first_rule(rules)) \
        .withColumn("verdict", reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), "")))
    urls = urls.withColumn("masked", masked)
    rejected = materialize(_rejected_paths(urls), "url_templates").withColumn("rejected", F.lit(True))
    return urls.join(rejected, ["host", "masked"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("rejected"), "block").otherwise("allow"))) \
        .select(*[F.col(n).alias(c) for n, c in kept], "host", "path", "rule", "verdict")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")).drop("url")
