r"""URL filters: explicit host and path rules, then a learned tree of path
templates.

Per host, the path segments of the labelled URLs form a tree.  A branch whose share
of good pages differs significantly from that of its node keeps its name, however
many siblings it has; all others, such as numbers of single pages, are one wildcard.
The tree goes as deep as labelled paths can still differ.  A template whose smoothed
share of labelled good pages is low is rejected.  Only the names that the tree
keeps are joined with single URLs, so a hot host needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, saved, table

#: Branches whose share of good pages is within about so many standard errors are alike.
ALIKE = 2.0
#: A template counts as if it had so many more labelled pages of its host's purity.
SMOOTHING = 10.0
#: Least purity of a template whose pages are allowed.
MIN_PURITY = 0.5

#: (verdict, host and path) of the shop's crawl; the longest rule that fits wins.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null and for a URL without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...], give: int) -> Column:
    """Item ``give`` of the longest rule that fits, else null.  A rule fits its
    host and all subdomains where the path starts with the rule's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule[1].partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) \
            & F.startswith(path, F.lit(slash + rule_path))
        found = F.when(fits, F.lit(rule[give])).otherwise(found)
    return found


def add_level(urls: DataFrame, named: DataFrame, level: int) -> DataFrame:
    """``urls`` (host, segments, template) with their templates one level longer:
    by the segment's name if ``named`` (host, template, child) has it, else by a
    wildcard."""
    return (urls.withColumn("child", segment(level))
            .join(named.withColumn("kept", F.lit(True)), ["host", "template", "child"], "left")
            .withColumn("template", F.concat("template", F.lit("/"), F.when(F.col("kept"), F.col("child")).otherwise("*")))
            .drop("child", "kept"))


def segment(level: int) -> Column:
    """The path segment at a level; missing ones are empty."""
    return F.coalesce(F.get("segments", F.lit(level)), F.lit(""))


def surprise(count: Column, expected: Column) -> Column:
    return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0.0)


def learn_names(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The segments that keep their names, one table (host, template, child) for each
    level, and ``leaves`` (host, segments, n labelled pages, ok good ones) with their
    templates."""
    names: list[DataFrame] = []
    leaves = saved(leaves.withColumn("template", F.lit("")), "url-templates")
    while True:
        level = len(names)
        branches = saved(leaves.groupBy("host", "template", segment(level).alias("child")).agg(
            F.sum("n").alias("n"), F.sum("ok").alias("ok"), F.max(F.size("segments")).alias("depth")), "url-branches")
        rate = (F.col("node_ok") + 1) / (F.col("node_n") + 2)
        # A node is left alone if even a branch with all its good or all its bad pages would be alike.
        nodes = saved(branches.groupBy("host", "template").agg(
            F.count("*").alias("children"), F.sum("n").alias("node_n"), F.sum("ok").alias("node_ok"),
            F.max("depth").alias("depth")).where(F.col("depth") > level).withColumn("rate", rate)
            .where(F.greatest(-2 * F.col("node_ok") * F.log("rate"),
                              -2 * (F.col("node_n") - F.col("node_ok")) * F.log(1 - F.col("rate"))) > ALIKE ** 2)
            .select("host", "template", "children", "rate"), "url-nodes")
        if nodes.isEmpty():
            return names, leaves
        # Likelihood ratio; among many branches, some are far off by chance.
        differs = (surprise(F.col("ok"), F.col("rate") * F.col("n"))
                   + surprise(F.col("n") - F.col("ok"), (1 - F.col("rate")) * F.col("n"))
                   > ALIKE ** 2 + 2 * F.log("children"))
        names.append(saved(branches.join(nodes, ["host", "template"]).where(differs)
                           .select("host", "template", "child"), "url-names"))
        leaves = saved(add_level(leaves, names[-1], level), "url-templates")


def add_purity(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """``urls`` (host, segments) with template and purity, the smoothed share of good
    pages among the ``examples`` (host, segments, good) of that template."""
    names, leaves = learn_names(examples.where("good is not null").groupBy("host", "segments").agg(
        F.count("good").alias("n"), F.sum("good").alias("ok")))
    templates = saved(leaves.groupBy("host", "template").agg(F.sum("n").alias("t_n"), F.sum("ok").alias("t_ok")),
                      "url-purity")
    hosts = saved(templates.groupBy("host").agg(F.sum("t_n").alias("h_n"), F.sum("t_ok").alias("h_ok")), "url-hosts")
    total = hosts.agg(((F.coalesce(F.sum("h_ok"), F.lit(0)) + 1)
                       / (F.coalesce(F.sum("h_n"), F.lit(0)) + 1)).alias("overall"))
    urls = urls.withColumn("template", F.lit(""))
    for level, named in enumerate(names):
        urls = add_level(urls, named, level)

    def smoothed(ok: str, n: str, prior: Column) -> Column:
        return (F.coalesce(ok, F.lit(0)) + SMOOTHING * prior) / (F.coalesce(n, F.lit(0)) + SMOOTHING)

    return (urls.join(templates, ["host", "template"], "left").join(hosts, "host", "left").join(F.broadcast(total))
            .withColumn("purity", smoothed("t_ok", "t_n", smoothed("h_ok", "h_n", F.col("overall"))))
            .drop("t_ok", "t_n", "h_ok", "h_n", "overall"))


def judge_urls(pages: DataFrame, examples: DataFrame | None = None,
               rules: tuple[tuple[str, str], ...] = RULES, min_purity: float = MIN_PURITY) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url; further columns are
    ignored): page_id, host, path, rule, verdict, template, purity.

    ``examples`` has url and good (1 or 0).  A fitting rule decides alone; other
    pages are allowed if their template's purity is at least ``min_purity``.
    Without labelled pages everything without a rule is allowed.  Null or broken
    URLs share the empty host.
    """
    def parts(df: DataFrame, *columns) -> DataFrame:
        return (df.select(*columns, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                .withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/")))

    if examples is None:
        examples = pages.select("url", F.lit(None).alias("good")).limit(0)
    judged = add_purity(parts(pages, "page_id"), parts(examples, F.col("good").cast("int").alias("good")))
    rule = fitting_rule(F.col("host"), F.col("path"), rules, 1)
    by_rule = fitting_rule(F.col("host"), F.col("path"), rules, 0)
    by_template = F.when(F.col("purity") >= min_purity, F.lit("allow")).otherwise(F.lit("block"))
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(by_rule, by_template).alias("verdict"), "template", "purity")


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs of labelled documents: the last number of a page's path names the
    document that it shows."""
    shown = pages.select("url", F.expr(
        r"try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)[^/?#]*/?(?:[?#].*)?$', 1) as bigint)").alias("doc_id"))
    return shown.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id").select("url", "good")


def judge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, learned from the labelled documents."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, labelled_urls(pages, table(spark, data_dir, "labels")))
