"""URL verdicts from rules and from a path-template tree.

Rules decide the pages they fit.  The others are judged by what their pages'
paths have in common with labelled ones: per host, paths form a tree of segments.
Going down the tree, a place with many rare children is a variable (a number, a
name), and its children become one wildcard.  Branches whose share of blocked pages
does not differ from that of their siblings are merged with them.  A template is
rejected if its labelled pages are mostly blocked, after smoothing towards the
same template on all hosts, and that towards all pages.

Everything is counted on distinct paths per host, level by level, so a host with a
third of all pages costs no more than its distinct paths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.stored import store


@dataclass(frozen=True)
class Rule:
    """``site`` (a host and all its subdomains) with a path prefix, for example ``example.org/en/``."""

    site: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url; both empty for null and for text without ``://``."""
    match = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    host = F.translate(match, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))
    return host, path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (``site``, ``verdict``); null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.site)):
        name, slash, start = rule.site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        decided = F.struct(F.lit(rule.site).alias("site"), F.lit("allow" if rule.allow else "block").alias("verdict"))
        found = F.when(fits, decided).otherwise(found)
    return found


# Levels of the tree that one job works out; paths that end among them take no part in the next.
_LEVELS_AT_ONCE = 4


def path_templates(paths: DataFrame, most_children: int = 20, rare: float = 0.1) -> DataFrame:
    """Adds ``template`` to distinct ``host`` and ``path`` with their number of ``pages``.

    A place in the tree is variable if it has over ``most_children`` different segments or if each
    of several segments holds under the share ``rare`` of its pages; digits always are.  The tree is as
    deep as the deepest path.
    """
    parts = F.split(F.regexp_replace("path", r"^/|/$", ""), "/")
    tree = paths.withColumn("parts", parts).withColumn("template", F.lit(""))
    ended = []
    deepest = tree.agg(F.max(F.size("parts"))).first()[0] or 0
    for level in range(deepest):
        if level and level % _LEVELS_AT_ONCE == 0:
            tree, _ = store(tree, "path-tree")
            ended.append(tree.where(F.size("parts") < level))
            tree = tree.where(F.size("parts") >= level)
        segment = F.regexp_replace(F.coalesce(F.get("parts", F.lit(level)), F.lit("")), "[0-9]+", "#")
        tree = tree.withColumn("segment", segment)
        children = tree.groupBy("host", "template", "segment").agg(F.sum("pages").alias("pages"))
        places = children.groupBy("host", "template").agg(
            ((F.count("*") > most_children) | ((F.count("*") > 2) & (F.max("pages") < rare * F.sum("pages")))).alias("variable")
        )
        variable = places.where("variable")
        tree = tree.join(variable, ["host", "template"], "left").withColumn(
            "template",
            F.when(F.size("parts") <= level, F.col("template")).otherwise(
                F.concat("template", F.lit("/"), F.when(F.col("variable"), F.lit("*")).otherwise(F.col("segment")))
            ),
        )
        tree = tree.drop("variable", "segment")
    return reduce(DataFrame.unionByName, ended, tree).drop("parts")


def judge_urls(
    pages: DataFrame, rules: list[Rule], strength: float = 5.0, reject_at: float = 0.5, differs: float = 2.0
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides; its verdicts are also the labels from which the templates
    learn.  ``strength`` is how many labelled pages the smoothing weighs; a branch keeps its own share
    of blocked pages only if it lies ``differs`` standard errors from that of its siblings.  Without any
    labelled page all others are allowed.  Null and malformed urls have an empty host and path;
    repeated rows are kept; an empty table gives an empty result; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = split.withColumn("decided", longest_rule(F.col("host"), F.col("path"), rules))
    known = F.col("decided").isNotNull()
    paths = split.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count_if(known).alias("labelled"), F.count_if(F.col("decided.verdict") == "block").alias("blocked")
    )
    tree, _ = store(path_templates(paths), "path-templates")

    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    branches = tree.withColumn("parent", F.regexp_replace("template", r"/[^/]*$", "")).groupBy("host", "parent", "template").agg(*sums)
    siblings = branches.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    everywhere = branches.groupBy("template").agg(F.sum("labelled").alias("their_labelled"), F.sum("blocked").alias("their_blocked"))
    labelled, blocked = tree.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    overall = blocked / labelled if labelled else 0.0

    shared = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    error = F.sqrt(F.greatest(shared * (1 - shared), F.lit(0.01)) / F.greatest("labelled", F.lit(1)))
    alone = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - shared) > differs * error
    own = lambda name: F.when(alone | (F.col("labelled") == 0), F.col(name)).otherwise(F.col(f"all_{name}"))
    template_share = (F.col("their_blocked") + strength * overall) / (F.col("their_labelled") + strength)
    share = (own("blocked") + strength * template_share) / (own("labelled") + strength)
    judged = (
        branches.join(siblings, ["host", "parent"])
        .join(everywhere, "template")
        .select("host", "template", F.when(share >= reject_at, "block").otherwise("allow").alias("judged"))
    )
    verdicts = tree.join(judged, ["host", "template"]).select("host", "path", "judged")
    return split.join(verdicts, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        F.col("decided.site").alias("rule"),
        F.coalesce("decided.verdict", "judged").alias("verdict"),
    )
