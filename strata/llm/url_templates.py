"""Judge URLs by rules, and by a tree of path templates for each host.

Each host's paths form a tree of segments. A segment that its parent sees too
rarely is variable and becomes a wildcard, and siblings whose share of blocked
URLs does not differ significantly from that of all siblings together are
merged into the same wildcard branch. What remains are templates such as
``/de/*``. A template is rejected if its smoothed share of blocked URLs among
the labelled ones is high. The share is smoothed towards that of the same
template on other hosts, so hosts without labels learn from those that have some.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import saved

#: A URL's rule is the longest whose host and path it lies under.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Visits from which on a segment is a branch of its own.
MIN_VISITS = 20
#: Standard errors by which a branch must differ from its siblings to stay apart.
MIN_DIFFERENCE = 2.0
#: Share of blocked URLs where nothing is known, labelled URLs (or other hosts) that it counts as, and the share from which on a template is rejected.
PRIOR_SHARE, PRIOR_WEIGHT, MIN_PURITY = 0.1, 5.0, 0.8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host or its parent domain and the path's start; NULL if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def path_templates(paths: DataFrame, *, min_visits: int = MIN_VISITS) -> DataFrame:
    """Adds ``template`` to rows of ``host``, ``path``, ``urls``, ``labelled`` and ``blocked`` (counts).

    The tree grows level by level until no segment has enough visits for a
    branch; what is left of a path then is one variable rest.
    """
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    now = paths.select("*", segments.alias("segments"), F.lit("").alias("template"))
    for level in count():
        now = now.withColumn("segment", F.get("segments", F.lit(level)))
        siblings = Window.partitionBy("host", "template")
        branches = now.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*(F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")))
        # Rare segments are no branches: those left are at most urls / min_visits of a parent.
        branches = saved(branches.where(F.col("urls") >= min_visits), "branches")
        if branches.isEmpty():
            break
        others = branches.select(
            "host", "template", "segment", "labelled", "blocked",
            (F.sum("labelled").over(siblings) - F.col("labelled")).alias("other_labelled"),
            (F.sum("blocked").over(siblings) - F.col("blocked")).alias("other_blocked"),
        )
        share = (F.col("blocked") + F.col("other_blocked") + 1) / (F.col("labelled") + F.col("other_labelled") + 2)
        error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), "other_labelled")))
        difference = F.abs(F.col("blocked") / F.nullif("labelled", F.lit(0)) - F.col("other_blocked") / F.nullif("other_labelled", F.lit(0)))
        # Without labels on both sides nothing shows that they are alike.
        apart = others.where(F.coalesce(difference >= MIN_DIFFERENCE * error, F.lit(True))).select("host", "template", "segment", F.lit(True).alias("apart"))
        step = F.when(F.col("segment").isNull(), "").when(F.col("apart"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        now = saved(now.join(apart, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("segment", "apart"), "templates")
    rest = F.when(F.size("segments") > level, "/**").otherwise("")
    return now.withColumn("template", F.concat("template", rest)).drop("segments", "segment")


def template_purity(templates: DataFrame) -> DataFrame:
    """Smoothed share of blocked URLs (``purity``) for each ``host`` and ``template`` in the rows of :func:`path_templates`.

    Each other host with labels under the same template counts once, whatever
    its size. A template of wildcards only says nothing about other hosts.
    """
    counts = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    own = counts.select("*", F.try_divide("blocked", "labelled").alias("share"))
    named = own.where(F.col("template").rlike("/[^*/]") & F.col("share").isNotNull())
    hosts = named.groupBy("template").agg(F.count("*").alias("hosts"), F.sum("share").alias("shares"))
    or_none = lambda c: F.coalesce(c, F.lit(0.0))
    # Without any host under the template, the host itself is not taken off either.
    itself = F.when(F.col("hosts").isNotNull() & F.col("share").isNotNull(), 1.0).otherwise(0.0)
    prior = (or_none("shares") - itself * or_none("share") + PRIOR_WEIGHT * PRIOR_SHARE) / (or_none("hosts") - itself + PRIOR_WEIGHT)
    return own.join(hosts, "template", "left").select("host", "template", ((F.col("blocked") + PRIOR_WEIGHT * prior) / (F.col("labelled") + PRIOR_WEIGHT)).alias("purity"))


def judge_urls(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """Every row's id, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``template``.

    URLs under a rule get its verdict, and these verdicts are the labels from
    which the templates learn; the others are blocked if their template is
    rejected.

    A NULL URL, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows are judged each and count each, a NULL id stays
    NULL, other columns are not read, and an empty table gives no rows.
    """
    host, path = url_parts(pages[url_col])
    parts = pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    judged = saved(judged.withColumn("said", said), "urls")
    paths = judged.groupBy("host", "path").agg(F.count("*").alias("urls"), F.count("said").alias("labelled"), F.count_if(F.col("said") == "block").alias("blocked"))
    templates = saved(path_templates(paths), "paths")
    rejected = template_purity(templates).select("host", "template", (F.col("purity") >= MIN_PURITY).alias("rejected"))
    by_path = templates.select("host", "path", "template").join(rejected, ["host", "template"])
    verdict = F.coalesce("said", F.when(F.col("rejected") & (F.col("host") != ""), "block").otherwise("allow"))
    return judged.join(by_path, ["host", "path"]).select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "template")
