"""URL filtering by host rules and by a tree of path templates.

Rules decide first. Below each host, paths form a tree in which variable
segments (numbers, and rare values among many that are alike) become wildcards.
URLs that a rule has judged label the templates, and a template that is mostly
blocked is rejected for the URLs that no rule covers. Everything is expressed in
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from armlytics.llm.tables import materialise

#: Host and path prefix, and the verdict for that host with all its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or NULLs."""
    chosen = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        chosen, verdict = F.when(fits, rule).otherwise(chosen), F.when(fits, rules[rule]).otherwise(verdict)
    return chosen, verdict


def _grown(paths: DataFrame, many: int, min_share: float) -> DataFrame | None:
    """Every template with more than ``many`` endings, longer by one branching; None if there is none.

    The segments before the branching are the same for all and are taken over at
    once. A branch becomes a wildcard if it is one of many, rare among them, and
    as often blocked as they are, within 1.96 standard errors.
    """
    ends = paths.groupBy("host", "template").agg(F.count_distinct("rest").alias("n"), F.min("rest").alias("first"), F.max("rest").alias("last")).where(F.col("n") > many)
    shared = F.array_position(F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), False).cast("int") - 1
    ends = materialise(ends.select("host", "template", shared.alias("shared")), "branchings")
    if not ends.limit(1).count():
        return None
    paths = paths.join(ends, ["host", "template"], "left").withColumn("segment", F.get("rest", "shared"))
    total = lambda *names: [F.sum(name).alias(name) for name in names]
    branches = materialise(paths.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment").agg(*total("urls", "judged", "blocked")), "branches")
    pools = branches.groupBy("host", "template").agg(
        F.count("*").alias("branches"), F.sum("urls").alias("all_urls"), F.try_divide(F.sum("blocked"), F.sum("judged")).alias("share"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) * F.try_divide(F.lit(1.0), "judged"))
    alike = F.coalesce(F.abs(F.try_divide("blocked", "judged") - F.col("share")) <= 1.96 * error, F.lit(True))
    variable = branches.join(pools, ["host", "template"]).where((F.col("branches") > many) & (F.col("urls") < min_share * F.col("all_urls")) & alike)
    variable = variable.select("host", "template", "segment", F.lit("*").alias("wildcard"))
    steps = F.concat(F.array("template"), F.slice("rest", F.lit(1), F.col("shared")), F.array(F.coalesce("wildcard", "segment")))
    grows = F.col("shared").isNotNull()
    return materialise(paths.join(variable, ["host", "template", "segment"], "left").select(
        "host", "shape", "urls", "judged", "blocked", F.when(grows, F.array_join(steps, "/")).otherwise(F.col("template")).alias("template"),
        F.when(grows, F.slice("rest", F.col("shared") + 2, F.lit(1 << 30))).otherwise(F.col("rest")).alias("rest"),
    ), "templates")


def path_templates(judged: DataFrame, many: int = 20, min_share: float = 0.02) -> DataFrame:
    """``(host, shape, urls, judged, blocked, template)`` for the distinct shapes of ``judged(host, shape, verdict)``.

    Segments become wildcards only where a template branches into more than
    ``many`` of them, so a host with few pages keeps its paths apart. The tree
    grows by one branching a step, however long the paths are.
    """
    paths = judged.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    # A star that stands in a path is written in its encoded form, which means the same.
    segments = F.split(F.replace(F.regexp_replace("shape", r"\A/", ""), F.lit("*"), F.lit("%2A")), "/")
    grown = materialise(paths.select("*", F.lit("").alias("template"), segments.alias("rest")), "shapes")
    while grown is not None:
        paths, grown = grown, _grown(grown, many, min_share)
    return paths.select("host", "shape", "urls", "judged", "blocked", F.array_join(F.concat(F.array("template"), "rest"), "/").alias("template"))


def rejected_shapes(judged: DataFrame, many: int = 20, min_share: float = 0.02, min_cover: float = 0.25, min_purity: float = 0.8) -> DataFrame:
    """``(host, shape)`` of the paths whose template is mostly blocked.

    ``judged(host, shape, verdict)`` has a row for each URL, with NULL verdicts
    where no rule fits. Rules don't judge URLs at random, so they must have
    judged at least ``min_cover`` of a template. Its blocked share, smoothed by one
    blocked and one allowed case, must reach ``min_purity``. The cases are the
    shapes that a template unites, or the URLs if it has only one shape, since
    one rule usually decides all URLs of a shape.
    """
    paths = materialise(path_templates(judged, many, min_share), "path-templates")
    templates = paths.groupBy("host", "template").agg(
        F.count("*").alias("shapes"), F.count_if(F.col("judged") > 0).alias("seen"), F.sum(F.try_divide("blocked", "judged")).alias("bad"),
        *(F.sum(name).alias(name) for name in ("urls", "judged", "blocked")),
    )
    cases, seen, bad = (F.when(F.col("shapes") == 1, F.col(one)).otherwise(F.col(more)) for one, more in (("urls", "shapes"), ("judged", "seen"), ("blocked", "bad")))
    rejected = templates.where((seen >= min_cover * cases) & ((bad + 1) / (seen + 2) >= min_purity)).select("host", "template")
    return paths.join(rejected, ["host", "template"], "left_semi").select("host", "shape")


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    A NULL URL, or one without ``://``, has an empty host and path. Without a
    rule, a URL is allowed unless its template is rejected.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("rule"), verdict.alias("verdict"), F.regexp_replace("path", "[0-9]+", "#").alias("shape"))
    rejected = materialise(rejected_shapes(judged), "rejected").withColumn("rejected", F.lit("block"))
    return judged.join(rejected, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "rejected", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
