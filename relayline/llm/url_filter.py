"""URL filtering with a path-template tree.

Every host's paths form a tree. Segments that vary from page to page become
wildcards, branches whose labelled pages do not differ from the rest of their
host are merged into one, and each template is judged by the share of bad
pages among its labelled ones, smoothed towards its host and all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayline.session import new_work_dir

REST = "**"  # the segments beyond the tree's depth
ANY = "*"


@dataclass(frozen=True)
class Rule:
    """A fixed verdict for a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The host: what follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path: what follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; null if none does."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.name)):
        applies = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fit = F.when(applies, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fit)
    return fit


def path_shape(path: Column, depth: int) -> Column:
    """The path's first ``depth`` segments, those with digits as wildcards, and a mark if there are more."""
    parts = F.split(F.regexp_replace(path, r"^/+|/+$", ""), "/+")
    shape = F.transform(F.slice(parts, 1, depth), lambda part: F.when(part.rlike("[0-9]"), F.lit(ANY)).otherwise(part))
    return F.when(F.size(parts) > depth, F.concat(shape, F.array(F.lit(REST)))).otherwise(shape)


def path_templates(
    shapes: DataFrame, depth: int, variable_share: float = 0.2, least_pages: int = 20, z: float = 2.6
) -> DataFrame:
    """Add each path shape's ``template``.

    ``shapes`` has a row per distinct ``host`` and ``parts`` (the path's
    segments) with its numbers of ``pages``, of ``labelled`` ones and of
    ``bad`` ones. Level by level, a segment becomes a wildcard where its tree
    node has at least ``least_pages`` pages and more than ``variable_share``
    of them have a segment of their own. Then a branch joins its siblings'
    wildcard too, unless its share of bad labelled pages differs from its
    node's by more than ``z`` standard errors.
    """
    shapes = shapes.withColumn("template", F.lit(""))
    for level in range(depth):
        shapes = shapes.withColumn("part", F.coalesce(F.get("parts", F.lit(level)), F.lit("")))
        branches = shapes.groupBy("host", "template", "part").agg(F.sum("pages").alias("pages"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        nodes = branches.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("node_branches"),
            F.sum("pages").alias("node_pages"),
            F.sum("labelled").alias("node_labelled"),
            F.sum("bad").alias("node_bad"),
        )
        share = (F.col("node_bad") + 1) / (F.col("node_labelled") + 2)
        error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        varies = (F.col("node_pages") >= least_pages) & (F.col("node_branches") > variable_share * F.col("node_pages"))
        alike = (F.col("labelled") > 0) & (F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - share) <= z * error)
        names = branches.join(nodes, ["host", "template"]).select(
            "host", "template", "part", F.when(varies | alike, F.lit(ANY)).otherwise(F.col("part")).alias("name")
        )
        template = F.when(F.col("part") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), "name"))
        # Written out, so that each level's plan stays as small as the first one's.
        shapes = _written(shapes.join(names, ["host", "template", "part"]).withColumn("template", template).drop("part", "name"), "url-shapes")
    return shapes


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    label: Column | None = None,
    weight: float = 10.0,
    reject_at: float = 0.8,
    depth: int = 3,
) -> DataFrame:
    """Allow or block every URL, by the rules first and by its path template otherwise.

    ``label`` says which pages are known to be bad (1) or good (0), null where
    unknown; by default the pages that a rule decides are the labelled ones. A
    template's share of bad pages is smoothed with ``weight`` pages of its
    host's share, and that with as many of the overall share; templates at
    ``reject_at`` or more are blocked. Segments that hold digits are wildcards
    from the start, and those below ``depth`` levels count as one.

    Returns one row per page: the id, ``host``, ``path``, ``rule`` (null if
    none fits), ``verdict``, ``template`` and ``bad_share``. A null URL, or
    one without ``://``, has an empty host and path and is judged like any
    other template. Without any label, everything that no rule blocks is allowed.
    """
    known = [label.alias("label")] if label is not None else []
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), *known)
    parsed = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("parts", path_shape(F.col("path"), depth))
    by_rule = F.when(F.col("fit").isNotNull(), (F.col("fit.verdict") == "block").cast("int"))
    bad = F.col("label") if known else by_rule
    # One row per host and path shape: a host with a large share of all pages is reduced before its rows meet.
    shapes = parsed.groupBy("host", "parts").agg(
        F.count(F.lit(1)).alias("pages"), F.count(bad).alias("labelled"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad")
    )
    shapes = path_templates(_written(shapes, "url-shapes"), depth + 1)
    templates = shapes.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("bad"))
    hosts = shapes.groupBy("host").agg(F.sum("labelled").alias("host_n"), F.sum("bad").alias("host_bad"))
    all_bad, all_n = shapes.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("labelled"), F.lit(0))).first()
    host_share = (F.col("host_bad") + weight * (all_bad + 1) / (all_n + 2)) / (F.col("host_n") + weight)
    bad_share = (F.col("bad") + weight * host_share) / (F.col("n") + weight)
    shares = templates.join(hosts, "host").select("host", "template", bad_share.alias("bad_share"))
    judged = _written(shapes.select("host", "parts", "template").join(shares, ["host", "template"]), "url-templates")
    by_template = F.when(F.col("bad_share") >= reject_at, F.lit("block")).otherwise(F.lit("allow"))
    return parsed.join(judged, ["host", "parts"]).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_template).alias("verdict"),
        "template",
        "bad_share",
    )
