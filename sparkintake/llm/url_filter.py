"""Block and allow rules on URLs, carried over to the aliases of a page.

Pages that redirect to each other or name the same canonical link are one page
under several addresses.  They form connected components, and a page that no
rule fits takes the decision of its component.  Rules also fit addresses that are
only linked to and are no pages themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.llm.components import connected_components
from sparkintake.llm.shared import keep

# Decision, host and path prefix.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """From the ``?`` after host and path up to ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^?#]*(\\?[^#]*)", 1), F.lit(""))


def _fitting_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule for the ``host`` and ``path`` of a row; null where none fits."""
    chosen = F.lit(None).cast("struct<rule:string,decision:string>")
    for decision, host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(prefix))
        chosen = F.when(fits, F.struct(F.lit(host + prefix).alias("rule"), F.lit(decision).alias("decision"))).otherwise(chosen)
    return chosen


def _without_dots(path: Column) -> Column:
    """``path`` after its ``.`` and ``..`` segments are carried out."""

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.array_append(done, part))

    kept = F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")
    return F.concat(kept, F.when(F.rlike(path, F.lit("/\\.\\.?$")), F.lit("/")).otherwise(F.lit("")))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(src, dst)`` addresses joined by a canonical link or a redirect in a page's head.

    Addresses are host, path and query.  Relative targets are resolved against the page's
    URL; those of schemes without a host, such as ``mailto:``, are ignored.
    """
    tag = "(?is)<link\\b(?=[^>]*\\brel\\s*=\\s*[\"']?canonical\\b)[^>]*\\bhref\\s*=\\s*[\"']?([^\"'\\s>]+)"
    refresh = "(?is)<meta\\b(?=[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b)[^>]*\\burl\\s*=\\s*[\"']?([^\"'\\s>]+)"
    html, url = F.col(html_column), F.col(url_column)
    found = pages.select(
        url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query"),
        F.explode(F.array(F.regexp_extract(html, tag, 1), F.regexp_extract(html, refresh, 1))).alias("target"),
    ).where("target <> '' and concat(host, path) <> ''")
    target, query = F.regexp_extract("target", "^[^?#]*", 0), F.regexp_extract("target", "^[^?#]*(\\?[^#]*)", 1)
    full = F.when(F.startswith(target, F.lit("//")), F.concat(F.lit(":"), "target")).otherwise(F.col("target"))
    folder = F.when(F.col("path") == "", F.lit("/")).otherwise(F.regexp_extract("path", "(?s)^.*/", 0))
    address = (
        F.when(F.rlike(full, F.lit("^([A-Za-z][A-Za-z0-9+.-]*)?://")), F.concat(url_host(full), url_path(full), url_query(full)))
        .when(F.rlike(target, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), F.lit(""))
        .when(target == "", F.concat("host", "path", F.when(query == "", F.col("query")).otherwise(query)))
        .otherwise(F.concat("host", _without_dots(F.when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(folder, target))), query))
    )
    return found.select(F.concat("host", "path", "query").alias("src"), address.alias("dst")).where("dst <> ''")


def judge_urls(
    pages: DataFrame, links: DataFrame | None = None, rules=RULES, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """One row per page: ``id, host, path, rule, verdict``.

    The longest rule that fits a URL decides.  Where none fits, the page's aliases
    do, whether they are pages or not: an allowed alias wins over any blocked one, a
    blocked one blocks, and a page without a decided alias is allowed.  ``links(src, dst)`` are edges between
    addresses (host, path and query), by default those found in the pages' own heads.
    A URL that is null or has no ``://`` has an empty host and path, fits no rule
    and has no aliases.  Other columns of ``pages`` are not read.
    """
    url = F.col(url_column)
    judged = (
        pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query"))
        .withColumn("fit", _fitting_rule(rules)).withColumn("address", F.concat("host", "path", "query"))
    )
    links = page_links(pages, url_column, html_column) if links is None else links
    aliases = keep(connected_components(links), "aliases")
    # A host has no slash and no question mark, so an address falls apart at the first one.
    parts = aliases.select("component", F.regexp_extract("node", "(?s)^[^/?]*", 0).alias("host"), F.regexp_extract("node", "(?s)^[^/?]*([^?]*)", 1).alias("path"))
    decided = (
        parts.select("component", _fitting_rule(rules).decision.alias("decision")).where("decision is not null")
        .groupBy("component").agg(F.min("decision").alias("inherited"))  # "allow" sorts before "block"
    )
    inherited = aliases.join(decided, "component").select(F.col("node").alias("address"), "inherited")
    return judged.join(inherited, "address", "left").select(
        "id", "host", "path", "fit.rule", F.coalesce("fit.decision", "inherited", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark, tables: str) -> DataFrame:
    """Every page with the rule that fits its URL and the verdict."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet")).withColumnRenamed("id", "page_id")
