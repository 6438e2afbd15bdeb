"""Filter URLs by host and path rules, propagating blocks through redirects and canonical links.

URLs connected by redirects or canonical links are aliases of the same page and are grouped into
connected components. A block on any URL, crawled or not, applies to its whole component, so mirrors
and short links can't bypass it. A URL's own allow rule always overrides a propagated block.
"""

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.graph import connected_components
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Captures the host, path and query of a URL.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Skip comments and scripts, which may contain tag-like text, and the body, which may contain user-generated content.
IGNORED_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|<body\b.*"
)
CANONICAL_LINK_PATTERN = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
META_REFRESH_PATTERN = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias` for each page (`page_id`, `url`).

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host and all subdomains by path prefix.
    The longest rule wins, and ties go to allow. A URL with no matching rule is blocked if `links` (`source`,
    `target`) connect it, in either direction and over any number of hops, to a URL that a rule blocks;
    `blocked_alias` is then the smallest such URL. URL comparison ignores the scheme, fragment and host case.

    A null URL, or one without `://`, has an empty host and path, no rule and no aliases, and is allowed. Rules
    without a host or a valid verdict are ignored, and a null path matches all paths. Duplicate rules and links
    count once, and duplicate pages each get the same result. Other columns are ignored, and any input may be empty.
    """
    prefix = F.coalesce("path", F.lit("")).alias("prefix")
    rules = rules.select(_ascii_lower(F.col("host")).alias("domain"), prefix, "verdict")
    rules = rules.filter((F.col("domain") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    edges = links.select(
        _normalize_url("source").alias("a"), _normalize_url("target").alias("b")
    )
    edges = edges.filter((F.col("a") != "") & (F.col("b") != ""))
    aliases = materialize(
        connected_components(edges).withColumnRenamed("node", "address")
    )

    crawled = pages.select("page_id", _normalize_url("url").alias("address"))
    rule_matches = materialize(
        _match_rules(crawled.select("address").union(aliases.select("address")), rules)
    )
    blocked = skew_join(
        aliases,
        rule_matches.filter(F.col("verdict") == BLOCK),
        ["address"],
        "left_semi",
    )
    blocked_components = blocked.groupBy("component").agg(
        F.min("address").alias("blocked_alias")
    )
    propagated_blocks = skew_join(aliases, blocked_components, ["component"]).drop(
        "component"
    )

    joined = skew_join(
        skew_join(crawled, rule_matches, ["address"], "left"),
        propagated_blocks,
        ["address"],
        "left",
    )
    blocked_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "verdict", F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    )
    return joined.select(
        "page_id",
        *_extract_host_and_path(),
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias")
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the canonical link and meta refresh from the head of each page (`url`, `html`) as `source`, `target`.

    Relative targets are resolved. Pages with a null URL or null HTML, and unparseable targets, are dropped.
    """
    head = F.regexp_replace("html", IGNORED_HTML_PATTERN, "")
    targets = F.array(
        *[
            F.regexp_extract("head", pattern, 1)
            for pattern in (CANONICAL_LINK_PATTERN, META_REFRESH_PATTERN)
        ]
    )
    return (
        pages.filter(F.col("url").isNotNull())
        .select(F.col("url").alias("source"), head.alias("head"))
        .select("source", F.explode(F.array_remove(targets, "")).alias("target"))
        .dropna()
        .withColumn(
            "target",
            F.arrow_udf(_resolve_urls, "string").asNondeterministic()(
                "source", "target"
            ),
        )
        .dropna()
    )


def _resolve_urls(sources: pa.Array, targets: pa.Array) -> pa.Array:
    def resolve(source: str, target: str) -> str | None:
        try:
            return urljoin(source, html.unescape(target))
        except ValueError:
            return None

    return pa.array(map(resolve, sources.to_pylist(), targets.to_pylist()), pa.string())


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def _normalize_url(url_col: str) -> Column:
    host, path, query = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return F.concat(_ascii_lower(host), path, query)


def _extract_host_and_path() -> list[Column]:
    url = F.concat(F.lit("://"), "address")
    return [
        F.regexp_extract(url, URL_PARTS_PATTERN, 1).alias("host"),
        F.regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
    ]


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each distinct `address` that matches a rule.

    Hosts are equi-joined to rules on their parent domains, so the cost per URL stays flat with millions of rules.
    """
    host_depth = F.size(F.split("host", r"\."))
    max_rule_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    domains = (
        addresses.select("address", *_extract_host_and_path())
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(1), F.least(host_depth, F.lit(max_rule_depth)))),
        )
        .withColumn("domain", domain)
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        skew_join(
            domains, rules, ["domain"], where=F.col("path").startswith(F.col("prefix"))
        )
        .groupBy("address")
        .agg(F.max(priority).alias("winner"))
        .select("address", "winner.rule", "winner.verdict")
    )
