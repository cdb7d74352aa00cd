"""URL filtering that propagates block rules to a page's aliases.

A blocked site is often reachable through URL shorteners, mirrors and old domains. Redirects and
canonical links form a graph whose connected components group the aliases of each page. A URL that
matches no rule inherits the verdict of its component.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from fieldtally.llm.arrays import text_udf
from fieldtally.operators.graph import connected_components
from fieldtally.operators.joins import attach
from fieldtally.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w*|fbclid|gclid)(=|$)|^$"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
)
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]+)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"'>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, with a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule needs a host and the verdict {ALLOW} or {BLOCK}")


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
) -> DataFrame:
    """Return the id, `host`, `path`, `rule`, `verdict` and `alias_rule` for each row of `pages`.

    `pages` has `url` and `html` columns. Aliases come from canonical links and meta refresh tags.
    `redirects` optionally adds `source` to `target` redirects followed by a crawler.

    The longest matching rule applies, with allow taking precedence on ties. An unmatched URL is
    blocked if at least one alias, crawled or not, is blocked by a rule and none is allowed by one;
    otherwise it is allowed. `alias_rule` is the inherited rule. URLs are compared ignoring scheme,
    host case, fragment and tracking parameters.

    A URL that is null or lacks `://` has an empty host and path and no aliases, and is allowed.
    Null HTML and unresolvable links add no aliases. Ids may be null or duplicated, other columns
    are ignored, and empty input gives empty output. HTML is read once, in full, and never shuffled.
    """
    crawled = checkpoint(
        pages.select(
            col(id_col).alias("id"),
            "url",
            _extract_link_targets(col("html")).alias("links"),
        )
    )
    links = crawled.select(col("url").alias("source"), explode("links").alias("link"))
    alias_pairs = links.select(
        "source", text_udf(_resolve_urls, "string")("source", "link").alias("target")
    )
    if redirects is not None:
        alias_pairs = alias_pairs.union(redirects.select("source", "target"))
    edges = checkpoint(
        alias_pairs.select(
            _normalize_url("source").alias("a"), _normalize_url("target").alias("b")
        )
    )

    components = checkpoint(connected_components(edges.filter(col("a") != col("b"))))
    matched_nodes = _with_matching_rule(components, col("node"), rules).filter(
        col("rule").isNotNull()
    )
    precedence = struct((col("verdict") == ALLOW).alias("allows"), "rule", "verdict")
    component_rules = matched_nodes.groupBy("component").agg(
        F.max(precedence).alias("inherited")
    )
    inherited_rules = attach(
        components, component_rules, ["component"], "inner"
    ).select("node", "inherited")

    normalized_pages = crawled.select("id", "url", _normalize_url("url").alias("node"))
    pages_with_rules = _with_matching_rule(
        attach(normalized_pages, inherited_rules, ["node"]), col("url"), rules
    )
    return pages_with_rules.select(
        col("id").alias(id_col),
        "host",
        "path",
        "rule",
        coalesce("verdict", "inherited.verdict", lit(ALLOW)).alias("verdict"),
        when(isnull("rule"), col("inherited.rule")).alias("alias_rule"),
    )


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _host(url: Column | str) -> Column:
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _normalize_url(url: Column | str) -> Column:
    """Lowercase the host and drop the scheme, fragment and tracking parameters; null if no host."""
    parameters = F.filter(
        split(_url_part(url, 3), "&"), lambda p: ~p.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    host = nullif(_host(url), lit(""))
    query = array_join(parameters, "&")
    return concat(lit("://"), host, _url_part(url, 2), lit("?"), query)


def _with_matching_rule(
    df: DataFrame, url: Column, rules: Sequence[UrlRule]
) -> DataFrame:
    """Add `host`, `path`, and the best matching `rule` and its `verdict` (null if unmatched).

    Rules are joined on host suffix, once per distinct number of domain labels in the rules,
    so the cost per URL does not grow with the number of rules.
    """
    rules_by_depth = defaultdict(list)
    for rule in rules:
        name = rule.host + rule.path
        entry = (
            rule.host,
            len(name),
            rule.verdict == ALLOW,
            name,
            rule.path,
            rule.verdict,
        )
        rules_by_depth[rule.host.count(".") + 1].append(entry)

    rule_schema = "length int, allows boolean, rule string, path string, verdict string"
    empty_rules = array().cast(f"array<struct<{rule_schema}>>")
    df = df.withColumns(
        {"host": _host(url), "path": _url_part(url, 2), "fitting": empty_rules}
    )
    for depth, entries in rules_by_depth.items():
        rules_df = df.sparkSession.createDataFrame(
            entries, f"suffix string, {rule_schema}"
        )
        rules_by_suffix = rules_df.groupBy("suffix").agg(
            collect_list(struct(rules_df.columns[1:])).alias("listed")
        )
        matching_rules = F.filter(
            "listed", lambda rule: col("path").startswith(rule.path)
        )
        df = (
            df.withColumn("suffix", substring_index("host", ".", -depth))
            .transform(attach, rules_by_suffix, ["suffix"])
            .withColumn(
                "fitting", concat("fitting", coalesce(matching_rules, empty_rules))
            )
            .drop("suffix", "listed")
        )
    best_match = array_max("fitting")
    return df.withColumns(
        {"rule": best_match.rule, "verdict": best_match.verdict}
    ).drop("fitting")


def _extract_link_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's first canonical link and first meta refresh."""
    markup = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    patterns = (
        (_CANONICAL_TAG_PATTERN, _CANONICAL_TARGET_PATTERN),
        (_REFRESH_TAG_PATTERN, _REFRESH_TARGET_PATTERN),
    )
    targets = [
        regexp_extract(regexp_extract(markup, tag, 0), target, 1)
        for tag, target in patterns
    ]
    return array_remove(array(targets), "")


def _resolve_urls(bases: pa.Array, links: pa.Array) -> pa.Array:
    def resolve_url(base: str, link: str) -> str | None:
        try:
            return urljoin(base, link.replace("&amp;", "&"))
        except ValueError:
            return None

    return pa.array(map(resolve_url, bases.to_pylist(), links.to_pylist()), pa.string())
