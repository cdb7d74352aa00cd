"""Tests for URL rules and their propagation via redirects and canonical links. All sites are fictional."""

import re

import pyarrow.parquet as pq
import pytest

from fieldtally.llm import plans
from fieldtally.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES = (UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test"))


def make_canonical_html(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://É.planet/a\nb", "É.planet", "/a\nb", None, ALLOW),
        ("x?to=y://a.net/z://org/fr/", "a.net", "/z://org/fr/", "net/", BLOCK),
        ("http://tie.test/", "tie.test", "/", "tie.test/", ALLOW),
        ("example.net/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rules = (*plans.URL_RULES, UrlRule(ALLOW, "tie.test"), UrlRule(BLOCK, "tie.test"))
    pages_df = make_df(
        spark,
        [(page_id, case[0], None) for page_id, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "rule", "links"), rules
    ).drop("alias_rule")
    assert rows(result_df) == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    meta_refresh = "<META content=\"0; URL='//mirror.test/a'\" http-equiv=refresh>"
    ignored_html = f"<!-- {make_canonical_html('http://bad.test/1')} --><script>{meta_refresh}</script>"
    pages = [
        (
            1,
            "http://mirror.test/a",
            "x" * 10**6 + make_canonical_html("http://bad.test/1"),
        ),
        (2, "http://short.test/", meta_refresh),
        (3, "https://MIRROR.test/a?utm_source=feed#top", ""),
        (4, "http://mirror.test/deep/b", make_canonical_html("../a")),
        (5, "http://mirror.test/a?page=2", ignored_html),
        (6, "http://hop0.test/", None),
        (7, "http://bad.test/2", make_canonical_html("http://between.test/")),
        (8, "http://between.test/", make_canonical_html("http://good.test/")),
        (9, "http://good.test/", make_canonical_html("http://[broken")),
        (10, None, make_canonical_html("http://bad.test/1")),
        *[(None, "http://short.test/", None)] * 2,
    ]
    redirects = [
        (f"http://hop{n}.test/", f"http://hop{n + 1}.test/") for n in range(40)
    ]
    redirects += [
        ("http://hop40.test/", "http://www.bad.test/3"),
        (None, "http://bad.test/3"),
    ]
    result_df = apply_url_rules(
        make_df(spark, pages, PAGES_SCHEMA),
        RULES,
        make_df(spark, redirects, "source string, target string"),
    )
    assert rows(result_df, "page_id", "verdict", "alias_rule") == [
        *((page_id, BLOCK, "bad.test/") for page_id in (1, 2, 3, 4)),
        (5, ALLOW, None),
        (6, BLOCK, "bad.test/"),
        (7, BLOCK, None),
        (8, ALLOW, "good.test/"),
        (9, ALLOW, None),
        (10, ALLOW, None),
        *[(None, BLOCK, "bad.test/")] * 2,
    ]


def test_empty_input_returns_no_rows_and_empty_rules_allow_all(spark):
    assert rows(apply_url_rules(make_df(spark, [], PAGES_SCHEMA), RULES)) == []
    pages_df = make_df(spark, [(1, "http://bad.test/", None)], PAGES_SCHEMA)
    assert rows(apply_url_rules(pages_df, []), "verdict") == [(ALLOW,)]


def test_url_verdicts_match_brute_force_reference(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in plans.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        _, *decision = max(matching_rules, default=(0, None, ALLOW))
        expected.append((page["page_id"], host.lower(), path, *decision))
    assert rows(plans.url_verdicts(spark, sample).drop("alias_rule")) == sorted(
        expected
    )
