"""Tests for URL filtering. All URLs are synthetic."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.llm import url_parts
from tablemill.llm.queries import URL_RULE_MATCHES_SQL, URL_RULES, url_filter_decisions
from tablemill.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.samples import PAGES_SCHEMA, documents
from tests.support.tables import assert_same_rows


def run_url_filter(spark, pages, rules, redirects=None):
    redirects_df = redirects and create_local_dataframe(
        spark, redirects, "source string, location string"
    )
    return apply_url_rules(
        documents(spark, pages, PAGES_SCHEMA),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
        redirects_df,
    )


def canonical_link_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_url_filter_decisions_match_reference_sql(data):
    actual = [
        (
            row["page_id"],
            row["host"],
            row["path"],
            row["rule"],
            row["rule"] and row["verdict"],
        )
        for row in data.run(url_filter_decisions)
    ]
    assert_same_rows(actual, data.duckdb.sql(URL_RULE_MATCHES_SQL).fetchall())


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "://WWW.Example.com/en/a?x=/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            True,
        ),
        "http://a.b.c.example.com/en/#x": (
            "a.b.c.example.com",
            "/en/",
            "example.com/en/",
            False,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", True),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", True),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, True),
        "://É.net/es/\nx": ("É.net", "/es/\nx", "net/es/", False),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, True),
        "http://tie.test/": ("tie.test", "/", "tie.test", True),
        "example.com/en/": ("", "", None, True),
        "": ("", "", None, True),
        None: ("", "", None, True),
    }
    tied_rules = [("block", "TIE.test", None), ("allow", "tie.test", "")]
    edge_case_rules = [*tied_rules, ("block", None, ""), (None, None, None)]
    actual = run_url_filter(
        spark, [(1, url, None) for url in cases], URL_RULES + edge_case_rules
    ).collect()
    assert {
        r.url: (r.host, r.path, r.rule, r.verdict == "allow") for r in actual
    } == cases


def test_handles_skewed_host_with_many_rules_and_pages(spark):
    ids = spark.range(100_000)
    rules = ids.selectExpr(
        "if(id % 2 = 0, 'allow', 'block') AS action",
        "'big.test' AS host",
        "'/' || id AS path",
    )
    pages = ids.selectExpr(
        "id AS page_id", "'http://a.big.test/' || id AS url", "'' AS html"
    )
    actual = apply_url_rules(pages, rules.union(rules))
    is_correct = (
        "rule = 'big.test/' || page_id AND (verdict = 'allow') = (page_id % 2 = 0)"
    )
    assert actual.selectExpr("count(*)", f"count_if({is_correct})").first() == (
        100_000,
        100_000,
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh_html = "<META HTTP-EQUIV=Refresh CONTENT='0; URL=//short.test/1'>"
    pages = [
        (
            1,
            "http://mirror.test/a",
            "x" * 2_000_000 + canonical_link_html("http://hop.test/0"),
        ),
        (2, "http://other.test/", meta_refresh_html),
        (3, "http://good.test/a", canonical_link_html("http://bad.test/x")),
        (4, "http://mirror.test/a?utm_source=feed#top", ""),
        (5, "http://clean.test/a", canonical_link_html("/b")),
        (
            6,
            "http://quoting.test/",
            f"<!-- {canonical_link_html('http://bad.test/x')} -->",
        ),
        *[(None, "http://hop.test/3", None)] * 2,
    ]
    redirect_chain = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(9)
    ]
    cross_host_redirects = [
        (redirect_chain[-1][1], "http://bad.test/x"),
        ("http://short.test/1", redirect_chain[5][0]),
    ]
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    actual = run_url_filter(
        spark,
        pages,
        rules,
        [*redirect_chain, *cross_host_redirects, (None, "http://clean.test/b")],
    ).collect()
    assert sorted(((r.page_id, r.verdict, r.blocked_by) for r in actual), key=str) == [
        (1, "block", "bad.test/"),
        (2, "block", "bad.test/"),
        (3, "allow", None),
        (4, "block", "bad.test/"),
        (5, "allow", None),
        (6, "allow", None),
        *[(None, "block", "bad.test/")] * 2,
    ]


def test_alias_url_resolution_matches_urljoin(spark):
    base_url = "https://site.test/a/b/c?q=1"
    references = (
        "d ./d?x=../y ../d ../../../d /d //far.test/d ?p=2 ftp://f.test".split()
    )
    pages = create_local_dataframe(
        spark, enumerate(map(canonical_link_html, references)), "n int, html string"
    )
    actual = pages.select(
        "n", url_parts.extract_alias_urls(F.lit(base_url), F.col("html"))
    ).collect()
    assert [targets for _, targets in sorted(actual)] == [
        [urljoin(base_url, r)] for r in references
    ]


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).count() == 0
    assert (
        run_url_filter(spark, [(1, "http://a.net/es/", "")], []).first().verdict
        == "allow"
    )
