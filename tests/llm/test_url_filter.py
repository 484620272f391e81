from urllib.parse import urljoin

from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_matches_sql,
    assert_passed_through,
    assert_same,
    conflicting_columns,
)
from viewledger.llm import queries, sql
from viewledger.llm.url_filter import filter_urls
from viewledger.llm.urls import extract_aliases, resolve_url
from viewledger.session import create_small_dataframe


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    extra_columns = [
        F.lit(value).cast("string").alias(name)
        for name, value in conflicting_columns("address", "verdict").items()
    ]
    return filter_urls(
        create_small_dataframe(spark, pages, "url string, html string").select(
            "*", *extra_columns
        ),
        create_small_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        redirects
        and create_small_dataframe(spark, redirects, "source string, target string"),
    ).collect()


def canonical_link_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x=/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        (
            "x://a.test/b://example.com/de/",
            "a.test",
            "/b://example.com/de/",
            None,
            "allow",
        ),
        ("http://" + "a." * 5000 + "net/", "a." * 5000 + "net", "/", "net/", "block"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        *[
            (
                "https://example.com/de/",
                "example.com",
                "/de/",
                "example.com/de/",
                "block",
            )
        ]
        * 2,
    ]
    result = run_url_filter(spark, [(row[0], None) for row in expected])
    assert_same(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in result],
        expected,
    )
    assert_passed_through(result, "address")


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rules = [
        ("A.test", None, "block"),
        ("a.test", "", "allow"),
        (None, "/", "block"),
        ("b.test", "/", "maybe"),
    ]
    result = run_url_filter(
        spark, [("http://a.test/", ""), ("http://b.test/", "")], rules
    )
    assert_same(
        [(row.rule, row.verdict) for row in result],
        [("a.test", "allow"), (None, "allow")],
    )


def test_blocks_propagate_through_aliases_unless_explicitly_allowed(spark, as_if_huge):
    alias_chain = [
        (f"http://hop.test/{n}", canonical_link_html(n + 1)) for n in range(12)
    ]
    pages = [
        *alias_chain,
        (
            "https://hop.test/12?utm_source=feed#top",
            '<meta http-equiv=refresh content="0; URL=//spam.net/x">',
        ),
        ("http://mirror.test/", canonical_link_html("http://example.net/en/")),
        ("http://example.net/de/", canonical_link_html("/en/")),
        ("http://short.test/a", None),
        ("http://alone.test/", canonical_link_html("http://alone.test/")),
        ("http://hop.test/1?page=2", ""),
    ]
    result = run_url_filter(
        spark,
        pages,
        redirects=[("http://short.test/a", "http://example.com/de/1"), (None, None)],
    )
    assert {row.url: (row.verdict, row.rule, row.alias_rule) for row in result} == {
        **{url: ("block", None, "net/") for url, _ in pages[:13]},
        "http://mirror.test/": ("allow", None, "example.net/en/"),
        "http://example.net/de/": ("block", "net/", None),
        "http://short.test/a": ("block", None, "example.com/de/"),
        "http://alone.test/": ("allow", None, None),
        "http://hop.test/1?page=2": ("allow", None, None),
    }


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "/g",
        "//g/h",
        "?y",
        "#s",
        "",
        ".",
        "..",
        "../g?x/../y",
        "../../../g",
        "g/./h/..",
        "ftp://x/",
    ]
    cases = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    resolved_df = create_small_dataframe(
        spark, cases, "base string, reference string"
    ).select(resolve_url(F.col("base"), F.col("reference")))
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*case) for case in cases
    ]


def test_extracts_aliases_only_from_valid_canonical_and_refresh_tags(spark):
    html = f"""<!-- {canonical_link_html("/comment")} --><script>write('{canonical_link_html("/script")}')</script>{"<p>long</p>" * 50_000}
        <link rel=stylesheet href=/css><LINK HREF='/a?b=1&amp;c=2' REL=Canonical><link rel="canonical">
        <meta content="5;url='/later'" http-equiv="Refresh"><meta http-equiv="refresh" content="30">"""
    assert create_small_dataframe(spark, [(html,)], "html string").select(
        extract_aliases(F.col("html"))
    ).first()[0] == [
        "/a?b=1&c=2",
        "/later",
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, []) == []
    assert [
        row.verdict for row in run_url_filter(spark, [("http://a.net/", "")], rules=[])
    ] == ["allow"]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sql.MATCHING_URL_RULES, sample_dir
    )


def test_resolve_url_handles_deeply_nested_path(spark):
    reference = F.concat(F.repeat(F.lit("a/"), 100_000), F.lit("./b/../../c"))
    resolved = (
        spark.range(1)
        .select(resolve_url(F.lit("http://example.org/"), reference))
        .first()[0]
    )
    assert resolved == f"http://example.org/{'a/' * 99_999}c"
