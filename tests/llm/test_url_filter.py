"""Tests for URL rules and path templates, using synthetic URLs and pages."""

import pytest
from pyspark.sql import functions as F

from pedalpulse.llm.path_templates import TemplateTree
from pedalpulse.llm.queries import URL_RULES
from pedalpulse.llm.url_filter import UrlRule, classify_urls, is_low_quality_page
from pedalpulse.operators.records import create_local_dataframe
from tests.llm.corpus import make_text, words
from tests.support.compare import assert_rows

PAGE_SCHEMA = "url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://A.Example.COM/en/x?q=/1#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/fr/://b.com/", "net", "/fr/://b.com/", "net/fr/", "block"),
        ("http://É.net/es", "É.net", "/es", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_local_dataframe(
        spark, [(row[0], None) for row in expected], PAGE_SCHEMA
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("host", "template", "key", "_key")}
    )
    result_df = classify_urls(
        pages_df, F.col("bad"), URL_RULES, TemplateTree(max_depth=1)
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), expected)
    assert {"key", "_key"} < set(result_df.columns) and len(
        {*result_df.columns}
    ) == len(result_df.columns)


def test_variable_segments_become_wildcards_and_similar_branches_merge(spark):
    slugs = [f"{first}-{second}" for first, second in zip(words(1, 20), words(2, 20))]
    rows = [
        (f"http://a.org/{section}/{slug}", False)
        for section in ("news", "blog")
        for slug in slugs
    ]
    rows += [(f"http://a.org/tag/{n}", n > 0) for n in range(20)]
    rows += [(f"http://a.org/search/{n}", True) for n in range(20)]
    rows += [("http://a.org/tag/777", None), ("http://c.org/lone", True)]
    rows += [(f"http://b.org/tag/{n:08x}ab/x/y", False) for n in range(19)]
    pages_df = create_local_dataframe(spark, rows, PAGE_SCHEMA)

    result_df = classify_urls(pages_df, F.col("bad"), tree=TemplateTree(max_depth=2))

    # 40 of the 100 labels are bad, so smoothing adds 2 bad pages out of 5.
    assert_rows(
        result_df.groupBy("template", "purity", "verdict").count(),
        [
            ("a.org/{blog..news}/*", 2 / 45, "allow", 40),
            ("a.org/{search..tag}/{n}", 41 / 45, "block", 41),
            ("b.org/tag/{id}/**", 2 / 24, "allow", 19),
            ("c.org/*", 3 / 6, "allow", 1),
        ],
    )


def test_rule_overrides_template_even_for_very_long_url(spark):
    rows = [(f"http://{host}/{'a-' * 50_000}", True) for host in ("a.org", "b.org")] * 6
    pages_df = create_local_dataframe(spark, rows, PAGE_SCHEMA)
    result_df = classify_urls(
        pages_df, F.col("bad"), [UrlRule("b.org", "", "allow")]
    ).select("host", "verdict")
    assert_rows(result_df.distinct(), [("a.org", "block"), ("b.org", "allow")])


def test_empty_input_returns_empty_result(spark):
    result_df = classify_urls(
        create_local_dataframe(spark, [], PAGE_SCHEMA), F.col("bad"), URL_RULES
    )
    assert "verdict" in result_df.columns and result_df.isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("a.org", "/", "deny")


def test_labels_low_quality_pages_by_url_and_content(spark):
    article = f"<p>{make_text(1)}</p>"
    expected = [
        (
            "http://a.org/",
            f"<script>$|$|$|$|$|$|</script><!-- ########## -->{article}",
            False,
        ),
        ("http://a.org/", f"<script>{make_text(2)}</script><p>Soon</p>", True),
        ("http://a.org/", article.replace(" ", " | "), True),
        ("http://best-Casino.org/", article, True),
        ("http://alphabets.org/", article, False),
        (None, "", True),
        ("http://a.org/", None, None),
    ]
    pages_df = create_local_dataframe(
        spark, [row[:2] for row in expected], "url string, html string"
    )
    assert_rows(
        pages_df.select("*", is_low_quality_page(F.col("url"), F.col("html"))), expected
    )
