"""Tests for URL filtering rules. All URLs are synthetic."""

import pytest

from rostrum.llm import queries, queries_sql
from rostrum.llm.url_filter import ALLOW, BLOCK, UrlRule, build_trie, apply_url_rules
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://xorg/",
        "x://.org//",
    ],
    *["HTTP://WWW.Example.ORG/en/12", "a://example.org/EN/1", "a://example.org/es"],
    *[
        "a://example.org:80/es/",
        "a://com?/de/",
        "a://b.com/fr/#/de/",
        "a://b.net/?u=c://com/de/",
    ],
    *["a://notexample.org/es/", "a\n://b.org/\n", "a://É.com/de/"],
    "a://" + "x." * 50_000 + "com/de/" + "y/" * 50_000,
]


def test_url_verdicts_match_sql_for_typical_and_edge_case_urls(
    spark, small_dir, tmp_path
):
    pages = spark.createDataFrame(enumerate(EDGE_CASE_URLS), "page_id long, url string")
    with_conflicting_columns(pages).write.parquet(f"{tmp_path}/pages.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        assert_matches_sql(
            queries.url_verdicts(spark, data_dir), queries_sql.URL_VERDICTS, data_dir
        )


@pytest.mark.parametrize("per_trie", [2, 100])
def test_rule_precedence_is_independent_of_trie_count(spark, per_trie):
    rules = [(ALLOW, "a.net", "/"), (BLOCK, "net", "/ab"), (BLOCK, "NET", "/abc")]
    rules += [(BLOCK, "b.net", ""), (ALLOW, "b.net", "")]
    expected = [
        *[("x://a.net/ab", "a.net/", ALLOW)] * 2,
        ("x://a.net/abcd/e", "net/abc", BLOCK),
        ("x://c.b.net", "b.net", BLOCK),
        (None, None, "ask"),
    ]
    pages = spark.createDataFrame(
        [(row[0], 0) for row in expected], "url string, rule int"
    )
    pages = with_conflicting_columns(pages.coalesce(1))
    actual = apply_url_rules(pages, map(UrlRule._make, rules), "ask", per_trie)
    assert actual.columns == [*pages.columns, "host", "path", "verdict"]
    assert_same_rows(actual.select("url", "rule", "verdict"), expected)


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages = spark.createDataFrame([("x://org/",)], "url string")
    assert apply_url_rules(pages.limit(0), queries.URL_RULES).isEmpty()
    assert apply_url_rules(pages, []).first().verdict == ALLOW
    with pytest.raises(ValueError, match="maybe"):
        build_trie([UrlRule("maybe", "org")])
