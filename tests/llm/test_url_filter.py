import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline.llm import queries, queries_sql
from ebbline.llm.url_filter import (
    Rule,
    host_word_rule,
    index_rules,
    classify_urls,
    build_rule_table,
    site_rule,
)
from ebbline.session import create_local_df
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_table, rows

# All URLs in this file are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org/",
    "http://a.org",
    "http://a.org?x=/",
    "http://aorg/",
    "HTTP://WWW.Example.ORG/es/x?q#f",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org/en/1",
    "http://example.org/en/21",
    "http://a.net/example.org/es/",
    "http://a.net?u=http://b.com/de/",
    "http://a.net#.com/de/",
    "http://É.İ.com/de/\nx",
    "http://a\n.com/fr/",
    "http://casino.example.com/fr/",
    "http://my-casino.ads.example.com/en/",
    "http://example.net/casino/",
    "http://roads.example.net/" + "a/" * 20_000,
]


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def assert_query_equals_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert_same_table(
            queries.url_verdicts(spark, data_dir),
            pa.table(connection.sql(queries_sql.URL_VERDICTS)),
        )


def test_query_matches_brute_force_sql(spark, medium_tables):
    assert_query_equals_sql(spark, medium_tables)


def test_edge_case_urls(spark, tmp_path, as_on_a_cluster):
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        tmp_path / "pages.parquet",
    )
    assert_query_equals_sql(spark, str(tmp_path))


def test_wildcards_separators_and_literal_punctuation(spark):
    rules = [
        Rule("banner", "block", "/banner/*.gif^"),
        Rule("click", "block", "||ad*.test^*?id=(1)+"),
    ]
    expected = {
        "http://a.test/banner/x/y.gif": "banner",
        "http://a.test/banner/y.gif?s": "banner",
        "http://a.test/banner/y.gifs": None,
        "http://a.test/banner/ygif": None,
        "http://x.ad9.test/go?id=(1)+": "click",
        "http://x.bad9.test/go?id=(1)+": None,
        "http://x.ad9.test/go?id=11": None,
    }
    classified_df = classify_urls(
        make_pages_df(spark, expected), build_rule_table(spark, rules)
    )
    assert rows(classified_df, "page_id", "rule") == list(enumerate(expected.values()))


def test_rules_are_indexed_by_rarest_bounded_token(spark):
    tokens_df = create_local_df(
        spark,
        [(token,) for token in "org org org example example es".split()],
        "token string",
    )
    rules = [
        site_rule("block", "example.org", "/es/"),
        site_rule("block", "example.org", "/unbounded"),
    ]
    index_df = index_rules(build_rule_table(spark, rules), tokens_df)
    assert rows(index_df, "rule", "token") == [
        ("example.org/es/", "es"),
        ("example.org/unbounded", "example"),
    ]


def test_ties_duplicates_and_column_name_collisions(spark):
    rules = [
        site_rule("allow", "a.test"),
        site_rule("block", "a.test"),
        site_rule("block", "a.test"),
    ]
    pages_df = create_local_df(
        spark,
        [(1, "x://a.test/")] * 2 + [(None, "x://b.test/")],
        "page_id long, url string",
    )
    classified_df = classify_urls(
        with_colliding_columns(pages_df), build_rule_table(spark, rules)
    )
    assert rows(classified_df, "page_id", "verdict") == [
        (None, "allow"),
        (1, "block"),
        (1, "block"),
    ]


def test_empty_pages_or_rules(spark):
    assert classify_urls(
        make_pages_df(spark, []), build_rule_table(spark, [host_word_rule("spam")])
    ).isEmpty()
    assert rows(
        classify_urls(
            make_pages_df(spark, ["x://a/"]), build_rule_table(spark, []), "block"
        ),
        "verdict",
    ) == [("block",)]


@pytest.mark.parametrize(
    "rule",
    [Rule("r", "block", "*spam*"), Rule("r", "block", None), Rule("r", None, "/a/")],
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="bounded literal token"):
        classify_urls(make_pages_df(spark, []), build_rule_table(spark, [rule]))
