"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockcast.llm.cascade import build_cascade
from dockcast.llm.queries import URL_RULES, url_verdicts
from dockcast.llm.urls import apply_url_rules, build_keyword_block_rules
from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_query_matches_sql,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
)

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"
RULES = [
    *URL_RULES,
    ("a.example.net", "", "block"),
    ("example.net", "/é", "allow"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
]
MALFORMED_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("com", "x", "block"),
    ("com", "", None),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?/es/",
    "http://EXAMPLE.org/es/#x",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.example.com/de/\n?u=http://example.org/es/",
    "http://both.test/",
    f"http://{'a.' * 20_000}example.org/en/1{'0' * 50_000}",
]


def create_url_pages_df(spark, urls: list):
    return create_df(spark, list(enumerate(urls)), "page_id BIGINT, url STRING")


def compute_expected_verdict(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_filter_cascade_is_exact_over_universe_within_size_limit(spark):
    key = F.col("id").cast("string").cast("binary").alias("key")
    members_df, universe_df = (
        spark.range(0, 200_000, step).select(key) for step in (40, 1)
    )
    cascade = build_cascade(members_df, universe_df, max_bytes=2 * 5000)
    is_member = cascade.contains(pa.array([b"%d" % i for i in range(200_000)]))
    assert is_member.nonzero()[0].tolist() == list(range(0, 200_000, 40))
    assert len(cascade.levels) > 2


@pytest.mark.parametrize(("max_filter_bytes", "joins"), [(1 << 20, False), (0, True)])
def test_longest_matching_rule_takes_precedence(spark, max_filter_bytes, joins, capsys):
    choice = Random(1).choice
    urls = EDGE_CASE_URLS + [
        f"https://{choice(['', 'a.', 'b.a.'])}example.{choice(['org', 'com', 'net'])}"
        f"/{choice(['en', 'es', 'fr', 'de', 'é'])}/{i % 30}"
        for i in range(400)
    ]
    rules_df = create_df(spark, RULES * 2 + MALFORMED_RULES, RULE_SCHEMA)
    result_df = apply_url_rules(
        create_url_pages_df(spark, urls), rules_df, max_filter_bytes=max_filter_bytes
    )
    result_df.explain()
    assert bool(re.search("Join|Exchange", capsys.readouterr().out)) == joins
    assert_rows_equal(
        result_df.drop("url"),
        [(page_id, *compute_expected_verdict(url)) for page_id, url in enumerate(urls)],
    )


def test_keyword_block_rules_match_only_whole_words_in_host(spark):
    urls = [
        "http://best-casino.test/",
        "http://roads.test/casino",
        "http://ads2.b.test",
        None,
    ]
    blocked_hosts_df = build_keyword_block_rules(
        create_url_pages_df(spark, urls * 2)
    ).select("host")
    assert_rows_equal(blocked_hosts_df, [("best-casino.test",), ("ads2.b.test",)])


def test_url_verdicts_match_sql_on_sample_data(spark, sample_data):
    assert_query_matches_sql(url_verdicts, spark, sample_data)


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    pages_df = create_df(
        spark, [(None, "http://example.org/")] * 2, "page_id BIGINT, url STRING"
    )
    rows = collect_sorted_dicts(
        apply_url_rules(
            with_conflicting_columns(pages_df),
            create_df(spark, [], RULE_SCHEMA),
            "block",
        )
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == [(None, "block")] * 2
    assert get_unchanged_columns(rows) == set(CONFLICTING_COLUMN_NAMES) - {
        "host",
        "rule",
    }
    assert (
        apply_url_rules(
            create_url_pages_df(spark, []), create_df(spark, RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
