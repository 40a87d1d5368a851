"""Tests for URL classification, checked against hand-written cases and brute-force rule matching."""

import random

import pytest

from landfall.crosscheck import duckdb_sql
from landfall.llm import jobs
from landfall.llm.url_rules import classify_urls, create_rules_df
from tests.llm.corpus import count_matching_partitions, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, create_df

RULES_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def create_urls_df(spark, urls):
    return create_df(spark, list(zip(urls)), "url string")


def test_longest_matching_rule_takes_precedence(spark):
    www = "www.example.com"
    long_host = "a." * 5000 + "net"
    long_path = "/fr" + "/x" * 5000
    expected = [
        ("https://WWW.Example.com/en/1?q=/", www, "/en/1", f"{www}/en/", "allow"),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://a.net?to=http://b.net/es/", "a.net", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("://É.NET/es/\n", "É.net", "/es/\n", "net/es/", "block"),
        (f"ftp://{long_host}{long_path}", long_host, long_path, "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected])
    )
    classified_df = classify_urls(urls_df, create_rules_df(spark, jobs.URL_RULES))
    assert_rows_equal(
        classified_df.select(*RESULT_COLUMNS, "location"),
        [(*row, "mine") for row in expected],
    )


def test_matches_brute_force_with_prefix_collisions_and_no_broadcast(spark, as_if_huge):
    rng = random.Random(0)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=9)))[: rng.randint(0, max_path_length)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 5))
        for _ in range(80)
    ]
    expected = []
    for host, path in (generate_host_and_path(5, 8) for _ in range(400)):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    urls_df = create_urls_df(spark, [row[0] for row in expected])
    rules_df = create_df(
        spark,
        [*rules, *rules[:5], ("block", None, "/"), ("block", "", None)],
        RULES_SCHEMA,
    )
    assert_rows_equal(
        classify_urls(urls_df, rules_df, default="block", prefix_bytes=1), expected
    )


def test_skewed_urls_are_spread_across_partitions(spark, as_if_huge):
    url_expr = "CASE id % 3 WHEN 0 THEN 'http://a.net/es/' WHEN 1 THEN 'http://a.com/' || id END AS url"
    urls_df = spark.range(9000, numPartitions=8).selectExpr(url_expr)
    classified_df = classify_urls(urls_df, create_rules_df(spark, jobs.URL_RULES))
    expected = [
        ("net/es/", "block", 3000),
        ("com/", "allow", 3000),
        (None, "allow", 3000),
    ]
    assert_rows_equal(classified_df.groupBy("rule", "verdict").count(), expected)
    assert count_matching_partitions(classified_df, "verdict = 'block'") > 2
    assert count_matching_partitions(classified_df, "url IS NULL") > 2


def test_handles_empty_rules_or_urls(spark):
    classified_df = classify_urls(
        create_urls_df(spark, ["http://a.net/es/"]), create_rules_df(spark, [])
    )
    assert_rows_equal(classified_df.select("rule", "verdict"), [(None, "allow")])
    assert (
        classify_urls(
            create_urls_df(spark, []), create_rules_df(spark, jobs.URL_RULES)
        ).count()
        == 0
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="verdict must be"):
        classify_urls(
            create_urls_df(spark, []), create_rules_df(spark, [("deny", "net", "/")])
        )


def test_url_verdicts_job_matches_reference_sql(spark, sample_dir):
    job = jobs.url_verdicts
    assert_matches_sql(job(spark, sample_dir), duckdb_sql(job), sample_dir)
