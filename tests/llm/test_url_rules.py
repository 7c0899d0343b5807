import random
import re
from collections import Counter
from itertools import product

import pytest

from rxweave.llm import queries
from rxweave.llm.url_rules import join_prefixes, apply_url_rules
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm.samples import assert_columns_preserved, with_conflicting_columns

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_handles_edge_case_urls_and_rule_precedence(spark):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("com", "/a/very/long/path/", "block"),
        ("b.org", "/", "allow"),
        ("org", "/x/", "block"),
        ("twice.net", None, "allow"),
        ("twice.net", "", "block"),
        (None, "/", "allow"),
        ("io", "/", "maybe"),
    ]
    long_path = "/en/" + "p" * 100_000
    expected = [
        (
            "http://EXAMPLE.com/en/A?b#c",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        ("x://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("x://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("x://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com/en", "example.com", "/en", "com/", "allow"),
        (
            f"x://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        (
            "x://É.com/a/very/long/path/",
            "É.com",
            rules[3][1],
            "com/a/very/long/path/",
            "block",
        ),
        ("x://b.org/x/y", "b.org", "/x/y", "b.org/", "allow"),
        ("x://twice.net?q=x://com/", "twice.net", "", "twice.net", "block"),
        ("x://example.com", "example.com", "", None, "block"),
        ("x://example.com:80/en/", "example.com:80", "/en/", None, "block"),
        ("x://example.com./\n", "example.com.", "/\n", None, "block"),
        ("x://a.io/", "a.io", "/", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url STRING")
    pages = with_conflicting_columns(pages, "host", "rule", "fitting")
    verdicts = apply_url_rules(
        pages, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert_rows(verdicts.select("url", "host", "path", "rule", "verdict"), expected)
    assert_columns_preserved(verdicts, "fitting")


def test_prefix_join_matches_deeply_nested_prefixes_across_range_partitions(
    spark, many_ranges
):
    rng = random.Random(1)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices("ab😀", k=rng.randint(0, max_length)))

    prefixes = {random_string(5) for _ in range(60)} | {
        "a" * length for length in range(140)
    }
    key_rows = list(
        enumerate([random_string(7) for _ in range(200)] + ["a" * 135] * 100)
    )
    joined = join_prefixes(
        spark.createDataFrame(key_rows, "n INT, key STRING"),
        spark.createDataFrame([(prefix,) for prefix in prefixes], "prefix STRING"),
    )
    assert_rows(
        joined,
        [(n, key, p) for n, key in key_rows for p in prefixes if key.startswith(p)],
    )


def brute_force_match_url(url: str | None, rules: list[tuple]) -> tuple:
    """Return (host, path, rule, verdict) for a URL by checking every rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_nested_rules_match_brute_force(spark, many_ranges):
    # The URLs are synthetic, and rules that match the same URL never tie on length.
    rng = random.Random(0)
    labels = ["a" * 8, "a" * 7 + "-", "b" * 8]
    hosts = [
        ".".join(parts)
        for depth in (1, 2, 3)
        for parts in product(labels, repeat=depth)
    ]
    paths = [
        "/" + "".join(parts)
        for depth in range(4)
        for parts in product("x/é", repeat=depth)
    ]
    rule_keys = rng.sample(list(product(hosts, paths)), 150)
    rules = [(*rule_key, rng.choice(["allow", "block"])) for rule_key in rule_keys]
    prefixes, suffixes = ["s://", "s://a", "s://B.", ""], ["", "x", "?/x", "#x"]
    urls = [
        "".join(map(rng.choice, (prefixes, hosts, paths, suffixes)))
        for _ in range(3000)
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url STRING")
    verdicts = apply_url_rules(pages, spark.createDataFrame(rules, RULES_SCHEMA))
    assert_rows(verdicts, [(url, *brute_force_match_url(url, rules)) for url in urls])


@pytest.mark.parametrize("hot_url", [None, "x://example.com/en/"])
def test_skewed_url_is_spread_across_partitions(spark, hot_url):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    urls = [hot_url if n % 2 else f"x://a.com/{n}" for n in range(4000)]
    pages = session.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    rules = session.sql(queries.URL_RULES)
    verdict_rows = collect_sorted_rows(
        apply_url_rules(pages, rules).selectExpr("*", "spark_partition_id()")
    )
    rule_rows = collect_sorted_rows(rules)
    expected = [
        (n, url, *brute_force_match_url(url, rule_rows)) for n, url in enumerate(urls)
    ]
    assert [row[:-1] for row in verdict_rows] == expected
    assert max(Counter(row[-1] for row in verdict_rows).values()) < len(urls) / 4


def test_rule_host_containing_slash_does_not_match_url_path(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("//x.com", "", "block")], RULES_SCHEMA
    )
    verdicts = apply_url_rules(spark.sql("SELECT 's://a.com/x./' AS url"), rules)
    assert collect_sorted_rows(verdicts, "rule", "verdict") == [("com/", "allow")]


def test_query_matches_brute_force(spark, small_data):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{small_data}/pages.parquet"), "page_id", "url"
    )
    rules = collect_sorted_rows(spark.sql(queries.URL_RULES))
    expected = [(page_id, *brute_force_match_url(url, rules)) for page_id, url in pages]
    assert_rows(queries.url_verdicts(spark, small_data), expected)


def test_handles_empty_inputs(spark):
    pages = spark.sql("SELECT 'x://a.com/' AS url")
    rules = spark.sql(queries.URL_RULES)
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert_rows(
        apply_url_rules(pages, rules.limit(0)),
        [("x://a.com/", "a.com", "/", None, "allow")],
    )


def test_query_matches_reference_sql(spark, medium_data):
    verdicts = queries.url_verdicts(spark, medium_data)
    assert_matches_sql(verdicts, queries.URL_VERDICTS_SQL, medium_data)


def test_host_normalization_prevents_rule_bypass(spark):
    # The URLs are synthetic.
    hosts = [
        "a.example.com:80",
        "example.com.",
        "me:a@b@Example.com.:",
        "example.com@example.org",
    ]
    pages = spark.createDataFrame(
        [(n, f"http://{host}/") for n, host in enumerate(hosts)]
    )
    rules = spark.sql("SELECT 'example.com' AS host, '/' AS path, 'block' AS verdict")
    verdicts = apply_url_rules(pages.toDF("page_id", "url"), rules, bare_hosts=True)
    assert [(page.host, page.verdict) for page in sorted(verdicts.collect())] == [
        ("a.example.com", "block"),
        ("example.com", "block"),
        ("example.com", "block"),
        ("example.org", "allow"),
    ]
