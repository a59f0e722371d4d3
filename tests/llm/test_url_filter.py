"""Tests for rule-based and vocabulary-based URL filtering, using synthetic URLs."""

from itertools import product

from claimtally.llm import jobs
from claimtally.llm.__main__ import main
from claimtally.llm.url_filter import Vocabulary, classify_urls, build_rule_table
from tests.compare import assert_rows
from tests.llm.corpus import CLASHING_COLUMNS, run_sql, with_clashing_columns

SCHEMA = "page_id bigint, url string"


def test_job_matches_reference_sql(spark, data_dir):
    result = jobs.url_filter(spark, data_dir).selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert_rows(result, run_sql(data_dir, "pages", jobs.URL_RULES_SQL))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, no_broadcast):
    cases = {
        "https://WWW.Example.NET/en/porn?x": (
            "www.example.net",
            "/en/porn",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?p=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/#/x": ("planet", "/", None, "allow"),
        "x://É.example.com/de/\n://b": (
            "É.example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/"
        + "y" * 500_000: ("a.org", "/fr/" + "y" * 500_000, "org/fr/", "allow"),
        "http://b.io/a/": ("b.io", "/a/", "b.io/", "allow"),
        "http://c.io/": ("c.io", "/", "c.io/", "block"),
        "a.net/xxx": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tied_rules = [
        ("block", "io", "/a/"),
        ("allow", "b.io", "/"),
        ("allow", "c.io", "/"),
        ("block", "C.io", "/"),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame([(None, url) for url in cases] * 2, SCHEMA),
        "host",
        "best",
    )
    classified_df = classify_urls(
        pages, build_rule_table(spark, [*jobs.URL_RULES, *tied_rules])
    )
    assert classified_df.columns[: len(CLASHING_COLUMNS) + 4] == [
        "page_id",
        "url",
        *CLASHING_COLUMNS,
        "best",
        "host",
    ]
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *cases[url]) for url in cases] * 2,
    )


def test_applies_longest_match_when_rules_are_skewed_to_one_host(spark):
    rules = [
        (("allow", "block")[n % 2], "videos.example", f"/v/{n}")
        for n in range(0, 3000, 3)
    ]
    rules += [
        ("allow", "videos.example", "/v/3"),
        ("block", "example", "/v/"),
        ("block", "m.videos.example", "/v/1"),
    ]
    hosts = ("videos.example", "m.videos.example", "novideos.example")
    paths = ["", "/é", "/v/" + "3" * 9999]
    host_paths = [
        *product(hosts, [*paths, *(f"/v/{n}" for n in range(0, 4000, 31))])
    ] * 2
    expected = [("", "", None, "allow")]
    for host, path in host_paths:
        matches = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matches),
            default=("allow", None),
        )
        expected.append((host, path, rule, verdict))
    pages = spark.createDataFrame(
        [(None, None), *((1, f"http://{host}{path}") for host, path in host_paths)],
        SCHEMA,
    )
    classified_df = classify_urls(
        with_clashing_columns(pages, "place", "offer"), build_rule_table(spark, rules)
    )
    assert_rows(classified_df.select("host", "path", "rule", "verdict"), expected)


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.example/PORN": (1, 0, "block"),
        "http://a.example/?q=%78xx24": (1, 0, "block"),
        "http://casino-win.example/": (0, 2, "block"),
        "http://casino.example/casino/casino": (0, 1, "allow"),
        "http://cheap.example/free": (0, 2, "allow"),
        "http://essex.example/adulthood/maxxxi/winter": (0, 0, "allow"),
        "http://a.example/" + "z/" * 300_000 + "cheap_pills": (0, 2, "block"),
    }
    classified_df = classify_urls(
        spark.createDataFrame(list(enumerate(cases)), SCHEMA),
        build_rule_table(spark, []),
    )
    assert_rows(
        classified_df.select("url", "n_strict", "n_soft", "verdict"),
        [(url, *cases[url]) for url in cases],
    )


def test_handles_empty_input_and_empty_vocabulary(spark):
    pages = spark.createDataFrame([(1, "http://xxx.example/")], SCHEMA)
    rules = build_rule_table(spark, jobs.URL_RULES)
    assert classify_urls(pages.limit(0), rules).collect() == []
    assert classify_urls(pages, rules, Vocabulary((), {})).first().verdict == "allow"


def test_job_runs_from_command_line(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "--show",
                "0",
                "url_filter",
                "--input",
                data_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), jobs.url_filter(spark, data_dir))
