"""Check indexed URL rule matching against brute-force evaluation of every rule on every URL."""

from __future__ import annotations

import random
import re
from fnmatch import fnmatchcase

import duckdb
import pyarrow as pa

from reviewlake.llm import queries
from reviewlake.llm.url_rules import (
    index_rules,
    apply_url_rules,
    create_rules_df,
    split_urls,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://example.com/en/1?x=/y#z",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "HTTP://A.WWW.Example.COM/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?a=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("ftp://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
    ("http://É.org/a://b.net/es/", "É.org", "/a://b.net/es/", None, "allow"),
    (
        "http://a.net/es/" + "x/" * 50_000,
        "a.net",
        "/es/" + "x/" * 50_000,
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows):
    return documents(spark, rows).toDF("page_id", "url")


def test_example_urls_with_null_and_duplicate_ids(spark, as_if_large):
    cases = [*enumerate(CASES), (0, CASES[0]), (0, CASES[1]), (None, CASES[0])]
    pages_df = pages(spark, [(page_id, case[0]) for page_id, case in cases])
    expected = [(page_id, *case[1:]) for page_id, case in cases]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df), create_rules_df(spark, queries.URL_RULES)
    )
    assert_same_rows(verdicts_df, expected)
    connection = duckdb.connect().register("pages", pages_df.toArrow())
    assert_same_rows(connection.sql(queries.URL_VERDICTS_SQL).fetchall(), expected)


def test_query_matches_sql_without_python_udfs_or_nested_loop_joins(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, connection.sql(queries.URL_VERDICTS_SQL).fetchall())
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(verdicts_df)
    )


def test_random_wildcard_rules_match_brute_force(spark):
    rng = random.Random(4)

    def join_random_parts(parts, separator):
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    literals = ["a", "b", "ab", "a-b", "c+"]
    patterns = [*literals, "*", "a*", "*b"]
    addresses = [
        (join_random_parts(literals, "."), "/" + join_random_parts(literals, "/"))
        for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(patterns, "."),
            "/" + join_random_parts(patterns, "/"),
        )
        for _ in range(80)
    ]

    def find_best_match(host, path):
        matches = [
            (len(h + p), verdict, h + p)
            for verdict, h, p in rules
            if fnmatchcase("." + host, "*." + h) and fnmatchcase(path, p + "*")
        ]
        return max(matches, default=(0, "review", None))[:0:-1]

    pages_df = pages(
        spark, [(i, f"http://{host}{path}") for i, (host, path) in enumerate(addresses)]
    )
    assert_same_rows(
        apply_url_rules(pages_df, create_rules_df(spark, rules), default="review"),
        [
            (i, *address, *find_best_match(*address))
            for i, address in enumerate(addresses)
        ],
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    urls = ["http://shop.com/ads/", "http://shop.com/a/", "http://news.com/a/"]
    rules = [
        ("block", "shop.com", "/ads/"),
        ("block", "shop.com", "/ads"),
        ("block", "*x*", ""),
    ]
    index = index_rules(
        create_rules_df(spark, rules), split_urls(pages(spark, enumerate(urls)))
    )
    token_by_rule = dict(collect_tuples(index, "rule", "token"))
    assert token_by_rule == {"shop.com/ads/": "ads", "shop.com/ads": "shop", "*x*": ""}


def test_handles_incomplete_duplicate_tied_and_missing_rules(spark):
    pages_df = pages(spark, [(1, "http://a.com"), (2, "http://b.com/")])
    rules = {
        "verdict": ["allow", "block", "block", None, "block"],
        "host": ["a.com", "A.com", "a.com", "b.com", None],
        "path": [None, None, "", "/", "/"],
    }
    verdicts_df = apply_url_rules(pages_df, spark.createDataFrame(pa.table(rules)))
    assert_same_rows(
        verdicts_df.drop("host", "path"), [(1, "a.com", "block"), (2, None, "allow")]
    )
    assert (
        collect_tuples(apply_url_rules(pages_df, create_rules_df(spark, [])), "verdict")
        == [("allow",)] * 2
    )
