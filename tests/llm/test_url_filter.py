"""Test Bloom filter cascade membership, and URL verdicts against hand-written cases and SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from basketlab.llm import policies, queries
from basketlab.llm.bloom_cascade import BloomCascade, LevelTooLargeError
from basketlab.llm.url_filter import MAX_KEYS_PER_LEVEL, apply_url_rules
from tests.compare import assert_same_table
from tests.llm.corpora import index_by_id, get_executed_plan

LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/x" * 50_000
VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/x", "", "", None, "allow"),
    ("http://a.NET/x?u=http://b.org/fr/", "a.net", "/x", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?/x", "a.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    (
        "http://É.Example.net/en/1#/de/",
        "É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://example.com/de/\n1", "example.com", "/de/\n1", "example.com/de/", "block"),
    ("http://w.spam-farm.example.org", "w.spam-farm.example.org", "", None, "block"),
    (
        "http://spam-farm.example.org:81/",
        "spam-farm.example.org:81",
        "/",
        None,
        "block",
    ),
    (
        "http://me@spam-farm.example.org.",
        "me@spam-farm.example.org.",
        "",
        None,
        "block",
    ),
    (
        "http://spam-farm.example.org@a.de",
        "spam-farm.example.org@a.de",
        "",
        None,
        "allow",
    ),
    (
        "http://spam-farm.example.org/fr/",
        "spam-farm.example.org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
]


def test_cascade_is_exact_over_universe_despite_first_level_false_positives(spark):
    universe = spark.range(200_000).selectExpr(
        "id", "nullif(string(id % 100000), '7') AS key"
    )
    members = spark.range(0, 110_000, 20).select(
        F.col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(members, universe, max_keys=10_000)
    key = F.col("key")
    non_null_df = universe.dropna()
    is_member = F.col("id") % 20 == 0
    assert len(cascade.levels) > 2
    assert (
        non_null_df.filter(cascade.levels[0].may_contain(key) != is_member).count() > 0
    )
    assert non_null_df.filter(~cascade.contains(key).eqNullSafe(is_member)).count() == 0
    with pytest.raises(LevelTooLargeError):
        BloomCascade.build(members, universe, max_keys=1_000)


@pytest.mark.parametrize("max_keys", [MAX_KEYS_PER_LEVEL, 18])
def test_verdicts_match_expected_cases(spark, max_keys):
    rows = [(n, case[0]) for n, case in enumerate(VERDICT_CASES)] + [
        (None, None),
        (None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    pages = pages.selectExpr("*", "1 AS host", "2 AS listed_keys", "3 AS key")
    result = apply_url_rules(
        pages,
        policies.build_url_rules(spark),
        policies.build_blocked_domains(spark),
        max_keys,
    )
    rows_by_id = index_by_id(
        result.select("page_id", "url", "host", "path", "rule", "verdict")
    )
    assert [rows_by_id[n][1:] for n in range(len(VERDICT_CASES))] == VERDICT_CASES
    assert result.filter("listed_keys = 2 AND key = 3").count() == len(rows)
    assert not any(
        node in get_executed_plan(result) for node in ("Join", "Exchange", "Python")
    )


def test_handles_conflicting_rules_null_fields_and_empty_inputs(spark):
    rule_rows = [
        ("allow", "A.org", "/"),
        ("block", "a.org", "/"),
        ("block", "a.org", "/"),
    ]
    rule_rows += [("block", "b.org", None), ("block", None, "/"), (None, "c.org", "/")]
    rules = spark.createDataFrame(rule_rows, "verdict string, host string, path string")
    pages = spark.createDataFrame(
        [(f"http://{name}.org/x",) for name in "abc"], "url string"
    )

    def collect_verdicts(pages, rules):
        return (
            apply_url_rules(pages, rules, rules.limit(0))
            .select("rule", "verdict")
            .collect()
        )

    assert collect_verdicts(pages, rules) == [
        ("a.org/", "block"),
        ("b.org", "block"),
        (None, "allow"),
    ]
    assert collect_verdicts(pages, rules.limit(0)) == [(None, "allow")] * 3
    assert collect_verdicts(pages.limit(0), rules) == []


def test_verdicts_match_reference_sql_on_sample_data(spark, medium_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_folder}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, medium_folder), expected)
