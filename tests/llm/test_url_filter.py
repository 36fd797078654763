import random
import re

from tests.helpers import get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, listed
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    drop_blocked_pages,
    apply_url_rules,
    make_rule_table,
)
from tillhouse.session import create_local_df

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}
# These URLs are synthetic test data.
URL_CASES = [
    (
        "http://A.Example.NET/en/x?q=/",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://example.net?/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("x://net/a://org/fr/#b", "net", "/a://org/fr/", "net/", "block"),
    ("http://example.com.É/de/", "example.com.É", "/de/", None, "allow"),
    (
        "://.org/fr/" + "é\n" * 50_000,
        ".org",
        "/fr/" + "é\n" * 50_000,
        "org/fr/",
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_rules_handle_edge_cases(spark):
    pages_df = corpora.make_df_with_conflicting_columns(
        spark, [(None, row[0]) for row in URL_CASES * 2], PAGE_SCHEMA
    )
    rules_df = make_rule_table(spark, URL_RULES)
    result_df = apply_url_rules(pages_df.withColumn("verdict", pages_df.key), rules_df)
    assert listed(result_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        URL_CASES * 2
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result_df)
    )
    allowed_rows = [
        (None, row[0], *CONFLICTING_COLUMNS)
        for row in URL_CASES * 2
        if row[-1] == "allow"
    ]
    assert listed(drop_blocked_pages(pages_df, rules_df)) == sort_rows(allowed_rows)


def test_overlapping_rules_match_brute_force(spark, no_broadcasts):
    rng = random.Random(3)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(min_labels, 4))
        )

    def random_path(max_length):
        return "".join(
            ["/", *rng.choices("/ab.é", k=max_length)][: rng.randint(0, max_length)]
        )

    def find_longest_match(url_host, url_path):
        matches = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{url_host}".endswith(f".{domain}")
            and url_path.startswith(path_prefix)
        ]
        return max(matches, default=(0, 0, "block", None))[2:]

    rules = [
        (rng.choice(["allow", "block"]), random_host(1), random_path(3))
        for _ in range(120)
    ]
    urls = [
        ("a.b" if n % 3 == 0 else random_host(0), random_path(7)) for n in range(3000)
    ]
    pages_df = create_local_df(
        spark, [(n, f"x://{h}{p}") for n, (h, p) in enumerate(urls)], PAGE_SCHEMA
    )
    invalid_rules = [
        (None, "a", ""),
        ("allow", None, "/"),
        ("allow", "", ""),
        ("perhaps", "b", None),
    ]
    result_df = apply_url_rules(
        pages_df, make_rule_table(spark, rules + invalid_rules), default="block"
    )
    expected = [
        (n, *find_longest_match(*url_parts)) for n, url_parts in enumerate(urls)
    ]
    assert listed(result_df, "page_id", "verdict", "rule") == sort_rows(expected)


def test_empty_rule_table_applies_default_verdict(spark):
    pages_df = create_local_df(spark, [(1, "http://example.net/")], PAGE_SCHEMA)
    result_df = apply_url_rules(pages_df, make_rule_table(spark, []))
    assert listed(result_df, "rule", "verdict") == [(None, "allow")]
