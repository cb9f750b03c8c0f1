import random
import re
from collections import Counter

import pytest

from scoreatlas.llm import skew
from scoreatlas.llm.queries import URL_RULES
from scoreatlas.llm.url_filter import evaluate_urls, create_rule_table
from tests.llm.corpus import get_query_plan, collect_tuples, with_conflicting_columns

# All URLs are synthetic test data.
CASES = {
    "https://example.com/en/1?x=/y#z": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://A.B.Example.COM/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/x": (
        "m.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?next=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://É.net/fr/a\nb://c": ("É.net", "/fr/a\nb://c", "net/fr/", "block"),
    "://net/es/": ("net", "/es/", "net/es/", "block"),
    "x://"
    + "a." * 5000
    + "net"
    + "/es" * 5000: ("a." * 5000 + "net", "/es" * 5000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string")
    )


def test_url_cases_with_duplicates_and_null_ids(spark, capsys):
    rows = [
        *enumerate(CASES),
        *[(0, next(iter(CASES)))] * 5,
        (None, None),
        (None, None),
    ]
    evaluated_df = evaluate_urls(
        make_pages_df(spark, rows), create_rule_table(spark, URL_RULES)
    )
    assert Counter(collect_tuples(evaluated_df)) == Counter(
        (page_id, *CASES[url]) for page_id, url in rows
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_query_plan(evaluated_df, capsys)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_matches_brute_force_with_hash_prefix_collisions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices("abc", k=rng.randint(1, 4))
        path_chars = rng.choices("xy/", k=rng.randint(0, 5))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ] + [("allow", "c.c", "")]
    urls = [generate_host_and_path() for _ in range(500)]

    def get_expected_match(host, path):
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches, default=(0, "block", None))[1:]

    pages_df = make_pages_df(
        spark, [(i, f"http://{host}{path}") for i, (host, path) in enumerate(urls)]
    )
    rules_df = spark.createDataFrame(
        [*rules, (None, "a", "/"), ("allow", None, "/")],
        "verdict string, host string, path string",
    )
    evaluated_df = evaluate_urls(pages_df, rules_df, default="block", prefix_bytes=1)
    assert sorted(collect_tuples(evaluated_df, "page_id", "verdict", "rule")) == [
        (i, *get_expected_match(*url)) for i, url in enumerate(urls)
    ]


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    assert (
        collect_tuples(
            evaluate_urls(make_pages_df(spark, []), create_rule_table(spark, URL_RULES))
        )
        == []
    )
    single_page_df = make_pages_df(spark, [(1, "http://a.com/")])
    assert collect_tuples(
        evaluate_urls(single_page_df, create_rule_table(spark, []))
    ) == [(1, "a.com", "/", None, "allow")]
    with pytest.raises(Exception, match="must be allow or block"):
        evaluate_urls(single_page_df, create_rule_table(spark, [("deny", "com", "/")]))
