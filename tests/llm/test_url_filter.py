"""Test URL rules on hand-written cases, and the tree model on held-out synthetic URLs."""

import random

import pytest
from pyspark.sql import functions as F

from squadledger.llm import queries
from squadledger.llm.url_features import entropy
from squadledger.llm.url_filter import classify_urls, seed_labels, train_url_model
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_rows, get_physical_plan, collect_records
from tests.support.tables import frame

PAGES_SCHEMA = "page_id long, url string"
LONG_PATH = "/" + "a1/" * 20_000

CASES = [
    ("https://Shop.COM/x?y#z", "shop.com", "/x", "com/", "allow"),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    ("http://planet/es/", "planet", "/es/", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("x?to=ftp://É.Net/es/#://b.com/", "É.net", "/es/", "net/es/", "block"),
    (f"http://a.org{LONG_PATH}", "a.org", LONG_PATH, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def table(spark, rows, schema):
    return with_clashing_columns(frame(spark, rows, schema))


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(table(spark, [], "url string, blocked boolean"))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages = table(spark, [(page_id, case[0]) for page_id, case in cases], PAGES_SCHEMA)
    classified = classify_urls(pages, untrained, queries.URL_RULES).drop(
        "block_probability"
    )
    assert_rows(classified, [(page_id, *case[1:]) for page_id, case in cases])


def test_tree_model_learns_multiple_blocked_url_patterns(spark, spread_out):
    rng = random.Random(13)

    def make_labelled_url():
        name = "".join(rng.choices("aeilnorst", k=rng.randint(5, 12)))
        path = "/".join(
            rng.choices(["news", "about", "sport", "2024"], k=rng.randint(1, 3))
        )
        suffix = rng.choice(["example", "test"])
        blocked_urls = [
            f"http://{name}{rng.randint(10**5, 10**8)}.{suffix}/{path}",
            f"http://{name}.invalid/{path}",
            f"http://{name}.{suffix}/{path}.exe",
            f"http://{name}.{suffix}/{path}?a=1&b=2&c=3&d=4",
        ]
        allowed_url = f"http://{name}.{suffix}/{path}" + rng.choice(
            ["", ".htm", "?p=2"]
        )
        return (
            (rng.choice(blocked_urls), True)
            if rng.random() < 0.4
            else (allowed_url, False)
        )

    training_rows = [make_labelled_url() for _ in range(1_000)] + [
        (None, True),
        ("http://a.test/", None),
    ]
    model = train_url_model(table(spark, training_rows, "url string, blocked boolean"))
    held_out = [make_labelled_url() for _ in range(400)]
    pages = table(
        spark, [(n, url) for n, (url, _) in enumerate(held_out)], PAGES_SCHEMA
    )
    classified = classify_urls(pages, model)
    is_correct = [
        (row["verdict"] == "block") == held_out[row["page_id"]][1]
        for row in collect_records(classified)
    ]
    assert len(is_correct) == len(held_out) and sum(is_correct) >= 0.98 * len(held_out)
    assert "Python" not in get_physical_plan(classified)


def test_seed_labels_prioritize_rules_over_spam_keywords(spark):
    expected = [
        ("http://example.com/en/", True),
        ("http://casino.example.com/de/", False),
        ("http://best-casino.example.org/", True),
        ("http://roads.example.org/casino", False),
    ]
    pages = table(spark, [(url,) for url, _ in expected], "url string")
    assert_rows(seed_labels(pages, queries.URL_RULES), expected)


def test_entropy(spark):
    expected = [("", 0.0), ("aaa", 0.0), ("a🥅", 1.0), ("aa\nb", 1.5)]
    texts = frame(spark, [(text,) for text, _ in expected], "text string")
    assert_rows(texts.select("text", entropy(F.col("text"))), expected)


def test_url_filter_query_prunes_html_column(spark, sample_tables):
    classified = queries.url_filter(spark, sample_tables)
    assert "html" not in get_physical_plan(classified)
    assert (
        classified.count() == queries.read_table(spark, sample_tables, "pages").count()
    )


def test_empty_input(spark, untrained):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), untrained).isEmpty()
