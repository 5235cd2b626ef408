"""Tests for URL classification. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from tableferry import InvalidArgument
from tableferry.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from tests.llm.support import (
    COLLIDING_COLUMNS,
    get_preserved_columns,
    with_colliding_columns,
)
from tests.support import to_multiset

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "net", "/es/"),
    UrlRule(BLOCK, "net", "/es/"),
]


def test_longest_matching_rule_takes_precedence(frame):
    long_path = "/en/" + "x" * 300_000
    expected = [
        (
            "https://Example.COM/en/A?x=/#y",
            "example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        (
            "ftp://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, ALLOW),
        ("x://É.net/es/\n1#", "É.net", "/es/\n1", "net/es/", BLOCK),
        ("://net/es/", "net", "/es/", "net/es/", BLOCK),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        *(
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "example.com/en/", "://")
        ),
    ]
    pages_df = with_colliding_columns(
        frame("url string", *(row[:1] for row in expected))
    )
    classified_df = classify_urls(
        pages_df, RULES, train_url_model(frame(LABELLED_URLS_SCHEMA))
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    assert get_preserved_columns(classified_df) == set(COLLIDING_COLUMNS) - {"path"}


def test_model_generalises_from_hosts_and_paths(frame):
    rng = random.Random(1)

    def make_labelled_url():
        site, page = ("".join(rng.choices("abcdefghijklmnöp", k=6)) for _ in range(2))
        host_word, path_word = rng.choice(
            [("casino", ""), ("", "pills"), ("", ""), ("", "")]
        )
        return f"https://{site}{host_word}.example/{path_word}{page}", bool(
            host_word or path_word
        )

    rows = [make_labelled_url() for _ in range(600)]
    training_df = frame(
        LABELLED_URLS_SCHEMA, *rows[:400], (None, True), ("x://y", None), rows[0]
    )
    model = train_url_model(training_df, sample_size=200)
    classified_df = classify_urls(frame(LABELLED_URLS_SCHEMA, *rows[400:]), [], model)
    assert classified_df.filter("(verdict = 'block') = blocked").count() >= 196
    overridden_df = classify_urls(
        frame(LABELLED_URLS_SCHEMA, *rows), [UrlRule(ALLOW, "example")], model
    )
    assert overridden_df.filter("verdict = 'block'").isEmpty()
    assert classify_urls(frame(LABELLED_URLS_SCHEMA), RULES, model).collect() == []


def test_rejects_invalid_rules():
    for verdict, host in (("deny", "com"), (BLOCK, ""), (BLOCK, "Example.com")):
        with pytest.raises(InvalidArgument):
            UrlRule(verdict, host)
