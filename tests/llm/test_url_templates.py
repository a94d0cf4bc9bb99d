"""Tests for URL rules and learned templates against hand-computed results. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from askwave.llm.queries import URL_RULES
from askwave.llm.url_templates import TreeSettings, UrlRule, classify_urls
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import table

SCHEMA = "page_id bigint, url string, bad boolean"

URL_PARSING_CASES = {
    "HTTP://Www.EXAMPLE.net/en/A?x=/de/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?to=http://example.com/de/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://É.example.com/de/#top": ("É.example.com", "/de/", "example.com/de/", "block"),
    "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
    "http://deep.test" + "/a" * 20_000: ("deep.test", "/a" * 20_000, None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *URL_RULES,
        UrlRule("block", "tie.test", "/"),
        UrlRule("allow", "tie.test", "/"),
    ]
    pages = table(
        spark, [(n, url, None) for n, url in enumerate(URL_PARSING_CASES)], SCHEMA
    )
    actual = collect_rows(
        classify_urls(pages, col("bad"), rules, TreeSettings(levels=2))
    )
    assert index_by_key(actual, "page_id", "host", "path", "rule", "verdict") == dict(
        enumerate(URL_PARSING_CASES.values())
    )


def test_isolates_bad_branches_and_merges_similar_branches(spark):
    names = [first + second for first in "ghijkl" for second in "mnopq"]
    labelled = [
        *(
            (f"http://mixed.test/users/{name}/posts/{n}", False)
            for n, name in enumerate(names)
        ),
        *(
            (f"http://mixed.test/users/{name}/offers/{n}", n > 0)
            for n, name in enumerate(names)
        ),
        *((f"http://spam.test/{name}", True) for name in names),
        *(
            (f"http://clean.test/{name}/{n}", False)
            for name in names
            for n in range(10)
        ),
        ("http://clean.test/unlucky", True),
    ]
    expected_by_url = {
        "http://mixed.test/users/new/offers/991": ("/users/*/offers/{n}", "block"),
        "http://mixed.test/users/new/posts/992/": ("/users/*/posts/{n}", "allow"),
        "http://spam.test/unseen": ("/*", "block"),
        "http://clean.test/unlucky": ("/*", "allow"),
        "http://new.test/f/0a1b2c3d-0000-4000-8000-123456789abc/p-7.html": (
            "/f/{id}/p-{n}.html",
            "allow",
        ),
    }
    rows = [(None, url, is_bad) for url, is_bad in labelled] + [
        (n, url, None) for n, url in enumerate(expected_by_url)
    ] * 2
    actual = collect_rows(classify_urls(table(spark, rows, SCHEMA), col("bad")))
    assert len(actual) == len(rows)
    predictions = {
        row["page_id"]: (row["template"], row["verdict"])
        for row in actual
        if row["page_id"] is not None
    }
    assert predictions == dict(enumerate(expected_by_url.values()))
    host_prior = (29 + 3 * 60 / 391) / (60 + 3)
    assert next(
        row["purity"] for row in actual if row["page_id"] == 0
    ) == pytest.approx((29 + 3 * host_prior) / (30 + 3))


def test_distinguishes_labelled_branches_at_any_depth(spark):
    names = [first + second for first in "ghijkl" for second in "mnopq"]
    prefix_by_host = {
        "six.test": "/a/b/c/d/e",
        "pooled.test": "/a/b/c/d/e/f/*/g",
        "long.test": "/a" * 2_000,
    }
    rows = []
    expected_by_url = {
        "http://unlabelled.test/a/b/c/d/e/f/g/h": ("/a/b/c/d/e/f/g/h", "allow")
    }
    for host, prefix in prefix_by_host.items():
        for segment, verdict in (("offers", "block"), ("posts", "allow")):
            template = f"{prefix}/{segment}/*"
            rows += [
                (
                    None,
                    f"http://{host}{template.replace('*', name)}",
                    verdict == "block",
                )
                for name in names
            ]
            expected_by_url[f"http://{host}{template.replace('*', 'new')}"] = (
                template,
                verdict,
            )
    expected_by_url["http://six.test/a/b"] = ("/a/b", "allow")
    rows += [(n, url, None) for n, url in enumerate(expected_by_url)]
    actual = collect_rows(classify_urls(table(spark, rows, SCHEMA), col("bad")))
    assert len(actual) == len(rows)
    predictions = {
        row["page_id"]: (row["template"], row["verdict"])
        for row in actual
        if row["page_id"] is not None
    }
    assert predictions == dict(enumerate(expected_by_url.values()))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(classify_urls(table(spark, [], SCHEMA), col("bad"))) == []
