"""Tests for the URL filter. All URLs are synthetic."""

from __future__ import annotations

import random
from unittest.mock import patch

from pyspark.sql.functions import col, lit

from bintally.llm import url_filter
from bintally.llm.queries import URL_RULES
from bintally.llm.url_filter import filter_urls, path_pattern
from tests.llm.corpus import sample_words, with_conflicting_columns
from tests.support import to_multiset, records, create_df


def run_url_filter(spark, rows, rules=()):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, spam boolean", rows)
    )
    return filter_urls(pages_df.withColumn("host", lit("own")), col("spam"), rules)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/1?x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/15#a": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/://y": ("com", "/de/://y", "com/de/", "block"),
        "http://a.telecom/de/": ("a.telecom", "/de/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://É.org?to=/es/": ("É.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, [(None, url) for url in cases] * 2, URL_RULES)
    assert to_multiset(result.select("host", "path", "rule", "verdict")) == to_multiset(
        [*cases.values()] * 2
    )


def test_unlabelled_pages_are_classified_by_host_templates(spark, like_a_cluster):
    sections = {
        "a.test/news/{n}/{word}": (0.05, "/{cleaner}/{n}/*", "allow"),
        "a.test/blog/{n}/{word}": (0.05, "/{cleaner}/{n}/*", "allow"),
        "a.test/wiki/{n}/{word}": (0.05, "/{cleaner}/{n}/*", "allow"),
        "a.test/tag/{word}": (0.95, "/tag/*", "block"),
        "b.test/tag/{word}": (0.05, "/tag/*", "allow"),
        "c.test/{word}/about": (0.05, "/*/about", "allow"),
        "c.test/{word}/login": (0.95, "/*/login", "block"),
        "d.test/{word}": (0.95, "/*", "block"),
    }
    rng = random.Random(0)
    url_formats = [*sections] * 160
    rows = []
    for page_id, url_format in enumerate(url_formats):
        url = url_format.format(
            n=rng.randrange(9999), word="-".join(sample_words(rng, 2))
        )
        label = rng.random() < sections[url_format][0] if rng.random() < 0.5 else None
        rows.append((page_id, f"http://{url}", label))
    result = records(run_url_filter(spark, rows))
    actual = {
        (url_formats[row["page_id"]], row["template"], row["verdict"]) for row in result
    }
    assert actual == {
        (url_format, *expected) for url_format, (_, *expected) in sections.items()
    }


def test_similar_branches_pool_labels_and_single_label_does_not_block(spark):
    rows = [(0, f"http://good.test/{i}", False) for i in range(200)]
    rows += [
        (1, f"http://farm.test/{name}/1", True) for name in "abcdefghijklmnopqrstuvwxy"
    ]
    rows += [(1, "http://farm.test/z/2", None), (2, "http://new.test/a/1", True)]
    assert set(
        to_multiset(run_url_filter(spark, rows).select("host", "template", "verdict"))
    ) == {
        ("good.test", "/{n}", "allow"),
        ("farm.test", "/*/{n}", "block"),
        ("new.test", "/a/{n}", "allow"),
    }


def test_detects_spam_section_at_any_depth_with_one_pass_per_branch_point(spark):
    prefix = "/a" * 2000
    rows = [
        (
            page_id,
            f"http://deep.test{prefix}/{section}/{page_id}",
            is_spam if page_id < 40 else None,
        )
        for section, is_spam in (("tag", True), ("wiki", False))
        for page_id in range(50)
    ]
    with patch.object(url_filter, "_descend", wraps=url_filter._descend) as descend_spy:
        result = run_url_filter(spark, [*rows, (0, "http://deep.test/a/a", None)])
    assert descend_spy.call_count == 2
    assert set(to_multiset(result.select("template", "verdict"))) == {
        (prefix + "/tag/{n}", "block"),
        (prefix + "/wiki/{n}", "allow"),
        ("/a/a", "allow"),
    }


def test_path_pattern_replaces_variable_parts_with_wildcards(spark):
    expected = {
        "/2024//p-17.html/": ["{n}", "p-{n}.html"],
        "/123e4567-E89B-12d3-a456-426614174000/0a1b2c3d4e5f.png": ["{id}", "{id}.png"],
        "/a" * 50_000: ["a"] * 50_000,
        "": [],
    }
    paths_df = create_df(spark, "path string", zip(expected))
    assert (
        dict(paths_df.select("path", path_pattern(col("path"))).collect()) == expected
    )


def test_empty_input(spark):
    assert run_url_filter(spark, []).isEmpty()
