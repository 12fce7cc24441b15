"""Test URL parsing, filter rules and the n-gram model. All URLs are synthetic."""

import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import with_clashing_columns
from tests.samples import make_df
from tillscore.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlModel, classify_urls

ALLOW_ALL = UrlModel(-5.0, (0.0,))
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_pages_df(spark, urls):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string", enumerate(urls))
    )


def random_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs with a keyword embedded in the host or path, so only substrings predict the label."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        blocked = i % 3 == 0
        keyword = rng.choice(
            ["casino", "pills", "poker"] if blocked else ["museum", "garden", "school"]
        )
        noise = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(4)]
        parts = [noise[0] + keyword + noise[1], noise[2] + noise[3]]
        rng.shuffle(parts)
        rows.append((f"https://{parts[0]}.example/{parts[1]}", blocked))
    return rows


def test_parses_host_and_path(spark):
    expected_parts = {
        "HTTP://User@ÄB.Example.COM:80/A/b?q=/x#y": ("user@Äb.example.com:80", "/A/b"),
        "x://a.b?c/d": ("a.b", ""),
        "://#": ("", ""),
        "a://b/c://d\ne": ("b", "/c://d\ne"),
        "http://a/" + "é" * 200_000: ("a", "/" + "é" * 200_000),
        "example.com/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    classified_rows = (
        classify_urls(make_pages_df(spark, expected_parts), ALLOW_ALL)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.path) for row in classified_rows] == list(
        expected_parts.values()
    )
    assert {(row.rule, row.verdict) for row in classified_rows} == {(None, ALLOW)}


def test_longest_matching_rule_overrides_model(spark):
    rules = [
        UrlRule(BLOCK, "net", "/"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "example.net", "/en/"),
    ]
    verdicts = {
        "http://a.b.Example.net/en/1": ("example.net/en/", ALLOW),
        "http://example.net/en/": ("example.net/en/", ALLOW),
        "http://badexample.net/en/": ("net/", BLOCK),
        "http://example.net/EN/": ("net/", BLOCK),
        "http://net/": ("net/", BLOCK),
        "http://example.net": (None, ALLOW),
        "http://planet/": (None, ALLOW),
    }
    classified_df = classify_urls(
        make_pages_df(spark, [*verdicts, *verdicts]), ALLOW_ALL, rules
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"), 2 * list(verdicts.values())
    )


def test_model_classifies_unseen_urls_without_python_udfs_or_shuffles(spark, capsys):
    labelled_df = make_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [*random_labelled_urls(0, 400), (None, True), ("x", None)],
    )
    model = UrlModel.fit(labelled_df, max_training_rows=300)
    urls, blocked = zip(*random_labelled_urls(1, 300))
    classified_df = classify_urls(make_pages_df(spark, urls), model)
    assert sum(
        (row.verdict == BLOCK) == blocked[row.page_id]
        for row in classified_df.collect()
    ) >= 0.95 * len(urls)
    classified_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ALLOW), ([("a://b", False)], ALLOW), ([("a://b", True)], BLOCK)],
)
def test_empty_or_single_class_labels_produce_constant_model(spark, rows, verdict):
    model = UrlModel.fit(make_df(spark, LABELLED_URLS_SCHEMA, rows), buckets=8)
    assert (
        classify_urls(make_pages_df(spark, ["http://c/d"]), model).first().verdict
        == verdict
    )
    assert classify_urls(make_pages_df(spark, []), model).count() == 0
