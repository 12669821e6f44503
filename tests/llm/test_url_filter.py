"""Tests for URL rules, hostname segmentation and naive Bayes. All sites are fictional."""

import math
from itertools import combinations, pairwise

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from thermofleet.llm.host_words import viterbi_split
from thermofleet.llm.recipe import URL_RULES
from thermofleet.llm.url_filter import classify_urls

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_HTML = (
    "<p class='x'>Best lucky bonus, garden news: roads and alphabets. Club shop.</p>"
)


def test_viterbi_finds_optimal_segmentation():
    counts = {"the": 50, "there": 9, "rest": 7, "st": 1, "a": 30, "re": 2, "art": 4}

    def cost(words):
        return sum(
            math.log(100 / counts.get(word, 10.0 ** -len(word))) for word in words
        )

    for name in ("therestart", "zqtherea", "x", "artarest"):
        cuts = (
            c for n in range(len(name)) for c in combinations(range(1, len(name)), n)
        )
        splits = (
            [name[a:b] for a, b in pairwise([0, *cut, len(name)])] for cut in cuts
        )
        actual = viterbi_split(name, counts, 100)
        assert "".join(actual) == name and cost(actual) == pytest.approx(
            min(map(cost, splits))
        )


def test_segments_hosts_and_learns_words_cooccurring_with_seeds(spark):
    hosts = {
        "luckycasinobonus": ("block", ["lucky", "casino", "bonus"]),
        "bonus-poker4lucky": ("block", ["bonus", "poker", "lucky"]),
        "bestgardennews": ("allow", ["best", "garden", "news"]),
        "roadsandalphabets": ("allow", ["roads", "and", "alphabets"]),
    }
    rows = [
        (host, f"http://{host}.test/", SAMPLE_HTML) for host in hosts for _ in range(10)
    ]
    unseeded = {
        "luckybonus": ("block", ["lucky", "bonus"]),
        "gardenclub": ("allow", ["garden", "club"]),
    }
    rows += [(host, f"http://{host}.test/", SAMPLE_HTML) for host in unseeded]
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA.replace("long", "string"))
    )
    actual = {
        row.page_id: (row.verdict, row.words[:-1]) for row in classified_df.collect()
    }
    assert actual == hosts | unseeded


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    long_host = "ab" * 3000
    cases = {
        "http://a.ORG/x": ("a.org", "/x", "org/", "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://casino.org": ("casino.org", "", None, "block"),
        "x://www.example.org/es/1?a=/#b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://É.com:80/DE/": ("É.com:80", "/DE/", None, "allow"),
        "://a.com?u=http://b.com/de/": ("a.com", "", None, "allow"),
        f"http://{long_host}/": (long_host, "/", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, SAMPLE_HTML if n % 2 else None) for n, url in enumerate(cases)]
    pages = with_conflicting_columns(
        table(spark, [*rows, rows[-1], (None, None, None)], PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages, URL_RULES).drop("words", "block_odds")
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())]
    assert collect_sorted_rows(classified_df) == [
        (None, *cases[None]),
        *expected,
        expected[-1],
    ]


def test_empty_input_produces_no_verdicts(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_RULES).collect() == []
