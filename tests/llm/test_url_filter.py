"""Tests for URL word segmentation, allow/block rules and the naive Bayes classifier. All URLs are synthetic."""

import math
import random
from itertools import combinations, pairwise, product

import pytest

from tenderlake.llm.queries import URL_RULES, url_verdicts
from tenderlake.llm.segmentation import fit_lexicon, viterbi_segment
from tenderlake.llm.url_filter import (
    UrlRule,
    filter_urls,
    fit_url_model,
    label_by_words,
    fit_page_lexicon,
    tokenize_urls,
)
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string, html string"


def fit_and_filter_urls(pages, rules):
    urls = tokenize_urls(pages, fit_page_lexicon(pages))
    return filter_urls(urls, fit_url_model(label_by_words(urls)), rules)


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    word_costs = {
        "".join(rng.choices("abc", k=size)): rng.uniform(1, 9)
        for size in [1, 2, 3, 3] * 3
    }

    def compute_cost(words):
        return sum(word_costs.get(word, 9 + math.log(10) * len(word)) for word in words)

    for text in ("".join(rng.choices("abc", k=8)) for _ in range(40)):
        segmentations = (
            (0, *split_points, 8)
            for count in range(8)
            for split_points in combinations(range(1, 8), count)
        )
        min_cost = min(
            compute_cost(text[start:end] for start, end in pairwise(boundaries))
            for boundaries in segmentations
        )
        words = viterbi_segment(text, word_costs, 9)
        assert "".join(words) == text and compute_cost(words) == pytest.approx(min_cost)


def test_segments_known_words_from_unknown_text(spark):
    lexicon = fit_lexicon(
        table(spark, [("Best on line, online café. " * 9,)], "text string"),
        vouched=["casino"],
    )
    pages = table(
        spark, [(1, "http://BestOnlineCasino24.example/xqzvcaf%C3%A9", "")], PAGE_SCHEMA
    )
    words = tokenize_urls(pages, lexicon).select("host_words", "path_words")
    assert to_tuples(words) == [
        (["best", "online", "casino", "example"], ["xqzv", "café"])
    ]


def test_classifies_unseen_word_combinations(spark):
    words_by_label = {
        True: "lucky spin bonus wager payout".split(),
        False: "garden recipe school museum weather".split(),
    }
    lexicon = fit_lexicon(
        table(
            spark,
            zip([*words_by_label[True], *words_by_label[False], "my", "top"]),
            "text string",
        )
    )
    rows = [
        (f"http://{prefix}{first}{second}.example.org/{third}/1", blocked)
        for blocked, words in words_by_label.items()
        for prefix, first, second, third in product(
            ["my", "top"], words, words, ["news", *words[:1]]
        )
    ]
    random.Random(0).shuffle(rows)
    pages = table(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id long, url string, blocked boolean",
    )
    urls = tokenize_urls(pages, lexicon, keep=["page_id", "blocked"])
    model = fit_url_model(urls.filter("page_id < 60"), unwanted=[])
    held_out = filter_urls(urls.filter("page_id >= 60"), model).collect()
    weights = dict(model.weights.collect())
    assert {(row.blocked, row.verdict) for row in held_out} == {
        (True, "block"),
        (False, "allow"),
    }
    for row in held_out:
        odds = math.exp(
            model.prior
            + sum(weights.get(word, 0) for word in row.host_words + row.path_words)
        )
        assert row.block_probability == pytest.approx(odds / (1 + odds))


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    long_host = "q" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "http://Example.COM/en/A?x=/#y",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=/en/", "example.com", "", None, "allow"),
        ("a://net/fr/b://c\n/d#e", "net", "/fr/b://c\n/d", "net/fr/", "block"),
        (
            "http://me@É.example.net:80/es/",
            "me@É.example.net:80",
            "/es/",
            None,
            "allow",
        ),
        ("http://example.org/tie", "example.org", "/tie", "org/tie", "block"),
        (f"http://{long_host}", long_host, "", None, "allow"),
        *[
            (
                "http://grandcasino.example.org/",
                "grandcasino.example.org",
                "/",
                None,
                "block",
            )
        ]
        * 2,
        (
            "http://grandcasino.example.com/",
            "grandcasino.example.com",
            "/",
            "com/",
            "allow",
        ),
    ]
    pages = table(
        spark,
        [(None, url, url and "<p>a grand day</p><script>x") for url, *_ in cases],
        PAGE_SCHEMA,
    )
    rules = [
        *URL_RULES,
        UrlRule("allow", "org", "/tie"),
        UrlRule("block", "org", "/tie"),
    ]
    verdicts = fit_and_filter_urls(pages, rules).select(
        "host", "path", "rule", "verdict"
    )
    assert_rows(verdicts, [case[1:] for case in cases])


def test_empty_input_returns_no_verdicts(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    assert fit_and_filter_urls(pages, URL_RULES).count() == 0


def test_model_blocks_exactly_the_spam_hosts_in_sample_crawl(spark, data_dir):
    verdicts = (
        url_verdicts(spark, str(data_dir / "sf0.01"))
        .filter("rule IS NULL")
        .select("host", "verdict")
    )
    # In this crawl, the spam hosts are those containing a hyphen, which is not a model feature.
    assert {("-" in host, verdict) for host, verdict in to_tuples(verdicts)} == {
        (True, "block"),
        (False, "allow"),
    }
