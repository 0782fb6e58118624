"""Tests for URL rules against plain string matching, and for the tree model on unseen URLs."""

import math
import random
import re
import string
from collections import Counter

import pytest

from ledgermend.llm.queries import URL_RULES, filter_page_urls
from ledgermend.llm.url_filter import fit_url_model, classify_urls, lexical_features
from tests.llm.corpora import read_stored_rows, make_corpus_df
from tests.support import frame, collect_rows


def reference_rule_match(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_matching_rule_takes_precedence_over_model(spark, any_corpus):
    classified_rows = collect_rows(filter_page_urls(spark, any_corpus))
    pages = read_stored_rows(any_corpus, "pages", "page_id", "url")
    assert Counter(row[:4] for row in classified_rows) == Counter(
        (page_id, *reference_rule_match(url)) for page_id, url in pages
    )
    for *_, rule, verdict, risk in classified_rows:
        assert verdict == URL_RULES.get(rule, "block" if risk >= 0.5 else "allow")


def test_selects_longest_rule_matching_whole_domain_labels(spark):
    cases = {
        "http://a.example.org/en/12": "example.org/en/1",
        "http://example.org/en/2": "org/",
        "http://notexample.org/es/": "org/",
        "http://example.org": None,
        "http://borg/": None,
        "http://a.com/DE/": None,
        "http://a.net/?next=http://b.com/de/": None,
    }
    pages = make_corpus_df(spark, "pages", list(enumerate(cases)))
    model = fit_url_model(pages.selectExpr("url", "false AS blocked"))
    classified_df = classify_urls(pages, URL_RULES, model)
    assert collect_rows(classified_df, "page_id", "rule") == list(
        enumerate(cases.values())
    )


def test_tree_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(1)

    def generate_url(is_blocked):
        """Return a synthetic URL with either a spam-like host and TLD or an ordinary host."""
        alphabet = (
            string.ascii_lowercase + string.digits if is_blocked else "aeioulmnrst"
        )
        name = "".join(rng.choices(alphabet, k=rng.randint(6, 14)))
        suffix = rng.choice(["com", "top", "top"] if is_blocked else ["com", "org"])
        query = "&".join(["a=1"] * rng.randint(is_blocked, 1 + 3 * is_blocked))
        return f"https://{name}.{suffix}/page?{query}"

    labelled_urls = [(generate_url(i % 4 == 0), int(i % 4 == 0)) for i in range(1_000)]
    train_df = frame(spark, {"url": "string", "blocked": "int"}, labelled_urls[:800])
    model = fit_url_model(train_df, trees=6)
    test_df = make_corpus_df(
        spark, "pages", [(i, labelled_urls[i][0]) for i in range(800, 1_000)]
    )
    verdicts = collect_rows(classify_urls(test_df, {}, model), "page_id", "verdict")
    assert (
        sum(
            (verdict == "block") == labelled_urls[page_id][1]
            for page_id, verdict in verdicts
        )
        >= 190
    )


def test_lexical_features_match_hand_computed_values(spark):
    url = "http://a-1.b2/x/y.html?p=%20&q#r&s"
    pages = make_corpus_df(spark, "pages", [(1, url)]).withColumns(
        lexical_features("url")
    )
    features = pages.drop("page_id", "url", "html", "entropy").first().asDict()
    assert list(features.values()) == pytest.approx(
        [34, 6, 9, 2, 2, 1, 4 / 34, 2 / 6, math.log2(6), 2, 1, 4]
    )
