"""Tests for URL filtering. All hosts and paths are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries, urls
from quotelake.llm.url_filter import fit_url_model, classify_urls
from tests.llm.support import (
    NO_BROADCASTS,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import rows, settings

pytestmark = pytest.mark.usefixtures("spark")

PARTS_AND_RULES = {
    "https://WWW.Example.ORG/en/23?x=/es/": ("www.example.org", "/en/23", "org/"),
    "http://example.org/en/123#top": ("example.org", "/en/123", "example.org/en/1"),
    "http://a.example.org/es/": ("a.example.org", "/es/", "example.org/es/"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/"),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/"),
    "http://example.org?next=/es/": ("example.org", "", None),
    "x://com/de/\nb://c": ("com", "/de/\nb://c", "com/de/"),
    "http://É.telecom/fr/": ("É.telecom", "/fr/", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "example.org/es/": ("", "", None),
    None: ("", "", None),
}


def pages(page_urls):
    return table("page_id long, url string", enumerate(page_urls))


def generate_labeled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    allowed = [
        f"https://{'.'.join(generate_words(rng, 2))}.example/{'/'.join(generate_words(rng, 2))}"
        for _ in range(count)
    ]
    spam_words = ["win", "free", "bet", "pill", "xxx"]
    blocked = [
        f"http://{'-'.join(rng.sample(spam_words, 2))}.example/{rng.getrandbits(30)}"
        for _ in range(count)
    ]
    return [(url, "allow") for url in allowed] + [(url, "block") for url in blocked]


EXAMPLES = generate_labeled_urls(0, 150)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        EXAMPLES[0],
        ("http://undecided.example/", None),
        ("http://undecided.example/", "maybe"),
    ]
    return fit_url_model(table("url string, verdict string", EXAMPLES + edge_cases))


def log_likelihood(url: str, examples: list[str]) -> float:
    context_counts = defaultdict(Counter)
    for text in (f"\x02\x02\x02\x02{example}\x03" for example in examples):
        for end in range(4, len(text)):
            for start in range(end - 4, end + 1):
                context_counts[text[start:end]][text[end]] += 1
    text, total = f"\x02\x02\x02\x02{url}\x03", 0.0
    for end in range(4, len(text)):
        probability = 1 / 256
        for counts in filter(
            None, (context_counts[text[start:end]] for start in range(end, end - 5, -1))
        ):
            probability = (counts[text[end]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total


def test_selects_longest_rule_matching_host_and_path():
    host = urls.extract_host(F.col("url"))
    path = urls.extract_path(F.col("url"))
    actual = pages(PARTS_AND_RULES).select(
        "url",
        host,
        path,
        urls.longest_matching_rule(host, path, queries.URL_RULES)["rule"],
    )
    assert {url: tuple(parts) for url, *parts in actual.collect()} == PARTS_AND_RULES


@pytest.mark.parametrize("overrides", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_scores_match_reference_markov_models(spark, model, overrides):
    training_rows = rows(
        table("url string, verdict string", set(EXAMPLES)).filter(
            "pmod(xxhash64(url), 5) != 0"
        )
    )
    allowed, blocked = (
        [url for url, verdict in training_rows if verdict == label]
        for label in ("allow", "block")
    )
    input_urls = [url for url, _ in generate_labeled_urls(1, 3)] + [
        "",
        None,
        None,
        "😀\n日本",
        "http://a.example/" + "ab/" * 20_000,
    ]
    with settings(spark, overrides):
        scores = rows(classify_urls(pages(input_urls), {}, model), "page_id", "score")
    texts = [url or "" for url in input_urls]
    expected = [
        (log_likelihood(url, blocked) - log_likelihood(url, allowed)) / (len(url) + 1)
        for url in texts
    ]
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-7)


def test_classifies_unseen_urls_and_rules_override_model(model):
    labels = dict(generate_labeled_urls(2, 100))
    input_df = with_conflicting_columns(
        pages(labels).drop("page_id"), "verdict", "text"
    )
    classified = (
        classify_urls(input_df, {"win-bet.example/": "allow"}, model)
        .toArrow()
        .to_pylist()
    )
    assert len(classified) == len(labels) and preserves_conflicting_columns(classified)
    assert all(
        row["verdict"] == ("allow" if row["rule"] else labels[row["url"]])
        for row in classified
    )
    assert any(row["rule"] and row["block_probability"] > 0.99 for row in classified)


def test_only_rules_block_when_training_data_lacks_a_class():
    classified = classify_urls(
        pages(url for url, _ in EXAMPLES), {"win-bet.example/": "block"}
    )
    assert set(rows(classified, "rule IS NULL", "verdict", "block_probability")) == {
        (True, "allow", 0.5),
        (False, "block", 0.5),
    }
    assert classify_urls(pages([]), queries.URL_RULES).isEmpty()


def test_query_classifies_every_page_and_model_mostly_agrees_with_rules(spark, export):
    classified = queries.url_verdicts(spark, export).collect()
    assert sorted(row[:1] for row in classified) == rows(
        queries.read_corpus(spark, export, "pages"), "page_id"
    )
    rule_matches = [row for row in classified if row.rule]
    assert all(row.verdict == queries.URL_RULES[row.rule] for row in rule_matches)
    assert sum(
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in rule_matches
    ) >= 0.9 * len(rule_matches)
