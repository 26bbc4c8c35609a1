import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.mixing import MixtureConfig, mix_sources, compute_token_budgets
from tests.llm.support import (
    NO_BROADCASTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import rows, settings

pytestmark = pytest.mark.usefixtures("spark")

TOKENS = {
    ("en", "crawl"): 10_000,
    ("en", "blogs"): 100,
    ("fr", "crawl"): 10_000,
    ("en", "novels"): 10_000,
}
RECIPE = MixtureConfig(
    {"web": 3, "*/en": 2}, {"novels": "books", "poems": "books"}, total_tokens=1200
)


def budgets(config: MixtureConfig, token_counts=TOKENS) -> dict:
    docs = documents(
        (n, "", *leaf, size) for n, (leaf, size) in enumerate(token_counts.items())
    )
    budget_rows = compute_token_budgets(docs, config, F.col("n_chars")).collect()
    return {f"{row.lang}/{row.source}": row.budget for row in budget_rows}


def test_shortfall_is_redistributed_to_siblings_first():
    assert budgets(RECIPE) == {
        "en/crawl": 500,
        "en/blogs": 100,
        "fr/crawl": 300,
        "en/novels": 300,
    }


def test_shortfall_propagates_to_nearest_ancestor_with_capacity():
    token_counts = TOKENS | {("en", "crawl"): 200}
    assert budgets(RECIPE, token_counts) == {
        "en/crawl": 200,
        "en/blogs": 100,
        "fr/crawl": 600,
        "en/novels": 300,
    }
    token_counts |= {("fr", "crawl"): 100}
    assert budgets(replace(RECIPE, max_epochs=1.5), token_counts) == {
        "en/crawl": 300,
        "en/blogs": 150,
        "fr/crawl": 150,
        "en/novels": 600,
    }


def test_exact_path_overrides_wildcard_zero_weight_excludes_and_rounding_preserves_total():
    config = replace(
        RECIPE, weights={"books": 0, "*/en": 9, "web/en": 2}, total_tokens=100
    )
    assert budgets(config) == {
        "en/blogs": 34,
        "en/crawl": 33,
        "fr/crawl": 33,
        "en/novels": 0,
    }


def corpus() -> list[tuple]:
    rng = random.Random(0)
    leaves = [("en", "crawl")] * 8 + [
        ("en", "blogs"),
        ("fr", "crawl"),
        ("en", "novels"),
        (None, None),
    ]
    records = [
        (n, "word " * rng.randint(1, 40), *rng.choice(leaves)) for n in range(900)
    ]
    edge_cases = [
        (1000, None, "en", "crawl"),
        (None, "no id", "en", "crawl"),
        (1001, "", "de", "poems"),
    ]
    return (
        records + records[:5] + edge_cases + [(1002, "long " * 200_000, "fr", "poems")]
    )


@pytest.mark.parametrize("overrides", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_each_leaf_samples_longest_prefix_of_epochs_within_budget(spark, overrides):
    config = replace(RECIPE, total_tokens=14_000, max_epochs=3, seed=5)
    docs = with_conflicting_columns(documents(corpus()), "epoch")
    with settings(spark, overrides):
        mixed = mix_sources(docs, config).toArrow().to_pylist()
    assert preserves_conflicting_columns(mixed)

    epoch_docs = documents(corpus()).selectExpr("*", "explode(array(0, 1, 2)) AS epoch")
    sort_key_expr = (
        "shiftrightunsigned(xxhash64(5, epoch, xxhash64(doc_id, text)), 1) AS draw"
    )
    candidates_by_leaf = defaultdict(lambda: defaultdict(list))
    for row in epoch_docs.selectExpr("*", sort_key_expr).collect():
        candidates_by_leaf[row.lang or "unknown", row.source or "unknown"][
            row.epoch, row.draw
        ].append(row)
    expected = Counter()
    for lang, source, budget in rows(
        compute_token_budgets(docs, config).filter("budget > 0"),
        "lang",
        "source",
        "budget",
    ):
        for _, tied_rows in sorted(candidates_by_leaf[lang, source].items()):
            budget -= sum(len((row.text or "").split()) for row in tied_rows)
            if budget < 0:
                break
            expected.update((row.doc_id, row.epoch) for row in tied_rows)
    assert Counter((row["doc_id"], row["epoch"]) for row in mixed) == expected
    assert {epoch for _, epoch in expected} >= {0, 1}


def test_budget_exceeding_corpus_selects_all_documents_in_every_epoch():
    docs = documents(
        [(1, "a b", "en", "crawl"), (2, None, "en", "crawl"), (3, "c", "fr", "novels")]
    )
    mixed = mix_sources(docs, replace(RECIPE, max_epochs=2))
    assert rows(mixed, "doc_id", "epoch") == [
        (doc_id, epoch) for doc_id in (1, 2, 3) for epoch in (0, 1)
    ]


def test_handles_empty_input_and_rejects_negative_weights():
    assert mix_sources(documents([]), MixtureConfig()).isEmpty()
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})


def test_query_respects_budgets_without_python_udfs(spark, export, capsys):
    mixed = queries.source_mixture(spark, export)
    mixed.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    docs = queries.read_corpus(spark, export, "documents")
    max_doc_tokens = docs.selectExpr(r"max(regexp_count(text, '\\S+'))").first()[0]
    sampled_tokens = Counter()
    for row in mixed.collect():
        sampled_tokens[row.lang or "unknown", row.source or "unknown"] += row.n_tokens
    for leaf in compute_token_budgets(docs, queries.MIXTURE_CONFIG).collect():
        assert (
            0 <= leaf.budget - sampled_tokens[leaf.lang, leaf.source] < max_doc_tokens
        )
