import random
import re
from collections import Counter
from itertools import combinations

import pytest

from quotelake.llm import jaccard, queries, sql, token_groups
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    sql_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("spark")


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def links(shingle_sets, percent):
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
            yield id_a, id_b, len(set_a & set_b) / len(set_a | set_b)


def brute_force_clusters(records, percent=80, width=5):
    shingle_sets = [shingles(text, width) for _, text in records]
    clusters = [{row} for row in range(len(records))]
    for a, b, _ in links(enumerate(shingle_sets), percent):
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if row in merged else members
                for row, members in enumerate(clusters)
            ]
    component_ids = [
        min({records[row][0] for row in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        zip((doc_id for doc_id, _ in records), map(len, shingle_sets), component_ids)
    )


def generate_near_duplicates(seed):
    """Generate edit chains where only adjacent versions are similar, plus texts sharing only a passage."""
    rng = random.Random(seed)
    passage, texts = generate_words(rng, 30), []
    for _ in range(12):
        text = generate_words(rng, rng.randint(8, 150))
        for _ in range(rng.choice([1, 2, 5, 30])):
            texts.append(text)
            text = [
                word if rng.random() > 0.02 else rng.choice("abc")
                for word in rng.choice([text, texts[-1]])
            ]
    texts += [passage + generate_words(rng, rng.randint(0, 12)) for _ in range(30)]
    ids = rng.sample(range(-500, 500), len(texts))
    return [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts)]


EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            None,
            "",
            " \t\n",
            "One two",
            "one\x0b TWO\r",
            "one two three",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ],
        1000,
    ),
    *[(2000, "same row twice")] * 2,
    (2000, "another text under that id"),
    (None, "same row twice"),
    (None, "nobody's"),
    (2001, "x " * 500),
    (2002, "x x x x x"),
    (2003, "x x x x"),
]


@pytest.mark.parametrize(
    ("members", "percent", "width"), [(256, 80, 5), (2, 80, 5), (4, 50, 2)]
)
def test_clusters_match_brute_force(monkeypatch, members, percent, width):
    monkeypatch.setattr(token_groups, "MAX_MEMBERS", members)
    records = generate_near_duplicates(members) + EDGE_CASE_ROWS
    clusters = jaccard.cluster_near_duplicates(
        documents(records), percent, width, block_bytes=6000
    )
    assert Counter(
        rows(clusters, "doc_id", "n_shingles", "component_id")
    ) == brute_force_clusters(records, percent, width)


def test_clusters_duplicate_rows_spanning_multiple_blocks():
    records = EDGE_CASE_ROWS + [(3000, "x x x x x x")] * 60 + [(None, None)] * 60
    clusters = jaccard.cluster_near_duplicates(documents(records), block_bytes=1000)
    assert Counter(
        rows(clusters, "doc_id", "n_shingles", "component_id")
    ) == brute_force_clusters(records)
    assert rows(clusters.filter("is_first AND component_id = 2001"), "doc_id") == [
        (2001,)
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(monkeypatch):
    monkeypatch.setattr(token_groups, "MAX_MEMBERS", 4)
    records = sorted(generate_near_duplicates(9))
    min_ids = {shingles(text): doc_id for doc_id, text in reversed(records)}
    pairs, members = jaccard.find_similar_pairs(documents([*records, (900, None)]))
    assert rows(members) == [
        *((doc_id, min_ids[shingles(text)]) for doc_id, text in records),
        (900, 900),
    ]
    assert_same_rows(
        rows(pairs),
        list(
            links(
                sorted(
                    (doc_id, shingle_set) for shingle_set, doc_id in min_ids.items()
                ),
                80,
            )
        ),
    )


def test_keeps_one_row_per_cluster_at_inclusive_80_percent_threshold():
    numbered_words = [f"w{n}" for n in range(104)]
    long_text = generate_words(random.Random(1), 300_000)
    records = [
        (1, numbered_words),
        (2, numbered_words[:84]),
        (3, numbered_words[21:]),
        (4, long_text),
        (5, long_text[50_000:]),
    ]
    records += (
        [(n, ["hot", "copy"]) for n in range(10, 1500)]
        + [(7, ["twice"])] * 2
        + [(8, [])] * 2
        + [(9, [])]
    )
    docs = with_conflicting_columns(
        documents((doc_id, " ".join(text)) for doc_id, text in records)
    )
    deduplicated = jaccard.drop_near_duplicates(docs).toArrow()
    assert sorted(deduplicated["doc_id"].to_pylist()) == [1, 3, 4, 7, 8, 9, 10]
    assert deduplicated.column_names == docs.columns and preserves_conflicting_columns(
        deduplicated.to_pylist()
    )


def test_deduplication_handles_empty_input():
    assert jaccard.drop_near_duplicates(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, export):
    assert rows(queries.near_duplicate_classes(spark, export)) == sql_rows(
        sql.SHINGLE_COMPONENTS, export, "documents"
    )
