import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from quotelake.llm import language, queries
from tests.llm.support import (
    SYLLABLES,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")

RNG = random.Random(0)
TRAINING_ROWS = [
    (n, prose(RNG, 60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 15)
]
TRAINING_ROWS += [
    (100, "a", "en"),
    (100, "a", "en"),
    (None, "on", "en"),
    (101, None, "xx"),
    (102, "", "xx"),
    (103, "zq", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_languages(documents(TRAINING_ROWS))


def reference_code_length(text: bytes, lang: str, order: int = 4) -> float:
    """Compute the code length in bits, one byte at a time, using PPM method C with exclusions."""
    tree = defaultdict(Counter)
    for sample_bytes in (
        sample.encode() for _, sample, label in set(TRAINING_ROWS) if label == lang
    ):
        for end, byte in enumerate(sample_bytes):
            for start in range(max(end - order, 0), end + 1):
                tree[sample_bytes[start:end]][byte] += 1
    bits = 0.0
    for end, byte in enumerate(text):
        excluded = set()
        for counts in filter(
            None,
            (tree[text[start:end]] for start in range(max(end - order, 0), end + 1)),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("bytes_at_once", [3, 1 << 21])
def test_code_lengths_match_reference_ppm(model, monkeypatch, bytes_at_once):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", bytes_at_once)
    texts = [
        "a",
        "",
        "th",
        prose(RNG, 20),
        "x",
        f"{prose(RNG, 9, 'ru')} \x00\x00😀 {prose(RNG, 9, 'de')}",
    ]
    expected = [
        [reference_code_length(text.encode(), lang) for lang in sorted(SYLLABLES)]
        for text in texts
    ]
    for actual_bits, expected_bits in zip(
        language.compute_code_lengths(pa.array(texts), model.trees, model.order),
        expected,
    ):
        assert actual_bits == pytest.approx(expected_bits, abs=1e-3)


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one():
    pruned = language.fit_languages(
        documents(TRAINING_ROWS), docs_per_language=5, max_grams=600
    )
    assert 300 < sum(len(tree[0]) for tree in pruned.trees.values()) <= 600
    texts = pa.array([b"the on" + bytes([byte]) for byte in range(256)] + [b"the on"])
    *extended_bits, prefix_bits = language.compute_code_lengths(
        texts, pruned.trees, pruned.order
    )
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(
        [1] * 4, abs=1e-5
    )


def test_duplicate_training_rows_do_not_change_model(model):
    model_with_duplicates = language.fit_languages(
        documents(TRAINING_ROWS + TRAINING_ROWS[:1] * 2000)
    )
    texts = pa.array([text for _, text, _ in TRAINING_ROWS[:4]])
    lengths = [
        language.compute_code_lengths(texts, m.trees, m.order).tolist()
        for m in (model, model_with_duplicates)
    ]
    assert lengths[0] == lengths[1]


def test_identifies_unseen_documents_from_full_text_ignoring_labels(model):
    labels = list(SYLLABLES) * 10
    records = [(n, prose(RNG, 12, lang), "wrong") for n, lang in enumerate(labels)]
    records += [(40, f"{prose(RNG, 2000, 'fr')} {prose(RNG, 400_000, 'de')}")]
    records += [
        (41, None),
        (42, ""),
        (43, "12 + 3 …"),
        (43, "12 + 3 …"),
        (44, "中文字符" * 9),
    ]
    identified = language.identify_languages(
        with_conflicting_columns(documents(records), "score"), model
    )
    predictions = (
        identified.withColumn("accepted", language.is_accepted())
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [row["lang_pred"] for row in predictions[:-1]] == [
        *labels,
        "de",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [row["accepted"] for row in predictions] == [True] * 41 + [False] * 5
    assert [round(row["score"]) for row in predictions[:-1]] == [1] * 41 + [0] * 4
    assert preserves_conflicting_columns(predictions)


def test_identical_languages_tie_and_empty_model_predicts_undetermined():
    docs = documents([(1, "the same", "b"), (2, "the same", "a")])
    assert (
        rows(
            language.identify_languages(docs, language.fit_languages(docs)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
    empty_model = language.fit_languages(documents([]))
    assert (
        rows(language.identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert language.identify_languages(documents([]), empty_model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, export):
    labels = dict(
        rows(queries.read_corpus(spark, export, "documents"), "doc_id", "lang")
    )
    predictions = queries.document_languages(spark, export).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    eval_rows = [
        row
        for row in predictions
        if row.held_out and labels[row.doc_id] and row.bits_per_byte
    ]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        >= 0.98 * len(eval_rows)
        > 0
    )
