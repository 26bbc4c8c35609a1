import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import bwt, passages, queries
from quotelake.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")


def brute_force_remove_repeats(records, min_length):
    """Yield the doc ID, size in bytes, removed spans and remaining bytes of each record."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in records
    ]
    min_id_by_ngram = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - min_length + 1):
            min_id_by_ngram.setdefault(text[start : start + min_length], doc_id)
    for (doc_id, _), (sort_key, text) in zip(records, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if min_id_by_ngram[text[start : start + min_length]] < sort_key:
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def run_repeat_removal(records, min_length, **options):
    result = find_duplicate_spans(documents(records), min_length, **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


def generate_overlapping_documents(seed):
    """Generate documents sharing lines, passages and full texts, plus duplicate, null and empty rows."""
    rng = random.Random(seed)
    shared_passages = [
        prose(rng, rng.choice([3, 7, 9, 12, 60]), rng.choice(["en", "fr", "ru"]))
        for _ in range(8)
    ]

    def generate_fragment():
        return rng.choice(
            [
                prose(rng, rng.randint(0, 30)),
                rng.choice(shared_passages),
                "ab" * rng.randint(0, 300),
            ]
        )

    records = [
        (n * 7 - 50, " ".join(generate_fragment() for _ in range(rng.randint(1, 6))))
        for n in range(150)
    ]
    records += [(2000 + n, text) for n, (_, text) in enumerate(records[:10] * 3)]
    records += [
        records[20],
        records[20],
        (records[21][0], records[22][1]),
        (None, records[23][1]),
    ]
    records += [(3000, None), (3001, ""), (None, None), *[(None, prose(rng, 40))] * 2]
    rng.shuffle(records)
    return records


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 30),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_threshold(text, threshold):
    codes = np.frombuffer(text, np.uint8)
    suffix_array = bwt.build_suffix_array(codes, threshold)
    prefixes = [
        (text * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert (
        bwt.compute_lcp_array(codes[suffix_array - 1], threshold).tolist() == expected
    )


@pytest.mark.parametrize(
    ("length", "anchor", "common", "crowded"),
    [(50, 32, 6, 14), (50, 11, 1, 3), (7, 32, 0, 0)],
    ids=["usual", "every_kind_of_home", "all_crowded"],
)
def test_duplicate_spans_match_brute_force(
    monkeypatch, length, anchor, common, crowded
):
    monkeypatch.setattr(passages, "COMMON_LEVEL", common)
    monkeypatch.setattr(passages, "CROWDED_LEVEL", crowded)
    records = generate_overlapping_documents(anchor + length)
    assert run_repeat_removal(
        records, length, anchor_length=anchor, block_bytes=9000
    ) == Counter(brute_force_remove_repeats(records, length))


def test_duplicate_rows_spanning_blocks_do_not_remove_spans_from_each_other():
    earlier_text, new_text = (prose(random.Random(seed), 30) for seed in (1, 2))
    records = [
        (1, earlier_text),
        *[(2, f"{new_text} {earlier_text}")] * 60,
        (3, new_text),
        *[(None, None)] * 60,
    ]
    assert run_repeat_removal(records, 50, block_bytes=3000) == Counter(
        brute_force_remove_repeats(records, 50)
    )


def test_duplicate_span_requires_50_bytes_in_single_earlier_document():
    line = "".join(map(chr, range(40, 110)))
    records = [
        (1, line[:50]),
        (2, f"!{line[:49]}!"),
        (3, f"#{line[:50]}#"),
        (4, line[50:]),
        (5, line[10:]),
    ]
    records += [(6, line[::-1] * 2)]
    assert {
        doc_id: spans
        for doc_id, _, spans, _ in run_repeat_removal(records, 50)
        if spans
    } == {3: ((1, 51),)}


def test_handles_very_long_texts_and_high_frequency_line():
    rng = random.Random(3)
    long_text = prose(rng, 60_000)
    line = prose(rng, 12)
    records = [
        (1, long_text),
        (2, long_text[:200_000] + "?" + long_text[200_001:]),
        (3, f"{line}\n" * 17_000),
        (4, "z" * 300_000),
    ]
    records += [
        (n, f"{prose(rng, 3)} {line if n % 3 == 0 else ''}\n{prose(rng, 3)}")
        for n in range(5, 900)
    ]
    assert run_repeat_removal(records, 50) == Counter(
        brute_force_remove_repeats(records, 50)
    )


def test_span_removal_preserves_character_boundaries_and_other_columns():
    passage = prose(random.Random(4), 20)
    docs = with_conflicting_columns(
        documents(
            [(1, f"ä{passage}é"), (2, f"a Ф{passage}è z"), (3, passage), (4, None)]
        ),
        "kept",
    )
    result = remove_duplicate_spans(docs).toArrow()
    assert result.column_names == docs.columns and preserves_conflicting_columns(
        result.to_pylist()
    )
    assert {row["doc_id"]: row["text"] for row in result.to_pylist()} == {
        1: f"ä{passage}é",
        2: "a  z",
        4: "",
    }


def test_empty_input_has_no_duplicate_spans():
    assert not run_repeat_removal([], 50)


def test_query_matches_brute_force(spark, export):
    records = rows(queries.read_corpus(spark, export, "documents"), "doc_id", "text")
    assert rows(queries.repeated_passages(spark, export)) == [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_remove_repeats(
            records, 50
        )
    ]
