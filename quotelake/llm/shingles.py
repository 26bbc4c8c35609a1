"""Convert texts to sets of 64-bit word shingle hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotelake.llm.arrays import lengths_to_offsets, expand_ranges, mix64


def word_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes with per-text offsets."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.fill_null(""))
    ).combine_chunks()
    words = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words, word_offsets = word_hashes(texts)
    n_words = np.diff(word_offsets)
    padded = np.insert(words, np.repeat(word_offsets[1:], width), 0)
    n_windows = len(padded) - width + 1
    hashes = padded[:n_windows]
    for shift in range(1, width):
        hashes = (hashes ^ (hashes >> 29)) * 0x9E3779B97F4A7C15 + padded[
            shift : shift + n_windows
        ]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(
        hashes[expand_ranges(word_offsets[:-1] + width * np.arange(len(texts)), counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
