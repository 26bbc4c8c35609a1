"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches.

The library operates on characters, so each of the 256 byte values is mapped to a printable character.
Decoding inverts that mapping and concatenates the bytes before interpreting them as UTF-8, because a
token may end in the middle of a character. Neither operation requires a shuffle.
"""

import base64
import os
import string
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from quotelake.llm.arrays import (
    batches,
    to_binary_array,
    flatten,
    to_list_array,
    lengths_to_offsets,
)
from quotelake.llm.frames import pack_columns

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes (except space) map to themselves. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHAR = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}

_LETTER, _DIGIT, _SPACE, _SYMBOL, _BEYOND_ASCII = range(5)
_BYTE_TO_CLASS = np.repeat(np.uint8([_SYMBOL, _BEYOND_ASCII]), 128)
_BYTE_TO_CLASS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_TO_CLASS[list(string.digits.encode())] = _DIGIT
_BYTE_TO_CLASS[list(string.whitespace.encode())] = _SPACE

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:])
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]

_BYTES_AT_ONCE = 4 << 20
_BYTES_PER_CALL = 1 << 13
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


@cache
def load_vocabulary(ranks_file: str) -> tuple[Tokenizer, pa.Array]:
    """Load a `.tiktoken` ranks file and return a tokenizer and an id-to-bytes lookup array.

    The format has no merge list, so merges are derived: two tokens merge if their concatenation is
    also a token, at that token's rank.
    """
    ranks = {}
    for token, rank in map(bytes.split, Path(ranks_file).read_bytes().splitlines()):
        ranks[base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR)] = int(
            rank
        )
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )

    id_to_bytes = [_REPLACEMENT] * (max(ranks.values()) + 2)
    for token, rank in tokenizer.get_vocab().items():
        id_to_bytes[rank] = token.translate(CHAR_TO_BYTE).encode("latin-1")
    return tokenizer, pa.array(id_to_bytes, pa.large_binary())


def encode_texts(
    docs: DataFrame,
    ranks_file: str | None = None,
    *,
    offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize `text` into `token_ids`, without truncation. Special tokens are treated as plain text.

    With `offsets`, add `token_starts` and `token_ends` as zero-based character offsets; a character
    split across tokens is included in each of their spans. With `decoded`, add the round-tripped
    bytes as a `decoded` column, which saves a second pass when verifying a corpus.

    Null or empty text yields no tokens, and duplicate rows are preserved. `ranks_file` is read on
    the driver only; it defaults to `DEFAULT_RANKS_FILE` in `$TOKENIZER_DIR`.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(_resolve_ranks_file(ranks_file))
    )
    output_cols = {"token_ids": "array<int>"}
    output_cols |= (
        {"token_starts": "array<int>", "token_ends": "array<int>"} if offsets else {}
    )
    output_cols |= {"decoded": "binary"} if decoded else {}

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in output_cols.items()))
    def encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, id_to_bytes = vocabulary_bc.value
        for texts in text_batches:
            for start, end in batches(flatten(texts)[1], _BYTES_AT_ONCE):
                ids = _encode(texts[start:end], tokenizer, id_to_bytes)
                fields = [ids]
                fields += _character_offsets(ids, id_to_bytes) if offsets else []
                fields += [_decode(ids, id_to_bytes)] if decoded else []
                yield pa.StructArray.from_arrays(fields, list(output_cols))

    encoded_df = docs.select(
        pack_columns(docs, *output_cols),
        encode(F.make_valid_utf8("text")).alias("tokens"),
    )
    return encoded_df.select("row.*", "tokens.*")


def decode_tokens(df: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Decode `token_ids` into `decoded` (binary) and `decoded_text` (string) columns.

    In `decoded_text`, a partial character at either end of the sequence becomes U+FFFD. Null or
    unknown ids become U+FFFD in both columns. A null array is treated as empty.
    """
    id_to_bytes_bc = df.sparkSession.sparkContext.broadcast(
        load_vocabulary(_resolve_ranks_file(ranks_file))[1]
    )

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, id_to_bytes_bc.value)

    decoded_df = df.withColumn("decoded", decode("token_ids"))
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _resolve_ranks_file(ranks_file: str | None) -> str:
    return ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)


def _word_offsets(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find boundaries that no pre-tokenizer match crosses: before whitespace and after letters or digits."""
    classes = _BYTE_TO_CLASS[text]
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) & (
        (classes[1:] == _SPACE)
        | ((classes[:-1] <= _DIGIT) & (classes[1:] != _BEYOND_ASCII))
    )
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (text[1:-1] >= 0x80)) + 2
    suffixes = (
        text[after_multibyte - 2].astype(np.int32) << 8 | text[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode(texts: pa.Array, tokenizer: Tokenizer, id_to_bytes: pa.Array) -> pa.Array:
    """Encode a batch of texts, tokenizing each distinct word only once since most words repeat."""
    text, offsets = flatten(texts)
    boundaries = _word_offsets(text, offsets)
    words = to_binary_array(text, boundaries).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.string()).to_numpy(False)
    word_ends = flatten(words.dictionary)[1]
    encodings = (
        tokenizer.encode(
            distinct_words[start:end].tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        for start, end in batches(word_ends, _BYTES_PER_CALL)
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    token_ends = lengths_to_offsets(pc.binary_length(id_to_bytes).to_numpy()[ids])
    ids_by_word = to_list_array(ids, np.searchsorted(token_ends, word_ends)).take(
        words.indices
    )
    return to_list_array(
        ids_by_word.values,
        ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )


def _character_offsets(ids: pa.Array, id_to_bytes: pa.Array) -> list[pa.Array]:
    vocab_bytes, token_ends = flatten(id_to_bytes)
    is_char_start = vocab_bytes & 0xC0 != 0x80
    chars_started = np.diff(lengths_to_offsets(is_char_start)[token_ends]).astype(
        np.int32
    )
    chars_spanned = chars_started + ~is_char_start[token_ends[:-1]]
    tokens = ids.values.to_numpy()
    row_offsets = ids.offsets.to_numpy()
    ends = np.zeros(len(tokens) + 1, np.int32)
    np.cumsum(chars_started.take(tokens), out=ends[1:])
    ends = ends[1:] - np.repeat(ends[row_offsets[:-1]], np.diff(row_offsets))
    return [
        to_list_array(ends - chars_spanned.take(tokens), row_offsets),
        to_list_array(ends, row_offsets),
    ]


def _decode(ids: pa.Array, id_to_bytes: pa.Array) -> pa.Array:
    unk_id = len(id_to_bytes) - 1
    tokens = ids.flatten().fill_null(unk_id).to_numpy()
    content, token_ends = flatten(
        id_to_bytes.take(np.where((tokens < 0) | (tokens > unk_id), unk_id, tokens))
    )
    return to_binary_array(
        content,
        token_ends[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
    )
