import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from quotelake.llm import byte_bpe, queries
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x85\xa0\u1680\u2003\u2028\u200b\u3000\ufeff",
    "  ",
    " ",
    " ",
    "\n\n",
    "'s",
    "'ll",
    "'",
]
TEXT_FRAGMENTS += [
    "the",
    "aaaa",
    "É",
    "à",
    "日本語",
    "。",
    "😀",
    "👩‍💻",
    "e\u0301",
    "123",
    "٣",
    "!!",
    "---",
    "<|endoftext|>",
    "ст",
]


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(vocabulary_file(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    return [
        None,
        "",
        " ",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25)))
            for _ in range(3000)
        ),
        "x",
        "x",
    ]


@pytest.mark.parametrize(
    "name", [byte_bpe.DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(name):
    texts = [
        *generate_edge_case_texts(),
        prose(random.Random(1), 3000, "fr") * 200,
        "ab" * 5000,
    ]
    docs = with_conflicting_columns(documents(enumerate(texts)), "token_ids")
    encoded = (
        byte_bpe.encode_texts(docs, vocabulary_file(name), decoded=True)
        .toArrow()
        .sort_by("doc_id")
    )
    assert encoded["token_ids"].to_pylist() == load_reference_encoding(
        name
    ).encode_ordinary_batch([text or "" for text in texts])
    assert encoded["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert preserves_conflicting_columns(encoded[:9].to_pylist())


def test_offsets_match_encoding_each_text_individually():
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for row in (
        byte_bpe.encode_texts(
            documents(enumerate(generate_edge_case_texts())), offsets=True
        )
        .toArrow()
        .to_pylist()
    ):
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(row["text"] or "").offsets
        )


def test_decoding_replaces_partial_characters_and_unknown_ids():
    a, first_half, second_half, b = load_reference_encoding(
        byte_bpe.DEFAULT_RANKS_FILE
    ).encode_ordinary("a😀b")
    token_id_lists = [
        [a, first_half, second_half, b],
        [a, first_half],
        [second_half, b],
        [a, None, -1, 10**6],
        [],
        None,
    ]
    decoded = rows(
        byte_bpe.decode_tokens(
            table("n int, token_ids array<int>", enumerate(token_id_lists))
        ).drop("token_ids")
    )
    assert [text for _, _, text in decoded] == [
        "a😀b",
        "a\ufffd",
        "\ufffdb",
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]
    assert decoded[1][1] + decoded[2][1] == "a😀b".encode()


def test_empty_and_all_null_inputs_produce_no_tokens():
    assert byte_bpe.encode_texts(documents([]), offsets=True).isEmpty()
    encoded = byte_bpe.encode_texts(
        documents([(None, None)]), offsets=True, decoded=True
    )
    assert rows(encoded, "token_ids", "token_ends", "decoded") == [([], [], b"")]


def test_query_digests_match_tiktoken(spark, export):
    encoding = load_reference_encoding(byte_bpe.DEFAULT_RANKS_FILE)
    expected = []
    for doc_id, text in rows(
        queries.read_corpus(spark, export, "documents"), "doc_id", "coalesce(text, '')"
    ):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert rows(queries.token_round_trip(spark, export)) == expected
