"""Tests for byte-level BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text
from tests.support import to_sorted_tuples
from tillstar.llm import word_cache
from tillstar.llm.bpe import Codec, decode_documents, encode_documents, load_codec
from tillstar.llm.merges import MergeTable
from tillstar.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tillstar.llm.word_cache import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0　'aAé1²!.<漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|end",
]


def expected_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_texts(texts: list[str]) -> list[list[int]]:
    return load_codec(TOKENIZER_PATH).encode(pa.array(texts, pa.string())).to_pylist()


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert encode_texts(texts) == list(map(expected_ids, texts))


def test_splitting_matches_reference_for_low_code_points():
    texts = [
        f"a{char}a 1{char}1 !{char}! {char} {char}{char} x"
        for char in map(chr, range(0x600))
    ]
    assert encode_texts(texts) == list(map(expected_ids, texts))


def test_encoding_matches_reference_for_long_words():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdefghij", k=size)) for size in (511, 513, 20_000)
    ] + ["=" * 3001, "a" * 777]
    assert encode_texts(texts) == list(map(expected_ids, texts))


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 2000)
    for seed in range(4):
        assert encode_texts([generate_text(seed)]) == [
            expected_ids(generate_text(seed))
        ]


def naive_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(parts, parts[1:]))
        if pair in merges
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(8))
def test_random_vocabularies_with_unreachable_tokens_match_naive_bpe(seed):
    rng, tokens, merges = random.Random(seed), [b"a", b"b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens, merges = [*tokens, left + right], [*merges, (left, right)]
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
        )
    }
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 14))) for _ in range(400)]
    token_ids, word_indices = MergeTable(vocab, merges).encode(words)
    expected = [
        (vocab[part], i)
        for i, word in enumerate(words)
        for part in naive_bpe_merge(word, merges)
    ]
    assert list(zip(token_ids.tolist(), word_indices.tolist())) == expected


def test_falls_back_to_merging_only_for_incorrect_proposals(monkeypatch):
    table = load_codec(TOKENIZER_PATH).merges
    merged_indices = []
    original_merge = table._merge_in_rounds
    monkeypatch.setattr(
        table,
        "_merge_in_rounds",
        lambda data, indices: merged_indices.extend(indices)
        or original_merge(data, indices),
    )
    words = ["the", "information", *generate_text(1, 200).split()]
    table.encode([word.encode() for word in words])
    proposals = [
        table.propose(np.frombuffer(word.encode(), np.uint8), np.zeros(len(word), int))[
            0
        ]
        for word in words
    ]
    incorrect_indices = {
        i for i, word in enumerate(words) if proposals[i].tolist() != expected_ids(word)
    }
    assert set(merged_indices) == incorrect_indices and 0 < len(
        incorrect_indices
    ) < len(words)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " twice\n"),
        (3, " twice\n"),
        (4, generate_text(4, 60_000, "east")),
    ]
    encoded_df = encode_documents(documents(spark, rows), TOKENIZER_PATH, decoded=True)
    expected = sorted(
        ((doc_id, expected_ids(text), text or "") for doc_id, text in rows),
        key=lambda row: row[0] or 9,
    )
    assert to_sorted_tuples(encoded_df) == expected
    assert to_sorted_tuples(decode_documents(encoded_df, TOKENIZER_PATH)) == [
        (doc_id, text) for doc_id, _, text in expected
    ]
    assert encode_documents(documents(spark, []), TOKENIZER_PATH).isEmpty()


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids(spark):
    partial_emoji_ids = expected_ids("😀")[:1] + expected_ids("x<|endoftext|>")
    encoded_df = spark.createDataFrame(
        [(1, partial_emoji_ids), (2, None), (3, [None, -4, 10**6, 64])],
        "doc_id int, ids array<int>",
    )
    expected_text = REFERENCE_TOKENIZER.decode(
        partial_emoji_ids, skip_special_tokens=False
    )
    assert to_sorted_tuples(decode_documents(encoded_df, TOKENIZER_PATH)) == [
        (1, expected_text),
        (2, ""),
        (3, "a"),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Codec(resolve_tokenizer_path(WORD_VOCABULARY))
