"""Tests for sequence packing against exhaustive search, naive best fit and the ``tokenizers`` library."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text
from tests.support import to_sorted_tuples
from tillstar.llm.bin_packing import (
    best_fit_decreasing,
    fix_dominant_bins,
    plan_packing,
)
from tillstar.llm.packing import (
    _load_encoder,
    assemble_sequences,
    tokenise_and_split,
    pack_pieces,
)
from tillstar.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tillstar.llm.word_cache import resolve_tokenizer_path
from tillstar.llm.word_ends import PlainWordEncoder

REFERENCE_WORD_TOKENIZER = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
TEXT_FRAGMENTS = [
    *"   \n\xa0.,;:!?'`aZéÉßÿ×İΣ1\u0301漢",
    "'s",
    "...",
    "The",
    "ing",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@cache
def fewest_bins(items: tuple[int, ...], capacity: int, room: int = 0) -> int:
    def count_bins_starting_with(index: int) -> int:
        remaining = items[:index] + items[index + 1 :]
        item = items[index]
        return (
            fewest_bins(remaining, capacity, room - item)
            if item <= room
            else 1 + fewest_bins(remaining, capacity, capacity - item)
        )

    return min(map(count_bins_starting_with, range(len(items))), default=0)


def get_bin_loads(placements) -> list[int]:
    loads = Counter()
    for length, first_bin, num_bins, per_bin, offset in placements:
        for bin_id in range(first_bin, first_bin + num_bins):
            assert loads[bin_id] == offset
            loads[bin_id] += length * per_bin
    return sorted(loads.values())


def test_fixing_dominant_bins_preserves_optimal_bin_count():
    rng, bin_sizes = random.Random(1), Counter()
    for _ in range(300):
        items = sorted(rng.randint(3, 17) for _ in range(9))
        counts = np.bincount(items, minlength=31)
        fixed_bins = list(fix_dominant_bins(counts))
        remaining = tuple(np.arange(31).repeat(counts).tolist())
        assert (
            sorted(
                [
                    *remaining,
                    *(
                        item
                        for lengths, num_bins in fixed_bins
                        for item in lengths * num_bins
                    ),
                ]
            )
            == items
        )
        assert sum(num_bins for _, num_bins in fixed_bins) + fewest_bins(
            remaining, 30
        ) == fewest_bins(tuple(items), 30)
        bin_sizes.update(len(lengths) for lengths, _ in fixed_bins)
    assert set(bin_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_naive_best_fit():
    rng = random.Random(2)
    for _ in range(30):
        items, loads = rng.choices(range(1, 41), k=300), []
        for item in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + item <= 40), default=0)
            loads = loads if best_load else [*loads, 0]
            loads[loads.index(best_load)] += item
        assert get_bin_loads(
            best_fit_decreasing(np.bincount(items, minlength=41), 0)
        ) == sorted(loads)


def test_plan_for_a_trillion_pieces_is_compact_with_high_utilisation():
    length_counts = {length: 10**12 // (length + 500) for length in range(1, 4097)}
    plan = plan_packing(length_counts, 4096)
    placed_counts = Counter()
    for placement in plan:
        placed_counts[placement.length] += placement.bins * placement.per_bin
    num_bins = max(placement.first_bin + placement.bins for placement in plan)
    assert placed_counts == length_counts and len(plan) < 50_000
    assert (
        sum(length * count for length, count in length_counts.items())
        > 0.999 * num_bins * 4096
    )


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_edge_case_documents_round_trip_through_packing(
    spark, no_shortcuts, vocabulary
):
    path = resolve_tokenizer_path(vocabulary)
    texts = [
        None,
        "",
        " \n",
        "İSTANBUL ΟΔΟΣ é ́ it's\xa0<|endoftext|> <|ENDOFTEXT|>\x1cx\x0by",
        generate_text(0, 3000),
    ]
    rows = [
        *enumerate(texts + [generate_text(seed, seed) for seed in range(40)]),
        (None, "no id"),
        (77, "again"),
        (77, "again"),
    ]
    packed_df = pack_pieces(
        tokenise_and_split(documents(spark, rows), path, 1, 64).withColumn(
            "offset", F.lit(9)
        ),
        64,
    )

    reference_tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        actual[
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        ] += 1
    assert actual == expected and max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 64 + 2


@pytest.mark.parametrize(
    "text", ["`", "run `make` or ``` then ` alone", "\xa0 plain \u2003 words"]
)
def test_encodes_text_containing_word_separator_token(spark, text):
    path = resolve_tokenizer_path(WORD_VOCABULARY)
    (piece,) = tokenise_and_split(documents(spark, [(1, text)]), path, 1).collect()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_encoding_matches_reference_for_mixed_plain_and_non_plain_words(texts):
    actual = (
        _load_encoder(resolve_tokenizer_path(WORD_VOCABULARY))
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert actual == [
        REFERENCE_WORD_TOKENIZER.encode(text, add_special_tokens=False).ids
        for text in texts
    ]


def test_plain_word_fast_path_requires_compatible_tokenizer():
    words = ["Ölçüleri,", "a", "Straße!", "x" * 5000]
    expected = [
        REFERENCE_WORD_TOKENIZER.encode(word, add_special_tokens=False).ids
        for word in words
    ]
    assert (
        PlainWordEncoder.of(REFERENCE_WORD_TOKENIZER).encode(words).to_pylist()
        == expected
    )
    cased_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    cased_tokenizer.normalizer = None
    assert PlainWordEncoder.of(cased_tokenizer) is None
    assert (
        PlainWordEncoder.of(
            Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
        )
        is None
    )


def test_packs_pieces_with_skewed_lengths(spark, no_shortcuts):
    pieces_df = spark.range(30_000).selectExpr(
        "id as doc_id", "0 as piece", "if(id % 3 = 0, 6L, 2L) as length"
    )
    sequences_df = (
        pack_pieces(pieces_df, 10)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list("offset")).alias("at"))
    )
    assert to_sorted_tuples(sequences_df.groupBy("at").count()) == [([0, 6, 8], 10_000)]


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(
        tokenise_and_split(
            documents(spark, []), resolve_tokenizer_path(WORD_VOCABULARY), 1
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 11), (2, 0, None)], "doc_id int, piece int, length int"
            ),
            10,
        )
