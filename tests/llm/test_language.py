"""Tests for language identification on synthetic languages."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    create_df,
    preserves_columns,
    generate_text,
)
from tests.support import to_sorted_tuples
from tillstar.llm import language
from tillstar.llm.language import (
    build_codewords,
    identify_languages,
    filter_identified_documents,
    train_language_model,
)


def create_labelled_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def make_training_rows() -> list[tuple]:
    examples = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(200 if lang == "north" else 15)
    ]
    examples += [(None, "north"), ("123", "digits"), (generate_text(0), None)]
    return [(doc_id, *row) for doc_id, row in enumerate(examples)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_labelled_df(spark, make_training_rows()), documents_per_language=50
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (5, 8), (12, 12), (100, 17)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits(model):
    for bit in range(model.code.shape[1]):
        margins = 3.0 * model.code[1]
        margins[bit] *= -1
        assert model.decode(margins)[::2] == (model.languages[1], False)
    tied_margins = 3.0 * (model.code[0] + model.code[1])
    assert model.decode(tied_margins)[::2] == (model.languages[0], True)
    reliability = np.ones(model.code.shape)
    reliability[1, tied_margins == 0] = 0.1
    assert replace(model, reliability=reliability).decode(tied_margins)[::2] == (
        model.languages[1],
        False,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    labels = list(SYLLABLES) * 25
    input_df = documents(
        spark,
        [
            (doc_id, generate_text(1000 + doc_id, 12, lang).title())
            for doc_id, lang in enumerate(labels)
        ],
    )
    predictions = to_sorted_tuples(identify_languages(input_df, model))
    assert (
        model.languages == sorted(SYLLABLES)
        and [row[1] for row in predictions] == labels
    )
    assert all(
        0.9 < score <= 1 and not ambiguous for _, _, score, ambiguous in predictions
    )


def test_weights_averaged_across_shards_predict_correctly(spark, monkeypatch):
    monkeypatch.setattr(language, "SHARD_CHARACTERS", 1000)
    averaged_model = train_language_model(
        create_labelled_df(spark, make_training_rows()), max_shards=3
    )
    assert [
        averaged_model.predict(generate_text(999, 12, lang))[0] for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_edge_case_rows_are_undetermined_or_classified_on_full_text(spark, model):
    long_text = (
        generate_text(1, 2000, "west") + " " + generate_text(1, 200_000, "south")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, long_text),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (5, "?"),
        (None, generate_text(6)),
    ]
    input_df = documents(spark, rows)
    predictions = [
        row[1] for row in to_sorted_tuples(identify_languages(input_df, model))
    ]
    assert predictions == [
        "und",
        "und",
        "und",
        "south",
        "north",
        "north",
        "und",
        "north",
    ]
    filtered_df = filter_identified_documents(input_df, model)
    assert [row[0] for row in to_sorted_tuples(filtered_df)] == [
        4,
        5,
        5,
        None,
    ] and preserves_columns(filtered_df, input_df)


def test_unclassifiable_text_is_ambiguous_and_filtered_out(spark, model):
    zero_weight_model = replace(
        model,
        weights=np.zeros_like(model.weights),
        reliability=np.ones(model.code.shape),
    )
    assert zero_weight_model.predict("anything") == (model.languages[0], 0.25, True)
    assert filter_identified_documents(
        documents(spark, [(1, "anything")]), zero_weight_model
    ).isEmpty()


def test_handles_single_language_and_empty_input(spark, model):
    assert train_language_model(create_labelled_df(spark, [(1, "ab", "only")])).predict(
        "xyz"
    ) == ("only", 1.0, False)
    assert train_language_model(create_labelled_df(spark, [])).predict("xyz") == (
        "und",
        0.0,
        False,
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
