"""PII detection and redaction of revealing terms. All addresses, numbers, names and medical conditions are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, preserves_columns, generate_text
from tests.support import to_sorted_tuples
from tillstar.llm.identifiers import find_identifiers
from tillstar.llm.sanitising import (
    RedactionPolicy,
    find_personal_data,
    redact,
    sanitise,
)

CARD_NUMBER = "4111 1111 1111 1111"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(digits[::2]) + sum(
        int(char) for digit in digits[1::2] for char in str(2 * digit)
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@@..+- (_é😀٣01",
                "b.c",
                "255",
                "256",
                "1.2.",
                "0007",
                "555 0100",
                CARD_NUMBER,
            ]
        ),
        max_size=25,
    )
)
def test_find_identifiers_matches_reference_regexes(fragments):
    text = "".join(fragments)
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    assert find_identifiers(text) == [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_long_runs_of_letters_or_digits_take_linear_time():
    text = "a" * 500_000 + " @x.example " + "7" * 200_000 + " " + "0" * 9000 + ".1.2.3"
    assert [span[0] for span in find_identifiers(text)] == ["ip"]


def test_redact_merges_overlapping_spans():
    assert (
        redact("x 10.0.0.1@mail.example y", [("ip", 2, 10), ("email", 2, 23)], 3)
        == "x [IP] y"
    )


def make_corpus_rows() -> list[tuple[int, str]]:
    """Build a corpus in which ``Skarlatine`` and ``Qux`` co-occur with one email address.

    ``Skarlatine`` has a common stem, and ``harbour`` appears throughout the corpus.
    """
    texts = [
        f"Skarlatine Qux harbour {generate_text(seed, 5)} ann@mail.example"
        for seed in range(12)
    ]
    texts += ["😀 ask skarlatine or QUX at the harbour"]
    texts += ["Unrepeatable bob@mail.example"] * 5 + [
        f"Zirconitis needs flarmazol {seed}" for seed in range(6)
    ]
    return list(
        enumerate(
            texts + [f"harbour needs {generate_text(seed)}" for seed in range(100, 400)]
        )
    )


def test_revealing_terms_are_redacted_in_documents_without_the_entity(
    spark, no_shortcuts
):
    input_df = documents(spark, make_corpus_rows()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    result_df = sanitise(input_df, RedactionPolicy(protected=("zirconitis",)))
    texts = dict(to_sorted_tuples(result_df.select("doc_id", "text")))
    assert texts[0] == f"Ska* [REMOVED] harbour {generate_text(0, 5)} [EMAIL]"
    assert texts[12] == "😀 ask ska* or [REMOVED] at the harbour"
    assert texts[13] == "Unrepeatable [EMAIL]"
    assert texts[18] == "[ENTITY] needs [REMOVED] 0"
    assert all(texts[doc_id] == text for doc_id, text in make_corpus_rows()[24:])
    assert result_df.filter("n_chars != length(text)").isEmpty() and preserves_columns(
        result_df, input_df
    )


def test_default_policy_flags_term_that_occurs_once_without_the_entity(spark):
    spans_df = find_personal_data(
        documents(spark, make_corpus_rows()), RedactionPolicy(protected=("zirconitis",))
    )
    kinds = dict(to_sorted_tuples(spans_df.select("doc_id", "spans.kind")))
    assert (kinds[0], kinds[12]) == (
        ["generalised", "removed", "email"],
        ["generalised", "removed"],
    )
    assert kinds[18] == ["entity", "removed"]
    assert not any(kinds[doc_id] for doc_id, _ in make_corpus_rows()[24:])


def test_document_with_two_entities_is_counted_once_per_term(spark):
    texts = [
        f"Qux Wherry {seed} ann@mail.example" + " bob@mail.example" * (seed < 6)
        for seed in range(12)
    ]
    texts += [f"Wherry {seed} cy@mail.example" for seed in range(12)] + [
        generate_text(seed, 5) for seed in range(300)
    ]
    sanitised = dict(
        to_sorted_tuples(
            sanitise(documents(spark, enumerate(texts))).select("doc_id", "text")
        )
    )
    assert (sanitised[0], sanitised[12]) == (
        "[REMOVED] Wherry 0 [EMAIL] [EMAIL]",
        "Wherry 0 [EMAIL]",
    )


def test_edge_case_documents_get_spans_per_row(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 10.0.0.1"),
        (3, f"+{CARD_NUMBER}"),
        (3, f"+{CARD_NUMBER}"),
        (3, "clean"),
        (4, f"{long_text} a@b.c"),
    ]
    actual = (
        find_personal_data(documents(spark, rows)).orderBy("doc_id", "spans").collect()
    )
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in actual] == [
        *[
            (None, [("ip", 2, 10)]),
            (1, []),
            (2, []),
            (3, []),
            (3, [("card", 1, 20)]),
            (3, [("card", 1, 20)]),
        ],
        (4, [("email", len(long_text) + 1, len(long_text) + 6)]),
    ]
    texts = [row[1] for row in to_sorted_tuples(sanitise(documents(spark, rows)))]
    assert texts == [
        None,
        "",
        "+[CARD]",
        "+[CARD]",
        "clean",
        f"{long_text} [EMAIL]",
        "😀 [IP]",
    ]


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
