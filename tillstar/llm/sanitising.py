"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an identifier is not enough if it can be inferred from context. Every identifier and every
caller-supplied phrase is treated as a protected *entity* c, and corpus statistics measure how much a term t
discloses about it: PMI(c; t) = log p(c | t) / p(c) bits out of its information content IC(c) = -log p(c).
A term that discloses too much is truncated to its stem everywhere, or removed if the stem is also revealing.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import ROW_KEY_SCHEMA, apply_row_changes, row_key
from tillstar.llm.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    extract_digits,
    find_identifiers,
)
from tillstar.llm.text import (
    DIGIT,
    character_kinds,
    to_code_points,
    find_runs,
    hash_spans,
    decode_strings,
)
from tillstar.operators.batches import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_partitions,
    ship_package,
)
from tillstar.operators.joins import lookup_join, bitmap_prefilter
from tillstar.sources.scratch import ScratchSpace, materialize

NAMED = "entity"
GENERALISED = "generalised"
REMOVED = "removed"
SPAN_KINDS = (*IDENTIFIER_KINDS, NAMED, GENERALISED, REMOVED)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_BITMAP_WORDS = 2**20
_MAX_BUFFERED_TERMS = 2**18


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected phrases and the thresholds at which a term is considered revealing.

    Attributes:
        protected: names, diagnoses and other phrases to protect in addition to identifiers (case-insensitive).
        disclosure: minimum fraction of an entity's information content that a term must disclose to be revealing.
        support: minimum number of documents where the term and entity co-occur. Their texts must not all be equal.
        evidence_bits: minimum total bits across co-occurrences, reached by chance once in 2 ** bits.
        stem_length: number of leading characters retained when a term is generalised.
    """

    protected: tuple[str, ...] = ()
    disclosure: float = 0.95
    support: int = 3
    evidence_bits: float = 20
    stem_length: int = 3

    @cached_property
    def _phrases(self) -> re.Pattern:
        longest_first = sorted(filter(None, self.protected), key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)",
            re.IGNORECASE,
        )

    def entities(self, text: str) -> list[Span]:
        phrase_spans = (
            [(NAMED, *match.span()) for match in self._phrases.finditer(text)]
            if any(self.protected)
            else []
        )
        return find_identifiers(text) + phrase_spans

    def terms(self, text: str) -> np.ndarray:
        """Return stacked term hashes, stem hashes, starts and ends for the alphanumeric runs outside entities."""
        code_points = to_code_points(text)
        is_term_char = character_kinds().take(code_points) >= DIGIT
        for _, start, end in self.entities(text):
            is_term_char[start:end] = False
        starts, ends = find_runs(is_term_char)
        terms, stems = hash_spans(
            code_points,
            starts,
            np.stack([ends, np.minimum(ends, starts + self.stem_length)]),
        )
        return np.stack([terms.view(np.int64), ~stems.view(np.int64), starts, ends])


def _extract_mentions(policy: RedactionPolicy, batch: pa.RecordBatch) -> Columns:
    rows = []
    for key, text in zip(batch["key"].to_pylist(), decode_strings(batch["text"])):
        for kind, start, end in policy.entities(text):
            value = (
                extract_digits(text[start:end])
                if kind in ("card", "phone")
                else text[start:end].lower()
            )
            rows.append(
                (
                    key,
                    kind,
                    start,
                    end,
                    hashlib.blake2b(value.encode(), digest_size=16).digest(),
                )
            )
    return rows_to_columns(rows)


def _broadcast_term_bitmap(terms: DataFrame) -> Broadcast:
    """Broadcast a fixed-size 8 MB bitmap of ``term`` hashes, so tasks emit only terms whose bit is set."""
    word_index = F.expr(f"(term >> 6) & {_BITMAP_WORDS - 1} as word")
    bit_mask = F.expr("shiftleft(1L, int(term & 63))")
    nonzero_words = (
        terms.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def _is_in_bitmap(marks: Broadcast, terms: np.ndarray) -> np.ndarray:
    return marks.value.take(terms >> 6 & _BITMAP_WORDS - 1) >> (terms & 63) & 1 == 1


def _extract_terms(policy: RedactionPolicy, batch: pa.RecordBatch) -> Columns:
    """Return each text's distinct terms and their stems. Each stem is also emitted as a term that is its own stem."""
    rows = []
    for text in decode_strings(batch["text"]):
        terms, stems = policy.terms(text)[:2]
        distinct_terms, first_indices = np.unique(
            np.concatenate([terms, stems]), return_index=True
        )
        rows.append((distinct_terms, np.tile(stems, 2)[first_indices]))
    return batch["key"], *rows_to_columns(rows)


def _count_candidate_terms_in_batch(
    policy: RedactionPolicy, marks: Broadcast, batch: pa.RecordBatch
) -> dict[int, int]:
    term_arrays = []
    for text in decode_strings(batch["text"]):
        sorted_terms = np.sort(policy.terms(text)[:2], axis=None)
        term_arrays += (
            sorted_terms[:1],
            sorted_terms[1:][sorted_terms[1:] != sorted_terms[:-1]],
        )
    terms = np.concatenate(term_arrays)
    candidates, doc_counts = np.unique(
        terms[_is_in_bitmap(marks, terms)], return_counts=True
    )
    return dict(zip(candidates.tolist(), doc_counts.tolist()))


def _count_terms(
    policy: RedactionPolicy, marks: Broadcast, batches: Batches
) -> Iterator[Columns]:
    """Yield partial document counts for terms in the bitmap. Each task's buffer is flushed early only when full."""
    doc_counts = Counter()
    for batch in batches:
        doc_counts.update(_count_candidate_terms_in_batch(policy, marks, batch))
        if len(doc_counts) >= _MAX_BUFFERED_TERMS:
            yield list(doc_counts), list(doc_counts.values())
            doc_counts.clear()
    yield list(doc_counts), list(doc_counts.values())


def _locate_terms(
    policy: RedactionPolicy, marks: Broadcast, batch: pa.RecordBatch
) -> Columns:
    matches = [
        terms[:, _is_in_bitmap(marks, terms[0])]
        for terms in map(policy.terms, decode_strings(batch["text"]))
    ]
    terms, _, starts, ends = np.concatenate(matches, axis=1)
    return (
        batch["key"].take(
            np.arange(len(batch)).repeat(
                [doc_matches.shape[1] for doc_matches in matches]
            )
        ),
        terms,
        starts,
        ends,
    )


def _build_cohorts(
    mentions: DataFrame, policy: RedactionPolicy, scratch: ScratchSpace
) -> DataFrame:
    """Return ``key``, ``cohort`` and ``with_entity`` (its document count) for entities that meet minimum support.

    Entities in exactly the same documents share a cohort, so a list of addresses costs no more than one address.
    """
    doc_entities = scratch.keep(mentions.select("key", "entity").distinct())
    entity_stats = doc_entities.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("key")).alias("cohort"),
        F.count("*").alias("with_entity"),
        (F.min("key.content") != F.max("key.content")).alias("varied"),
    )
    frequent_entities = scratch.keep(
        entity_stats.filter(F.col("varied") & (F.col("with_entity") >= policy.support))
    )
    cohorts = lookup_join(
        doc_entities, frequent_entities, ["entity"], spread_by=["key"]
    )
    return scratch.keep(cohorts.select("key", "cohort", "with_entity").distinct())


def _count_co_occurrences(
    texts: DataFrame, cohorts: DataFrame, policy: RedactionPolicy, scratch: ScratchSpace
) -> DataFrame:
    """Count documents per ``cohort`` and ``term`` as ``together``. A null cohort is the union of all cohorts."""
    schema = f"{ROW_KEY_SCHEMA}, term array<bigint>, stem array<bigint>"
    doc_terms = map_batches(
        bitmap_prefilter(texts, cohorts.select("key")),
        partial(_extract_terms, policy),
        schema,
    )
    memberships = cohorts.unionByName(
        cohorts.select("key").distinct(), allowMissingColumns=True
    )
    doc_terms = doc_terms.dropDuplicates(["key"]).join(memberships, "key")
    occurrences = doc_terms.select(
        "key.content", "cohort", "with_entity", F.inline(F.arrays_zip("term", "stem"))
    )
    pair_counts = occurrences.groupBy("cohort", "with_entity", "term", "stem").agg(
        F.count("*").alias("together"),
        (F.min("content") != F.max("content")).alias("varied"),
    )
    return scratch.keep(
        pair_counts.filter(F.col("varied") & (F.col("together") >= policy.support))
    )


def _find_revealing_terms(
    texts: DataFrame,
    mentions: DataFrame,
    policy: RedactionPolicy,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each revealing ``term`` with a ``stem_is_safe`` flag.

    PMI falls as a term's document frequency rises, and its frequency within the cohorts is a lower bound.
    Terms that are safe at that bound are pruned, so tasks need not count common words across the corpus.
    """
    information_content = F.log2(F.lit(texts.count()) / F.col("with_entity"))
    pmi = information_content + F.log2(F.col("together") / F.col("with_term"))
    is_revealing = (pmi >= policy.disclosure * information_content) & (
        F.col("together") * pmi >= policy.evidence_bits
    )

    def filter_revealing(pairs: DataFrame, term_counts: DataFrame) -> DataFrame:
        return (
            lookup_join(pairs, term_counts, ["term"], spread_by=["cohort"])
            .filter(is_revealing)
            .drop("with_term")
        )

    co_occurrences = _count_co_occurrences(
        texts, _build_cohorts(mentions, policy, scratch), policy, scratch
    )
    lower_bound_counts = co_occurrences.filter("cohort is null").select(
        "term", F.col("together").alias("with_term")
    )
    candidates = scratch.keep(
        filter_revealing(
            co_occurrences.filter("cohort is not null"), lower_bound_counts
        )
    )
    partial_counts = map_partitions(
        texts,
        partial(_count_terms, policy, _broadcast_term_bitmap(candidates)),
        "term bigint, documents bigint",
    )
    exact_counts = scratch.keep(
        partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))
    )
    revealing_terms = scratch.keep(
        filter_revealing(candidates, exact_counts).select("term", "stem").distinct()
    )
    unsafe_stems = revealing_terms.filter("term = stem").select(
        "stem", F.lit(False).alias("stem_is_safe")
    )
    flagged_terms = lookup_join(
        revealing_terms.filter("term != stem"),
        unsafe_stems,
        ["stem"],
        spread_by=["term"],
        how="left",
    )
    return scratch.keep(
        flagged_terms.selectExpr("term", "coalesce(stem_is_safe, true) as stem_is_safe")
    )


def _find_sensitive_spans(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``key`` and ``spans`` for documents with at least one sensitive span."""
    texts = documents.select(row_key("doc_id", "text"), F.col("text").cast("string"))
    with ScratchSpace(documents.sparkSession) as scratch:
        schema = (
            f"{ROW_KEY_SCHEMA}, kind string, start bigint, end bigint, entity binary"
        )
        mentions = scratch.keep(
            map_batches(texts, partial(_extract_mentions, policy), schema)
        )
        revealing_terms = _find_revealing_terms(texts, mentions, policy, scratch)
        schema = f"{ROW_KEY_SCHEMA}, term bigint, start bigint, end bigint"
        candidate_spans = scratch.keep(
            map_batches(
                texts,
                partial(_locate_terms, policy, _broadcast_term_bitmap(revealing_terms)),
                schema,
            )
        )
        can_generalise = F.col("stem_is_safe") & (
            F.col("end") - F.col("start") > policy.stem_length
        )
        term_spans = lookup_join(
            candidate_spans, revealing_terms, ["term"], spread_by=["key"]
        )
        term_spans = term_spans.select(
            "key",
            F.when(can_generalise, GENERALISED).otherwise(REMOVED),
            "start",
            "end",
        )

        spans = mentions.drop("entity").union(term_spans)
        sortable_span = F.struct(
            "start",
            F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind")),
            "end",
            "kind",
        )
        sorted_spans = F.transform(
            F.sort_array(F.collect_set(sortable_span)),
            lambda span: F.struct(span.kind, span.start, span.end),
        )
        return materialize(
            spans.groupBy("key").agg(sorted_spans.cast(_SPANS_TYPE).alias("spans"))
        )


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its full text that must be redacted.

    Each span has a ``kind`` from ``SPAN_KINDS`` and covers code points ``start`` to ``end`` (exclusive). Spans
    are sorted by start, then kind, and spans of different kinds may overlap. Null or empty text has no
    spans. Duplicate rows and null ids are processed normally, but duplicates add no evidence that a term
    is revealing. Other columns are ignored, and empty input gives empty output.
    """
    joined = documents.select(row_key("doc_id", "text")).join(
        _find_sensitive_spans(documents, policy), "key", "left"
    )
    return joined.select(
        F.col("key.id").alias("doc_id"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def redact(text: str, spans: Iterable[Span], stem_length: int) -> str:
    """Replace each span with ``[KIND]``, or with its stem plus ``*`` if generalised. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            mask = (
                f"{text[start : start + stem_length]}*"
                if kind == GENERALISED
                else f"[{kind.upper()}]"
            )
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact the spans reported by ``find_personal_data`` from ``text``, preserving all rows and columns.

    Rows without spans, including those with null text, are unchanged. If there is an ``n_chars`` column,
    it is recomputed for redacted rows.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_lists = (
            [tuple(span.values()) for span in row_spans or []]
            for row_spans in spans.to_pylist()
        )
        return pa.array(
            [
                redact(*pair, policy.stem_length)
                for pair in zip(decode_strings(texts), span_lists)
            ],
            pa.string(),
        )

    def redact_rows(df: DataFrame) -> DataFrame:
        redacted_text = redact_udf("row.text", "spans")
        row = F.col("row").withField("text", redacted_text)
        if "n_chars" in documents.columns:
            row = row.withField(
                "n_chars",
                F.length(redacted_text).cast(documents.schema["n_chars"].dataType),
            )
        return df.withColumn(
            "row", F.when(F.col("spans").isNull(), F.col("row")).otherwise(row)
        )

    return apply_row_changes(
        documents,
        row_key("doc_id", "text"),
        _find_sensitive_spans(documents, policy),
        redact_rows,
    )
