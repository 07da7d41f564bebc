"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length.

Spark counts pieces by length, ``bin_packing`` builds a plan from that small histogram, and each piece
is joined to the plan on its length and its row number within that length. The packing is therefore
global and independent of how the corpus is partitioned.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.bin_packing import Placement, plan_packing
from tillstar.llm.corpus import select_id_and_text
from tillstar.llm.text import decode_strings
from tillstar.llm.word_cache import SLICE_BYTES, WordCache, to_list_array
from tillstar.llm.word_ends import PlainWordEncoder, is_plain_word
from tillstar.operators.batches import Columns, rows_to_columns, map_batches
from tillstar.operators.ranking import add_running_totals
from tillstar.sources.scratch import ScratchSpace

SEQUENCE_TOKENS = 4096

_WORD_BATCH_SIZE = 512
_WORD_SEPARATOR = " ` "


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    return (
        decode_strings(words[start : start + _WORD_BATCH_SIZE])
        for start in range(0, len(words), _WORD_BATCH_SIZE)
    )


class _Encoder:
    """Wrapper for any ``tokenizers`` vocabulary. Caches ids per word if the tokenizer discards whitespace."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_text = " One,  two.\n\n3 \t4 ! ? "
        per_word_ids = [
            token for word in probe_text.split() for token in self._ids(word)
        ]
        self._cache = (
            WordCache(self._encode_words)
            if per_word_ids == self._ids(probe_text)
            else None
        )
        self._divider = self._ids(_WORD_SEPARATOR)
        self._plain = PlainWordEncoder.of(self._tokenizer)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode joined words and split on the separator token. Fall back to slower ``word_ids`` if it is ambiguous."""
        ids = np.array(self._ids(_WORD_SEPARATOR.join([*words, ""])), np.int32)
        is_separator = np.isin(ids, self._divider)
        if len(self._divider) == 1 and is_separator.sum() == len(words):
            return to_list_array(
                ids[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.int32), token_counts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = is_plain_word(words) if self._plain else np.zeros(len(words), bool)
        encoded = [
            self._encode_together(batch)
            for batch in _iter_word_batches(words.filter(~is_plain))
        ]
        encoded += [
            self._plain.encode(batch)
            for batch in _iter_word_batches(words.filter(is_plain))
        ]
        return pa.concat_arrays(encoded).take(is_plain.argsort(kind="stable").argsort())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(map(self._ids, decode_strings(texts)), pa.list_(pa.int32()))
        return self._cache.encode(
            pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        )


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> _Encoder:
    # Each Spark task has one core, so prevent the library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(path)


def tokenise_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Null or empty text produces only ``end_id``. Duplicate rows and null ids are processed normally, and
    other columns are ignored.

    Args:
        tokenizer_path: path to a ``tokenizer.json`` file, readable from every executor.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
        (little-endian unsigned 32-bit integers).
    """

    def tokenise_batch(batch: pa.RecordBatch) -> Columns:
        encoded = _load_encoder(tokenizer_path).encode(batch["text"])
        terminated_ids = (
            np.append(ids.values.to_numpy(), end_id).astype("<u4") for ids in encoded
        )
        return rows_to_columns(
            (
                doc_id,
                start // capacity,
                start,
                min(capacity, len(ids) - start),
                ids[start : start + capacity].tobytes(),
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), terminated_ids)
            for start in range(0, len(ids), capacity)
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        select_id_and_text(documents), tokenise_batch, schema, SLICE_BYTES
    )


def _build_placement_table(
    spark: SparkSession, placements: list[Placement]
) -> DataFrame:
    """Build a DataFrame of placements with the ``first`` and ``last`` per-length row number that each covers."""
    assigned_counts, rows = Counter(), []
    for placement in placements:
        first = assigned_counts[placement.length] + 1
        assigned_counts[placement.length] += placement.bins * placement.per_bin
        rows.append((*placement, first, assigned_counts[placement.length]))
    column_names = [*Placement._fields, "first", "last"]
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, overwriting any existing columns with these names.

    Sequences that provably belong to an optimal packing are fixed first, and the remaining pieces are
    placed by best fit. Every sequence is filled contiguously from offset 0. Pieces of equal length are
    assigned in ``doc_id``, ``piece`` order, and duplicate rows get separate slots. Other columns are
    passed through, so drop ``ids`` first if only the layout is needed. Empty input gives empty output.

    Raises:
        ValueError: if a ``length`` is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    with ScratchSpace(spark) as scratch:
        pieces = scratch.keep(pieces.drop("sequence_id", "offset"))
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        length_counts = dict(pieces.groupBy(valid_length).count().collect())
        if None in length_counts:
            raise ValueError(
                f"{length_counts[None]} pieces have no length from 1 to {capacity}"
            )
        rows = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
        numbered = add_running_totals(
            rows,
            [F.col("doc_id"), F.col("piece")],
            {"number": F.lit(1)},
            within=["length"],
        )

    # The plan is small enough to broadcast: each length splits at most two runs of bins,
    # and a bin holds fewer than sqrt(2 * capacity) distinct lengths.
    plan = F.broadcast(
        _build_placement_table(spark, plan_packing(length_counts, capacity))
    )
    assigned = numbered.join(plan, "length").filter("number between first and last")
    return assigned.selectExpr(
        "row.*",
        "first_bin + (number - first) div per_bin as sequence_id",
        "offset + (number - first) % per_bin * length as offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
