"""Encode and decode documents with a byte-level BPE vocabulary, matching the ``tokenizers`` library's output.

Texts are split into parts at spaces, each distinct part is pre-tokenized into words, and ``merges``
encodes the words speculatively and verifies the result. No shuffle is required.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillstar.llm.corpus import select_id_and_text
from tillstar.llm.merges import MergeTable
from tillstar.llm.text import decode_strings
from tillstar.llm.word_cache import (
    SLICE_BYTES,
    WordCache,
    build_byte_char_map,
    concat_lists,
    to_list_array,
)
from tillstar.operators.batches import Columns, map_batches

# Byte-level BPE pre-tokenization: contractions, letters, digits, other symbols and whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Above the Cyrillic blocks, letter classes depend on the Unicode version, so defer to the library's pre-tokenizer.
_HIGH_CODE_POINT_PATTERN = regex.compile(r"[^\x00-\u052f]")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PARTS_PER_BATCH = 2**13


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        options += (
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class Codec:
    """A byte-level BPE encoder and decoder loaded from a ``tokenizer.json`` file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        char_to_byte = build_byte_char_map()
        model = config["model"]
        token_bytes = {
            token: token.translate(char_to_byte).encode("latin-1")
            for token in model["vocab"]
        }
        token_to_id = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(
            token_to_id,
            [(token_bytes[left], token_bytes[right]) for left, right in merges],
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._unusual = regex.compile(
            f"{_HIGH_CODE_POINT_PATTERN.pattern}|{self._added_token.pattern}"
        )
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)], pa.binary()
        )

        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self._added]
        ] = False
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = WordCache(self._encode_parts)

    def _parts(self, texts: pa.Array) -> pa.ListArray:
        """Split (zero-copy) before each space that is guaranteed to start a word. No token spans a split point."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
            : len(texts) + 1
        ]
        buffer = (texts.buffers()[2] or pa.py_buffer(b""))[offsets[0] : offsets[-1]]
        data = np.frombuffer(buffer, np.uint8)
        offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[offsets] = True
        part_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            len(part_offsets) - 1, pa.py_buffer(part_offsets), buffer
        )
        return to_list_array(parts, np.diff(part_offsets.searchsorted(offsets)))

    def _words(self, part: str) -> list[str]:
        if not self._unusual.search(part):
            return _PRETOKENIZE_PATTERN.findall(part)
        words = []
        for piece in self._added_token.split(part):
            if piece in self._added:
                words.append(piece)
            else:
                words += [
                    piece[start:end]
                    for _, (start, end) in self._splitter.pre_tokenize_str(piece)
                ]
        return words

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        encoded = []
        for start in range(0, len(parts), _PARTS_PER_BATCH):
            words_per_part = [
                self._words(part)
                for part in decode_strings(parts[start : start + _PARTS_PER_BATCH])
            ]
            dict_array = pa.array(
                [*self._added, *chain.from_iterable(words_per_part)], pa.string()
            ).dictionary_encode()
            unique_words = (
                dict_array.dictionary[len(self._added) :].cast(pa.binary()).to_pylist()
            )
            tokens, word_indices = self.merges.encode(unique_words)
            ids = to_list_array(
                np.append(list(self._added.values()), tokens).astype(np.int32),
                np.append(np.ones(len(self._added), int), np.bincount(word_indices)),
            )
            offsets = pa.array(np.cumsum([0, *map(len, words_per_part)]))
            encoded.append(
                concat_lists(ids.take(dict_array.indices[len(self._added) :]), offsets)
            )
        return pa.concat_arrays(encoded)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(self._parts(texts.cast(pa.string()).fill_null("")))

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return decode_strings(
            pc.binary_join(to_list_array(tokens, lengths), pa.scalar(b""))
        )


@lru_cache(maxsize=1)
def load_codec(path: str) -> Codec:
    """Load the codec for a tokenizer file. Each worker caches it across tasks."""
    return Codec(path)


def encode_documents(
    documents: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row.

    Special tokens are not added, but any that appear in the text are encoded as such. Null text is treated
    as empty and yields no ids. Duplicate rows and null ``doc_id`` values are preserved; other columns are ignored.

    Args:
        tokenizer_path: path to a ``tokenizer.json`` file, readable from every executor.
        decoded: whether to also return ``decoded``, the text decoded from the ids in the same pass.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = load_codec(tokenizer_path)
        ids = codec.encode(batch["text"])
        return (
            (batch["doc_id"], ids, codec.decode(ids))
            if decoded
            else (batch["doc_id"], ids)
        )

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decoded else "")
    return map_batches(select_id_and_text(documents), encode_batch, schema, SLICE_BYTES)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` for each row, including special tokens.

    Null and unknown token ids are skipped. Invalid UTF-8 is decoded as replacement characters.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], load_codec(tokenizer_path).decode(batch["ids"])

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batch, "doc_id bigint, text string"
    )
