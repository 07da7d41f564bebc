"""Tokenisation fast path for vocabularies with an end-of-word suffix.

Tokenizers spend most of their time on normalisation and pre-tokenisation. Both are trivial for plain words
(Latin-1 letters with at most one trailing punctuation mark), so these are passed directly to the BPE model
in batches, and word boundaries are recovered from the end-of-word suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tillstar.llm.word_cache import build_byte_char_map, to_list_array

_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]?$"
_BYTE_CHAR_TABLE = np.arange(256, dtype="<u2")
_BYTE_CHAR_TABLE[list(build_byte_char_map().values())] = list(build_byte_char_map())


def is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )


class PlainWordEncoder:
    """Encodes plain words identically to a lowercasing, byte-level tokenizer with an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit(chr(_BYTE_CHAR_TABLE[ord(" ")]))
        suffix = tokenizer.model.end_of_word_suffix
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self._is_end = np.array([token.endswith(suffix) for token in tokens])
        self._is_stop = np.array(
            [
                token.removesuffix(suffix) in tuple(_TRAILING_PUNCTUATION)
                for token in tokens
            ]
        )

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> PlainWordEncoder | None:
        """Build an encoder, or return None if the tokenizer is incompatible with the fast path.

        Both must give the same ids for every plain letter, at each word position and before each punctuation mark.
        """
        if not getattr(tokenizer.model, "end_of_word_suffix", None):
            return None
        samples = pa.array(
            [
                3 * chr(code) + suffix
                for code in range(256)
                for suffix in ("", *_TRAILING_PUNCTUATION)
            ]
        )
        words = samples.filter(is_plain_word(samples)).to_pylist()
        encoder = cls(tokenizer)
        expected_ids = tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        return encoder if encoder._ids(words).tolist() == expected_ids else None

    def _ids(self, words: list[str]) -> np.ndarray:
        text = " ".join(words).lower()
        for punctuation in _TRAILING_PUNCTUATION:
            text = text.replace(punctuation, f" {punctuation}")
        byte_level_text = (
            _BYTE_CHAR_TABLE[np.frombuffer(text.encode(), np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        return np.array(
            self._merger.encode_batch_fast([byte_level_text], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        token_ids = self._ids(words)
        is_word_end = self._is_end[token_ids]
        is_word_end[:-1] &= ~self._is_stop[token_ids[1:]]
        return to_list_array(
            token_ids, np.diff(np.flatnonzero(is_word_end), prepend=-1)
        )
