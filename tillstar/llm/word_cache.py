"""Cache token ids per distinct word. Most words in a text are repeats, so they only need a lookup."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.errors import ConfigurationError

CACHE_BYTES = 2**25
SLICE_BYTES = 2**22
"""Amount of text needed to amortise the cost of one cache scan."""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in ``folder`` (default: TOKENIZER_DIR), which must exist on every executor."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def build_byte_char_map() -> dict[int, int]:
    """Map code points from U+0100 to the bytes they encode in vocabulary files. Visible Latin-1 bytes are unchanged."""
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_lists(parts: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(parts.offsets.take(offsets), parts.values)


class WordCache:
    """Arrow-backed cache of token ids by word. When full, it evicts all words not in the latest batch."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode_fn
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids for texts that are already split into words."""
        dict_encoded = texts.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        uncached_words = distinct_words.filter(cache_indices < 0)
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
            self._words = pa.concat_arrays([self._words, uncached_words])
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = distinct_words, token_ids
        return concat_lists(token_ids.take(dict_encoded.indices), texts.offsets)
