"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carespark.llm.arrays import (
    from_utf8_buffers,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
    slice_by_weight,
)

CACHE_BYTES = 16 << 20
# Tokenizer output uses about 100 times the memory of the input text, so encode in small batches.
_BYTES_PER_CALL = 32 << 10
_ID_LIST_TYPE = pa.list_(pa.uint32())
# Possible UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE = np.array([0x20 < byte < 0x7F for byte in range(256)])


class CachingEncoder:
    """Tokenizer wrapper that caches recurring words while producing the same ids as encoding whole texts.

    A byte-level tokenizer never merges across the boundary before a word's leading space, between a letter and a
    period or comma, or between a single newline and the next word. Texts are split at these boundaries and each
    piece's ids are cached. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._cache_bytes = cache_bytes
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        can_split = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(
                set(" \n.,") & set(token["content"]) or token["rstrip"]
                for token in added_tokens
            )
        )
        self._starts_word = np.full(256, bool(can_split))
        self._starts_word[
            _WHITESPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in added_tokens]
        ] = False

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``pieces``, encoding and caching any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > self._cache_bytes:
            # Evict the newer half of the cache, since the most frequent words are seen early.
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        cache_indices = (
            pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        batch_slices = slice_by_weight(
            pc.binary_length(cache_misses).to_numpy(), _BYTES_PER_CALL
        )
        self._ids, self._pieces = (
            pa.concat_arrays(
                [
                    self._ids,
                    *(
                        self._encoded(cache_misses[batch_slice])
                        for batch_slice in batch_slices
                    ),
                ]
            ),
            pa.concat_arrays([self._pieces, cache_misses]),
        )
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the token count per text."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
        newlines = np.flatnonzero(data[1:-1] == 0x0A) + 1
        is_boundary[newlines + 1] |= (
            _IS_VISIBLE[data[newlines - 1]] & self._starts_word[data[newlines + 1]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_utf8_buffers(data, boundaries).dictionary_encode()
        encoded = self._ids_of(pieces.dictionary)
        lengths = encoded.value_lengths().to_numpy()
        codes = pieces.indices.to_numpy()
        ids = encoded.flatten().to_numpy()[
            concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ]
        token_offsets = lengths_to_offsets(lengths[codes])[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(ids, token_offsets[1:], eos_id), np.diff(token_offsets) + 1


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process, so its cache is reused across tasks."""
    # Each task has a single core, and extra threads would only increase memory usage.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
