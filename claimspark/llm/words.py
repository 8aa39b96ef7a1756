"""Vectorized tokenization of Arrow text arrays into sequences of 64-bit word hashes."""

import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from claimspark.llm.tasks import sizes_to_offsets, unflatten_binary, flatten_binary

_SPACES = string.whitespace.encode()
_MARKS = string.punctuation.encode()
# Translation tables from byte to class. A token is a run of one class, and class 0 is skipped.
_WHITESPACE_SPLIT_TABLE = bytes(byte not in _SPACES for byte in range(256))
_DROP_PUNCTUATION_TABLE = bytes(byte not in _SPACES + _MARKS for byte in range(256))
_KEEP_PUNCTUATION_TABLE = bytes(
    (byte not in _SPACES) + (byte in _MARKS) for byte in range(256)
)
_UNICODE_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–—·•。，！？\u00a0\u202f"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Concatenated word hashes of several texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Words"]) -> "Words":
        parts = [cls(np.zeros(0, np.uint64), np.zeros(1, np.int64)), *parts]
        counts = np.concatenate([part.counts for part in parts])
        return cls(
            np.concatenate([part.hashes for part in parts]), sizes_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def padded(self, before: int, after: int) -> "Words":
        """Return a copy with zeros, the padding token, added before and after each text."""
        pad_width = before + after
        shifts = np.arange(len(self.bounds)) * pad_width
        hashes = np.zeros(len(self.hashes) + shifts[-1], self.hashes.dtype)
        positions = np.arange(len(self.hashes)) + np.repeat(
            shifts[:-1] + before, self.counts
        )
        hashes[positions] = self.hashes
        return Words(hashes, self.bounds + shifts)


def tokenize_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split on ASCII whitespace and hash each token, lowercasing ASCII letters only."""
    return _split(texts, _WHITESPACE_SPLIT_TABLE, xxh3_64_intdigest)


def normalize_word(spelling: bytes) -> str:
    """Decode a word, strip leading and trailing Unicode punctuation, and case-fold it."""
    return spelling.decode("utf-8", "replace").strip(_UNICODE_PUNCTUATION).casefold()


def tokenize_without_punctuation(
    texts: pa.Array | pa.ChunkedArray, hash_word: Callable[[bytes], int]
) -> Words:
    """Split on ASCII whitespace and punctuation, and hash each token with ``hash_word``."""
    return _split(texts, _DROP_PUNCTUATION_TABLE, hash_word)


def tokenize_with_punctuation(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize using ``normalize_word``, keeping each run of ASCII punctuation as a token."""
    return _split(texts, _KEEP_PUNCTUATION_TABLE, _hash_normalized_word)


def extend_hashes(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes by combining each prefix hash with the hash of the next word."""
    mixed = prefixes * _GOLDEN_RATIO + words + np.uint64(1)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO
    return mixed


def _hash_normalized_word(spelling: bytes) -> int:
    return xxh3_64_intdigest(
        spelling if spelling.isascii() else normalize_word(spelling).encode()
    )


def _split(
    texts: pa.Array, byte_classes: bytes, hash_word: Callable[[bytes], int]
) -> Words:
    content, text_offsets = flatten_binary(texts)
    lowered = content.tobytes().lower()
    classes = np.frombuffer(lowered.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]] > 0)

    delimiters = bytes(byte for byte in range(256) if not byte_classes[byte])
    tokens = unflatten_binary(
        lowered.translate(None, delimiters),
        sizes_to_offsets(np.diff(boundaries)[token_runs]),
    )
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(hash_word, vocabulary), np.uint64, len(vocabulary))
    return Words(
        hashes[encoded.indices.to_numpy()],
        np.searchsorted(boundaries[token_runs], text_offsets),
    )
