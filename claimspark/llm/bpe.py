"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running the merges on just their bytes reproduces those two tokens. The encoder
therefore never runs merges over the whole text. It greedily takes the longest matching token and,
when a pair is incompatible, tries shorter tokens or backtracks. No position is entered twice.
"""

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterable, Mapping
from contextlib import suppress
from functools import cache, cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from claimspark.llm.tasks import (
    unflatten_binary,
    flatten_binary,
    map_slices,
    find_equal_runs,
    ship_library,
    select_text_bytes,
)

# Pre-tokenization pattern of the byte-level vocabularies. Tokens never span two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MULTILINGUAL_FILE = "byte_bpe_multi_50k.tiktoken"
_ID_BYTES = 4
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHE_KEY_LENGTH = 64
# tiktoken fails on a million consecutive whitespace characters; this byte limit stays below that.
_MAX_MERGE_LENGTH = 1 << 17
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_IS_LETTER = np.array([chr(code).isalpha() for code in range(256)])
_IS_WORD_BYTE = _IS_LETTER | (np.arange(256) >= 0x80)


class Vocabulary:
    """Maps tokens to ranks. A rank is both the token id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self._split_pattern = _expand_split_pattern()

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @classmethod
    def multilingual(cls, tokenizer_dir: str | None = None) -> "Vocabulary":
        """Load the 50,256-token multilingual vocabulary, by default from ``$TOKENIZER_DIR``."""
        return cls.from_file(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], _MULTILINGUAL_FILE)
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_split_pattern": self._split_pattern}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        buffer, text_offsets = flatten_binary(texts)
        word_offsets = _find_word_boundaries(buffer, text_offsets)
        words = unflatten_binary(buffer, word_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encodings = pa.array(self._encoder.encode(unique_words), pa.large_binary())
        packed, packed_offsets = flatten_binary(encodings.take(words.indices))
        offsets = (
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // _ID_BYTES
        )
        return packed.view(np.int32), offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the output of ``encode`` back to bytes. Unknown ids decode to U+FFFD."""
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        buffer, token_offsets = flatten_binary(tokens)
        return unflatten_binary(buffer, token_offsets[offsets])

    def count(self, text: bytes) -> int:
        """Count the ids that ``encode`` produces, using tiktoken as a fast path where possible."""
        if len(text) <= _MAX_MERGE_LENGTH:
            with suppress(UnicodeDecodeError):
                return len(self._merger.encode_ordinary(text.decode()))
        return len(self.encode(pa.array([text]))[0])

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return _build_merge_encoder(SPLIT_PATTERN, self.ranks)

    @cached_property
    def _encoder(self) -> "_BacktrackingEncoder":
        return _BacktrackingEncoder(self.ranks, self._split_pattern)

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        unknown = "\ufffd".encode()
        token_bytes = [tokens.get(rank, unknown) for rank in range(max(tokens) + 2)]
        return pa.array(token_bytes, pa.large_binary())


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Tokenize each row's full text, without special tokens, into ``doc_id`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary of little-endian 32-bit integers as
    training data loaders expect. Null or empty text produces no tokens. Rows are encoded
    independently, so null and duplicate ``doc_id`` values pass through; other columns are ignored.
    Does not shuffle.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = broadcast_vocab.value.encode(batch["text"])
        if packed:
            token_ids = unflatten_binary(
                ids.astype("<i4", copy=False), offsets * _ID_BYTES
            )
        else:
            token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    schema = f"doc_id bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_slices(select_text_bytes(docs), encode_slice, schema)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the number of ids ``encode`` produces for each row."""
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = list(map(broadcast_vocab.value.count, batch["text"].to_pylist()))
        return pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})

    return map_slices(
        select_text_bytes(docs), count_slice, "doc_id bigint, n_tokens bigint"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed token ids, returning ``doc_id``, ``token_ids`` and ``decoded``.

    A null ``token_ids`` value decodes to empty bytes. A null or unknown element decodes to U+FFFD.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded, vocabulary)

    def decode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = batch["token_ids"]
        if pa.types.is_list(token_ids.type):
            id_lists = token_ids.fill_null([])
            raw_offsets = id_lists.offsets.to_numpy()
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = raw_offsets - raw_offsets[0]
        else:
            buffer, byte_offsets = flatten_binary(token_ids.fill_null(b""))
            ids = buffer.view("<i4")
            offsets = byte_offsets // _ID_BYTES
        return batch.append_column(
            "decoded", broadcast_vocab.value.decode(ids, offsets)
        )

    df = encoded.select("doc_id", "token_ids")
    return map_slices(
        df, decode_slice, f"{df.schema.toDDL()}, decoded binary", "token_ids"
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary):
    """Broadcast the vocabulary so that workers reuse it, and the encoder's caches, across tasks."""
    ship_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(vocabulary)


def _build_merge_encoder(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "merging", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _expand_split_pattern() -> str:
    """Expand the character classes in ``SPLIT_PATTERN`` to the code points tiktoken matches.

    Regex engines support different Unicode versions and would split newer scripts differently.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<i4")
    characters = str(code_points, "utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_class(character_class: str) -> str:
        matched = _build_merge_encoder(character_class, byte_ranks).encode_ordinary(
            characters
        )
        codes = np.frombuffer(bytes(matched).decode().encode("utf-32-le"), "<i4")
        ranges = find_equal_runs(codes - np.arange(len(codes)))
        return "".join(
            f"{chr(codes[start])}-{chr(codes[stop - 1])}" for start, stop in ranges
        )

    letters, numbers, spaces = map(expand_class, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def _find_word_boundaries(buffer: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no pre-tokenization piece can span.

    These are the text boundaries and the positions where the adjacent bytes imply that a piece
    ends. The words between them repeat often, so each distinct word is split and encoded once.
    """
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[text_offsets] = True
    indices = np.flatnonzero(~_IS_WORD_BYTE[buffer[2:]]) + 2
    byte = buffer[indices]
    prev = buffer[indices - 1]
    lead = buffer[indices - 2]
    after_letter = _IS_LETTER[
        np.where(lead == 0xC3, prev | 0x40, np.minimum(prev, 0x80))
    ]
    after_non_space = (prev > 0x20) & (
        (prev < 0x80) | ~np.isin(lead, _UNICODE_SPACE_BYTES)
    )
    is_boundary[
        indices[after_letter | after_non_space & ((byte == 0x20) | (byte == 0x0A))]
    ] = True
    return np.flatnonzero(is_boundary)


class _BacktrackingEncoder:
    """BPE encoder that represents bytes as Latin-1 text, as the automaton only accepts ``str``."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._reach = max(map(len, self._ranks))
        self._split = re.compile(split_pattern).findall
        self._remembered = lru_cache(_MAX_CACHE_ENTRIES)(self._encode_pieces)
        self._compatible = lru_cache(_MAX_CACHE_ENTRIES)(self._stay_apart)

        # Each automaton state stores the longest token that is a prefix of its path.
        self._automaton = ahocorasick.Automaton()
        self._next_shorter: dict[str, str | None] = {}
        for token in sorted(self._ranks, key=len):
            prefix_len = self._automaton.longest_prefix(token) if len(token) > 1 else 0
            shorter = self._next_shorter[token] = self._automaton.get(
                token[:prefix_len], None
            )
            for length in range(prefix_len + 1, len(token)):
                self._automaton.add_word(token[:length], shorter)
            self._automaton.add_word(token, token)

    def encode(self, words: Iterable[bytes]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        cached = self._remembered
        uncached = self._encode_pieces
        return [
            cached(w) if len(w) <= _MAX_CACHE_KEY_LENGTH else uncached(w) for w in words
        ]

    def _encode_pieces(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "surrogateescape")
        if len(pieces := self._split(text)) > 1:
            return b"".join(
                self.encode(p.encode("utf-8", "surrogateescape") for p in pieces)
            )
        tokens = self._tokens_of(word.decode("latin-1"))
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _tokens_of(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        longest_prefix = self._automaton.longest_prefix
        get_longest_token = self._automaton.get
        compatible = self._compatible
        next_shorter = self._next_shorter
        max_token_len = self._reach
        tokens, position, dead_ends = [""], 0, set()
        while lookahead := piece[position : position + max_token_len]:
            token = get_longest_token(lookahead[: longest_prefix(lookahead)])
            while (end := position + len(token)) in dead_ends or not compatible(
                tokens[-1], token
            ):
                while (token := next_shorter[token]) is None:
                    dead_ends.add(position)
                    token = tokens.pop()
                    position -= len(token)
            tokens.append(token)
            position = end
        return tokens[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether running the BPE merges on ``left + right`` yields exactly these tokens.

        ``left`` is empty at the start of a piece.
        """
        parts = list(left + right)
        get_rank = self._ranks.get
        no_merge = float("inf")
        ranks = [
            get_rank(first + second, no_merge)
            for first, second in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks, default=no_merge)) != no_merge:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == ([left, right] if left else [right])
