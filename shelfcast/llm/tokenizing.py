"""Encode texts with a Hugging Face ``tokenizers`` file, caching the token IDs of frequent words."""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import offsets_from_lengths, mix64
from shelfcast.llm.frames import prepare_workers
from shelfcast.llm.words import BASE, SECOND_BASE, SPACE, read_uint64, encode_utf8
from shelfcast.sources import files

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# Storage format of token IDs in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

_KEY_BYTES = 23
_IDS_PER_SLOT = 11


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer definition, which is a few megabytes regardless of corpus size.

    ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in the driver's local ``$TOKENIZER_DIR``.
    """
    prepare_workers(spark)
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_FILE}"
    )
    return spark.sparkContext.broadcast(files.read_text(spark, path))


@lru_cache(maxsize=1)
def encoder_for(definition: str, slots: int) -> "Encoder":
    """Return this Python worker's encoder, caching ``slots`` words (48 bytes each) across tasks."""
    # Freeing a block this large stops glibc from returning each slice's arrays to the kernel.
    np.empty(30 * 2**20, np.uint8)
    return Encoder(definition, slots)


class Encoder:
    """A caching encoder that matches the tokenizer's full-text output but is several times faster.

    Byte-level BPE never merges across a boundary where whitespace follows other text, or where a
    period or comma follows a letter. Texts are split at these boundaries, and each segment is
    looked up in a fixed-size cache keyed by its raw bytes. Only cache misses go to the tokenizer.
    Other tokenizer types bypass the cache and encode the full texts.
    """

    def __init__(self, definition: str, slots: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._keys = np.zeros((slots, 3), np.uint64)
        # Each cache slot stores a token count followed by the token IDs.
        id_dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._entries = np.zeros((slots, 1 + _IDS_PER_SLOT), id_dtype)

    def encode(
        self, texts: pa.Array, end_id: int = EOS_TOKEN_ID
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and offsets, with ``end_id`` after each text. Nulls count as empty."""
        text_bytes = encode_utf8(texts)
        if self._by_word:
            text_starts = offsets_from_lengths([len(text) for text in text_bytes])
            buffer = b"".join([*text_bytes, bytes(_KEY_BYTES + 1)])
            boundaries = _find_token_boundaries(
                np.frombuffer(buffer, np.uint8), text_starts
            )
            token_ids, counts = self._look_up(
                buffer, boundaries[:-1], np.diff(boundaries)
            )
            offsets = offsets_from_lengths(counts)[
                np.searchsorted(boundaries, text_starts)
            ]
        else:
            token_ids, counts = self._tokenize(text_bytes)
            offsets = offsets_from_lengths(counts)
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenize(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [segment.decode(errors="replace") for segment in segments]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE), counts

    def _look_up(self, buffer: bytes, starts: np.ndarray, lengths: np.ndarray):
        data = np.frombuffer(buffer, np.uint8)
        head, middle, tail = (
            read_uint64(data, starts + offset, lengths - offset)
            for offset in (0, 8, 16)
        )
        tail = tail << 8 | np.minimum(lengths, 255).view(np.uint64)
        hashes = mix64(head + middle * np.uint64(BASE) + tail * np.uint64(SECOND_BASE))
        slots = ((hashes >> 32) * np.uint64(len(self._keys)) >> 32).view(np.int64)
        cached_keys = self._keys.take(slots, axis=0)
        is_hit = (
            (cached_keys[:, 0] == head)
            & (cached_keys[:, 1] == middle)
            & (cached_keys[:, 2] == tail)
        )

        # Deduplicate cache misses: segments equal to the first miss in their slot reuse its tokens.
        misses = np.flatnonzero(~is_hit)
        _, first_indices, group_ids = np.unique(
            slots[misses], return_index=True, return_inverse=True
        )
        keys = np.column_stack([head[misses], middle[misses], tail[misses]])
        matches_first = (keys == keys[first_indices][group_ids]).all(axis=1) & (
            lengths[misses] <= _KEY_BYTES
        )
        representatives = np.where(
            matches_first, misses[first_indices][group_ids], misses
        )
        to_encode = misses[representatives == misses]
        slices = map(
            slice,
            starts[to_encode].tolist(),
            (starts[to_encode] + lengths[to_encode]).tolist(),
        )
        new_ids, new_counts = self._tokenize(list(map(buffer.__getitem__, slices)))

        entries = self._entries.take(slots, axis=0)
        counts = entries[:, 0].astype(np.int64)
        pool_offsets = np.arange(len(slots)) * entries.shape[1] + 1
        counts[to_encode], pool_offsets[to_encode] = (
            new_counts,
            entries.size + offsets_from_lengths(new_counts)[:-1],
        )
        counts[misses], pool_offsets[misses] = (
            counts[representatives],
            pool_offsets[representatives],
        )
        offsets = offsets_from_lengths(counts)
        token_pool = np.concatenate([entries.ravel(), new_ids.astype(entries.dtype)])
        token_ids = token_pool[
            np.repeat(pool_offsets - offsets[:-1], counts) + np.arange(offsets[-1])
        ]

        cacheable = first_indices[
            matches_first[first_indices]
            & (counts[misses[first_indices]] <= _IDS_PER_SLOT)
        ]
        to_cache = misses[cacheable]
        ids_to_cache = token_pool.take(
            pool_offsets[to_cache, None] + np.arange(_IDS_PER_SLOT), mode="clip"
        )
        self._keys[slots[to_cache]] = keys[cacheable]
        self._entries[slots[to_cache]] = np.column_stack(
            [counts[to_cache], ids_to_cache]
        )
        return token_ids.astype(TOKEN_ID_DTYPE), counts


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_token_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of split points that no token can span."""
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = ((data[1:] == SPACE) | (data[1:] == ord("\n"))) & (
        data[:-1] > SPACE
    )
    # In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:] |= after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
