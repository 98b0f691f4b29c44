"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.arrays import offsets_from_lengths, mix64

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Odd multipliers for two independent rolling hashes.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4F

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII."""
    table = bytearray(range(256))
    for code in separators:
        table[code] = SPACE
    return bytes(table.lower() if fold_case else table)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to 8 bytes at each start as a uint64. ``data`` must end with 8 bytes of padding."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def rolling_hashes(hashes: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Compute the polynomial hash of every full sliding window of ``width`` values."""
    if width == 1:
        return hashes
    half_width = width // 2
    half_hashes = rolling_hashes(hashes, half_width, base)
    combined = (
        half_hashes[:-half_width] * np.uint64(pow(base, half_width, 2**64))
        + half_hashes[half_width:]
    )
    return (
        combined[:-1] * np.uint64(base) + hashes[width - 1 :] if width % 2 else combined
    )


class TokenizedTexts:
    """The flattened words of a batch of texts. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, table: bytes):
        self.texts = encode_utf8(texts)
        self.data = np.frombuffer(
            b" ".join([b"", *self.texts, b" " * 8]).translate(table), "u1"
        )
        self.text_starts = (
            offsets_from_lengths([len(text) + 1 for text in self.texts]) + 1
        )
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        seeds = lengths.view(np.uint64) * np.uint64(BASE)
        hashes = mix64(read_uint64(self.data, self.starts, lengths) + seeds)
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            blocks = read_uint64(
                self.data, self.starts[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ blocks)
            remaining = remaining[lengths[remaining] > offset + 8]
        for i in remaining:
            hashes[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        max_starts = np.repeat(self.bounds[1:] - width, self.counts)
        return np.flatnonzero(np.arange(len(max_starts)) <= max_starts)

    def phrases(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> Iterator[bytes]:
        """Return the words in each half-open range, joined by single spaces."""
        buffer, offsets = self._joined
        slices = map(
            slice, offsets[span_starts].tolist(), (offsets[span_ends] - 1).tolist()
        )
        return map(buffer.__getitem__, slices)

    def byte_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to start and end byte offsets within their texts."""
        text_offsets = self.text_starts[self.owners[span_starts]]
        return (
            self.starts[span_starts] - text_offsets,
            self.ends[span_ends - 1] - text_offsets,
        )

    @cached_property
    def _joined(self) -> tuple[bytes, np.ndarray]:
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), offsets_from_lengths(
            self.ends - self.starts + 1
        )


def replace_spans[Text: (str, bytes)](
    text: Text, spans: Iterable[tuple[int, int]], replacement: Text
) -> Text:
    """Replace each span with ``replacement``, merging spans that overlap."""
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
