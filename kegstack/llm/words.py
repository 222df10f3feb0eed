"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Translation tables for ``bytes.translate`` that map every delimiter byte to a space.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_BYTES = 32


class Words:
    """A tokenised batch of UTF-8 texts, with words indexed across the whole batch.

    Text ``i`` starts at byte ``origins[i]`` of ``data`` and contains words ``bounds[i]`` to
    ``bounds[i + 1]`` (exclusive). Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        starts = self.starts
        sizes = self.ends - self.starts
        if max_bytes:
            sizes = np.minimum(sizes, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = sizes.astype(np.uint64) * np.uint64(_HASH_BASE)
        for offset in range(0, _SHORT_BYTES, 8):
            active = np.flatnonzero(sizes > offset) if offset else slice(None)
            mask = _LOW_BYTE_MASKS[np.minimum(sizes[active] - offset, 8)]
            hashes[active] = mix(
                hashes[active] ^ (uint64_view[starts[active] + offset] & mask)
            )
        for word_idx in np.flatnonzero(sizes > _SHORT_BYTES):
            word_bytes = self.data[
                starts[word_idx] : starts[word_idx] + sizes[word_idx]
            ]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def run_hashes(
        self, start: np.ndarray | slice, stop: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range ``[start, stop)``."""
        prefix_sums, inverse_powers = self._polynomial
        return mix((prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start])

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        return self.run_hashes(slice(None, -size), slice(size, None))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` words that fits within one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.starts)) + size <= text_ends)

    def byte_span(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        """Convert the word range ``[start, stop)`` to a byte span, both relative to one text."""
        base = self.bounds[text_idx]
        origin = self.origins[text_idx]
        return int(self.starts[base + start] - origin), int(
            self.ends[base + stop - 1] - origin
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts) + 1, base, np.uint64))

        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes() * powers(_HASH_BASE)[:-1], out=prefix_sums[1:])
        return prefix_sums, powers(pow(_HASH_BASE, -1, 1 << 64))


def dictionary_encode_words(
    texts: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split UTF-8 texts on ASCII whitespace and dictionary-encode the words.

    Return the distinct words, each word's dictionary index, and text offsets as in ``Words.bounds``.
    """
    decoded = pa.array(
        (text.decode(errors="replace") for text in texts), pa.large_string()
    )
    parts = pc.ascii_split_whitespace(decoded)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    offsets = parts.offsets.to_numpy()
    bounds = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return words.dictionary, words.indices.to_numpy(), bounds


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge any that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def character_spans(
    text: bytes, byte_spans: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert sorted, disjoint byte spans of a UTF-8 text to code point spans."""
    spans, byte_offset, char_offset = [], 0, 0
    for start, stop in byte_spans:
        char_start = char_offset + len(text[byte_offset:start].decode(errors="replace"))
        byte_offset = stop
        char_offset = char_start + len(text[start:stop].decode(errors="replace"))
        spans.append((char_start, char_offset))
    return spans
