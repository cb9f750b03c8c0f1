"""Vectorized word splitting, hashing and shingling for batches of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreatlas.kernels.arrays import (
    from_binary,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from scoreatlas.llm.hashing import GOLDEN, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ranges within concatenated texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """Hashed word n-grams. Two shingles overlap only if their positions (``places``) differ by less than n."""

    hashes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def find_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the runs of true values in ``mask``, splitting them at text boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return Spans(starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the spans matching ``WORD_PATTERN`` in UTF-8 bytes."""
    return find_spans((data != ord(" ")) & ~in_range(data, "\t", "\r"), offsets)


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span's content, reading eight bytes at a time."""
    padded = np.concatenate((data.view(np.uint8), np.zeros(8, np.uint8)))
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = spans.starts * data.itemsize
    lengths = (spans.ends - spans.starts) * data.itemsize
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    block_hashes = mix64(
        blocks[starts[span_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(block_hashes + block_offsets.astype(np.uint64)),
        sizes_to_offsets(n_extra_blocks),
    )
    return mix64(hashes)


def build_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> Shingles:
    """Build all shingles of ``width`` words. A shorter text produces one shingle, or none if it has no words."""
    n_words = np.diff(offsets)
    # Zero padding after each text completes a short text's only shingle and keeps shingles from crossing texts.
    padded = np.zeros(len(word_hashes) + (len(n_words) + 1) * width, np.uint64)
    padded[np.arange(len(word_hashes)) + parent_indices(offsets) * width] = word_hashes
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes ^= hashes >> np.uint64(29)
        hashes *= GOLDEN
        hashes += padded[step : step - width]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    positions = concat_ranges(
        offsets[:-1] + np.arange(len(n_words)) * width, n_shingles
    )
    return Shingles(mix64(hashes[positions]), positions, sizes_to_offsets(n_shingles))


def build_lowercase_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles from texts after lowercasing their ASCII letters."""
    data, offsets = from_binary(texts)
    data = data | (in_range(data, "A", "Z").view(np.uint8) << 5)
    words = find_words(data, offsets)
    return build_shingles(hash_spans(data, words), words.offsets, width)


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and text offsets, with letters and combining marks lowercased and all others zeroed."""
    code_points = np.frombuffer(
        from_binary(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup_table = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup_table):
        lookup_table[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else 0
        )
    return lookup_table[code_points], sizes_to_offsets(pc.utf8_length(texts).to_numpy())
