"""Tokenise batches of texts into flat word arrays, and compute word and k-gram hashes."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktrace.llm.core.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Byte translation tables that map separators to spaces and optionally lowercase A-Z.
PRESERVE_CASE_TABLE = _build_translation_table(b" \t\n\v\f\r", lower_case=False)
LOWERCASE_TABLE = _build_translation_table(b" \t\n\v\f\r", lower_case=True)
LOWERCASE_ALNUM_TABLE = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower_case=True
)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer (the smallest k-gram hash)."""

    minimum: np.ndarray
    text: np.ndarray
    """The index of the text in the batch."""
    first: np.ndarray
    """The batch-wide index of the first word of the run's first window."""
    windows: np.ndarray


def flatten_texts(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each wrapped in prefix and suffix, and their offsets.

    Nulls are treated as empty strings.
    """
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(prefix, binary_texts, suffix, b"")
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return joined.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordBatch:
    """A tokenised batch of texts. Word indices are batch-wide, and null texts have no words.

    ``data`` stores the words contiguously, each followed by one space, so equal word sequences
    have equal bytes. Word ``i`` starts at byte ``bounds[i]``, and text ``j`` at word ``first[j]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self._source, self._offsets = flatten_texts(texts, suffix=b" ")
        translated = np.frombuffer(self._source.translate(translation_table), np.uint8)
        is_extra_space = translated == SPACE
        is_extra_space[1:] &= is_extra_space[:-1].copy()
        self._surplus = np.flatnonzero(is_extra_space)

        self.data = translated[~is_extra_space]
        self.bounds = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        text_offsets = self._offsets - np.searchsorted(self._surplus, self._offsets)
        self.first = np.searchsorted(self.bounds, text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def as_array(self) -> pa.Array:
        """Return all words as an Arrow array, each followed by one space."""
        return to_binary_array(self.data, self.bounds)

    def span(self, start: int, count: int) -> bytes:
        """Return ``count`` consecutive words from index ``start``, each followed by one space."""
        return self.data[self.bounds[start] : self.bounds[start + count]].tobytes()

    def source_span(self, text_index: int, start: int, end: int) -> bytes:
        """Return the original bytes of words ``[start, end)`` of one text, including separators."""
        word_offsets = self._source_bounds[self.first[text_index] :]
        start_byte = word_offsets[start] if start else self._offsets[text_index]
        end_byte = (
            word_offsets[end]
            if end < self.counts[text_index]
            else self._offsets[text_index + 1] - 1
        )
        return self._source[start_byte:end_byte]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        chunk_hashes = mix64(chunks[starts[word_indices] + chunk_offsets] & masks)
        positional_hashes = mix64(
            chunk_hashes + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] += np.add.reduceat(
            positional_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return hashes

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every k-gram of ``size`` words, including those that cross a text boundary."""
        hashes, length = self.hashes, 1
        while length < size:
            step = min(length, size - length)
            hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            length = length + step
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first[:-1], counts
        )

    def minimum_runs(self, window: int, gram: int) -> MinimizerRuns:
        """Group consecutive windows into runs by minimizer, their smallest ``gram``-word hash.

        Identical windows have the same minimizer regardless of position. Run length is capped at
        the number of k-grams per window, even in a text that repeats one phrase throughout.
        """
        grams_per_window = window - gram + 1
        minimizers = self.gram_hashes(gram)
        grams_covered = 1
        while grams_covered < grams_per_window:
            step = min(grams_covered, grams_per_window - grams_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            grams_covered = grams_covered + step

        text_indices, first_words = self.windows(window)
        starts = find_run_starts(minimizers[first_words], text_indices)
        num_splits = -(-np.diff(starts, append=len(first_words)) // grams_per_window)
        starts = np.repeat(starts, num_splits) + grams_per_window * concat_ranges(
            0, num_splits
        )
        lengths = np.diff(starts, append=len(first_words))
        return MinimizerRuns(
            minimizers[first_words[starts]].view(np.int64),
            text_indices[starts],
            first_words[starts],
            lengths,
        )

    @cached_property
    def _source_bounds(self) -> np.ndarray:
        removal_offsets = self._surplus - np.arange(len(self._surplus))
        return self.bounds + np.searchsorted(removal_offsets, self.bounds, side="right")
