"""Vectorized extraction and hashing of words, lines and shingles for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civiclake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack_binary,
    portions,
    concat_ranges,
    unpack_binary,
)

WHITESPACE = b" \t\n\v\f\r"

# Process text in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_WORD_BYTES = bytes(byte not in WHITESPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Sorted half-open byte ranges. The spans of text `i` have indices `offsets[i] .. offsets[i + 1] - 1`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a buffer from an Arrow column, treating nulls as empty strings."""
        return cls(*unpack_binary(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def portions(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
        """Yield chunks of about `chunk_bytes` bytes in order, without splitting any text."""
        for row_slice in portions(self.offsets, chunk_bytes):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def words(self, class_table: bytes = _WORD_BYTES) -> Spans:
        """Return the maximal runs of bytes with the same nonzero class. By default, split on ASCII whitespace."""
        byte_classes = self.translated(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        in_word = byte_classes != 0
        return self._spans(
            np.flatnonzero(is_boundary[:-1] & in_word),
            np.flatnonzero(is_boundary[1:] & in_word) + 1,
        )

    def lines(self) -> Spans:
        """Split on line feeds and return the spans of non-empty lines."""
        return self.words(bytes(byte != ord("\n") for byte in range(256)))

    def select(self, spans: Spans, selection: np.ndarray) -> Spans:
        return self._spans(spans.starts[selection], spans.ends[selection])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes, deterministic across tasks."""
        blocks = self.octets()
        lengths = spans.ends - spans.starts
        hashes = mix64(
            blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        if (long_spans := np.flatnonzero(lengths > 8)).size:
            counts = (lengths[long_spans] - 1) // 8
            block_indices = concat_ranges(1, counts)
            positions = np.repeat(spans.starts[long_spans], counts) + 8 * block_indices
            tail_blocks = (
                blocks[positions]
                & _LOW_BYTE_MASKS[
                    np.minimum(np.repeat(spans.ends[long_spans], counts) - positions, 8)
                ]
            )
            hashes[long_spans] += np.add.reduceat(
                mix64(
                    mix64(tail_blocks) + block_indices.view(np.uint64) * GOLDEN_GAMMA
                ),
                lengths_to_offsets(counts)[:-1],
            )
        return mix64(hashes)

    def codes(self, spans: Spans) -> np.ndarray:
        """Dictionary-encode the spans' bytes. Codes are collision-free but only comparable within this buffer."""
        if not len(spans.starts):
            return np.empty(0, np.int64)
        spans_and_gaps = pack_binary(
            self.data, np.stack([spans.starts, spans.ends], axis=1).ravel()
        )
        return (
            spans_and_gaps.dictionary_encode().indices.to_numpy()[::2].astype(np.int64)
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    num_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode each sliding window of `width` codes, so only identical windows share a code."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        codes = (
            pa.array(codes[:-step] << 32 | codes[step:])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        current_width += step
    return codes
