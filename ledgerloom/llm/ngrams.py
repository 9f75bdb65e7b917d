"""Vectorized hashing of words, word n-grams and character n-grams over batches of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.ragged import Ragged, lengths_to_offsets, expand_spans

# The 64-bit and 32-bit golden ratio hash constants, and the SplitMix64 multipliers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _SPLITMIX[0]
    values = (values ^ (values >> 27)) * _SPLITMIX[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(chunks + (bytes_left + 1).astype(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_idx] - 1) // 8
    offsets = 8 * expand_spans(np.ones_like(num_extra), num_extra)
    extra_hashes = hash_chunks(
        starts[long_idx].repeat(num_extra) + offsets,
        lengths[long_idx].repeat(num_extra) - offsets,
    )
    hashes[long_idx] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(num_extra)[:-1]
    )
    return hashes


class WordSpans:
    """Byte spans of the words in each text, split on ASCII whitespace and any ``separators``."""

    def __init__(self, texts: pa.Array, separators: bytes = b""):
        self.text = Ragged.from_arrow(texts)
        data = self.text.values
        if separators:
            translation_table = bytes.maketrans(separators, b" " * len(separators))
            data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        self.in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text.offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self.in_word & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, self.text.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Hash each word of each text, truncating words to ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return Ragged(hash_spans(self.text.values, self.starts, lengths), self.offsets)


def hash_word_ngrams(words: Ragged, order: int) -> Ragged:
    """Combine each text's word hashes into hashes of its n-grams of the given ``order``."""
    count = max(len(words.values) - order + 1, 0)
    combined = words.values[:count]
    for offset in range(1, order):
        combined = combined * _GOLDEN_RATIO_64 + words.values[offset : offset + count]
    lengths = np.maximum(words.lengths - order + 1, 0)
    return Ragged(
        mix64(combined[expand_spans(words.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )


def to_code_points(texts: pa.Array, leading_spaces: int) -> Ragged:
    """Convert each text to Unicode code points, left-padded with ``leading_spaces`` spaces."""
    padded = pc.binary_replace_slice(texts, 0, 0, " " * leading_spaces)
    utf32 = Ragged.from_arrow(padded).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(padded).to_numpy()),
    )


def hash_character_ngrams(
    code_points: np.ndarray, orders: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket in [0, 2**bits) of the n-gram at each position.

    Left-pad every text with ``max(orders) - 1`` spaces so that no n-gram includes content from
    the next text.
    """
    padded = np.concatenate([code_points, np.full(max(orders), ord(" "), np.uint32)])
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(max(orders)):
        hashes += padded[offset : offset + len(code_points)]
        hashes *= _GOLDEN_RATIO_32
        if offset + 1 in orders:
            yield (hashes >> (32 - bits)).astype(np.intp)
