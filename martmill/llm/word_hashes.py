"""Vectorized XXH3 hashing of words, computed directly on the text byte buffer.

XXH3 has short dedicated code paths for inputs of 1-3, 4-8 and 9-16 bytes. Vectorizing these over all
words is cheaper than extracting the words as strings. Only longer words are hashed individually.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martmill.llm.arrays import to_byte_buffer, unaligned_int_view


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the per-text offsets into those hashes.

    Texts must be non-null. Word boundaries match `words.split_words`.
    """
    buffer, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    in_word = (buffer != 0x20) & (buffer - 0x09 > 0x0D - 0x09)
    start, end = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    length = end - start
    uint64_view = unaligned_int_view(buffer, 8)

    hashes = np.empty(len(start), np.uint64)
    for min_length, max_length, hash_fn in (
        (1, 3, _hash_len_1_to_3),
        (4, 8, _hash_len_4_to_8),
        (9, 16, _hash_len_9_to_16),
    ):
        indices = np.flatnonzero((length >= min_length) & (length <= max_length))
        hashes[indices] = hash_fn(uint64_view, start[indices], length[indices])
    long_indices = np.flatnonzero(length > 16)
    raw_bytes = buffer.tobytes()
    spans = zip(start[long_indices].tolist(), end[long_indices].tolist())
    hashes[long_indices] = np.array(
        [xxh3_64_intdigest(raw_bytes[a:b]) for a, b in spans], np.uint64
    )
    return hashes, np.searchsorted(start, offsets)


def _hash_len_1_to_3(
    eights: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    word = eights[start]
    length = length.view(np.uint64)
    middle_byte = word >> (length >> 1 << 3) & 255
    last_byte = word >> (length - 1 << 3) & 255
    mixed = (
        middle_byte << 24 | (word & 255) << 16 | length << 8 | last_byte
    ) ^ 0x87275A9B
    mixed = (mixed ^ mixed >> 33) * 0xC2B2AE3D27D4EB4F
    mixed = (mixed ^ mixed >> 29) * 0x165667B19E3779F9
    return mixed ^ mixed >> 32


def _hash_len_4_to_8(
    eights: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    word = eights[start]
    length = length.view(np.uint64)
    mixed = (word << 32 | word << (8 - length << 3) >> 32) ^ 0xC73AB174C5ECD5A2
    mixed ^= (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    mixed *= 0x9FB21C651E98DF25
    mixed ^= (mixed >> 35) + length
    mixed *= 0x9FB21C651E98DF25
    return mixed ^ mixed >> 28


def _hash_len_9_to_16(
    eights: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    head = eights[start] ^ 0x6782737BEA4239B9
    tail = eights[start + length - 8] ^ 0xAF56BC3B0996523A
    product = head * tail ^ _multiply_high_64(head, tail)
    mixed = length.view(np.uint64) + head.byteswap() + tail + product
    mixed = (mixed ^ mixed >> 37) * 0x165667919E3779F9
    return mixed ^ mixed >> 32


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of the element-wise 128-bit products."""
    (left_hi, left_lo), (right_hi, right_lo) = (
        (operand >> 32, operand & 0xFFFFFFFF) for operand in (left, right)
    )
    cross_term = left_hi * right_lo + (left_lo * right_lo >> 32)
    return (
        left_hi * right_hi
        + (cross_term >> 32)
        + (left_lo * right_hi + (cross_term & 0xFFFFFFFF) >> 32)
    )
