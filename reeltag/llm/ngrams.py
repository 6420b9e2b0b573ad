"""Vectorized n-gram hashing for batches of UTF-8 texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from reeltag.llm.arrays import unpack_bytes

SPACE, WORD, SYMBOL = 0, 1, 2
BYTE_CLASSES = np.full(256, WORD, np.uint8)
BYTE_CLASSES[list(string.punctuation.encode())] = SYMBOL
BYTE_CLASSES[list(string.whitespace.encode())] = SPACE

# The polynomial hash base is the 32-bit FNV prime; the multiplier is 2^32 / golden ratio.
HASH_BASE = 0x01000193
GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_tokens(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the per-text offsets into those hashes.

    A token is a run of ASCII punctuation or a run of other non-whitespace bytes. Case is preserved.
    """
    data, offsets = unpack_bytes(texts)
    byte_classes = BYTE_CLASSES.take(data)
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    # Bytes are weighted by batch position. Dividing by each run's first weight cancels that out.
    hashes = np.add.reduceat(
        _powers(HASH_BASE, len(data)) * data, run_starts, dtype=np.uint32
    )
    hashes *= _powers(pow(HASH_BASE, -1, 2**32), len(data)).take(run_starts)
    token_indices = np.flatnonzero(byte_classes.take(run_starts) != SPACE)
    return _mix_hashes(hashes.take(token_indices)), np.searchsorted(
        run_starts.take(token_indices), offsets
    )


def hash_token_ngrams(
    texts: pa.BinaryArray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram ending at it, plus per-text offsets.

    All bigrams of two identical tokens share one bucket, so word repetition is detected even when
    the repeated word is too rare to affect the count of its own bucket.
    """
    hashes, offsets = hash_tokens(texts)
    prev_hashes = _lag_within_segments(hashes, offsets)
    bigrams = _mix_hashes(prev_hashes * np.uint32(HASH_BASE) + hashes) * (
        prev_hashes != hashes
    )
    return (
        np.stack([hashes, bigrams], axis=1).ravel() >> (32 - bucket_bits),
        2 * offsets,
    )


def hash_byte_trigrams(
    texts: pa.BinaryArray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram ending at each byte, plus per-text offsets.

    ASCII letters are lowercased, and all other ASCII characters map to the same word separator.
    """
    data, offsets = unpack_bytes(texts)
    normalization_table = np.arange(256, dtype=np.uint32) * (np.arange(256) >= 128)
    normalization_table[list(string.ascii_letters.encode())] = list(
        string.ascii_letters.lower().encode()
    )
    last = normalization_table.take(data)
    middle = _lag_within_segments(last, offsets)
    return (
        _mix_hashes(_lag_within_segments(middle, offsets) << 16 | middle << 8 | last)
        >> (32 - bucket_bits),
        offsets,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint32), dtype=np.uint32)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix every input bit into the high bits, which determine the bucket."""
    hashes = hashes * GOLDEN_RATIO_MULTIPLIER
    return (hashes ^ hashes >> 15) * GOLDEN_RATIO_MULTIPLIER


def _lag_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag values by one within each segment, filling the first position with zero."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[offsets] = 0
    return shifted[:-1]
