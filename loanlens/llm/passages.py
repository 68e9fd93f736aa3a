"""Split texts into passages and encode each as a fixed-length vector of count features.

The features need no vocabulary and work for any script: byte-class bigrams, word lengths, hashed
word counts, and repeated n-grams within the passage.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from loanlens.llm import batches
from loanlens.runtime import register_pickle_by_value

PASSAGE_BYTES = 512
PASSAGE_BATCH_SIZE = 512

# Byte classes. The first five are word characters, and unlisted bytes form one extra class.
BYTE_KINDS = (
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*@^~",
    b"|/\\<>[]{}=+_`",
)
N_WORD_KINDS, N_KINDS = 5, len(BYTE_KINDS) + 1
WORD_LENGTHS = 16
WORD_BUCKETS = 128
REPEAT_WIDTHS = (1, 3)
N_FEATURES = N_KINDS**2 + WORD_LENGTHS + WORD_BUCKETS + len(REPEAT_WIDTHS) + 1

_BYTE_TO_KIND = bytes(
    next(
        (kind for kind, members in enumerate(BYTE_KINDS) if byte in members),
        N_KINDS - 1,
    )
    for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, uint8 feature vectors), with one entry per passage.

    Each text is split in full into the fewest equal-sized passages of at most `PASSAGE_BYTES`.
    Null or empty text produces one empty passage.
    """
    content, text_indices, offsets = _split_passages(texts)
    for start in range(0, len(text_indices), PASSAGE_BATCH_SIZE):
        bounds = offsets[start : start + PASSAGE_BATCH_SIZE + 1]
        features = _extract_features(
            content[bounds[0] : bounds[-1]].tobytes(), bounds - bounds[0]
        )
        yield text_indices[start : start + PASSAGE_BATCH_SIZE], features


def split(texts: pa.Array) -> pa.Array:
    """Return the text of each passage produced by `encode`.

    A multi-byte character belongs to the passage that contains its first byte.
    """
    content, _, offsets = _split_passages(texts)
    is_continuation = np.append(content & 0xC0 == 0x80, False)
    while (is_mid_char := is_continuation[offsets]).any():
        offsets = offsets + is_mid_char
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, each passage's text index, and the passage offsets."""
    content, text_offsets = batches.to_utf8_buffer(texts)
    sizes = np.diff(text_offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    positions = (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    )
    starts = (
        text_offsets[text_indices]
        + positions * sizes[text_indices] // counts[text_indices]
    )
    return content, text_indices, np.append(starts, len(content))


def _extract_features(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Compute features as square roots of proportions to stabilize the variance of small counts."""
    sizes = np.diff(offsets)
    byte_to_passage = np.repeat(np.arange(len(sizes)), sizes)

    def histogram(
        passage_ids: np.ndarray, values: np.ndarray | int, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + values, minlength=len(sizes) * n_bins
        )
        return counts.reshape(len(sizes), n_bins)

    # Treat passage boundaries as whitespace so adjacent passages in the batch have no effect.
    kinds = np.frombuffer(content.translate(_BYTE_TO_KIND), np.uint8)
    prev_kinds = np.roll(kinds, 1)
    next_kinds = np.roll(kinds, -1)
    prev_kinds[offsets[:-1][sizes > 0]] = next_kinds[offsets[1:][sizes > 0] - 1] = (
        _BYTE_TO_KIND[ord(" ")]
    )
    starts = np.flatnonzero((kinds < N_WORD_KINDS) & (prev_kinds >= N_WORD_KINDS))
    lengths = (
        np.flatnonzero((kinds < N_WORD_KINDS) & (next_kinds >= N_WORD_KINDS))
        + 1
        - starts
    )
    passage_ids = byte_to_passage[starts]
    hashes = _word_hashes(content, starts, lengths)

    by_length = histogram(
        passage_ids, np.minimum(lengths, WORD_LENGTHS) - 1, WORD_LENGTHS
    )
    by_bucket = histogram(
        passage_ids, (hashes >> 40).astype(np.int64) % WORD_BUCKETS, WORD_BUCKETS
    )
    repeats = [
        histogram(_find_repeated_ngrams(passage_ids, hashes, width), 0, 1)
        for width in REPEAT_WIDTHS
    ]
    n_words = np.maximum(by_length.sum(axis=1), 1)
    n_bytes = np.maximum(sizes, 1)
    proportions = [
        histogram(byte_to_passage, prev_kinds * np.uint8(N_KINDS) + kinds, N_KINDS**2)
        / n_bytes[:, None],
        np.hstack([by_length, by_bucket, *repeats]) / n_words[:, None],
        sizes[:, None] / PASSAGE_BYTES,
    ]
    return np.rint(255 * np.sqrt(np.hstack(proportions))).astype(np.uint8)


def _word_hashes(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each lowercased word by its length and its first and last eight bytes."""
    windows = np.ndarray(len(content) + 1, "<u8", content.lower() + bytes(8), strides=1)
    excess_bits = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    head, tail = (
        windows[i] << excess_bits for i in (starts, starts + np.maximum(lengths - 8, 0))
    )
    return _mix_hash(_mix_hash(head + lengths.astype(np.uint64)) + tail)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _find_repeated_ngrams(
    passage_ids: np.ndarray, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Return the passage id of each `width`-word n-gram already seen in the same passage."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:n_ngrams]
    for step in range(1, width):
        ngrams = _mix_hash(ngrams) + hashes[step : step + n_ngrams]
    same_passage = passage_ids[:n_ngrams] == passage_ids[width - 1 :]
    keys = np.sort(
        (passage_ids[:n_ngrams] << 40 | (ngrams >> 24).astype(np.int64))[same_passage]
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 40


register_pickle_by_value(__name__)
