"""Document fingerprints based on closed syncmers (Edgar, 2021).

A k-mer (a substring of k characters) is an anchor if its first or last s-mer has the smallest hash
of all its s-mers. This depends only on the k-mer itself, so a passage has the same anchors in any
text, and consecutive anchors are at most k - s characters apart. A fingerprint stores the anchors'
hashes and positions. Two texts share a passage where consecutive anchors match with equal spacing.
"""

import base64

import numpy as np
from pyspark.sql import Column
from xxhash import xxh32_intdigest

from defect_curves.llm.frames import make_row_udf, text_or_empty

K, S = 32, 5

# Serialized anchor: its hash and its offset from the previous anchor (delta encoding).
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
# Multipliers from the MurmurHash3 finalizer.
_MIX_1 = np.uint32(0x85EBCA6B)
_MIX_2 = np.uint32(0xC2B2AE35)
_PASSAGES_SCHEMA = "array<struct<start: bigint, other_start: bigint, length: bigint>>"


def fingerprint(text: Column | str, k: int = K, s: int = S) -> Column:
    """Return a text's Base64-encoded anchors. About 2 in k - s + 1 positions are anchors.

    A null or empty text has an empty fingerprint. A text that is too short to contain a syncmer
    gets a single anchor. Texts are never truncated, and identical texts have identical
    fingerprints. As a column expression, this does not affect the row count or other columns.
    """
    if not 0 < s < k <= s + 255:
        raise ValueError("k must exceed s by 1 to 255, and s must be positive.")

    def fingerprint_text(value: str) -> str:
        return compute_fingerprint(value, k, s)

    return make_row_udf(fingerprint_text, "string")(text_or_empty(text))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Return the similarity of two fingerprints: the fraction of their anchors in shared passages.

    The score ranges from 0 to 1. Null is treated as an empty fingerprint. Identical fingerprints
    score 1, even if empty.
    """
    return make_row_udf(likeness_of, "double")(text_or_empty(one), text_or_empty(other))


def shared_passages(one: Column | str, other: Column | str, k: int = K) -> Column:
    """Return the passages that two fingerprinted texts have in common.

    Each passage has a `start`, `other_start` and `length` in code points. It contains at least two
    anchors, and spans from the start of the first to the end of the last.
    """

    def find_passages(left: str, right: str) -> list[tuple[int, int, int]]:
        left_pos, right_pos, is_contiguous = _match_anchors(
            _decode_anchors(left), _decode_anchors(right)
        )
        run_bounds = np.flatnonzero(
            np.diff(np.concatenate([[0], is_contiguous, [0]]))
        ).reshape(-1, 2)
        return [
            (left_pos[start], right_pos[start], left_pos[end] + k - left_pos[start])
            for start, end in run_bounds
        ]

    return make_row_udf(find_passages, _PASSAGES_SCHEMA)(
        text_or_empty(one), text_or_empty(other)
    )


def closed_syncmers(text: str, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of a text's anchors."""
    if len(text) < k:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    smer_hashes = substring_hashes(text, s)
    span = k - s
    window_min, window_size = smer_hashes, 1
    while window_size <= span:
        step = min(window_size, span + 1 - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    positions = np.flatnonzero(
        (window_min == smer_hashes[:-span]) | (window_min == smer_hashes[span:])
    )
    hashes = smer_hashes[positions + span]
    for offset in range(0, span, s):
        hashes = hashes * _MIX_1 + smer_hashes[offset:][positions]
    return positions, hashes


def substring_hashes(text: str, s: int) -> np.ndarray:
    """Hash every sliding window of `s` code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    num_windows = len(code_points) - s + 1
    hashes = code_points[:num_windows] * _MIX_1
    for offset in range(1, s):
        hashes = (hashes + code_points[offset : offset + num_windows]) * _MIX_1
    return (hashes ^ (hashes >> np.uint32(15))) * _MIX_2


def compute_fingerprint(text: str, k: int = K, s: int = S) -> str:
    """Compute `fingerprint` for a single text."""
    positions, hashes = closed_syncmers(text, k, s)
    if text and not len(positions):
        positions = np.zeros(1, np.int64)
        hashes = [xxh32_intdigest(text.encode())]
    anchors = np.empty(len(positions), _ANCHOR_DTYPE)
    anchors["hash"], anchors["gap"] = hashes, np.diff(positions, prepend=0)
    return base64.b64encode(anchors.tobytes()).decode()


def likeness_of(one: str, other: str) -> float:
    """Compute `likeness` for a single pair of fingerprints.

    An isolated anchor match counts only if it is at the same position in both texts.
    """
    if one == other:
        return 1.0
    left_anchors = _decode_anchors(one)
    right_anchors = _decode_anchors(other)
    left_pos, right_pos, is_contiguous = _match_anchors(left_anchors, right_anchors)
    is_shared = left_pos == right_pos
    is_shared[1:] |= is_contiguous
    is_shared[:-1] |= is_contiguous
    return 2 * int(is_shared.sum()) / (len(left_anchors) + len(right_anchors))


def _decode_anchors(encoded: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded), _ANCHOR_DTYPE)


def _match_anchors(
    left_anchors: np.ndarray, right_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's position in both texts, and whether the next match extends its passage."""
    _, left_idx, right_idx = np.intersect1d(
        _disambiguate_repeats(left_anchors["hash"]),
        _disambiguate_repeats(right_anchors["hash"]),
        assume_unique=True,
        return_indices=True,
    )
    order = np.argsort(left_idx)
    left_idx = left_idx[order]
    right_idx = right_idx[order]
    left_pos = np.cumsum(left_anchors["gap"], dtype=np.int64)[left_idx]
    right_pos = np.cumsum(right_anchors["gap"], dtype=np.int64)[right_idx]
    return (
        left_pos,
        right_pos,
        (np.diff(left_idx) == 1)
        & (np.diff(right_idx) == 1)
        & (np.diff(left_pos - right_pos) == 0),
    )


def _disambiguate_repeats(hashes: np.ndarray) -> np.ndarray:
    """Tag each hash with its occurrence index, so the n-th only matches the other text's n-th."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order].astype(np.int64)
    keys = np.empty(len(hashes), np.int64)
    keys[order] = sorted_hashes + (
        (np.arange(len(hashes)) - np.searchsorted(sorted_hashes, sorted_hashes)) << 32
    )
    return keys
