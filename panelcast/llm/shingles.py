"""Word-shingle sets of texts and their min-max signatures."""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
from xxhash import xxh3_64_intdigest

#: Words whose hashes a worker remembers.
KNOWN_WORDS = 100_000
#: Shingles that are hashed under all permutations at a time.
_STEP = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxh3_64_intdigest(word)
        return h


_known = _WordHashes()


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words. A-Z count as a-z; words end at
    ASCII white space. Fewer words form one shingle; a text without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(_known) > KNOWN_WORDS:
        _known.clear()
    h = np.fromiter(map(_known.__getitem__, words), dtype=np.uint64, count=len(words))
    n = max(len(words) - width + 1, 1)
    out = np.full(n, min(len(words), width), dtype=np.uint64)
    for k in range(min(width, len(words))):
        out = _scrambled(out ^ h[k:k + n])
    return np.unique(out)


@lru_cache(maxsize=4)
def _permutations(n: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_signature(shingles: np.ndarray, permutations: int) -> np.ndarray:
    """The least and the greatest shingle under each permutation: two values from one
    hash evaluation. Each agrees between two sets with their Jaccard similarity."""
    a = _permutations(permutations)[:, None]
    low = np.full(permutations, np.iinfo(np.uint64).max)
    high = np.zeros(permutations, dtype=np.uint64)
    for k in range(0, len(shingles), _STEP):
        h = shingles[k:k + _STEP] * a
        np.minimum(low, h.min(axis=1), out=low)
        np.maximum(high, h.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of equally many signature values."""
    rows = signature.reshape(bands, -1)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        out = _scrambled(out ^ rows[:, k])
    return out.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    """The same 16 bytes for equal sets only."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()
