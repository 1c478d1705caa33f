"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5

_rng = np.random.default_rng(11)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _rng.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``raw``, and where each word begins; a word ends at white space or at the next text."""
    seen = np.flatnonzero((raw != 32) & ((raw < 9) | (raw > 13)))
    if not len(seen):
        return np.zeros(0, np.uint64), seen
    fresh = np.ones(len(seen), bool)
    fresh[1:] = np.diff(seen) > 1
    fresh[np.searchsorted(seen, starts[1:-1][starts[1:-1] <= seen[-1]])] = True
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(seen)))
    inside = np.arange(len(seen)) - np.repeat(first, size)
    powers = np.cumprod(np.full(int(size.max()), _STEP | np.uint64(1)), dtype=np.uint64)
    return mix(np.add.reduceat(_BYTE[raw[seen]] * powers[inside], first) + size.astype(np.uint64)), seen[first]


def _pieces(raw: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """One long text in pieces of about ``most`` bytes that end at white space, so that no word is cut."""
    start = 0
    while start < len(raw):
        end = start + most
        while end < len(raw):
            blank = np.flatnonzero((raw[end:end + most] == 32) | ((raw[end:end + most] >= 9) & (raw[end:end + most] <= 13)))
            if len(blank):
                end += int(blank[0])
                break
            end += most
        yield raw[start:end]
        start = end


def shingle_sets(raw: np.ndarray, starts: np.ndarray, piece: int = 1 << 22) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text in ``raw`` (UTF-8, cut at ``starts``).

    Words are runs without ASCII white space, A-Z as a-z. A text of fewer than five words has one
    shingle, the whole sequence; a text without words has none. A single text longer than ``piece``
    bytes is hashed piece by piece, so that only its words' hashes are held at once.
    """
    if len(starts) == 2 and len(raw) > piece:
        words = np.concatenate([_words(part, np.array([0, len(part)]))[0] for part in _pieces(raw, piece)])
        at = np.array([0, len(words)])
    else:
        words, first = _words(raw, starts)
        at = np.searchsorted(first, starts)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs += words[k:k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            out.append(mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
