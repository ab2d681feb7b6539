"""Sets of word shingles, hashed in whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Odd base of the rolling word hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Texts are hashed together up to this many bytes, which bounds the memory of a batch.
CHUNK_BYTES = 1 << 17

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), 95, *range(128, 256)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; those of usual sizes are kept."""
    return (_kept_powers(base, CHUNK_BYTES * 2) if n <= CHUNK_BYTES * 2 else _new_powers(base, n))[:n]


def _new_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_kept_powers = lru_cache(_new_powers)


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").lower().encode("utf-8", "surrogatepass")
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: list[str | None], words: int = 5) -> Iterator[np.ndarray]:
    """The distinct ``words``-word shingles of each text, as sorted 32-bit hashes.

    Words are runs of letters, digits and underscores, in lower case; every
    character outside ASCII counts as a letter.  A text with fewer words is
    one shingle of all its words; a null text or one without words has none.
    """
    for chunk in _chunks(texts):
        data = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
        is_word = _WORD[data]
        edge = np.diff(is_word, prepend=False, append=False)
        at = np.flatnonzero(edge)
        start, end = at[::2], at[1::2]
        n = len(data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
        word = mixed((sums[end] - sums[start]) * powers(INVERSE, n)[start])
        ends = np.cumsum([len(x) + 1 for x in chunk])
        first = np.searchsorted(start, np.concatenate([[0], ends]))
        window = np.zeros(max(len(word) - words + 1, 0), np.uint64)
        for k in range(words):
            window = mixed(window + word[k : k + len(window)])
        short = window >> np.uint64(32)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                found = np.sort(short[a : b - words + 1].astype(np.uint32))
                yield found[np.diff(found, prepend=found[0] ^ np.uint32(1)) != 0]
            elif b > a:
                one = np.zeros(1, np.uint64)
                for h in word[a:b]:
                    one = mixed(one + h)
                yield (one >> np.uint64(32)).astype(np.uint32)
            else:
                yield np.zeros(0, np.uint32)


def min_hashes(sets: list[np.ndarray], size: int, seed: int = 1) -> np.ndarray:
    """One row of ``size`` min-hash values per set; sets must not be empty."""
    rng = np.random.default_rng(seed)
    factor = rng.integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)
    shift = rng.integers(0, 2**63, size, dtype=np.uint64)
    out = np.empty((len(sets), size), np.uint32)
    low = 0
    while low < len(sets):
        high, total = low, 0
        while high < len(sets) and (high == low or total + len(sets[high]) <= 1 << 15):
            total += len(sets[high])
            high += 1
        values = np.concatenate(sets[low:high]).astype(np.uint64)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[low:high]])[:-1]])
        scratch = np.empty_like(values)
        for k in range(size):
            np.multiply(values, factor[k], out=scratch)
            scratch += shift[k]
            out[low:high, k] = np.minimum.reduceat(scratch, starts) >> np.uint64(32)
        low = high
    return out
