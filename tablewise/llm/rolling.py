"""Rolling hashes by prefix sums, modulo 2 ** 64."""

from __future__ import annotations

import numpy as np

# An odd multiplier, so that it has an inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

_tables = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse."""
    if len(_tables["up"]) < n:
        size = max(n, 2 * len(_tables["up"]))
        for name, factor in (("up", BASE), ("down", INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table, dtype=np.uint64)
    return _tables["up"][:n], _tables["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any of them can be used as a number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    up, _ = powers(len(values))
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the values behind the prefix sums."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of length values, by its first position."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    _, down = powers(len(values))
    return mix((sums[length:] - sums[:-length]) * down[: len(values) - length + 1])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of width values, from the least so far in blocks, both ways."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])
