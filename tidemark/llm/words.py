"""Words of texts and their 64-bit names, the same on every executor.

A word is a run of anything but the six ASCII white-space characters, unchanged, in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x2545F4914F6CDD1D)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, 2, ... modulo 2^64."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(count + count // 4 + 1, base, np.uint64)
        known[0] = 1
        _powers[int(base)] = known = np.cumprod(known, dtype=np.uint64)
    return known[:count]


def inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


def split_words(text: str | None) -> list[bytes]:
    """The words of one text; none for a null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def named_words(texts: pa.StringArray, most_bytes: int = 1_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word names of consecutive texts, laid end to end, in parts of about ``most_bytes``.

    Each part has the number of its first text, the names, and where each text begins in them (one more entry
    than texts). Equal words have equal names.
    """
    _, offsets, data = texts.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        raw = data[offsets[first]:offsets[end]]
        word = np.zeros(len(raw) + 2, bool)
        word[1:-1] = ~_SPACE[raw]
        cut = np.zeros(len(raw) + 1, bool)  # where one text ends and the next begins
        cut[offsets[first:end + 1] - offsets[first]] = True
        starts = np.flatnonzero(word[1:] & (cut | ~word[:-1]))
        stops = np.flatnonzero(word[:-1] & (cut | ~word[1:]))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[raw] * powers(_BASE, len(raw)), out=sums[1:])
        names = mix((sums[stops] - sums[starts]) * powers(inverse(_BASE), len(raw))[starts])
        yield first, names, np.searchsorted(starts, offsets[first:end + 1] - offsets[first])
        first = end
