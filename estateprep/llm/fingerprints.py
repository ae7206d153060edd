"""Hashes of many substrings at once, with numpy.

A text is hashed as the sum of its bytes' random values times powers of a
fixed odd number, modulo 2**64. From running sums, the hash of any
substring costs one subtraction and one product, so all substrings of a
length are hashed in a few passes over the array. Texts can be built to
collide under such sums, and long ones easily. Where equal hashes decide
what is removed, substrings are therefore compared by :meth:`Hasher.digests`.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from estateprep.llm.blocks import Block

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Which bytes are ASCII white space, and which belong to letters, digits and
# characters beyond ASCII (A-Z count once they are lower case).
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_RANDOM = np.random.RandomState(20_011)
_BYTE_VALUES = _RANDOM.randint(0, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def rising(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return rising(_BASE), rising(_INVERSE)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all bits."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(32))


class Hasher:
    """Substring hashes of one array of bytes."""

    def __init__(self, body: np.ndarray) -> None:
        self._body = body
        size = 1 << max(16, int(len(body)).bit_length())
        powers, self._inverses = _powers(size)
        self._sums = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[body] * powers[: len(body)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each substring from a start to its end."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64 bits of a cryptographic hash of each substring, which costs about a microsecond."""
        body = memoryview(np.ascontiguousarray(self._body))
        spans = zip(starts.tolist(), ends.tolist())
        return np.frombuffer(b"".join([blake2b(body[a:b], digest_size=8).digest() for a, b in spans]), np.uint64)


def word_hashes(block: Block, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and byte span of each word of a block, A-Z in lower case.

    Words are runs of bytes for which ``inner`` is true; they end with their document.
    """
    body = _LOWER[block.body]
    inside = inner[body]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.concatenate([[0], block.ends[:-1]]).astype(np.int64)
    starts = starts[starts < len(body)]
    begins[starts] = inside[starts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    document = np.searchsorted(block.ends, first, "right")
    return Hasher(body).hashes(first, last), document, np.stack([first, last], 1)
