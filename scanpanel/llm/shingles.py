"""Word shingles of texts as 64-bit hashes, computed for many texts at once.

Words are the runs between ASCII white space, with A-Z lower-cased.  A text's
shingles are its runs of five words, or of another width of up to five; a
shorter text is one shingle, a text without words has none.
"""

from __future__ import annotations

import hashlib

import numpy as np

from scanpanel.llm.common import mix

WIDTH = 5

_RANDOM = np.random.default_rng(20240229)
_PLACES = _RANDOM.integers(1, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Words of more bytes are rare and hashed one by one.
LONG_WORD = 256
#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte strings raw[start:end], eight bytes a round; very long ones get a digest each.

    Every round scrambles the state, so strings that are alike in structure do not
    cancel out as they can in a polynomial.
    """
    size = end - start
    state = mix(size.astype(np.uint64) + np.uint64(_BASE))
    padded = np.concatenate((raw, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray((len(raw) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = np.flatnonzero(size <= LONG_WORD)
    at = 0
    while len(left):
        part = eight[start[left] + at] & _FIRST_BYTES[np.minimum(size[left] - at, 8)]
        state[left] = mix((state[left] ^ part) * np.uint64(_BASE))
        at += 8
        left = left[size[left] > at]
    for i in np.flatnonzero(size > LONG_WORD):
        state[i] = int.from_bytes(hashlib.blake2b(raw[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return state


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    raw = np.frombuffer(b"\n".join([*texts, b""]).lower(), dtype=np.uint8)
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    space = _SPACE[raw]
    before = np.concatenate(([True], space[:-1]))
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(space & ~before)
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return span_hashes(raw, start, end), np.searchsorted(start, bounds)


def shingle_rows(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The shingle at each position of one text, in order, repeats included."""
    n = len(words)
    if n == 0:
        return words
    width = min(n, width)
    total = np.full(n - width + 1, np.uint64(width), dtype=np.uint64)
    for k in range(width):
        total += words[k : n - width + 1 + k] * _PLACES[k]
    return mix(total)
