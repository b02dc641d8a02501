"""Hashes of the words of a text, many at a time."""

from __future__ import annotations

import re
from functools import cache

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hashed(block: bytes) -> np.ndarray:
    codes = np.frombuffer(block, dtype=np.uint8)
    inside = ~_IS_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    lengths = edges[1::2] - edges[::2]
    firsts = np.cumsum(lengths) - lengths
    values = _VALUES[codes[inside]]
    places = np.arange(len(values)) - np.repeat(firsts, lengths)
    powers = _powers(1 << int(lengths.max()).bit_length())
    return mixed(np.add.reduceat(values * powers[places], firsts))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order; words end at ASCII white space.

    Long texts are taken in blocks of whole words.
    """
    parts, at = [], 0
    while at < len(data):
        cut = _SPACE.search(data, at + _BLOCK)
        end = cut.start() if cut else len(data)
        parts.append(_hashed(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
