"""Exact counts over a document's words, lines and symbols."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class TextCounts(NamedTuple):
    """Counts of one text; words end at ASCII white space."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_lines: int  # lines with a word
    n_dup_lines: int  # of these, lines equal to an earlier one
    n_repeat_words: int  # words in three-word windows that the text has more than once
    n_distinct_words: int
    n_upper_words: int  # words with letters, all of them upper case


def _count(data: bytes, members: bytes) -> int:
    return len(data) - len(data.translate(None, members))


def _repeated_words(hashes: np.ndarray) -> int:
    if len(hashes) < 4:
        return 0
    windows = hashes[:-2] * _MIX[0] + hashes[1:-1] * _MIX[1] + hashes[2:] * _MIX[2]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def text_counts(text: str | None) -> TextCounts:
    """Count a whole text; null and empty texts count zero throughout."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return TextCounts(
        len(words),
        len(text) - _count(data, WHITE_SPACE),
        _count(data, SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(hashes),
        len(set(words)),
        sum(map(bytes.isupper, words)),
    )
