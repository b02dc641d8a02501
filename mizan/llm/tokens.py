"""Token ids of a byte-level BPE vocabulary file, fast and exact for any text."""

from __future__ import annotations

import functools
import json
import re

import numpy as np

# The pattern that splits text into pre-tokens for byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_UNBROKEN = 1000
_UNBROKEN_RUN = re.compile(rf"\S{{{_UNBROKEN}}}|\s{{{_UNBROKEN}}}")


def _has_long_run(text: str) -> bool:
    """Whether some run of 2,000 characters has no break, or nothing but white space.

    It is one pre-token, which the rank encoder merges in quadratic time. Such a
    run covers a whole stretch that starts at a multiple of half its length.
    """
    return any(_UNBROKEN_RUN.match(text, at) for at in range(0, len(text) - _UNBROKEN + 1, _UNBROKEN))


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BpeEncoder:
    """Encodes texts to the ids that the `tokenizers` library gives for the same file.

    Ranks are read from the vocabulary file itself. Texts with a very long
    unbroken run go to the `tokenizers` library, whose merging stays fast there.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = _byte_of_char()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._path = path
        self._special = special
        self._ranks = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @functools.cached_property
    def _merges(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def ids(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit integers; a special token's string gives its id."""
        if _has_long_run(text):
            return np.array(self._merges.encode(text, add_special_tokens=False).ids, dtype="<u4")
        marked = any(s in text for s in self._special)
        return self._ranks.encode_to_numpy(text, allowed_special="all" if marked else set(), disallowed_special=())


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BpeEncoder:
    """The encoder of a vocabulary file, loaded once per process."""
    return BpeEncoder(path)
