"""One-pass term scanning of long texts with an Aho-Corasick automaton.

Testing every rule with instr costs one full pass over the text per rule;
for long descriptions and vocabularies of dozens of terms that dominates a
run. Here an automaton built once per Python worker finds every occurrence
of every term in a single pass, inside an Arrow-batched pandas function,
so cost grows with text length only. The whole-word condition is checked
at each occurrence. Results equal the instr / rlike rule expressions in
mizan.functions.rules, which remain the path for short texts and the
fallback when the automaton library is not installed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mizan.functions.rules import Rule

try:
    import ahocorasick
except ImportError:  # the rule expressions are used instead
    ahocorasick = None

_AUTOMATA: dict[tuple, object] = {}


def available() -> bool:
    return ahocorasick is not None


def _automaton(terms: tuple[str, ...]):
    auto = _AUTOMATA.get(terms)
    if auto is None:
        auto = ahocorasick.Automaton()
        by_term: dict[str, list[int]] = {}
        for i, term in enumerate(terms):
            by_term.setdefault(term, []).append(i)
        for term, ids in by_term.items():
            if term:
                auto.add_word(term, (len(term), tuple(ids)))
        auto.make_automaton()
        _AUTOMATA[terms] = auto
    return auto


def _boundary_ok(text: str, start: int, end: int) -> bool:
    before = text[start - 1] if start > 0 else ""
    after = text[end] if end < len(text) else ""
    return not (before and before.isalnum()) and not (after and after.isalnum())


def _hits(text: str, terms: tuple[str, ...], whole: tuple[bool, ...], auto) -> list[tuple[int, int]]:
    """(rule index, start) of every occurrence of a term in the (lower-cased) text."""
    found = [(i, 0) for i, t in enumerate(terms) if t == "" and not whole[i]]
    if not text:
        return found
    for end_idx, (length, ids) in auto.iter(text):
        start = end_idx - length + 1
        for i in ids:
            if not whole[i] or _boundary_ok(text, start, end_idx + 1):
                found.append((i, start))
    return found


def scan_labels(
    lowered_text: Column, vocabularies: dict[str, tuple[str, list[Rule], bool]], offset: Column | None = None
) -> Column:
    """Labels found in an already lower-cased text, per vocabulary, as one struct.

    vocabularies maps an output field to (mode, rules, after_offset): mode
    'first' gives the label of the matching rule with the smallest priority
    (NULL if none); mode 'all' gives the sorted distinct labels of all
    matching rules. With after_offset, only occurrences starting at or after
    the offset column count, so one pass over 'title + " " + description'
    also answers questions about the description alone.
    """
    fields, specs = [], []
    all_rules: list[Rule] = []
    for name, (mode, rules, after_offset) in vocabularies.items():
        lo = len(all_rules)
        all_rules.extend(rules)
        specs.append((name, mode, lo, len(all_rules), after_offset))
        dtype = T.ArrayType(T.StringType()) if mode == "all" else T.StringType()
        fields.append(T.StructField(name, dtype, True))
    schema = T.StructType(fields)
    terms = tuple(r.term for r in all_rules)
    whole = tuple(bool(r.whole_word) for r in all_rules)
    labels = tuple(r.label for r in all_rules)
    priorities = tuple(r.priority for r in all_rules)

    @F.pandas_udf(schema)
    def scan(texts: pd.Series, offsets: pd.Series) -> pd.DataFrame:
        auto = _automaton(terms)
        out = {name: [] for name, *_ in specs}
        for text, off in zip(texts, offsets):
            hits = _hits(text or "", terms, whole, auto)
            off = int(off) if off is not None and off == off else 0
            for name, mode, lo, hi, after_offset in specs:
                mine = {i for i, st in hits if lo <= i < hi and (not after_offset or st >= off)}
                if mode == "all":
                    out[name].append(sorted({labels[i] for i in mine}))
                else:
                    out[name].append(labels[min(mine, key=lambda i: priorities[i])] if mine else None)
        return pd.DataFrame(out)

    return scan(lowered_text, offset if offset is not None else F.lit(0))
