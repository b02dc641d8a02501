"""Ordered term rules compiled into Spark expressions.

A rule set is a small, fixed vocabulary (skills, sectors, seniority bands,
canonical titles, regions, free zones and employer-name markers). Each rule
has a label, a lower-case term and a whole-word flag; lower priority wins.

A rule matches a text when the lower-cased text contains the term; with the
whole-word flag no letter or digit may stand directly before or after that
occurrence. Rules are compiled once on the driver into plain column
expressions (instr / rlike inside CASE WHEN chains), so matching runs inside
whole-stage code generation on the executors with no Python in the loop and
no join against the vocabulary.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The vocabulary is configuration, not data: refuse to compile more than this.
MAX_RULES = 20_000

@dataclass(frozen=True)
class Rule:
    vocabulary: str
    priority: int
    label: str
    term: str
    whole_word: bool


def _regex_escape(term: str) -> str:
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", term)


def whole_word_pattern(term: str) -> str:
    """Regex finding the term with no letter or digit touching it."""
    return f"(^|[^\\pL\\pN]){_regex_escape(term)}($|[^\\pL\\pN])"


class RuleSet:
    """Rules grouped by vocabulary, each list in priority order."""

    def __init__(self, rules: list[Rule]):
        self._by_vocab: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: (r.vocabulary, r.priority)):
            self._by_vocab.setdefault(rule.vocabulary, []).append(rule)

    @classmethod
    def from_table(cls, rule_terms: DataFrame, max_rules: int = MAX_RULES) -> "RuleSet":
        """Load the vocabulary table, checking its size before it reaches the driver."""
        rows = (
            rule_terms.select("vocabulary", "priority", "label", "term", "whole_word")
            .limit(max_rules + 1)
            .collect()
        )
        if len(rows) > max_rules:
            raise ValueError(f"rule table has more than {max_rules} rules; refusing to compile it")
        return cls(
            [
                Rule(r["vocabulary"], int(r["priority"]), r["label"], r["term"], bool(r["whole_word"]))
                for r in rows
                if r["term"] is not None and r["label"] is not None
            ]
        )

    def rules(self, vocabulary: str) -> list[Rule]:
        return list(self._by_vocab.get(vocabulary, []))

    def __len__(self) -> int:
        return sum(len(v) for v in self._by_vocab.values())


def rule_matches(lower_text: Column, rule: Rule) -> Column:
    """Whether one rule matches an already lower-cased text."""
    if rule.whole_word:
        return lower_text.rlike(whole_word_pattern(rule.term))
    return F.instr(lower_text, rule.term) > 0


def first_match(text: Column, rules: list[Rule], default: Column | None = None, lowered: bool = False) -> Column:
    """Label of the matching rule with the smallest priority, else the default.

    Pass lowered=True when the text column is already lower-cased.
    """
    lower = text if lowered else F.lower(text)
    expr = None
    for rule in rules:
        cond = rule_matches(lower, rule)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    fallback = default if default is not None else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def any_match(text: Column, rules: list[Rule], lowered: bool = False) -> Column:
    """True when any rule matches."""
    lower = text if lowered else F.lower(text)
    cond = F.lit(False)
    for rule in rules:
        cond = cond | rule_matches(lower, rule)
    return cond


def all_matches(text: Column, rules: list[Rule], lowered: bool = False) -> Column:
    """Labels of all matching rules, distinct and sorted in binary order."""
    lower = text if lowered else F.lower(text)
    if not rules:
        return F.array().cast("array<string>")
    empty = F.array().cast("array<string>")
    hits = F.concat(*[F.when(rule_matches(lower, r), F.array(F.lit(r.label))).otherwise(empty) for r in rules])
    # sort_array and concat stay inside generated code; array_sort and
    # array_compact are lambda functions that force interpreted evaluation.
    return F.sort_array(F.array_distinct(hits))
