"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from mizan.llm.simhash import fingerprint, link_fingerprints, near_duplicate_groups
from mizan.operators.graph import connected_components


def _plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, near):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_follows_its_definition():
    for text in [None, "", " \t\n", "One", "one two", "A b  c\x0bd É é x", "a b c " * 50, " x y z w"]:
        assert fingerprint(text) == _plain_fingerprint(text)


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(6):
            values.add(base)
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                base ^= 1 << bit
    values = sorted(values)
    near = [(i, j) for i in range(len(values)) for j in range(i) if bin(values[i] ^ values[j]).count("1") <= 2]
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fp long")
    got = {r.vertex: r.component for r in connected_components(link_fingerprints(nodes)).collect()}
    want = _components(range(len(values)), near)
    assert {i: got.get(i, i) for i in want} == want


def test_groups_of_odd_rows(spark):
    rng = random.Random(4)
    long = " ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(900))
    rows = [(5, long), (3, long + " end"), (9, None), (8, ""), (8, ""), (None, long), (20, "other words entirely here"), (1, "x")]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, fp string")
    got = sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect())
    prints = {i: _plain_fingerprint(t) for i, (_, t) in enumerate(rows)}
    near = [(i, j) for i in prints for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 2]
    label = _components(prints, near)
    lowest = {c: min(rows[i][0] for i in label if label[i] == c and rows[i][0] is not None) for c in set(label.values())}
    assert got == sorted((rows[i][0] or -1, f"{prints[i]:016x}", lowest[label[i]]) for i in prints)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
