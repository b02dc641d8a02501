"""The audit of sources against SQL over the same rows, and against a few shares worked out by hand."""

from __future__ import annotations

import duckdb
import pytest

from mizan.llm import divergence, joins
from mizan.llm.divergence import audit_sources, terms_of
from mizan.llm.jobs import SOURCE_DIVERGENCE_SQL, source_divergence


@pytest.mark.parametrize(("table", "held", "broadcast_rows"), [("sf001", 500_000, 1_000_000), ("odd_dir", 50, 0)])
def test_equals_sql(spark, request, monkeypatch, table, held, broadcast_rows):
    monkeypatch.setattr(divergence, "_HELD_TERMS", held)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    data_dir = request.getfixturevalue(table)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    got = sorted(tuple(r) for r in source_divergence(spark, data_dir).collect())
    assert got == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_shares_by_hand(spark):
    # Made up: source a has "x x y", b has "y", c has no text; z is in too few documents.
    rows = [("a", "X x z", "en"), ("a", "y9Y", "en"), ("b", "y", "en"), ("b", "x", "en"), ("c", None, "en"), (None, "y", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "source string, text string, lang string, term int")
    got = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in audit_sources(docs, min_docs=2, top=1).collect()}
    share = lambda n, total: 1 + 10**9 * (n + 5) // (total + 5 * 2)
    # "x z" is one term, so the kept terms are x (one each in a and b) and y (two in a, one in b).
    a, b, c, lang = (share(1, 3), share(2, 3)), (share(1, 2), share(1, 2)), (share(0, 0),) * 2, (share(2, 5), share(3, 5))
    far = lambda p, q: sum(abs(x - y) for x, y in zip(p, q))
    assert got == {
        ("en", "a", "pair", "b"): (far(a, b), 2 - (far(a, b) >= far(a, c))), ("en", "a", "pair", "c"): (far(a, c), 1 + (far(a, b) >= far(a, c))),
        ("en", "b", "pair", "a"): (far(b, a), 1), ("en", "b", "pair", "c"): (far(b, c), 2),
        ("en", "c", "pair", "a"): (far(c, a), 1), ("en", "c", "pair", "b"): (far(c, b), 2),
        ("en", "a", "term", "y"): (a[1] - lang[1], 1), ("en", "b", "term", "x"): (b[0] - lang[0], 1),
    }


def test_terms_are_letters_and_what_is_beyond_ascii():
    assert [t.decode() for t in terms_of("Ab1cÉ_Ü- é\x7fz")] == ["ab", "cÉ", "Ü", " é", "z"]


def test_terms_of_bytes_need_no_decoding():
    text = "Ab1cÉ_Ü x"
    assert terms_of(text.encode()) == terms_of(text)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
