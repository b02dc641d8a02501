"""The pipeline's stages on made-up documents: what must go goes, all else stays."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import STAGES

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no byte-level vocabulary")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, row string"


def _prose(rng, n=150):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    passage = _prose(rng, 40)
    texts = [_prose(rng) if i % 6 else " ".join([w.upper() + "***" for w in _prose(rng, 40).split()] * 3) for i in range(240)]
    texts[1] = texts[2] = texts[4]  # copies
    texts[8] = texts[7] + " end"  # a near copy
    texts[9] += " " + passage
    texts[10] += ' token = "madeup0123456789abcdef"'  # made up
    rows = [(i, t, "en", f"s{i}", len(t), "k", "r") for i, t in enumerate(texts)]
    rows += [rows[11], (None, _prose(rng), None, None, None, None, None), (300, None, "en", "s", 0, "k", "r")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(240)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for number, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, folder)
        if stage is not corpus_pipeline.pack:
            assert out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{number}")
        last, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        ids.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.select("doc_id").collect()))
    good = sorted([-1, *[i for i in range(240) if i % 6], 11])
    assert [i for i in ids[0] if i != 300] == good
    kept = set(ids[1])
    assert len(kept & {1, 2, 4}) == 1 and len(kept & {7, 8}) <= 2 and ids[1].count(11) == 1
    assert kept >= set(good) - {1, 2, 4, 7, 8}
    assert set(ids[1]) - set(ids[2]) == {9}
    text = {r.doc_id: r for r in last.collect()}
    assert sorted(text, key=lambda i: -1 if i is None else i)[1:] == [i for i in ids[2] if i != -1]
    assert text[10].text.endswith(' [secret]"') and text[10].n_chars == len(text[10].text)
    own = docs.filter("doc_id = 10").orderBy("start").collect()
    packed = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in own]).tolist()
    assert packed == [*Tokenizer.from_file(VOCABULARY).encode(text[10].text, add_special_tokens=False).ids, 1]


def test_run_and_empty_table(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 190
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        out = stage(spark, docs, folder)
        assert out.count() == 0
