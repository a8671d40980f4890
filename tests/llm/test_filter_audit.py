"""The filter audit against one that compares all documents and applies every order in turn."""

from __future__ import annotations

import os
import re
from itertools import permutations

import numpy as np
import pytest

from pitwall.llm import filter_audit
from tests.conftest import data_root

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def plain_audit(documents, labels):
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    least = {}
    for d in documents:
        if d.doc_id is not None:
            least[d.text or ""] = min(d.doc_id, least.get(d.text or "", d.doc_id))
    failing = []
    for d in documents:
        text = d.text or ""
        words = [w for w in SPACE.split(text) if w]
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": d.doc_id is not None and least[text] < d.doc_id,
        }
        failing.append((d.lang or "", {f for f, bad in fails.items() if bad}, d.doc_id in good, d.doc_id in toxic))
    rows, shapley = [], {}
    for part in {f[0] for f in failing}:
        own = [f[1:] for f in failing if f[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                fails = sum(name in d[0] for d in own)
                rows.append([part, "".join(order), step, len(left), len(gone), fails - len(gone), sum(d[0] == {name} for d in own),
                             sum(d[1] for d in gone), sum(d[2] for d in gone)])
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_plain_audit(spark, folder, monkeypatch):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 20_000)
    documents, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    found = filter_audit.document_filters(spark, path)
    assert sorted(map(tuple, found.collect())) == plain_audit(documents.collect(), labels.collect())


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 300)
    long = "One long text. " * 20_000
    rows = [(5, "a b", "x"), (3, "a b", None), (3, "a b", None), (None, "a b", "x"), (4, None, "x"), (9, "", "x"), (7, long, "x"), (8, long, "y"), (2**60 + 1, "a b", "x"), (2**60, "a", "x")]
    documents = spark.createDataFrame([(*r, "mask", 1) for r in rows * 2], "doc_id long, text string, lang string, part string, copies int").repartition(7)
    found = {(r.doc_id, r.part, r.mask >= 16): r.copies for r in filter_audit.failure_masks(documents).groupBy("doc_id", "part", "mask").agg({"copies": "sum"}).withColumnRenamed("sum(copies)", "copies").collect()}
    assert found == {
        (5, "x", True): 2, (3, "", False): 4, (None, "x", False): 2, (4, "x", False): 2, (9, "x", True): 2,
        (7, "x", False): 2, (8, "y", True): 2, (2**60 + 1, "x", True): 2, (2**60, "x", False): 2,
    }
    labels = spark.createDataFrame([(5, None, 1), (5, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    first = filter_audit.filter_interactions(documents, labels).where("part = 'x' and filter_order = 'ABCDE' and step = 1").first()
    assert (first.removed, first.good_lost, first.toxic_lost) == (12, 2, 2)
    assert filter_audit.filter_interactions(documents.limit(0), labels).count() == 0


def test_trie_terminals_hold_the_smallest_id():
    random = np.random.default_rng(2)
    texts = ["".join(random.choice(list("ab"), random.integers(0, 9))) for _ in range(500)]
    trie, least = filter_audit.TextTrie(), {}
    terminals = [trie.insert(t, i) for t, i in zip(texts, random.permutation(500).tolist())]
    for t, terminal in zip(texts, terminals):
        assert terminal is least.setdefault(t, terminal)
    assert len({id(x) for x in least.values()}) == len(least)
