"""The additive quality model: its trees against brute force, its accuracy on texts it has not seen, odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import quality_classifier as quality
from tests.conftest import data_root

TEXT = "doc_id long, text string, score string, quality string"


def explained(g, h):
    return g.sum() ** 2 / (h.sum() + 1)


def test_trees_cut_where_they_explain_most():
    random = np.random.default_rng(3)
    for _ in range(20):
        g, h = random.normal(size=(6, 5)), random.random((6, 5))
        best = max(
            sum(explained(a[r][:, c], b[r][:, c]) for r, at in ((slice(0, i), j), (slice(i, None), k)) for c in (slice(0, at), slice(at, None)))
            for a, b in ((g, h), (g.T, h.T)) for i in range(1, len(a)) for j in range(1, a.shape[1]) for k in range(1, a.shape[1])
        )
        values, found = quality.shallow_tree(g, h)
        assert found == pytest.approx(best) and len(np.unique(values)) <= 4
    step = np.repeat([1.0, -2.0, 3.0], 4)
    values, _ = quality.shallow_tree(step, np.full(12, 0.25))
    assert values.tolist() == np.repeat([2.0, -4.0, 6.0], 4).tolist()


def test_pairs_learn_what_single_features_cannot():
    random = np.random.default_rng(4)
    x = random.random((4000, len(quality.FEATURES)))
    label = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.5)).astype(float)
    model = quality.AdditiveModel.fit(x[:3000], label[:3000])
    assert (2, 5) in model.tables
    assert ((model.score(x[3000:]) >= 0.5) == (label[3000:] == 1)).mean() > 0.95


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = found.join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert len(rows) > 40 and np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows(spark):
    rows = [(1, "fine words here", "x", "y"), (1, "fine words here", "x", "y"), (2, None, "x", "y"), (None, "", "x", "y"), (3, "many words " * 50_000, "x", "y"), (4, " \t ", "x", "y")]
    documents = spark.createDataFrame(rows, TEXT)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    for chosen in (labels, labels.limit(0), labels.where("doc_id = 3")):
        found = quality.with_quality(documents, quality.fit(documents, chosen))
        scores = [r.score for r in found.collect()]
        assert found.columns == documents.columns and len(scores) == 6 and all(0 <= s <= 1 for s in scores)
        assert scores[0] == scores[1] and scores[2] == scores[3] == scores[5]
    assert quality.with_quality(documents.limit(0), quality.fit(documents.limit(0), labels)).count() == 0
    assert quality.with_quality(documents, quality.fit(documents, labels.limit(0))).where(F.col("score") == 0.5).count() == 6
