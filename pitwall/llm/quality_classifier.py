"""Quality of a text by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so have the pairs of features that
interact most.  Boosting visits the tables in turn, again and again, and adds a small step of a
shallow tree fitted to what the others leave unexplained.  A text's score is the sum of
the table entries of its bins, so each feature's part in it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import read_table

#: Labelled texts, chosen by hash, that the model is fitted on.
SAMPLE_TEXTS = 20_000
#: Bins of a feature alone and in a pair, and the pairs that get a table.
BINS, PAIR_BINS, PAIRS = 32, 8, 8
#: Visits to every table at most, those without progress on the texts held back after which fitting ends, and the size of a step.
ROUNDS, PATIENCE, STEP = 400, 30, 0.1

FEATURES = (
    "words", "letters_per_word", "distinct_words", "distinct_pairs", "same_as_before", "repeated_lines", "words_per_line",
    "capitals", "digits", "symbols", "marks", "other_bytes",
)
#: The kinds of bytes whose share in a text is a feature: capitals, digits, symbols, punctuation marks, and those beyond ASCII.
_KINDS = np.stack([
    np.isin(np.arange(256), list(kind)) for kind in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{|}~", b"!\"'(),-.:;?", range(128, 256),
    )
]).T.astype(float)


def features(texts: Sequence[str | None]) -> np.ndarray:
    """One row of :data:`FEATURES` per text; null counts as empty, whose features are all 0."""
    found = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(found, texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()
        if not words:
            continue
        n, lines = len(words), [line for line in raw.split(b"\n") if line]
        pairs = set(zip(words, words[1:]))
        row[:7] = (
            np.log(n), sum(map(len, words)) / n, len(set(words)) / n, (len(pairs) + 1) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), np.log(n / len(lines)),
        )
        row[7:] = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS / len(raw)
    return found


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cut along the last axis that parts the gradients best, and what both sides then explain."""
    left, weight = np.cumsum(g, axis=-1)[..., :-1], np.cumsum(h, axis=-1)[..., :-1]
    both = _gain(left, weight) + _gain(g.sum(axis=-1, keepdims=True) - left, h.sum(axis=-1, keepdims=True) - weight)
    best = both.argmax(axis=-1)
    return best + 1, np.take_along_axis(both, best[..., None], axis=-1)[..., 0]


def shallow_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values per bin, and what they explain: up to three stretches of one feature, or four quarters of two."""
    if g.ndim == 1:
        parts = [(0, len(g))]
        for _ in range(2):
            cuts = [(*_cut(g[a:b], h[a:b]), a, b) for a, b in parts if b - a > 1]
            if not cuts:
                break
            at, _, a, b = max(cuts, key=lambda c: c[1] - _gain(g[c[2] : c[3]].sum(), h[c[2] : c[3]].sum()))
            parts.remove((a, b))
            parts += [(a, a + int(at)), (a + int(at), b)]
        out = np.zeros(len(g))
        for a, b in parts:
            out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
        return out, sum(_gain(g[a:b].sum(), h[a:b].sum()) for a, b in parts)
    best, found = -1.0, None
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        upper, weight = np.cumsum(a, axis=0)[:-1], np.cumsum(b, axis=0)[:-1]
        sides = [(upper, weight), (a.sum(axis=0) - upper, b.sum(axis=0) - weight)]
        cuts = [_cut(*side) for side in sides]
        row = int((cuts[0][1] + cuts[1][1]).argmax())
        explained = cuts[0][1][row] + cuts[1][1][row]
        if explained > best:
            out = np.zeros(a.shape)
            for rows, (at, _) in zip((slice(0, row + 1), slice(row + 1, None)), cuts):
                for columns in (slice(0, at[row]), slice(at[row], None)):
                    out[rows, columns] = a[rows, columns].sum() / (b[rows, columns].sum() + 1)
            best, found = explained, out.T if turned else out
    return found, float(best)


@dataclass
class AdditiveModel:
    """``edges`` part each feature's values into bins; ``tables`` maps one or two features to their lookup table."""

    edges: list[np.ndarray]
    start: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)])

    @staticmethod
    def place(key: tuple[int, ...], bins: np.ndarray) -> np.ndarray:
        """Index of every text in the flat table of ``key``; pairs use coarser bins."""
        if len(key) == 1:
            return bins[key[0]]
        coarse = bins[list(key)] * PAIR_BINS // BINS
        return coarse[0] * PAIR_BINS + coarse[1]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of the label 1."""
        bins = self.bins(x)
        total = self.start + sum((table.ravel()[self.place(key, bins)] for key, table in self.tables.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray) -> AdditiveModel:
        """First the tables of single features, then those of the pairs that explain most of the rest; every fifth text is held back."""
        quantiles = np.arange(1, BINS) / BINS
        model = cls([np.unique(np.quantile(c, quantiles)) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1])
        model.start = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
        if 0 < label.sum() < len(label):
            bins, held = model.bins(x), np.arange(len(x)) % 5 == 0
            total = model._boost([(j,) for j in range(x.shape[1])], bins, label, held, np.full(len(x), model.start))
            chance = 1 / (1 + np.exp(-total))
            rest, weight = (label - chance) * ~held, chance * (1 - chance) * ~held
            explained = {key: model._tree(key, bins, rest, weight)[1] for key in combinations(range(x.shape[1]), 2)}
            model._boost(sorted(explained, key=explained.get, reverse=True)[:PAIRS], bins, label, held, total)
        return model

    def _tree(self, key: tuple[int, ...], bins: np.ndarray, rest: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
        shape = (BINS,) if len(key) == 1 else (PAIR_BINS, PAIR_BINS)
        at = self.place(key, bins)
        g, h = (np.bincount(at, w, int(np.prod(shape))).reshape(shape) for w in (rest, weight))
        return shallow_tree(g, h)

    def _boost(self, keys: list[tuple[int, ...]], bins: np.ndarray, label: np.ndarray, held: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Visit the tables of ``keys`` in turn until the texts held back gain no more; returns the new sums of all texts."""
        at = {key: self.place(key, bins) for key in keys}
        added = {key: np.zeros(BINS if len(key) == 1 else (PAIR_BINS, PAIR_BINS)) for key in keys}
        loss = lambda t: np.logaddexp(0, np.where(label[held] == 1, -t[held], t[held])).mean() if held.any() else 0.0
        best, since = (loss(total), {k: v.copy() for k, v in added.items()}, total), 0
        for _ in range(ROUNDS):
            for key in keys:
                chance = 1 / (1 + np.exp(-total))
                step = STEP * self._tree(key, bins, (label - chance) * ~held, chance * (1 - chance) * ~held)[0]
                added[key] += step
                total = total + step.ravel()[at[key]]
            since += 1
            if loss(total) < best[0] - 1e-6:
                best, since = (loss(total), {k: v.copy() for k, v in added.items()}, total), 0
            if since >= PATIENCE:
                break
        self.tables |= best[1]
        return best[2]


def fit(documents: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> AdditiveModel:
    """Learn ``labels(doc_id, quality)`` from the texts of ``documents(doc_id, text)``.

    At most ``sample_texts`` labels are used, chosen by hash; null ones do not count, and of repeated ones the greatest does.
    Only features come to the driver.  Without labels every text scores 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "quality"]].assign(x=list(features(batch["text"])))

    rows = texts.mapInPandas(measure, "doc_id long, quality int, x array<double>").toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, (rows["quality"].to_numpy() == 1).astype(float))


def with_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with ``score``, the chance of good quality by the column ``text`` alone; null counts as empty.

    A column of that name is replaced; all rows and other columns stay.
    """
    return documents.withColumn("score", F.pandas_udf(lambda texts: pd.Series(model.score(features(texts))), "double")("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of four fifths of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit(documents.where(~F.col("held_out")), read_table(spark, tables_dir, "labels").where(~held_out))
    scored = with_quality(documents, model).select("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
