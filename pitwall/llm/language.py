"""Language of a text by a bidirectional gated recurrent network over its bytes.

One recurrent layer reads forward, one backward; together they label every byte
with a language.  A document's probabilities are the mean over all its bytes.
The network is trained here, in numpy, by backpropagation through time on a
bounded sample of labelled texts.  Texts are read in windows of ``WINDOW`` bytes,
so memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import read_table

#: The label of a text that is null or has no letter.
UNKNOWN = "und"
WINDOW = 96
#: Labelled texts per language to learn from, and characters taken from each at a random place.
SAMPLE_TEXTS = 500
SAMPLE_CHARS = 600
HIDDEN = 12
STEPS = 250
#: Windows that are labelled together.
BLOCK = 2048

_LETTER = regex.compile(r"\p{L}")


def windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes as rows of ``WINDOW`` numbers, padded with 0, and the index of each row's text."""
    raw = [t.encode("utf-8", "surrogatepass").lower().replace(b"\0", b" ") for t in texts]
    counts = [-(-len(b) // WINDOW) for b in raw]
    joined = b"".join(b.ljust(n * WINDOW, b"\0") for b, n in zip(raw, counts))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(raw)), counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteGru:
    """Weights by name: ``in``, ``on`` and ``bias`` of each direction (0 and 1), ``out`` and ``shift``."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def _read(self, x: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States after every byte, (time, row, unit); ``keep`` collects what training needs."""
        w, u = self.weights[f"in{way}"], self.weights[f"on{way}"]
        size = u.shape[0]
        state = np.zeros((len(x), size), np.float32)
        states = np.empty((x.shape[1], len(x), size), np.float32)
        for t in range(x.shape[1]) if way == 0 else reversed(range(x.shape[1])):
            given, carried = w[x[:, t]], state @ u
            gates = _sigmoid(given[:, : 2 * size] + carried[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * carried[:, 2 * size :])
            if keep is not None:
                keep.append((t, state, update, reset, new, carried[:, 2 * size :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def positions(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> np.ndarray:
        """Probabilities of the languages at every byte, (time, row, language)."""
        states = [self._read(x, way, keep and keep[way]) for way in (0, 1)]
        size = states[0].shape[2]
        score = states[0] @ self.weights["out"][:size] + states[1] @ self.weights["out"][size:] + self.weights["shift"]
        score = np.exp(score - score.max(axis=2, keepdims=True))
        if keep is not None:
            keep[0].append(states[0])
            keep[1].append(states[1])
        return score / score.sum(axis=2, keepdims=True)

    def documents(self, texts: Sequence[str]) -> np.ndarray:
        """Mean probabilities of each text."""
        x, text = windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(x), BLOCK):
            part = x[a : a + BLOCK]
            summed = np.einsum("tnk,nt->nk", self.positions(part), (part > 0).astype(np.float32))
            np.add.at(total, text[a : a + BLOCK], summed)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, back through time."""
        keep: tuple[list, list] = ([], [])
        wrong = self.positions(x, keep)
        wrong[:, np.arange(len(x)), label] -= 1
        wrong *= ((x > 0) / max(1, (x > 0).sum())).T[:, :, None].astype(np.float32)
        states = [k.pop() for k in keep]
        size = states[0].shape[2]
        out = self.weights["out"]
        found = {
            "out": np.concatenate([np.einsum("tnh,tnk->hk", s, wrong) for s in states]),
            "shift": wrong.sum(axis=(0, 1)),
        }
        for way in (0, 1):
            u = self.weights[f"on{way}"]
            from_out = wrong @ out[way * size : (way + 1) * size].T
            back = np.zeros((len(x), size), np.float32)
            to_in, to_on = np.zeros_like(self.weights[f"in{way}"]), np.zeros_like(u)
            for t, state, update, reset, new, carried in reversed(keep[way]):
                back = back + from_out[t]
                d_new = back * (1 - update) * (1 - new**2)
                d_update = back * (state - new) * update * (1 - update)
                d_reset = d_new * carried * reset * (1 - reset)
                d_given = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_carried = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                np.add.at(to_in, x[:, t], d_given)
                to_on += state.T @ d_carried
                back = back * update + d_carried @ u.T
            found[f"in{way}"], found[f"on{way}"] = to_in, to_on
        return found

    @classmethod
    def train(cls, texts: Sequence[str], labels: Sequence[str]) -> ByteGru:
        """Adam over batches of windows drawn evenly from the languages."""
        languages = sorted(set(labels))
        x, text = windows(texts)
        label = np.searchsorted(languages, np.array(labels, object)[text].astype(str)) if len(x) else np.zeros(0, int)
        random = np.random.default_rng(1)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        weights = {"out": draw(2 * HIDDEN, len(languages)), "shift": np.zeros(len(languages), np.float32)}
        for way in (0, 1):
            weights |= {f"in{way}": draw(256, 3 * HIDDEN), f"on{way}": draw(HIDDEN, 3 * HIDDEN)}
        model = cls(languages, weights)
        by_language = [np.flatnonzero(label == k) for k in range(len(languages))]
        by_language = [rows for rows in by_language if len(rows)]
        first = {k: np.zeros_like(w) for k, w in weights.items()}
        second = {k: np.zeros_like(w) for k, w in weights.items()}
        for step in range(1, STEPS + 1 if len(by_language) > 1 else 1):
            rows = np.concatenate([random.choice(r, max(4, 128 // len(by_language))) for r in by_language])
            for k, g in model.gradients(x[rows], label[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = 0.02 * (1 - step / (STEPS + 1))
                weights[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return model


def fit(labelled: DataFrame) -> ByteGru | None:
    """Train on ``labelled(text, lang)``; rows without either, or without a letter, are left out.  None if no row is left.

    At most about ``SAMPLE_TEXTS`` texts of each language are used.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    chosen = rows.sampleBy("lang", {k: min(1.0, SAMPLE_TEXTS / n) for k, n in counts.items()}, seed=5)
    at = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)).cast("int") + 1
    taken = chosen.select("lang", F.substr("text", at, F.lit(SAMPLE_CHARS)).alias("text")).orderBy("lang", "text").collect()
    return ByteGru.train([r.text for r in taken], [r.lang for r in taken])


def with_language(documents: DataFrame, model: ByteGru | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, its probability, from the column ``text`` alone.

    A null text, one without a letter, or any text without a model is ``und`` with
    score 0.  Columns of these names are replaced; all rows and other columns stay.
    """

    def label(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if t is not None and model is not None and _LETTER.search(t)]
        if known:
            chance = model.documents([texts.iloc[i] for i in known])
            found.loc[known, "lang_pred"] = np.array(model.languages, object)[chance.argmax(axis=1)]
            found.loc[known, "score"] = np.minimum(chance.max(axis=1), 1.0)
        return found

    # Marked as nondeterministic, the network is not run again for a filter on its result.
    network = F.pandas_udf(label, "lang_pred string, score double").asNondeterministic()
    labelled = documents.withColumn("lang_pred", network("text"))
    return labelled.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit(documents.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return with_language(documents.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")
