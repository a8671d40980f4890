"""Benchmark items that documents repeat, found by pigeonhole pieces and edit distance.

An item of m characters may differ from a document's passage by
``max_error * m`` edits.  Cut into one piece more than that budget, every such
passage holds one piece unchanged, so a single scan for all pieces finds every
candidate; Myers' bit-parallel distance then decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.shared import read_table

#: Characters of benchmark text that one scan of the documents looks for.
BLOCK_CHARS = 8_000_000


def normalise(text: str | None) -> str:
    """Lower case, white space as single spaces: the form in which items and documents are compared."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` adjoining pieces (offset, text) of nearly equal length."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, window: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``window``, and where that part ends."""
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(window, 1):
        same = at.get(c, 0)
        x = same | minus
        diagonal = ((((same & plus) + plus) ^ plus) | same) & full
        up = minus | (full & ~(diagonal | plus))
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(x | up)), up & x
        if score < best[0]:
            best = (score, end)
    return best


def contaminated(documents: DataFrame, benchmark: DataFrame, max_error: float = 0.05) -> DataFrame:
    """One row (doc_id, item_id, distance, end_char) per item that a document repeats.

    ``distance`` is the smallest edit distance of the item to any of the
    document's passages, ``end_char`` where the first such passage ends in the
    document's normalised text.  Null or blank texts on either side match
    nothing, a repeated row of a document is reported again, items with equal
    text are each reported, and empty tables give an empty result.  The
    benchmark is taken in blocks of ``BLOCK_CHARS`` characters, each with its own
    scan, so the searcher sent to the tasks has a bounded size.
    """
    schema = "doc_id long, item_id long, distance int, end_char int"
    scans = [documents.select("doc_id", "text").mapInPandas(_scanner(items, max_error), schema) for items in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, scans)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, max_error: float = 0.05) -> DataFrame:
    """The rows of ``documents`` whose ``text`` repeats no benchmark item, all columns as they are.

    Rows are judged by their text alone, so ids may be missing or shared.  Null and blank texts stay.
    """

    def keep(scan) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []

            def texts() -> Iterator[pd.DataFrame]:
                for batch in batches:
                    held.append(batch)
                    yield pd.DataFrame({"doc_id": np.arange(batch.num_rows), "text": batch.column("text").to_pylist()})

            for found in scan(texts()):
                batch = held.pop()
                yield batch.filter(pa.array(~np.isin(np.arange(batch.num_rows), found["doc_id"].to_numpy(np.int64))))

        return run

    for items in _blocks(benchmark):
        if items:
            documents = documents.mapInArrow(keep(_scanner(items, max_error)), documents.schema)
    return documents


def _blocks(benchmark: DataFrame) -> Iterator[dict[str, list[int]]]:
    """The benchmark's texts and the items that have them, in blocks of bounded size; one empty block if there is none."""
    block: dict[str, list[int]] = {}
    size = blocks = 0
    for row in benchmark.where("item_id is not null").select("item_id", "text").toLocalIterator():
        if item := normalise(row.text):
            block.setdefault(item, []).append(row.item_id)
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size, blocks = {}, 0, blocks + 1
    if block or not blocks:
        yield block


def _scanner(items: dict[str, list[int]], max_error: float):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = list(items)
        budgets = [int(max_error * len(t)) for t in texts]
        where: dict[str, list[tuple[int, int]]] = {}
        for k, text in enumerate(texts):
            for offset, piece in pieces(text, budgets[k]):
                where.setdefault(piece, []).append((k, offset))
        searcher = ahocorasick.Automaton()
        for piece, uses in where.items():
            searcher.add_word(piece, (len(piece), uses))
        if not where:
            return
        searcher.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch["doc_id"], batch["text"]):
                text = normalise(raw)
                best: dict[int, tuple[int, int]] = {}
                tried: dict[int, set[int]] = {}
                for end, (length, uses) in searcher.iter(text):
                    for k, offset in uses:
                        start, budget, size = end + 1 - length - offset, budgets[k], len(texts[k])
                        if best.get(k, (1,))[0] == 0 or start in tried.setdefault(k, set()):
                            continue
                        tried[k].add(start)
                        if text.startswith(texts[k], max(start, 0)):
                            best[k] = (0, start + size)
                            continue
                        low = max(0, start - budget)
                        distance, stop = best_match(texts[k], text[low : start + size + budget])
                        if distance <= budget and distance < best.get(k, (budget + 1,))[0]:
                            best[k] = (distance, low + stop)
                rows += [(doc_id, i, d, e) for k, (d, e) in best.items() for i in items[texts[k]]]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "end_char"]).astype({"doc_id": "Int64"})

    return scan


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items repeated in the documents, allowing edits on 5 % of an item's characters."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
