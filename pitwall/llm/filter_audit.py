"""What document filters remove in every order, and which of them could be dropped.

Each document gets a mask of the filters that it fails.  Four of them look at the document
alone.  The fifth, repetition of a text, looks at all others: documents are
range-partitioned by text prefixes, as long as it takes to tell neighbouring ranges apart, and
every shard inserts its whole texts into a compressed trie whose terminals hold the smallest id.
Copies within one batch of rows collapse before the shuffle, and a range with more text
than one shard should hold is split further by a hash of the text, so equal texts always meet.

The masks are then counted, and the counts give every order of the filters at once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import read_table

FILTERS = "ABCDE"
#: Bytes of text that a shard holds on average; texts sampled to fit the ranges, and the characters looked at.
SHARD_BYTES = 8_000_000
SAMPLE_TEXTS, SAMPLE_CHARS = 20_000, 200

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"


def own_failures(text: str) -> int:
    """Bits of the filters A to D that ``text`` fails."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    return (
        (len(words) < 100)
        + 2 * (100 * len(set(words)) < 80 * len(words))
        + 4 * (100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 10 * len(text))
        + 8 * (len(raw.translate(None, _SYMBOLS)) < len(raw))
    )


_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


class TextTrie:
    """A radix trie: edges carry whole stretches of text, terminals the smallest id inserted there.

    A node is ``[least id or None, {first character: [label, node]}]``.
    """

    def __init__(self) -> None:
        self.root: list = [None, {}]

    def insert(self, text: str, doc_id: int) -> list:
        """Add a text and return its terminal."""
        node, at = self.root, 0
        while at < len(text):
            edge = node[1].get(text[at])
            if edge is None:
                node[1][text[at]] = [text[at:], child := [None, {}]]
                node = child
                break
            label = edge[0]
            if not text.startswith(label, at):
                same = _common(label, text[at : at + len(label)])
                edge[:] = [label[:same], [None, {label[same]: [label[same:], edge[1]]}]]
                label = edge[0]
            node, at = edge[1], at + len(label)
        node[0] = doc_id if node[0] is None else min(node[0], doc_id)
        return node


def _common(a: str, b: str) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def separators(sample: list[str], ranges: int) -> list[str]:
    """Prefixes that cut sorted texts into about ``ranges`` equal ranges, each as short as its neighbour allows."""
    texts = sorted(sample)
    cuts = set()
    for i in range(1, ranges):
        at = i * len(texts) // ranges
        if 0 < at < len(texts) and texts[at - 1] != texts[at]:
            cuts.add(texts[at][: _common(texts[at - 1], texts[at]) + 1])
    return sorted(cuts)


def failure_masks(documents: DataFrame) -> DataFrame:
    """(doc_id, part, mask, copies): the filters that ``documents(doc_id, text, lang)`` fail, as bits from A upwards.

    ``copies`` counts equal rows.  ``part`` is ``lang``, empty if null.  A null text counts as empty.
    A text repeats if a smaller doc_id has it; a null doc_id is neither smaller nor larger than any.
    """
    docs = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"),
    )
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()
    sample = docs.select(F.substring("text", 1, SAMPLE_CHARS).alias("start"))
    if count > SAMPLE_TEXTS:
        sample = sample.sample(SAMPLE_TEXTS / count, seed=13)
    starts = [r.start for r in sample.collect()]
    shards = math.ceil(size / SHARD_BYTES)
    cuts = separators(starts, min(shards, len(starts) // 20))
    share = np.bincount([bisect_right(cuts, s) for s in starts], minlength=len(cuts) + 1) / max(1, len(starts))
    splits = np.maximum(1, np.ceil(share * shards)).astype(int).tolist()

    def place(doc_id: int, text: str | None) -> str:
        """The shard of a text; a row without one goes anywhere."""
        at = doc_id % len(splits) if text is None else bisect_right(cuts, text)
        spread = doc_id if text is None else xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
        return f"{at}-{spread % splits[at]}"

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Masks of the filters A to D; E only where the batch itself holds a smaller id, and then without the text."""
        for batch in batches:
            least: dict[str, int] = {}
            named = batch[~batch["unnamed"]]
            for doc_id, text in zip(named["doc_id"].tolist(), named["text"]):
                if doc_id <= least.get(text, doc_id):
                    least[text] = doc_id
            own = {text: own_failures(text) for text in set(batch["text"])}
            found: Counter = Counter()
            for doc_id, unnamed, text, part in batch.itertuples(index=False):
                first = not unnamed and doc_id == least[text]
                found[doc_id, unnamed, part, own[text] + 16 * (not unnamed and not first), text if first else None] += 1
            yield pd.DataFrame([(*row, n, place(row[0], row[4])) for row, n in found.items()], columns=["doc_id", "unnamed", "part", "mask", "text", "copies", "shard"])

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        """Insert a shard's texts, then mark those whose terminal has a smaller id."""
        trie, ids = TextTrie(), rows["doc_id"].tolist()
        terminals = [None if text is None else trie.insert(text, doc_id) for text, doc_id in zip(rows["text"], ids)]
        again = [terminal is not None and terminal[0] < doc_id for terminal, doc_id in zip(terminals, ids)]
        return rows[["doc_id", "unnamed", "part", "copies"]].assign(mask=rows["mask"] + 16 * np.array(again, np.int32))

    judged = docs.mapInPandas(judge, "doc_id long, unnamed boolean, part string, mask int, text string, copies long, shard string")
    masks = judged.groupBy("shard").applyInPandas(repeated, "doc_id long, unnamed boolean, part string, copies long, mask int")
    return masks.select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "part", "mask", "copies")


def audit(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders of the filters over the counts (part, mask, good, toxic, documents) of one part."""
    mask, n = counts["mask"].to_numpy(), counts["documents"].to_numpy()
    good, toxic = n * counts["good"].to_numpy(bool), n * counts["toxic"].to_numpy(bool)
    failing = np.bitwise_count(mask.astype(np.uint8)).astype(int)
    orders = math.factorial(len(FILTERS))
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    shared = [int((n * orders // np.maximum(failing, 1))[mask >> i & 1 == 1].sum()) for i in range(len(FILTERS))]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            fails, gone = mask >> i & 1 == 1, mask & before != 0
            here = fails & ~gone
            before |= 1 << i
            rows.append((
                counts["part"].iloc[0], "".join(FILTERS[j] for j in order), step, n[mask & before == 0].sum(), n[here].sum(), n[fails & gone].sum(),
                n[mask == 1 << i].sum(), good[here].sum(), toxic[here].sum(), shared[i],
            ))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _AUDIT.split(", ")])


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part of ``documents(doc_id, text, lang)``.

    ``labels(doc_id, quality, toxic)`` tells the good and the toxic documents; of repeated labels one that says 1
    counts.  One row per part, order and step, zeros included; see :func:`failure_masks` for nulls.  An empty table
    gives an empty result.  Only the counts of masks, at most 128 rows per part, meet in one task.
    """
    flags = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    masks = failure_masks(documents).groupBy("doc_id", "part", "mask").agg(F.sum("copies").alias("copies"))
    flag = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    counts = masks.join(flags, "doc_id", "left").groupBy("part", "mask", *flag).agg(F.sum("copies").alias("documents"))
    return counts.groupBy("part").applyInPandas(audit, _AUDIT)


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, by language."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
