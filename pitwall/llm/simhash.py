"""Near-duplicate documents by SimHash, matched exactly with vantage-point trees.

Every text gets a 64-bit fingerprint.  Fingerprints that differ in at most
``max_bits`` bits link, and a document's group is the smallest ``doc_id`` it
reaches over links.

The search splits the 64 bits into three bands.  Two fingerprints within
``max_bits`` are within ``max_bits // 3`` on one band at least, so one forest per
band finds every pair.  A tree halves its fingerprints by their Hamming
distance to a vantage point; by the triangle bound only those within the
band's radius of the border can have partners on the other side, and these go
to both sides.  The upper tree, fitted on a bounded sample, deals fingerprints
to shards; each shard grows its own lower tree and compares its leaves in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import components, cut_lineage, read_table

#: Fingerprints a shard holds on average, and fingerprints sampled per shard to fit the upper tree.
SHARD_ROWS = 25_000
SAMPLE_PER_SHARD = 64
#: Fingerprints that a leaf compares pair by pair.
LEAF_ROWS = 256

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Bitwise majority over the XXH64 of all word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1 :] if len(words) > shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())], np.uint64
    )
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = [np.bincount(columns[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)]
    bits = np.concatenate(counts) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``documents(doc_id, text)``.

    ``fingerprint`` is a long here.  Null, empty and wordless texts have
    fingerprint 0 and link like any other; a null doc_id stays in its group but
    never names it; repeated rows come back as often as they came.  An empty
    table gives an empty result; further columns are ignored.
    """
    hashed = F.pandas_udf(
        lambda texts: pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64"), "long"
    )
    marked = cut_lineage(documents.select("doc_id", hashed("text").alias("fingerprint")))
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")))
    groups = components(hamming_links(classes, max_bits))
    named = cut_lineage(
        classes.join(groups, F.col("rep") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("component", "rep").alias("component_id")
        )
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hamming_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ``rep`` of fingerprints within ``max_bits`` bits.

    Of the links inside a leaf only a spanning forest comes back, so a dense
    group of near copies gives as many rows as members, not as pairs.
    """
    total = classes.count()
    shards = max(1, -(-total // SHARD_ROWS))
    sample = classes.where("rep is not null").select("fingerprint")
    wanted = SAMPLE_PER_SHARD * shards
    if total > wanted:
        sample = sample.sample(min(1.0, 1.2 * wanted / total), seed=7).limit(2 * wanted)
    seen = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    radius = max_bits // 3
    bands = [np.uint64(m) for m in (0x3FFFFF, 0x1FFFFF << 22, 0x1FFFFF << 43)]
    routers = [_fit(seen, band, radius, 2 * SAMPLE_PER_SHARD) for band in bands]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for k, router in enumerate(routers):
                for leaf, rows in _route(router, values, bands[k], radius, np.arange(len(values)), "r"):
                    yield pd.DataFrame({"shard": f"{k}{leaf}", "fingerprint": batch["fingerprint"].to_numpy()[rows], "rep": batch["rep"].to_numpy()[rows]})

    def search(key: tuple[str], shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("rep")
        values, reps = shard["fingerprint"].to_numpy(np.int64).view(np.uint64), shard["rep"].to_numpy()
        pairs = [p for leaf in _leaves(values, bands[int(key[0][0])], radius) for p in _forest(values, leaf, max_bits)]
        found = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        return pd.DataFrame({"a": reps[found[0]], "b": reps[found[1]]})

    dealt = classes.where("rep is not null").mapInPandas(deal, "shard string, fingerprint long, rep long")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def _distance(values: np.ndarray, vantage: np.uint64, band: np.uint64) -> np.ndarray:
    return np.bitwise_count((values ^ vantage) & band)


def _split(values: np.ndarray, band: np.uint64, radius: int):
    """The vantage point and border, of a few tried, with the smallest larger side; None if none parts them."""
    best = None
    for i in range(0, len(values), max(1, len(values) // 6)):
        distance = _distance(values, values[i], band)
        sizes = np.cumsum(np.bincount(distance, minlength=66))
        for border in range(0, 65):
            outer = len(values) - (sizes[border - radius] if border >= radius else 0)
            larger = max(sizes[border], outer)
            if best is None or larger < best[0]:
                best = (larger, values[i], border)
    return best[1:] if best and best[0] < 0.9 * len(values) else None


def _sides(values: np.ndarray, band: np.uint64, radius: int, vantage: np.uint64, border: int):
    distance = _distance(values, vantage, band).astype(np.int64)
    return distance <= border, distance > border - radius


def _fit(values: np.ndarray, band: np.uint64, radius: int, leaf_rows: int):
    """Upper tree as nested tuples (vantage, border, inner, outer); None is a shard."""
    if len(values) <= leaf_rows or not (cut := _split(values, band, radius)):
        return None
    inner, outer = _sides(values, band, radius, *cut)
    return (*cut, _fit(values[inner], band, radius, leaf_rows), _fit(values[outer], band, radius, leaf_rows))


def _route(tree, values: np.ndarray, band: np.uint64, radius: int, rows: np.ndarray, name: str):
    if tree is None:
        if len(rows):
            yield name, rows
        return
    inner, outer = _sides(values[rows], band, radius, tree[0], tree[1])
    yield from _route(tree[2], values, band, radius, rows[inner], name + "0")
    yield from _route(tree[3], values, band, radius, rows[outer], name + "1")


def _leaves(values: np.ndarray, band: np.uint64, radius: int) -> Iterator[np.ndarray]:
    todo = [np.arange(len(values))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS or not (cut := _split(values[rows], band, radius)):
            yield rows
            continue
        inner, outer = _sides(values[rows], band, radius, *cut)
        todo += [rows[inner], rows[outer]]


def _forest(values: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Edges (member, smaller member) that connect what links inside a leaf, however large the leaf is."""
    rows = np.sort(rows)
    label = np.arange(len(rows))
    step = max(1, (1 << 22) // max(1, len(rows)))
    while True:
        low = label.copy()
        for i in range(0, len(rows), step):
            near = np.bitwise_count(values[rows[i : i + step], None] ^ values[None, rows]) <= max_bits
            if near.sum() > near.shape[0]:
                low[i : i + step] = np.where(near, label[None, :], len(rows)).min(axis=1)
        low = low[low]
        if (low == label).all():
            break
        label = low
    moved = label != np.arange(len(rows))
    if moved.any():
        yield np.stack([rows[moved], rows[label[moved]]])


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its group of near duplicates (4 words, 4 bits)."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
