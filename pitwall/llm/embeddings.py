"""Near-duplicate vectors by cosine, found on a robust-pruned neighbour graph.

Vectors go to the shards of their few nearest cluster centres.
Every shard builds a flat graph of its members; the adjacency lists of all shards
are united per vector.  Each vector then searches its own cluster's shard from
the medoid: greedily until it stands among its nearest, then on through every
vector within range.  A shard too large for one task is split into blocks; with the
blocks that are not its own a vector is compared in full, for want of a sure way into
their graphs.  Links are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import components, cut_lineage, read_table

#: Vectors that half fill a search task, vectors per cluster centre, and vectors sampled to fit the centres.
BLOCK_ROWS = 6_000
CENTRE_ROWS = 1_500
SAMPLE_ROWS = 20_000
#: Centres whose shards a vector joins: its own and the next nearest, however many there are.
NEAREST = 3
#: Neighbours kept per vector and shard, pruning slack, and vectors a search keeps in view.
DEGREE, SLACK, VIEW = 16, 1.2, 24


def unit_rows(vectors) -> np.ndarray:
    matrix = np.stack(list(vectors)).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit cluster centres by ten rounds of spherical k-means."""
    centres = vectors[np.random.default_rng(3).permutation(len(vectors))[:count]]
    for _ in range(10):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def prune(node: int, candidates: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Robust pruning: take the nearest candidate, drop those that it is clearly nearer to, repeat."""
    distance = 1 - vectors[candidates] @ vectors[node]
    order = np.argsort(distance, kind="stable")[: 4 * DEGREE]
    candidates, distance = candidates[order], distance[order]
    between = 1 - vectors[candidates] @ vectors[candidates].T
    kept, left = [], np.ones(len(candidates), bool)
    while left.any() and len(kept) < DEGREE:
        first = int(left.argmax())
        kept.append(first)
        left &= SLACK * between[first] > distance
        left[first] = False
    return candidates[kept]


def build_graph(vectors: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Adjacency lists over ``vectors``.

    Vectors within range and beyond it are pruned apart, so a tight group stays linked
    to the rest; random members of the range join its parts.  Lists are united
    with their reverse and chosen anew.
    """
    n = len(vectors)
    random = np.random.default_rng(5)

    def choose(node: int, inside: np.ndarray, beyond: np.ndarray) -> np.ndarray:
        spread = random.choice(inside, min(DEGREE, len(inside)), replace=False)
        return np.unique(np.concatenate([prune(node, inside, vectors), spread, prune(node, beyond, vectors)]))

    lists = []
    for a in range(0, n, 1024):
        near = vectors[a : a + 1024] @ vectors.T
        for i, row in enumerate(near, a):
            row[i] = -2.0
            inside, far = np.flatnonzero(row >= threshold), np.where(row < threshold, row, -2.0)
            beyond = np.append(np.argpartition(-far, min(2 * DEGREE, n - 1))[: 2 * DEGREE], random.integers(0, n, DEGREE))
            lists.append(choose(i, inside, np.unique(beyond[far[beyond] > -2.0])))
    back: list[list[int]] = [[] for _ in range(n)]
    for i, own in enumerate(lists):
        for j in own:
            back[j].append(i)
    united = [np.union1d(own, np.array(back[i], np.int64)) for i, own in enumerate(lists)]
    inside = [vectors[x] @ vectors[i] >= threshold for i, x in enumerate(united)]
    return [choose(i, x[near], x[~near]) for i, (x, near) in enumerate(zip(united, inside))]


def range_search(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, own: np.ndarray, threshold: float):
    """Pairs (query row, vector row) with cosine of at least ``threshold``.

    ``lists`` is padded with -1.  ``own`` is each query's row among ``vectors``; a
    query that the walk from the medoid leads astray starts again from there.
    """
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    found = []
    for a in range(0, len(queries), 256):
        query, home = queries[a : a + 256], own[a : a + 256]
        rows = np.arange(len(query))
        seen = np.zeros((len(query), len(vectors)), bool)
        view = np.full((len(query), 1), medoid)
        near = (query @ vectors[medoid])[:, None]
        closed = np.zeros(view.shape, bool)
        seen[:, medoid] = True
        hits = [(rows[near[:, 0] >= threshold], view[near[:, 0] >= threshold, 0])]
        while True:
            best = np.where(closed, -2.0, near)
            pick = best.argmax(axis=1)
            live = np.flatnonzero(best[rows, pick] > -1.5)
            if not len(live):
                break
            closed[live, pick[live]] = True
            new = np.full((len(query), lists.shape[1]), -1)
            new[live] = lists[view[live, pick[live]]]
            new[(new < 0) | seen[rows[:, None], new]] = -1
            cosine = np.where(new >= 0, np.einsum("qd,qrd->qr", query, vectors[new]), -3.0)
            at = np.nonzero(new >= 0)
            seen[at[0], new[at]] = True
            inside = np.nonzero(cosine >= threshold)
            hits.append((inside[0], new[inside]))
            view, near = np.hstack([view, new]), np.hstack([near, cosine])
            closed = np.hstack([closed, new < 0])
            if view.shape[1] > VIEW:
                top = np.argpartition(-near, VIEW, axis=1)[:, :VIEW]
                view, near, closed = (np.take_along_axis(x, top, axis=1) for x in (view, near, closed))
        lost = np.flatnonzero(~seen[rows, home])
        seen[lost, home[lost]] = True
        hits.append((lost, home[lost]))
        who, what = map(np.concatenate, zip(*hits))
        while len(who):
            found.append((who + a, what))
            new = lists[what]
            who = np.repeat(who, new.shape[1])[new.ravel() >= 0]
            new = new.ravel()[new.ravel() >= 0]
            fresh = ~seen[who, new]
            pairs = np.unique(who[fresh] * len(vectors) + new[fresh])
            who, what = pairs // len(vectors), pairs % len(vectors)
            seen[who, what] = True
            inside = np.einsum("pd,pd->p", query[who], vectors[what]) >= threshold
            who, what = who[inside], what[inside]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def all_pairs(vectors: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`range_search` looks for, by comparing every query with every vector."""
    found = [np.nonzero(queries[a : a + 256] @ vectors.T >= threshold) for a in range(0, len(queries), 256)]
    who = [pair[0] + 256 * i for i, pair in enumerate(found)]
    return (np.concatenate(who), np.concatenate([pair[1] for pair in found])) if found else (np.zeros(0, np.int64),) * 2


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of ``embeddings(vec_id, embedding)``.

    Two vectors link when their cosine is at least ``threshold``.  A vector that is
    null, empty or zero, or holds a null or non-finite component, links with
    nothing; vectors of different length never link.  Equal vectors count as one
    in the search and as links of each other in the result, so rows repeated
    under one vec_id link too.  An empty table gives an empty result.
    """
    rows = embeddings.select("vec_id", "embedding")
    sound = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    marked = rows.select("vec_id", F.when(sound & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    classes = cut_lineage(
        marked.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("size"))
    )
    lengths = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    linked = None
    for length in lengths or [0]:
        part = _links(classes.where(F.size("embedding") == length), threshold)
        linked = part if linked is None else linked.unionByName(part)
    linked = cut_lineage(linked)
    groups = components(linked.where("root <> rep").select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    named = cut_lineage(
        classes.join(counts, "rep", "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    return marked.join(named, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _links(classes: DataFrame, threshold: float) -> DataFrame:
    """Rows (rep, links, root): parts of the number of linked rows, and links to a smaller vector."""
    total = classes.count()
    sample = classes if total <= SAMPLE_ROWS else classes.sample(SAMPLE_ROWS / total, seed=11)
    known = [r[0] for r in sample.select("embedding").collect()]
    centres = fit_centres(unit_rows(known), min(-(-total // CENTRE_ROWS), -(-len(known) // 10))) if known else np.zeros((1, 1))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosine = unit_rows(batch["embedding"]) @ centres.T
                shard = np.argsort(-cosine, axis=1, kind="stable")[:, :NEAREST]
                out = batch.iloc[np.repeat(np.arange(len(batch)), shard.shape[1])].reset_index(drop=True)
                yield out.assign(shard=shard.ravel(), home=np.tile(np.arange(shard.shape[1]) == 0, len(batch)))

    dealt = cut_lineage(
        classes.mapInPandas(assign, "embedding array<float>, rep long, size long, shard int, home boolean")
    )
    sizes = {r.shard: r["count"] for r in dealt.groupBy("shard").count().collect()}
    blocks = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, -(-n // (2 * BLOCK_ROWS)))]), F.col("shard")), F.lit(1)) if sizes else F.lit(1)
    own_block = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    members = dealt.withColumn("block", own_block)

    def graph(shard: pd.DataFrame) -> pd.DataFrame:
        reps = shard["rep"].to_numpy()
        return pd.DataFrame({"rep": reps, "near": [reps[x] for x in build_graph(unit_rows(shard["embedding"]), threshold)]})

    lists = members.groupBy("shard", "block").applyInPandas(graph, "rep long, near array<long>")
    united = lists.groupBy("rep").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    guests = members.where("home").withColumn("to", F.explode(F.sequence(F.lit(0), blocks - 1))).where("to <> block")
    asked = members.join(united, "rep").withColumn("member", F.lit(True)).unionByName(
        guests.withColumn("block", F.col("to").cast("int")).drop("to").withColumns({"near": F.lit(None).cast("array<long>"), "member": F.lit(False)})
    )

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("rep", ignore_index=True)
        vectors, reps, size = unit_rows(shard["embedding"]), shard["rep"].to_numpy(), shard["size"].to_numpy()
        member = np.flatnonzero(shard["member"])
        query = np.flatnonzero(shard["home"])
        if not len(member) or not len(query):
            return pd.DataFrame({"rep": [], "links": [], "root": []}).astype("int64")
        near = [np.searchsorted(reps[member], x[np.isin(x, reps[member])]) for x in shard["near"].iloc[member]]
        table = np.full((len(member), max(map(len, near)) + 1), -1)
        for i, x in enumerate(near):
            table[i, : len(x)] = x
        inside = shard["member"].to_numpy()[query]
        query, guest = query[inside], query[~inside]
        who, what = range_search(vectors[member], table, vectors[query], np.searchsorted(member, query), threshold)
        guests, hosts = all_pairs(vectors[member], vectors[guest], threshold)
        a, b = np.append(query[who], guest[guests]), member[np.append(what, hosts)]
        a, b = a[a != b], b[a != b]
        label = np.arange(len(shard))
        while True:
            low = label.copy()
            np.minimum.at(low, a, label[b])
            np.minimum.at(low, b, label[a])
            low = low[low]
            if (low == label).all():
                break
            label = low
        links = np.bincount(a, size[b], len(shard)).astype(np.int64)
        used = np.flatnonzero((links > 0) | (label != np.arange(len(shard))))
        return pd.DataFrame({"rep": reps[used], "links": links[used], "root": reps[label[used]]})

    return asked.groupBy("shard", "block").applyInPandas(search, "rep long, links long, root long")


def audit_recall(embeddings: DataFrame, found: DataFrame, threshold: float = 0.9, queries: int = 200) -> float:
    """Share of the links of ``queries`` vectors, chosen by hash, that ``found`` counts; by brute force over all rows."""
    asked = embeddings.where("vec_id is not null").orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "embedding").limit(queries).toPandas()
    sound = [x is not None and len(x) > 0 and np.isfinite(np.asarray(x, float)).all() and np.any(x) for x in asked["embedding"]]
    asked = asked[sound]
    if not len(asked):
        return 1.0
    target = unit_rows(asked["embedding"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [x for x in batch["embedding"] if x is not None and len(x) == target.shape[1] and np.isfinite(x).all() and np.any(x)]
            if rows:
                yield pd.DataFrame({"vec_id": asked["vec_id"], "links": ((target @ unit_rows(rows).T) >= threshold).sum(axis=1)})

    true = embeddings.select("embedding").mapInPandas(count, "vec_id long, links long").groupBy("vec_id").agg((F.sum("links") - 1).alias("links"))
    both = true.join(found, "vec_id").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return both[0] / both[1] if both[1] else 1.0


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of links at cosine 0.9 and its group."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.9)
