"""Prefix trie of conversations: which openings they share, and what storing each once would save.

A node is a distinct sequence of first turns.  Conversations are dealt to shards in
ranges of their ids.  A shard indexes every (position, turn) to the bitset of the
conversations that have that turn there, then walks depth-first: a node's bitset
intersected with the postings of the next position gives its children, their popcounts
and the conversations that end there.  Nodes of all shards meet under a digest of their turns,
so no shared opening, however common, gathers its conversations in one task.

Figures of whole subtrees take a second pass.  Every node counts in the shard of its
smallest conversation, which holds all nodes above it too; the shards' sums are then added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import cut_lineage

#: Turns after which a shard takes no further conversation.
SHARD_TURNS = 20_000

_LOCAL = (
    "shard long, place int, above int, size int, node binary, depth int, conv_id long, n_convs long, chars long, ends array<long>"
)


@dataclass
class PrefixTrie:
    """``nodes``: one row per node.  ``ends``: per node the conversations that end there, in parts.

    ``nodes`` has node (a digest of its turns), conv_id (the smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves and saved_chars.  A part of ``ends`` (node, part, conv_ids) holds ascending
    ids, and all ids of a part lie below those of the node's next part.
    """

    nodes: DataFrame
    ends: DataFrame


def walk(turns: list[list[bytes]], chars: list[list[int]]) -> Iterator[tuple]:
    """The nodes of some conversations in depth-first order, as (above, node, depth, members, chars, ends).

    ``above`` is the place of the parent in this order (-1 for the root), ``members`` the bitset of its
    conversations, ``ends`` that of those that end there, and ``chars`` the length of the node's last turn.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, own in enumerate(turns):
        bit = 1 << i
        ending[len(own)] = ending.get(len(own), 0) | bit
        for position, turn in enumerate(own):
            postings[position, turn] = postings.get((position, turn), 0) | bit
    place = 0
    todo = [(-1, b"", 0, (1 << len(turns)) - 1, 0)]
    while todo:
        above, node, depth, members, length = todo.pop()
        over = members & ending.get(depth, 0)
        yield above, node, depth, members, length, over
        rest = members ^ over
        while rest:
            first = (rest & -rest).bit_length() - 1
            turn = turns[first][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            todo.append((place, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1, child, chars[first][depth]))
        place += 1


def _bits(bitset: int, size: int) -> np.ndarray:
    """The places of a bitset's ones, ascending."""
    packed = np.frombuffer(bitset.to_bytes(-(-size // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def _shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The local trie of the conversations in ``rows``, sorted by conv_id and turn; a null turn key is no turn."""
    ids = rows["conv_id"].to_numpy(np.int64)
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    keys, lengths = rows["key"].tolist(), rows["chars"].fillna(0).astype(np.int64).tolist()
    turns, chars = [], []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
        real = [i for i in range(a, b) if keys[i] is not None]
        turns.append([bytes(keys[i]) for i in real])
        chars.append([lengths[i] for i in real])
    own = ids[starts]
    found = [
        (above, node, depth, own[(members & -members).bit_length() - 1], members.bit_count(), length, own[_bits(over, len(own))])
        for above, node, depth, members, length, over in walk(turns, chars)
    ]
    out = pd.DataFrame(found, columns=["above", "node", "depth", "conv_id", "n_convs", "chars", "ends"])
    size = np.ones(len(out), np.int64)
    for i, above in zip(range(len(out) - 1, 0, -1), out["above"].to_numpy()[:0:-1]):
        size[above] += size[i]
    return out.assign(shard=own[0], place=np.arange(len(out)), size=size)[[c.split()[0] for c in _LOCAL.split(", ")]]


def _shards(batches: Iterator[pd.DataFrame], shard_turns: int) -> Iterator[pd.DataFrame]:
    """Cut sorted rows into shards of whole conversations."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) < shard_turns or held[0]["conv_id"].iloc[0] == batch["conv_id"].iloc[-1]:
            continue
        *whole, rest = _cut(pd.concat(held, ignore_index=True), shard_turns)
        yield from map(_shard_nodes, whole)
        held = [rest]
    if held:
        yield from map(_shard_nodes, _cut(pd.concat(held, ignore_index=True), shard_turns))


def _cut(rows: pd.DataFrame, shard_turns: int) -> list[pd.DataFrame]:
    ids = rows["conv_id"].to_numpy()
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    cuts = starts[np.append(True, np.diff(starts // shard_turns) > 0)].tolist()
    return [rows[a:b] for a, b in zip(cuts, [*cuts[1:], len(rows)])]


def _subtree_parts(nodes: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to every node's children, leaves and savings; a shard owns the nodes named by its conversations."""
    nodes = nodes.sort_values("place", ignore_index=True)
    above, last = nodes["above"].to_numpy(), np.arange(len(nodes)) + nodes["size"].to_numpy() - 1
    named = nodes["first_conv"].to_numpy()
    owned = named == nodes["conv_id"].to_numpy()

    def below(weight: np.ndarray) -> np.ndarray:
        running = np.cumsum(np.where(owned, weight, 0))
        return running[last] - np.append(0, running[:-1])

    parent = pd.Series(named[above], dtype="Int64").mask(~owned | (above < 0))
    return pd.DataFrame({
        "node": nodes["node"], "depth": nodes["depth"], "conv_id": named, "parent_conv_id": parent, "n_convs": nodes["members"],
        "n_children": np.bincount(above[owned & (above >= 0)], minlength=len(nodes)),
        "n_leaves": below(~nodes["inner"].to_numpy(bool)), "saved_chars": below((nodes["members"] - 1) * nodes["chars"]),
    })


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """The trie of ``turns(conv_id, turn, role, text)``; ``members(conv_id)`` may name conversations without turns.

    Turns follow each other by ``turn``, null first; those of one number in a fixed order of their
    content.  A null role or text counts as empty.  Repeated rows are turns of their own.  Rows without a
    conv_id belong to no conversation and are left out; further columns are ignored.  An empty table has no
    node, not even the root.  ``saved_chars`` adds, over a node's subtree, the characters of each node's last turn for
    every member but one.  A task holds 16 bytes per turn of its conversations, never their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", key.alias("key"), F.char_length(text).cast("long").alias("chars"))
    if members is not None:
        none = F.lit(None)
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long"), none.alias("turn"), none.alias("key"), none.alias("chars")))
    sorted_rows = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key")
    local = cut_lineage(sorted_rows.drop("turn").mapInPandas(lambda batches: _shards(batches, shard_turns), _LOCAL))

    whole = local.groupBy("node").agg(F.min("conv_id").alias("first_conv"), F.sum("n_convs").alias("members"), F.max(F.col("size") > 1).alias("inner"))
    parts = local.drop("ends", "n_convs").join(whole, "node").groupBy("shard").applyInPandas(
        _subtree_parts, "node binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"
    )
    same = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    nodes = parts.groupBy("node").agg(*same, *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")])
    return PrefixTrie(nodes, local.where(F.size("ends") > 0).select("node", F.col("shard").alias("part"), F.col("ends").alias("conv_ids")))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's ending conversations, ascending and joined by commas.

    A node's parts stream through one task in order, so a list of any length takes the memory of one part.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"], batch["conv_ids"]):
                if key != node:
                    if running is not None:
                        done.append((node, running.hexdigest()))
                    node, running = key, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(",".join(map(str, ids.tolist())).encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running is not None:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "part").mapInPandas(digest, "node binary, ends_sha256 string")
