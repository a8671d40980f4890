"""Sampled SentencePiece segmentations, reproducible per row, and their lossless decoding.

All segmentations of a text form a lattice of vocabulary pieces.  Filtering
forward gives every position the summed probability of the paths that reach it;
sampling backward then draws one whole segmentation from the exact
distribution.  The draws depend on the row's key and the place in its text
alone, so any run of the same rows gives the same pieces.

No piece has a space after another character or holds a line break, so the
lattice falls apart into units at these places.  A batch filters each different
unit once and draws for all its occurrences together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Bytes of text that are segmented together.
BLOCK_BYTES = 1_500_000


class PieceLattice:
    """The vocabulary of a serialised model as a byte trie with log-probabilities.

    Merge-rank scores are turned into probabilities by Zipf's law and raised to
    ``smoothing``: towards 0 all pieces are alike, higher values prefer common ones.
    """

    def __init__(self, model: bytes, smoothing: float):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes_of = [b""] * len(ids)
        normal = []
        for i in ids:
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                self.bytes_of[i] = piece.replace("▁", " ").encode()
                normal.append(i)
        rank = np.argsort(np.argsort([-vocabulary.get_score(i) for i in normal], kind="stable"))
        self.log_p = np.full(len(ids), -25.0)
        self.log_p[normal] = -smoothing * np.log(rank + 10.0)
        whole = any(re.search(rb"[^ ] |\n", self.bytes_of[i]) for i in normal)
        self.units = re.compile(rb"(?s).+" if whole else rb" +[^ \n]*|\n|[^ \n]+")
        nodes: list[dict[int, int]] = [{}, {}]
        piece_at = {}
        for i in normal:
            node = 1
            for b in self.bytes_of[i]:
                if b not in nodes[node]:
                    nodes[node][b] = len(nodes)
                    nodes.append({})
                node = nodes[node][b]
            piece_at[node] = i
        self.next = np.zeros((len(nodes), 256), np.int32)
        for n, out in enumerate(nodes):
            self.next[n, list(out)] = list(out.values())
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[list(piece_at)] = list(piece_at.values())

    def edges(self, text: np.ndarray, unit_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces (start, end, id) inside units; characters without a piece of their own go by bytes."""
        start = np.arange(len(text))
        node, at = np.ones(len(text), np.int32), start
        found = []
        while len(start):
            node = self.next[node, text[at]]
            at = at + 1
            ends = self.piece[node] >= 0
            found.append((start[ends], at[ends], self.piece[node[ends]]))
            on = (node > 0) & (at < unit_end[start])
            start, node, at = start[on], node[on], at[on]
        start, end, piece = map(np.concatenate, zip(*found))
        first = (text & 0xC0) != 0x80
        first[0] = True
        character = np.flatnonzero(first)
        size = np.diff(np.append(character, len(text)))
        own = np.zeros(len(text), np.int64)
        own[character] = size
        alone = np.zeros(len(text), bool)
        alone[start[end - start == own[start]]] = True
        bare = np.flatnonzero(~np.repeat(alone[character], size))
        return np.append(start, bare), np.append(end, bare + 1), np.append(piece, self.byte_ids[text[bare]])

    def sample(self, texts: Sequence[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, end to end, and the number of ids of each text."""
        places: dict[bytes, int] = {}
        cut = [self.units.findall(t) for t in texts]
        units = np.array([places.setdefault(u, len(places)) for us in cut for u in us], np.int64)
        per_text = np.array([len(us) for us in cut], np.int64)
        if not len(units):
            return np.zeros(0, np.int32), per_text
        text = np.frombuffer(b"".join(places), np.uint8)
        size = np.fromiter(map(len, places), np.int64, len(places))
        end_of = np.cumsum(size)
        unit = np.repeat(np.arange(len(size)), size)
        start, end, piece = self.edges(text, end_of[unit])
        # A unit of n bytes has n + 1 lattice nodes; edges lie in order of their depth, then of their end.
        source, target = start + unit[start], end + unit[start]
        depth = end - (end_of - size)[unit[start]]
        order = np.lexsort((target, depth))
        source, target, piece, depth = source[order], target[order], piece[order], depth[order]
        heads = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        nodes = len(text) + len(size)
        reach, share = np.zeros(nodes), self.log_p[piece]
        group = np.append(heads, len(target))
        levels = np.searchsorted(depth[heads], np.arange(1, depth[-1] + 2))
        for a, b in zip(levels, levels[1:]):
            if a == b:
                continue
            lo, hi = group[a], group[b]
            within, width = group[a:b] - lo, np.diff(group[a : b + 1])
            path = reach[source[lo:hi]] + share[lo:hi]
            most = np.maximum.reduceat(path, within)
            path = np.exp(path - np.repeat(most, width))
            total = np.add.reduceat(path, within)
            reach[target[lo:hi][within]] = most + np.log(total)
            share[lo:hi] = path / np.repeat(total, width)
        upto = np.cumsum(share)
        upto -= np.repeat(upto[heads] - share[heads], np.diff(group))
        upto[group[1:] - 1] = 2.0  # the last piece of a node takes what rounding leaves
        first = np.zeros(nodes, np.int64)
        first[target[heads]] = heads
        return self._draw(units, per_text, seeds, first, upto, source, piece, end_of + np.arange(len(size)), size)

    @staticmethod
    def _draw(units, per_text, seeds, first, upto, source, piece, last_node, size):
        """Walk back from the last node of every occurrence of a unit, one piece a turn."""
        place = np.arange(len(units)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        state = _mix(np.repeat(seeds.view(np.uint64), per_text) + _mix(place.astype(np.uint64)))
        node, begin = last_node[units], (last_node - size)[units]
        live, turns = np.arange(len(units)), []
        count = np.zeros(len(units), np.int64)
        while len(live):
            state = _mix(state)
            chance = (state >> np.uint64(11)) * 2.0**-53
            edge = first[node]
            more = np.flatnonzero(chance >= upto[edge])
            while len(more):
                edge[more] += 1
                more = more[chance[more] >= upto[edge[more]]]
            turns.append((live, piece[edge]))
            count[live] += 1
            node = source[edge]
            on = node > begin
            live, node, begin, state = live[on], node[on], begin[on], state[on]
        ends = np.cumsum(count)
        ids = np.empty(ends[-1], np.int32)
        for turn, (which, drawn) in enumerate(turns):
            ids[ends[which] - 1 - turn] = drawn
        closed = np.append(0, ends)[np.append(0, np.cumsum(per_text))]
        return ids, np.diff(closed)

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64: the next state and its scrambled bits in one."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def lattice(model: bytes, smoothing: float) -> PieceLattice:
    """The lattice of a model, built once in each Python process."""
    return PieceLattice(model, smoothing)


def read_model(folder: str | None = None) -> bytes:
    """The serialised model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode(documents: DataFrame, key: Column, model: bytes, smoothing: float = 1.0) -> DataFrame:
    """One row (doc_id, piece_ids, n_pieces, lossless) per row of ``documents(doc_id, text)``.

    ``lossless`` tells whether the ids decode to the very text.  An empty text
    has no pieces; a null text has null in the last three columns.  Rows with equal key
    and text get equal pieces; a null key is a key like any other.  An empty
    table gives an empty result; other columns are ignored.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model, smoothing)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield _segment(pieces, batch.slice(a, b - a))

    return documents.select("doc_id", "text", F.xxhash64(key).alias("seed")).mapInArrow(
        segment, "doc_id long, piece_ids array<int>, n_pieces int, lossless boolean"
    )


def _segment(pieces: PieceLattice, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    ids, counts = pieces.sample([b" " + t.encode() if t else b"" for t in texts], batch["seed"].to_numpy())
    ends = np.append(0, np.cumsum(counts))
    listed = ids.tolist()
    null = np.array([t is None for t in texts])
    same = [None if t is None else pieces.decode(listed[a:b]) == t for t, a, b in zip(texts, ends, ends[1:])]
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids), mask=pa.array(null))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], lists, pa.array(counts, pa.int32(), mask=null), pa.array(same, pa.bool_())],
        names=["doc_id", "piece_ids", "n_pieces", "lossless"],
    )


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, seeded by its ``doc_id``."""
    return encode(read_table(spark, tables_dir, "documents"), F.col("doc_id"), read_model())
