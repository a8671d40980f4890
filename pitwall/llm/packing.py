"""Documents as token ids in rows of fixed width, packed by best-fit decreasing.

Each Arrow batch of documents fills its own rows: the longest pieces go first,
each into the open row with the least room that still holds it.  A segment tree
over the room values finds that row.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.shared import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different words whose ids a task keeps at a time.
KEPT_WORDS = 500_000


class WordEncoder(dict):
    """Ids of ``" " + word`` as little-endian 16-bit numbers, remembered per word."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = self.ids(" " + word)
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text.  Its tokens never span a space that has no other space around it."""
        if re.search(r"\s{3}|\s\s\Z", text):
            return np.frombuffer(self.ids(text), "<u2")
        first, *words = text.split(" ")
        return np.frombuffer(self.ids(first) + b"".join(map(self.__getitem__, words)), "<u2")


def best_fit_decreasing(lengths: Sequence[int], width: int) -> list[list[int]]:
    """Rows of item indices whose lengths, each at most ``width``, add up to ``width`` or less."""
    leaves = 1 << width.bit_length()
    open_rows = [0] * (2 * leaves)  # below a tree node: rows whose room is in its range
    with_room: list[list[int]] = [[] for _ in range(width + 1)]
    rows: list[list[int]] = []

    def count(room: int, change: int) -> None:
        node = leaves + room
        while node:
            open_rows[node] += change
            node >>= 1

    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        node = leaves + lengths[item]
        while node > 1 and not open_rows[node]:
            while node & 1:
                node >>= 1
            node = node + 1 if node else 1
            if node <= 1:
                break
        if node > 1 and open_rows[node]:
            while node < leaves:
                node = 2 * node if open_rows[2 * node] else 2 * node + 1
            room = node - leaves
            row = with_room[room].pop()
            count(room, -1)
        else:
            room, row = width, len(rows)
            rows.append([])
        rows[row].append(item)
        room -= lengths[item]
        with_room[room].append(row)
        count(room, 1)
    return rows


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Token ranks from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def pack(documents: DataFrame, ranks: dict[bytes, int], width: int = 2048) -> DataFrame:
    """Packed rows of the texts in ``documents(doc_id, text)``, each text closed by an end id.

    ``doc_ids`` and ``doc_offsets`` name each segment's document and the token at which
    the segment starts in it; a document longer than ``width`` goes on in other segments.
    ``cu_seqlens`` are the segments' cumulative lengths from 0.  ``token_ids`` and
    ``position_ids`` are ``width`` little-endian 16-bit numbers: positions restart at 0 in
    every segment, and padding behind the last one is the end id at position 0.

    The end id is the first one after ``ranks``.  A null text counts as empty, which is
    the end id alone; repeated rows are packed again; an empty table gives no rows.
    """
    end_id = len(ranks)
    if end_id > 0xFFFF or width > 0x10000:
        raise ValueError("ids and positions must fit into 16 bits")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(ranks)
        counting = np.arange(width, dtype="<u2")
        for batch in batches:
            texts = [np.append(encoder.encode(t or ""), np.uint16(end_id)) for t in batch["text"]]
            segments = [(d, a, t[a : a + width]) for d, t in zip(batch["doc_id"], texts) for a in range(0, len(t), width)]
            rows = []
            for row in best_fit_decreasing([len(s[2]) for s in segments], width):
                ids, positions = np.full(width, end_id, "<u2"), np.zeros(width, "<u2")
                ends = np.cumsum([0] + [len(segments[i][2]) for i in row])
                for i, a, b in zip(row, ends, ends[1:]):
                    ids[a:b], positions[a:b] = segments[i][2], counting[: b - a]
                own = [segments[i] for i in row]
                rows.append(([None if pd.isna(s[0]) else int(s[0]) for s in own], [s[1] for s in own], ends.tolist(), ids.tobytes(), positions.tobytes()))
                if len(rows) == 1000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_ids", "doc_offsets", "cu_seqlens", "token_ids", "position_ids"]
    return documents.select("doc_id", "text").mapInPandas(
        fill, "doc_ids array<long>, doc_offsets array<long>, cu_seqlens array<int>, token_ids binary, position_ids binary"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into rows of 2,048 ids."""
    return pack(read_table(spark, tables_dir, "documents"), read_ranks())
