"""Pack token ids of documents into rows of equal width for training.

A document longer than a row is cut into pieces of a row's width and a rest, so no token is lost. The pieces of a block
of documents are placed by best fit, longest first: a piece goes to the row with the least free space that still holds
it. A segment tree over the amounts of free space finds that row in a few steps. Documents are packed where they are
read, so nothing is shuffled; at most the last rows of a block stay partly empty.

Odd rows: a document without text or tokens takes no place. Repeated rows are packed as often as they occur. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.llm.batches import small_batches
from jangbu.llm.bpe import blocks, rank_path, read_ranks
from jangbu.sources.tables import read_table

WIDTH = 2048
PADDING = 50256
# Cuts texts as ``bpe.WORDS`` does. With all cases in one group that need no look at the next character, tiktoken finds a word
# in one search instead of trying case after case.
WORDS = r"""(?: ?\p{L}+| ?\p{N}+|'(?:[sdmt]|ll|ve|re)| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s"""
# Characters of text that are packed together.
BLOCK_CHARS = 2_000_000
SCHEMA = (
    "row_id long, n_tokens int, ids array<int>, positions array<int>, segment_ends array<int>, doc_ids array<long>, "
    "doc_starts array<long>"
)


class FreeSpace:
    """Rows by their free space, 0 to ``width``, with a search for the least free space that is enough."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, space: int, change: int) -> None:
        at = space + self.leaves
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row that fits ``length`` best, with its free space; None if there is none."""
        at = length + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: what is larger lies beyond its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        space = at - self.leaves
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit(lengths: np.ndarray, width: int) -> np.ndarray:
    """Row of each piece (none longer than ``width``), placed longest first into the fullest row that holds it."""
    free, rows, out = FreeSpace(width), 0, np.empty(len(lengths), dtype=np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, space = free.take(length) or (rows, width)
        rows += row == rows
        out[piece] = row
        free.put(row, space - length)
    return out


def packed(docs: DataFrame, rank_file: str, width: int = WIDTH, padding: int = PADDING) -> DataFrame:
    """Rows of ``width`` token ids of ``docs`` (doc_id, text).

    ids is filled up with ``padding`` after n_tokens. positions restart at 0 with each piece, and segment_ends has the
    running sum of the pieces' lengths, from 0. doc_ids and doc_starts tell for each piece its document and its place
    among that document's tokens.
    """

    small_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks.value, special_tokens={}).encode_to_numpy
        for number, block in enumerate(blocks(frames, "text", BLOCK_CHARS)):
            yield from pack(number, block, (encode(text).astype(np.int32) for text in block["text"]))

    def pack(number: int, block: pd.DataFrame, encoded: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        pieces = [
            (doc_id, start, ids[start : start + width])
            for doc_id, ids in zip(block["doc_id"], encoded) for start in range(0, len(ids), width)
        ]
        if not pieces:
            return
        row = best_fit(np.array([len(ids) for _, _, ids in pieces]), width)
        order = np.argsort(row, kind="stable")
        out = []
        for members in np.split(order, np.flatnonzero(np.diff(row[order])) + 1):
            parts = [pieces[i] for i in members.tolist()]
            ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)], dtype=np.int32)
            ids, positions = np.full(width, padding, dtype=np.int32), np.zeros(width, dtype=np.int32)
            ids[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
            positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
            out.append((ends[-1], ids, positions, ends, [p[0] for p in parts], [p[1] for p in parts]))
        result = pd.DataFrame(out, columns=["n_tokens", "ids", "positions", "segment_ends", "doc_ids", "doc_starts"])
        result.insert(0, "row_id", (TaskContext.get().partitionId() << 33) + number * (1 << 20) + np.arange(len(out)))
        yield result

    return docs.mapInPandas(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return packed(docs, rank_path())
