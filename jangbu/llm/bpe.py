"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A task takes its documents in blocks. The new words of a block form one long array of tokens, with an inverted
index from merge rank to the places of the pairs that it joins. The ranks are applied in order, each to all its places
in one step; a merge then changes only the pairs with its two neighbours, which are put under their own ranks. Each
word of a document is then looked up. Blocks have a bounded size, so memory doesn't depend on the size of a partition,
and nothing is shuffled: a lost task is simply run again.

Odd rows: a null text is an empty text. An empty text has no tokens. Very long texts are encoded whole. Repeated rows
and rows without an id are encoded like any other.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.llm.batches import small_batches
from jangbu.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank file.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text whose new words are encoded together, and words that a worker keeps before it starts anew.
BLOCK_CHARS = 2_000_000
MOST_WORDS = 500_000
NO_RANK = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes words by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.base = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = rank
        # An open-addressed table of the pairs: a search in a sorted array takes many more steps.
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        self.steps = 1
        left_over = np.fromiter(pairs, dtype=np.int64, count=len(pairs))
        found = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        slot = self._slot(left_over)
        while len(left_over):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = left_over[free]
            placed = self.keys[slot] == left_over
            self.values[slot[placed]] = found[placed]
            left_over, found, slot = left_over[~placed], found[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)
            self.steps += bool(len(left_over))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).view(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair joins to; ``NO_RANK`` where there is none."""
        keys = left.astype(np.int64) * self.base + right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], NO_RANK)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        for _ in range(self.steps):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            at, want = self.keys[slot[open_]], keys[open_]
            hit = at == want
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (at != -1)]
        return out

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each word. Words aren't empty."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ids = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        n = len(ids)
        if not n:
            return ids, lengths
        ends = np.cumsum(lengths)
        # Neighbours of each token; a word's first and last token have none outside it. Place n is a blank.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[ends - lengths] = n
        ids = np.append(ids, np.int32(0))
        rank = np.full(n + 1, NO_RANK, dtype=np.int32)
        inner = np.flatnonzero(after[:n] < n)
        rank[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        alive, fresh = np.ones(n + 1, dtype=bool), np.zeros(n + 1, dtype=bool)

        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def index(at: np.ndarray) -> None:
            """Put the pairs that begin at these places under their ranks."""
            at = at[rank[at] != NO_RANK]
            if len(at) == 0:
                return
            order = np.argsort(rank[at], kind="stable")
            at = at[order]
            under = rank[at]
            cuts = np.flatnonzero(np.diff(under)) + 1
            for r, group in zip(under[np.append(0, cuts)].tolist(), np.split(at, cuts) if len(cuts) else [at]):
                if r in places:
                    places[r].append(group)
                else:
                    places[r] = [group]
                    heapq.heappush(queue, r)

        index(inner)
        while queue:
            r = heapq.heappop(queue)
            groups = places.pop(r)
            at = np.concatenate(groups) if len(groups) > 1 else groups[0]
            at = np.sort(at[alive[at] & (rank[at] == r)])
            if not len(at):
                continue
            at = at[np.append(True, at[1:] != at[:-1])]
            # Of pairs that overlap (as in "aaa"), every second one of a chain is joined, from the left.
            follows = np.append(False, after[at[:-1]] == at[1:])
            if follows.any():
                number = np.arange(len(at))
                start = np.maximum.accumulate(np.where(follows, 0, number))
                at = at[(number - start) % 2 == 0]
            gone = after[at]
            ids[at] = r
            alive[gone] = False
            beyond = after[gone]
            after[at] = beyond
            before[beyond] = at
            left = before[at]
            # Only these pairs are new: each joined token with the next one, and the one before it with the token.
            rank[at] = NO_RANK
            fresh[at] = True
            changed = np.concatenate((at[beyond < n], left[(left < n) & ~fresh[left]]))
            fresh[at] = False
            rank[changed] = self.pair_ranks(ids[changed], ids[after[changed]])
            index(changed)
        kept = alive[:n]
        return ids[:n][kept], np.add.reduceat(kept, ends - lengths).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_READY: dict[str, MergeReplay] = {}


def replay_for(rank_lines: bytes) -> MergeReplay:
    """The encoder of a rank file's content, kept by each Python worker."""
    key = hashlib.sha256(rank_lines).hexdigest()
    if key not in _READY:
        _READY[key] = MergeReplay({base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines()) if a})
    return _READY[key]


def blocks(frames: Iterator[pd.DataFrame], text: str, size: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in blocks of about ``size`` characters; a longer text is a block of its own."""
    held, chars = [], 0
    for frame in frames:
        frame = frame.assign(**{text: frame[text].fillna("")})
        lengths = frame[text].str.len().to_numpy()
        start = 0
        for i, length in enumerate(lengths.tolist()):
            chars += length
            if chars >= size:
                yield pd.concat([*held, frame.iloc[start : i + 1]], ignore_index=True)
                held, chars, start = [], 0, i + 1
        if start < len(frame):
            held.append(frame.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


class Numbers(dict):
    """Numbers its keys from 0 as they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts and keeps the ids of the words met so far for the next ones."""

    def __init__(self, replay: MergeReplay):
        self.replay, self.split = replay, regex.compile(WORDS).findall
        self.forget()

    def forget(self) -> None:
        self.number, self.ids, self.counts = Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; the new words of all texts are encoded together."""
        if len(self.number) > MOST_WORDS:
            self.forget()
        rows = [np.fromiter(map(self.number.__getitem__, self.split(text)), dtype=np.int32) for text in texts]
        new = [word.encode() for word in itertools.islice(self.number, len(self.counts), None)]
        ids, counts = self.replay.encode(new)
        self.ids = ids = np.concatenate((self.ids, ids))
        self.counts = counts = np.concatenate((self.counts, counts.astype(np.int32)))
        starts = np.cumsum(counts) - counts
        for row in rows:
            n = counts[row]
            # Place of each id: its word's start, plus its place in the word.
            yield ids[np.repeat(starts[row] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]


def with_tokens(
    docs: DataFrame, handle: Callable[[pd.DataFrame, Iterator[np.ndarray], MergeReplay], Iterator[pd.DataFrame]],
    schema: str, rank_file: str, text: str = "text",
) -> DataFrame:
    """Encode the column ``text`` of ``docs``; ``handle`` makes the result from each block and its token ids.

    The rank file (about a megabyte, whatever the corpus) is read once where the job is started and sent along.
    """
    small_batches(docs.sparkSession)
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(replay_for(ranks.value))
        for block in blocks(frames, text):
            yield from handle(block, encoder.encode(block[text].tolist()), encoder.replay)

    return docs.mapInPandas(run, schema)


def id_list(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document: doc_id, n_tokens, digest of the ids, digest of the decoded bytes."""

    def digests(block: pd.DataFrame, encoded: Iterator[np.ndarray], replay: MergeReplay) -> Iterator[pd.DataFrame]:
        names = np.array([str(i) for i in range(replay.base)], dtype=object)
        rows = []
        for doc_id, ids in zip(block["doc_id"], encoded):
            listed = ",".join(names[ids].tolist()).encode()
            rows.append((doc_id, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(replay.decode(ids)).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_tokens(docs, digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", rank_path())
