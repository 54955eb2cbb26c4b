"""Align the tokens that two tokenizers make of the same texts: a byte-level BPE (A) and a sentencepiece model (B).

Tokens are intervals of bytes. All tokens of both sides are sorted by start, and a group ends where the next start reaches
the running maximum of the ends, which is where both sides end a token. Each A token of a group is linked with each B token of
it. The documents that hold an id pair linked are counted over all documents, so that a pair's count says how well the two
ids stand for each other.

Counts are looked up from stored links. Most links are of few pairs: pairs in many documents are broadcast, as many as
the checked bound for lookups allows, and only links of rarer pairs are shuffled.

Odd rows: a text that is null, empty, or changed by one of the tokenizers has no tokens. Rows without an id and repeated rows
are documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.functions.joins import BROADCAST_MAX_ROWS
from jangbu.llm.batches import small_batches
from jangbu.llm.bpe import WORDS, blocks
from jangbu.sources.sinks import new_run_dir, write_and_reload
from jangbu.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_CHARS = 1 << 18
# Groups with more links than this are linked by their different ids instead of token by token.
WIDE_GROUP = 1 << 12
# Id pairs are kept as one number: A's id times this, plus B's.
PAIR = 1 << 31


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteSide:
    """Encoder of a byte-level BPE given as a tokenizer JSON file, without special tokens.

    Its ids must follow the order of the merges, as they do wherever such a vocabulary was learnt in one go; a merge's
    rank is then its id."""

    def __init__(self, content: bytes):
        file, byte = json.loads(content), printable_bytes()
        special = {t["content"] for t in file["added_tokens"] if t["special"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        merges = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        order = [ranks[bytes(byte[c] for c in a + b)] for a, b in merges]
        if order != sorted(order):
            raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
        self.encoder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(" " + text) for text in texts]


class PieceSide:
    """Encoder of a sentencepiece model, which puts a space before the text itself."""

    def __init__(self, content: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Alignment:
    """The tokens of a block of texts on both sides: ids, group of each token, tokens before each text, and groups."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    a_sizes: np.ndarray  # tokens in each group
    b_sizes: np.ndarray

    @property
    def group_starts(self) -> np.ndarray:
        """Groups before each text, and all of them at the end."""
        groups = np.append(self.a_group, len(self.a_sizes))
        return groups[self.a_starts]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked id pairs as numbers, ordered by text: the text's place, the pair, and how often it is linked there."""
        text_of_group = np.repeat(np.arange(len(self.a_starts) - 1), np.diff(self.group_starts))
        wide = self.a_sizes * self.b_sizes > WIDE_GROUP
        near = ~wide[self.a_group]
        repeat = self.b_sizes[self.a_group[near]]
        first = np.cumsum(self.b_sizes) - self.b_sizes
        place = np.arange(int(repeat.sum())) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        partner = self.b[np.repeat(first[self.a_group[near]], repeat) + place]
        pairs = [np.repeat(self.a[near], repeat) * PAIR + partner]
        texts = [np.repeat(text_of_group[self.a_group[near]], repeat)]
        times = [np.ones(len(partner), np.int64)]
        for group in np.flatnonzero(wide):
            a, n = np.unique(self.a[self.a_group == group], return_counts=True)
            b, m = np.unique(self.b[self.b_group == group], return_counts=True)
            pairs.append((a[:, None] * PAIR + b).ravel())
            times.append((n[:, None] * m).ravel())
            texts.append(np.full(len(a) * len(b), text_of_group[group]))
        text, pair, n = map(np.concatenate, (texts, pairs, times))
        order = np.lexsort((pair, text))
        text, pair, n = text[order], pair[order], n[order]
        first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(text)])
        return text[first], pair[first], np.add.reduceat(n, first) if len(n) else n


def align(a: list[np.ndarray], b: list[np.ndarray], a_bytes: np.ndarray, b_bytes: np.ndarray) -> Alignment:
    """Group the tokens of texts, given their ids on both sides and the number of bytes of each id.

    Both sides cover the same bytes of each text, so the texts can be laid end to end and grouped in one pass."""
    ids = [np.concatenate([np.zeros(0, np.int64), *side]) for side in (a, b)]
    ends = [np.cumsum(size[i]) for size, i in zip((a_bytes, b_bytes), ids)]
    start = np.concatenate([end - size[i] for end, size, i in zip(ends, (a_bytes, b_bytes), ids)])
    order = np.lexsort((start,))
    reach = np.maximum.accumulate(np.concatenate(ends)[order])
    breaks = np.append(False, start[order][1:] >= reach[:-1])[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    a_group, b_group = np.split(group, [len(ids[0])])
    starts = [np.cumsum([0, *map(len, side)]) for side in (a, b)]
    sizes = [np.bincount(g, minlength=int(group.max(initial=-1)) + 1) for g in (a_group, b_group)]
    return Alignment(*ids, a_group, b_group, *starts, *sizes)


_READY: dict[str, tuple[ByteSide, PieceSide]] = {}


def sides_for(byte_file: bytes, piece_file: bytes) -> tuple[ByteSide, PieceSide]:
    """The encoders of two tokenizer files' contents, kept by each Python worker."""
    key = hashlib.sha256(byte_file + piece_file).hexdigest()
    if key not in _READY:
        _READY[key] = ByteSide(byte_file), PieceSide(piece_file)
    return _READY[key]


def with_alignment(
    docs: DataFrame, handle: Callable[[pd.DataFrame, Alignment], pd.DataFrame], schema: str, byte_path: str, piece_path: str, text: str = "text"
) -> DataFrame:
    """Align the tokens of the column ``text`` of ``docs``; ``handle`` makes the result from each block of rows.

    The tokenizer files (a few megabytes, whatever the corpus) are read once where the job is started and sent along."""
    small_batches(docs.sparkSession)
    contents = []
    for path in (byte_path, piece_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(contents)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = sides_for(*files.value)
        a_bytes, b_bytes = (np.array([len(t) for t in side.tokens]) for side in sides)
        for block in blocks(frames, text, BLOCK_CHARS):
            texts = block[text].tolist()
            encoded = [side.encode(texts) for side in sides]
            ids = [[], []]
            for place, whole in enumerate(texts):
                wanted = b" " + whole.encode()
                kept = whole != "" and all(b"".join(map(s.tokens.__getitem__, e[place])) == wanted for s, e in zip(sides, encoded))
                for side, e in zip(ids, encoded):
                    side.append(np.array(e[place] if kept else [], dtype=np.int64))
            yield handle(block, align(*ids, a_bytes, b_bytes))

    return docs.mapInPandas(run, schema)


def token_groups(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligned tokens of each text: the id column, a_ids, b_ids, and the tokens of each side in each group (a_sizes, b_sizes)."""

    def listed(block: pd.DataFrame, found: Alignment) -> pd.DataFrame:
        cut = lambda values, starts: np.split(values, starts[1:-1]) if len(block) else []
        groups = found.group_starts
        return block[[id_column]].assign(
            a_ids=cut(found.a, found.a_starts), b_ids=cut(found.b, found.b_starts),
            a_sizes=cut(found.a_sizes, groups), b_sizes=cut(found.b_sizes, groups),
        )

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    return with_alignment(docs.select(id_column, text), listed, schema, byte_path, piece_path, text)


def rated_links(linked: DataFrame, most: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per row number of ``linked`` (row, pairs, times; a stored table): n_best, the links whose pair is in as many documents as
    any pair of its A id, and count_sum, the documents that hold its pair summed over the links."""
    spark = linked.sparkSession
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = write_and_reload(counts, new_run_dir(spark, "pair_counts"))
    a_id = F.expr(f"pair div {PAIR}")
    # One row for each id of a vocabulary.
    highest = counts.groupBy(a_id.alias("_a")).agg(F.max("documents").alias("_highest"))
    rated = counts.join(F.broadcast(highest), a_id == F.col("_a")).select("pair", "documents", (F.col("documents") == F.col("_highest")).alias("best"))

    # Pairs by powers of two of their documents (64 rows at most): the lowest power from which on all pairs may be broadcast.
    power = F.floor(F.log2("documents")).cast("int")
    sizes = dict(counts.groupBy(power.alias("power")).agg(F.count(F.lit(1))).collect())
    least = max(sizes, default=0) + 1
    while least > 0 and sum(n for p, n in sizes.items() if p >= least - 1) <= most:
        least -= 1
    common, rare = rated.where(F.col("documents") >= 2**least), rated.where(F.col("documents") < 2**least)

    links = linked.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    ]
    out = links.join(F.broadcast(common), "pair").groupBy("row").agg(*sums)
    if least > 0:
        others = links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums)
        out = out.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return out


def group_texts(found: Alignment, names: np.ndarray) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2``. ``names`` holds each id's digits followed by , | and ; in three rows."""
    a_last, b_last = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (found.a_group, found.b_group))
    words = np.empty(len(found.a) + len(found.b), dtype=object)
    words[np.arange(len(found.a)) + (np.cumsum(found.b_sizes) - found.b_sizes)[found.a_group]] = names[a_last.astype(int), found.a]
    words[np.arange(len(found.b)) + np.cumsum(found.a_sizes)[found.b_group]] = names[b_last * 2, found.b]
    listed, starts = words.tolist(), (found.a_starts + found.b_starts).tolist()
    return [b"".join(listed[i:j])[:-1] for i, j in zip(starts, starts[1:])]


def document_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of each document's tokens: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``tokenizers`` is the folder of the tokenizer files, by default that named by TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    names: list[np.ndarray] = []

    def digests(block: pd.DataFrame, found: Alignment) -> pd.DataFrame:
        if not names:
            digits = [str(i) for i in range(1 << 16)]
            names.append(np.array([[f"{d}{mark}".encode() for d in digits] for mark in ",|;"], dtype=object))
        text, pair, times = found.links()
        cuts = np.searchsorted(text, np.arange(1, len(block)))
        groups, sizes = found.group_starts, np.append(0, np.cumsum(found.a_sizes * found.b_sizes))
        return pd.DataFrame({
            "doc_id": block["doc_id"], "n_a": np.diff(found.a_starts), "n_b": np.diff(found.b_starts),
            "n_groups": np.diff(groups), "n_links": np.diff(sizes[groups]),
            "groups_sha256": [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(found, names[0])],
            "pairs": np.split(pair, cuts), "times": np.split(times, cuts),
        })

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = with_alignment(docs, digests, schema, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    stored = write_and_reload(aligned.withColumn("row", F.monotonically_increasing_id()), new_run_dir(spark, "alignment"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return stored.join(rated_links(stored), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )
