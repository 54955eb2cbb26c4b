"""Draw the documents that are most like a target text collection, by importance resampling over hashed n-grams.

Runs of one and two words are counted in buckets, over all documents and over all target texts. The logarithm of the two
shares is the gain of a bucket, and a document's weight is the mean gain of its runs. Adding noise of the Gumbel
distribution, fixed by the document's id, and taking the highest scores draws documents in proportion to their weight
without replacement, so a rerun draws the same ones.

Each block of text interns its runs in an open-addressed table of numpy arrays. A run's XXH64 gives its first slot; a slot
counts as the run's own only if the hash and the bytes are equal, else the next one is tried. So each different run is put into
its bucket once, and its occurrences look up the gain by their slot.

Odd rows: texts that are null or without a word have no runs and weight 0, and aren't drawn. Documents without an id are drawn
by their text. Repeated rows are separate rows, next to each other in rank. Without any target text every gain comes from the
documents alone. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jangbu.functions.joins import join_small, materialized
from jangbu.llm.batches import small_batches
from jangbu.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Bytes of text whose runs are interned together.
BLOCK_BYTES = 1 << 20

# Words are made of 0-9, a-z and all characters beyond ASCII; A-Z count as a-z, everything else parts words.
SPELLING = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


class Runs:
    """Different runs of a block in an open-addressed table, and the slot of each occurrence."""

    def __init__(self, runs: list[bytes]):
        texts = np.empty(len(runs), dtype=object)
        texts[:] = runs
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs), dtype=np.uint64, count=len(runs))
        size = 1 << max(4, (2 * len(runs)).bit_length())
        keys, held = np.zeros(size, np.uint64), np.full(size, None, dtype=object)
        owner = np.full(size, -1)
        self.slots = (hashes & np.uint64(size - 1)).astype(np.int64)
        open_ = np.arange(len(runs))
        while len(open_):
            at = self.slots[open_]
            free = owner[at] < 0
            owner[at[free]] = open_[free]  # of several, the last one stays
            new = open_[owner[at] == open_]
            keys[self.slots[new]], held[self.slots[new]] = hashes[new], texts[new]
            same = keys[at] == hashes[open_]
            same[same] = held[at[same]] == texts[open_[same]]
            open_ = open_[~same]
            self.slots[open_] = (self.slots[open_] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        used = np.flatnonzero(owner >= 0)
        self.buckets = np.zeros(size, np.int64)
        self.buckets[used] = np.fromiter(map(zlib.crc32, held[used].tolist()), dtype=np.int64, count=len(used)) % BUCKETS


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """Runs of one and two words of ``text``, for long ones in pieces of about a block."""
    data = (text or "").encode().translate(SPELLING)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        row = before + words
        yield words + [a + b" " + b for a, b in zip(row, row[1:])]
        start, before = end, row[-1:]


def blocks(texts: pd.Series) -> Iterator[tuple[Runs, np.ndarray, np.ndarray]]:
    """Interned runs of the texts, with the places of the texts in each block and the number of runs of each."""
    held, at, sizes, total = [], [], [], 0
    for place, text in enumerate(texts):
        for runs in pieces(text):
            if runs:
                held += runs
                at.append(place)
                sizes.append(len(runs))
                total += sum(map(len, runs))
            if total >= 4 * BLOCK_BYTES:
                yield Runs(held), np.array(at), np.array(sizes)
                held, at, sizes, total = [], [], [], 0
    if held:
        yield Runs(held), np.array(at), np.array(sizes)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Runs of all ``texts`` in each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            for runs, _, _ in blocks(frame[text]):
                np.add.at(counts, runs.buckets, runs.counts)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "runs": counts})[counts > 0]

    small_batches(texts.sparkSession)
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, runs in texts.select(text).mapInPandas(count, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        counts[bucket] = runs
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target to that in the documents, with one added to each count."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    shares = (((t + 1.0) * all_documents) / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(share)) for share in shares], dtype=np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, keep: list[str], id_column: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """Each document's columns ``keep`` as the struct row, its id, n_features (runs), weight and score."""

    @F.pandas_udf("n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for runs, at, sizes in blocks(texts):
                found = gains[runs.buckets][runs.slots]
                np.add.at(n, at, sizes)
                np.add.at(total, at, np.add.reduceat(found, np.cumsum(sizes) - sizes))
            yield pd.DataFrame({"n_features": n, "weight": total // np.maximum(n, 1)})

    small_batches(docs.sparkSession)
    key = F.coalesce(F.col(id_column).cast("string"), F.concat(F.lit("text:"), F.coalesce(text, F.lit(""))))
    rows = docs.select(F.struct(*keep).alias("row"), F.col(id_column).alias("id"), noise(key, seed).alias("noise"), weigh(text).alias("w"))
    return rows.select("row", "id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score"))


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a number of the Gumbel distribution, fixed by ``key`` and ``seed``."""
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((bits + 0.5) / F.lit(4294967296.0)))).cast("long")


def ranked(rows: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``rows`` (from ``weighed``) with rank: 1, 2, 3... for the ``percent`` of the documents of ``least_words`` words or more
    with the highest scores, ties to the smaller id; null for all others.

    Scores are whole numbers of a narrow range, so the rows above each score come from one small table of counts, and only
    rows of equal score are sorted together.
    """
    rows = materialized(rows.withColumn("_able", F.col("n_features") >= 2 * least_words - 1))
    counts = rows.where("_able").groupBy("score").agg(F.count(F.lit(1)).alias("_rows"))
    above = F.sum("_rows").over(Window.orderBy(F.desc("score"))) - F.col("_rows")
    drawn = F.expr(f"sum(_rows) over () * {percent} div 100")
    places = counts.select(F.col("score").alias("_score"), above.alias("_above"), drawn.alias("_drawn")).where("_above < _drawn")
    placed = join_small(rows, places, F.expr("_able and score = _score"), "left")
    rank = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    high = placed.where("_above is not null").withColumn("rank", rank)
    low = placed.where("_above is null").withColumn("rank", F.lit(None).cast("long"))
    out = high.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank"))).unionByName(low)
    return out.drop("_able", "_score", "_above", "_drawn")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents drawn for being like the texts of ``target``, with their own columns."""
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target))
    return ranked(weighed(docs, gains, docs.columns, id_column, text), percent).where("rank is not null").select("row.*")


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draw of documents like the benchmark's texts: doc_id, n_features, weight, score, rank (null: not drawn)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, tables_dir, "benchmark")))
    return ranked(weighed(docs, gains, ["doc_id"])).select("row.doc_id", "n_features", "weight", "score", "rank")
