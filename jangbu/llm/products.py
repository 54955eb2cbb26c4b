"""Exact search for the vectors with the largest inner products with given query vectors.

Components are counted in whole steps, rounded down, so scores are whole numbers and ties are exact.

Candidates are sorted by length, longest first, and cut into slices, each searched by one task. No product is larger than
the product of the lengths, so a query whose k-th best score is already above that goes to no later slice, and within a
slice it stops at the first vectors too short for it. Before that the longest vectors of all give each query its first
k-th score. They also give a rotation (their right singular vectors) that puts most of a product into few components: the
partial sum over these, plus the product of the lengths of the rest, bounds the whole product, and only pairs whose bound
reaches the k-th score are multiplied out. The bounds decide how much is computed, never what is found.

Odd rows: vectors that are null, hold null or non-finite components, or have no id take no part. Shorter vectors count as
ending in zeros. Each row that repeats an id is a candidate of its own, but an id is asked once, with its least vector. Scores
beyond the range of a long end there. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jangbu.functions.joins import materialized
from jangbu.sources.tables import read_table

STEPS = 256  # whole steps in 1.0
# Numbers in the vectors of a slice (65,536 vectors of 64 components), and vectors compared at once.
SLICE_NUMBERS = 1 << 22
CHUNK = 2048
QUERIES_AT_ONCE = 1024
LONGEST = 8192
# Share of the longest vectors' squares that the first rotated components hold.
HEAD_SHARE = 0.8
EXACT = float(2**53)


def in_steps(vector: str | Column, steps: int) -> Column:
    """The vector's components as whole numbers of steps; null if one is missing or isn't finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    numbers = F.transform(vector, lambda x: x.cast("double") * F.lit(float(steps)))
    # Doubles from 2^53 on are whole anyway.
    whole = F.transform(numbers, lambda x: F.when(F.abs(x) < F.lit(EXACT), F.floor(x).cast("double")).otherwise(x))
    return F.when(F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), whole)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row of ``width`` numbers for each vector. No candidate is longer, so what a query has beyond that meets only zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with the same row of ``b``, as long."""
    sums = np.einsum("ij,ij->i", a, b)
    if np.einsum("ij,ij->i", np.abs(a), np.abs(b)).max(initial=0) < EXACT:
        return sums.astype(np.int64)
    whole = (sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a.tolist(), b.tolist()))
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in whole], dtype=np.int64)


class Rotation:
    """Splits vectors into the first rotated components, and the length of the rest as one more."""

    def __init__(self, longest: np.ndarray):
        _, sizes, turn = np.linalg.svd(longest / max(np.abs(longest).max(initial=0), 1.0), full_matrices=False)
        held = np.cumsum(sizes**2)
        self.head = turn[: int(np.searchsorted(held, HEAD_SHARE * held[-1])) + 1].T if len(held) else turn.T

    def split(self, vectors: np.ndarray) -> np.ndarray:
        first = vectors @ self.head
        rest = np.einsum("ij,ij->i", vectors, vectors) - np.einsum("ij,ij->i", first, first)
        return np.column_stack((first, np.sqrt(np.maximum(rest, 0))))


class Slice:
    """Candidates of one slice, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation):
        self.ids, self.vectors, self.rotation = ids, vectors, rotation
        self.lengths, self.parts = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), rotation.split(vectors)

    def best(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query place, candidate id and score of the ``k`` best candidates of each query that reach its ``least``."""
        lengths, parts = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), self.rotation.split(vectors)
        least = least.copy()
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        for start in range(0, len(self.ids), CHUNK):
            part = slice(start, start + CHUNK)
            # Scores are whole, and bounds are off by far less than a step or a billionth.
            reach = lengths * self.lengths[start] * (1 + 1e-9) + 0.5
            alive = np.flatnonzero(reach >= least)
            if not len(alive):
                break
            slack = (reach - lengths * self.lengths[start])[alive, None]
            asks, hits = np.nonzero(parts[alive] @ self.parts[part].T + slack >= least[alive, None])
            asks, hits = alive[asks], hits + start
            other = ids[asks] != self.ids[hits]
            asks, hits = asks[other], hits[other]
            scores = np.concatenate([
                products(vectors[asks[i : i + CHUNK * 64]], self.vectors[hits[i : i + CHUNK * 64]]) for i in range(0, len(asks) + 1, CHUNK * 64)
            ])
            asks, hits, scores = (np.concatenate(x) for x in zip(found, (asks, self.ids[hits], scores)))
            order = np.lexsort((hits, ~scores, asks))  # ~x falls as x rises, and can't overflow
            asks, hits, scores = asks[order], hits[order], scores[order]
            place = np.arange(len(asks)) - np.searchsorted(asks, asks)
            found = tuple(x[place < k] for x in (asks, hits, scores))
            full = place == k - 1
            least[asks[full]] = np.maximum(least[asks[full]], scores[full])
        return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, steps: int = STEPS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each row of ``queries`` but those with its own
    id (both: vec_id, embedding): query_id, rank (from 1, ties to the smaller vec_id), vec_id, score."""
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where("vec_id is not null").select(F.col("vec_id").cast("long"), in_steps("embedding", steps).alias("v")).where("v is not null")

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    candidates = usable(vectors).withColumn("length", length)
    count, width = candidates.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = width or 0
    slices = max(spark.sparkContext.defaultParallelism, -(-count * width // SLICE_NUMBERS))
    # Ids spread vectors of one length over several slices.
    sorted_by_length = candidates.repartitionByRange(slices, F.desc("length"), "vec_id").withColumn("slice", F.spark_partition_id())
    stored = materialized(sorted_by_length)
    # One number for each slice, and a fixed number of vectors.
    highest = dict(stored.groupBy("slice").agg(F.max("length")).collect())
    tops = np.array([highest.get(number, 0.0) for number in range(max(highest, default=-1) + 1)])
    tops = np.maximum.accumulate(tops[::-1])[::-1]
    longest = stored.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "v").toPandas()
    lead = spark.sparkContext.broadcast((longest["vec_id"].to_numpy(np.int64), matrix(longest["v"], width)))

    def first_scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, leading = lead.value
        for whole in frames:
            for start in range(0, len(whole), QUERIES_AT_ONCE):
                frame = whole.iloc[start : start + QUERIES_AT_ONCE]
                asked = matrix(frame["v"], width)
                scores = asked @ leading.T
                scores[frame["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(frame), -np.inf)
                reach = np.sqrt(np.einsum("ij,ij->i", asked, asked))
                # Rounding of large scores must not lift the least one above the truth.
                least = np.where(np.isfinite(least), least - 1e-9 * reach * tops.max(initial=0), -np.inf)
                last = (reach[:, None] * tops * (1 + 1e-9) + 0.5 >= least[:, None]).sum(axis=1) - 1
                yield frame.assign(least=least, last=last.astype(np.int32))

    once = usable(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    asked = materialized(once.mapInPandas(first_scores, "vec_id long, v array<double>, least double, last int"))
    sent = asked.where("last >= 0").select(
        F.explode(F.sequence(F.lit(0), "last")).alias("slice"), "vec_id", "v", F.lit(0.0).alias("length"), "least", F.lit(True).alias("asks")
    )
    both = stored.select("slice", "vec_id", "v", "length", F.lit(0.0).alias("least"), F.lit(False).alias("asks")).unionByName(sent)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rotation = Rotation(lead.value[1])
        number, held, ready = None, [], None
        for whole in frames:
            for at, frame in whole.groupby("slice"):
                if at != number:
                    number, held, ready = at, [], None
                held.append(frame[~frame["asks"]])
                asks = frame[frame["asks"]]
                if len(asks) and ready is None:
                    rows = pd.concat(held)
                    ready, held = Slice(rows["vec_id"].to_numpy(), matrix(rows["v"], width), rotation), []
                for start in range(0, len(asks), QUERIES_AT_ONCE):
                    part = asks.iloc[start : start + QUERIES_AT_ONCE]
                    ids = part["vec_id"].to_numpy()
                    query, hit, score = ready.best(ids, matrix(part["v"], width), part["least"].to_numpy(), k)
                    yield pd.DataFrame({"query_id": ids[query], "vec_id": hit, "score": score})

    # The candidates of a slice come before its queries, so a task holds one slice and lets the queries pass.
    by_slice = both.repartitionByRange(slices, "slice").sortWithinPartitions("slice", "asks", F.desc("length"))
    found = by_slice.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def strongest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th embedding, the five others with the largest inner products: query_id, rank, vec_id, score."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
