"""Near copies among embeddings, found by counting collisions of one-dimensional projections.

Vectors of length one are projected on many random directions. Two vectors at the smallest cosine that counts as a link
differ on a direction by a normal amount of known spread, so the share of directions on which one lies in a window
around the other is known too. Pairs that collide on enough directions for a recall of over 0.9999 are checked by their
cosine.

The first projections also sort the vectors into cells, so that only near ones are compared. A vector is sent to each
cell that its half window touches, and a pair counts in the cell of its midpoint only, so it is found once. Cells with
many vectors are compared in pairs of blocks. Equal vectors are compared with others once, whatever their number.

Odd rows: vectors that are null, all zero, or hold null or non-finite numbers, and those without a label or an id, have
no links. Rows that repeat an id count as vectors of their own. Vectors of different length have no links. An empty table
gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.functions.joins import materialized
from jangbu.llm.links import compare_blocks, connected
from jangbu.sources.tables import read_table

COSINE = 0.98
DIRECTIONS = 16
# A window of two standard deviations holds 95 % of the linked pairs on a direction; fewer than 10 hits in 16 are a
# matter of one pair in 100,000.
WINDOW = 2.0
LEAST_HITS = 10
SORTED = 3
# Window of the directions that sort into cells (in standard deviations), and width of a cell in such windows.
CELL_WINDOW = 4.5
CELL_WIDTH = 1.5
SEED = 5
BLOCK_ROWS = 1000


def directions(length: int) -> np.ndarray:
    return np.random.default_rng([SEED, length]).standard_normal((length, DIRECTIONS))


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length one in double precision; None where it can't be linked."""
    if vector is None:
        return None
    v = np.array(vector, dtype=np.float64)
    top = np.abs(v).max() if len(v) else 0.0
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top  # no overflow in the squares
    return v / np.sqrt(v @ v)


def with_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) with n_links, the number of others that each is linked with, and
    component_id, the lowest vec_id that it can reach over links."""
    spread = np.sqrt(2 - 2 * cosine)
    half = CELL_WINDOW * spread / 2 * (1 + 1e-9)
    width = CELL_WIDTH * CELL_WINDOW * spread

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for weight, node, label, vector in zip(frame["weight"], frame["node"], frame["label"], frame["embedding"]):
                v = unit(vector)
                if v is None:
                    continue
                at = v @ directions_of(len(v))
                reach = [range(int(np.floor((x - half) / width)), int(np.floor((x + half) / width)) + 1) for x in at[:SORTED]]
                rows.append((node, weight, f"{label},{len(v)}", v, at, [",".join(map(str, cell)) for cell in itertools.product(*reach)]))
            yield pd.DataFrame(rows, columns=["node", "weight", "kind", "v", "at", "cells"])

    known: dict[int, np.ndarray] = {}

    def directions_of(length: int) -> np.ndarray:
        if length not in known:
            known[length] = directions(length)
        return known[length]

    def near(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        at, other = np.stack(a["at"].to_numpy()), np.stack(b["at"].to_numpy())
        cell = [int(x) for x in a["key"].iloc[0].split(";")[1].split(",")]
        here = np.ones((len(a), len(b)), dtype=bool)
        for x, y, c in zip(at.T[:SORTED], other.T, cell):
            here &= np.floor((x[:, None] + y[None, :]) / 2 / width) == c
        hits = np.zeros(here.shape, dtype=np.uint8)
        for x, y in zip(at.T, other.T):
            hits += np.abs(x[:, None] - y[None, :]) <= WINDOW * spread
        here &= hits >= LEAST_HITS
        if here.any():
            here &= np.stack(a["v"].to_numpy()) @ np.stack(b["v"].to_numpy()).T >= cosine
        return here

    usable = F.expr(
        "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )
    # Equal vectors of a label are known by two hashes of 64 bits, so that finding them again moves few bytes.
    same = {"_label": F.when(usable, F.col("label")), "_one": F.xxhash64("embedding"), "_two": F.xxhash64(F.lit(SEED), "embedding")}
    copies = [F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")]
    different = vectors.where(usable & F.col("label").isNotNull()).groupBy("label", "embedding").agg(*copies)
    placed = different.mapInPandas(place, "node long, weight long, kind string, v array<double>, at array<double>, cells array<string>")
    keyed = placed.select("node", "weight", "v", "at", "kind", F.explode("cells").alias("_cell")).select(
        "node", "weight", "v", "at", F.concat_ws(";", "kind", "_cell").alias("key")
    )
    found = materialized(compare_blocks(keyed, "key", near, size=BLOCK_ROWS, weight="weight"))
    counts = found.groupBy("node").agg(F.sum("links").alias("_links"))
    components = connected(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    groups = (
        vectors.select("vec_id", *(c.alias(k) for k, c in same.items())).where("_label is not null").groupBy(*same).agg(*copies)
        .join(counts, "node", "left").join(components, "node", "left")
        .select(*same, (F.coalesce("_links", F.lit(0)) + F.col("weight") - 1).alias("_n"), F.coalesce("component", "node").alias("_lowest"))
    )
    return vectors.withColumns(same).join(groups, list(same), "left").select(
        *vectors.columns, F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("_lowest", "vec_id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding to others of its label: vec_id, n_links, component_id, kept (one of each group)."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    return with_links(vectors).select("vec_id", "n_links", "component_id", (F.col("component_id") == F.col("vec_id")).alias("kept"))
