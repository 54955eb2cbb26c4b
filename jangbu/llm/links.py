"""Links between rows that share a key, and the groups that links form.

Rows that share a key are compared in blocks of bounded size: a key with many rows is split, and each pair of its
blocks is a group of its own, so a hot key is spread over many tasks without leaving out a comparison. A block reports
for each linked row the lowest row that it is connected with, not every link, so the output grows with the rows and
not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1500


def block_pairs(rows: DataFrame, key: str, node: str, size: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` whose ``key`` occurs more than once, copied to each pair of blocks of their key.

    Adds _pair, which names the pair of blocks, and _side: rows with side 0 are compared with those of side 1, or with
    each other where the pair has just one side.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").withColumnRenamed(key, "_key")
    blocks = F.ceil(F.col("_n") / size)
    own = F.pmod(F.xxhash64(F.lit(1), node), blocks)
    placed = rows.join(counts, F.col(key) == F.col("_key")).withColumn("_blocks", blocks).withColumn("_own", own)
    other = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    pair = F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other")
    return other.withColumn("_pair", pair).withColumn("_side", (F.col("_own") > F.col("_other")).cast("int")).drop(
        "_key", "_n", "_blocks", "_own", "_other"
    )


def in_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of sorted frames, each whole, also where one reaches over several frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        changed = np.zeros(len(frame), dtype=bool)
        for k in keys:
            values = frame[k].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= bool(held) and held[-1][k].iloc[-1] != values[0]
        cuts = np.flatnonzero(changed).tolist()
        start = 0
        for cut in cuts:
            part = frame.iloc[start:cut]
            if held:
                part = pd.concat([*held, part]) if len(part) else pd.concat(held) if len(held) > 1 else held[0]
                held = []
            yield part
            start = cut
        held.append(frame.iloc[start:])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def lowest_connected(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the lowest of ``nodes`` that it is connected with (itself included)."""
    label = nodes.copy()
    linked = near | np.eye(len(nodes), dtype=bool)
    while True:
        lower = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def compare_blocks(
    rows: DataFrame, key: str, near: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray], node: str = "node", size: int = BLOCK_ROWS,
    weight: str | None = None,
) -> DataFrame:
    """Compare all rows that share ``key``: one row for each linked node and block pair, with columns node, lowest
    (node that it is connected with there) and links (number of rows it is linked with there, each
    counted ``weight`` times).

    ``near`` gets two frames and returns the boolean matrix of their links.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[pd.DataFrame] = []
        for group in in_groups(frames, [key, "_pair"]):
            if len(group) < 2:
                continue
            side = group["_side"].to_numpy() == 1
            nodes = group[node].to_numpy()
            links = near(group, group)
            if side.any():
                links &= side[:, None] != side[None, :]
            np.fill_diagonal(links, False)
            count = links @ group[weight].to_numpy() if weight else links.sum(axis=1)
            at = np.flatnonzero(count)
            if len(at):
                lowest = lowest_connected(links[np.ix_(at, at)], nodes[at])
                found.append(pd.DataFrame({"node": nodes[at], "lowest": lowest, "links": count[at]}))
            if len(found) >= 1000:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    grouped = block_pairs(rows, key, node, size).repartition(key, "_pair").sortWithinPartitions(key, "_pair")
    return grouped.mapInPandas(run, "node long, lowest long, links long")


def connected(edges: DataFrame) -> DataFrame:
    """Groups of the nodes of ``edges`` (columns a, b): node and component, the lowest node it can reach.

    Every node is hung under the lowest of its neighbours, first for its higher neighbours and then for its lower ones,
    until each group is a star around its lowest node. Each round is written to the shared checkpoint folder, so a lost
    executor costs one round at most.
    """

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("_low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("_low"))
        pairs = F.array(F.struct("a", F.col("_low").alias("b")), F.struct(F.col("b").alias("a"), F.col("_low").alias("b")))
        edges = edges.join(lowest, "a").select(F.inline(pairs)).where("a <> b").distinct().checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
