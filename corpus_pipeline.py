"""Prepare a document table for training: drop toxic documents, near copies and repeated passages, mix the sources to
their target weights and encode the texts.

Each stage takes all that the one before it kept, is written as Parquet to the session's shared storage and read again,
so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.llm import bpe, mixing, passages, simhash, toxicity
from jangbu.sources.sinks import new_run_dir, write_and_reload
from jangbu.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, scores below its threshold."""
    net = toxicity.trained(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.scores(net, "text", spark) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that an earlier place has already."""
    return passages.without_passages(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text: doc_id, source, n_tokens, ids."""

    def listed(block: pd.DataFrame, encoded: Iterator[np.ndarray], replay: bpe.MergeReplay) -> Iterator[pd.DataFrame]:
        ids = list(encoded)
        yield block[["doc_id", "source"]].assign(n_tokens=[len(i) for i in ids], ids=ids)

    schema = "doc_id long, source string, n_tokens long, ids array<int>"
    return bpe.with_tokens(docs.select("doc_id", "source", "text"), listed, schema, bpe.rank_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
