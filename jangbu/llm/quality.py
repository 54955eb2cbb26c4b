"""Quality of documents by how well text of known quality helps to compress them.

Two zstandard dictionaries are built from pieces of text labelled good and bad. A document is compressed piece by piece
with either one; the difference of the two sizes, divided by their sum, tells which kind it is like. The same is done
with the outline of the text, in which each run of small letters, capitals or digits is one character, since junk often
shows in how words are set rather than in the words. A logistic curve fitted on other labelled rows turns these
differences, and how far the text can be compressed at all, into the probability that the document is good.

Odd rows: a null text counts as empty. An empty text, and every text when only one label value is known, gets the share
of good rows among the labelled ones (one half without any). Very long texts are compressed whole, in pieces. Repeated
rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.llm.batches import small_batches
from jangbu.llm.labelled import held_out, sample
from jangbu.sources.tables import read_table

PIECE_BYTES = 2048
DICTIONARY_BYTES = 128 * 1024
LEVEL = 3
THRESHOLD = 0.3
SMALL, CAPITALS, DIGITS = (regex.compile(kind) for kind in (r"\p{Ll}+", r"\p{Lu}+", r"\p{N}+"))


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def dictionary(texts: list[str]) -> bytes:
    """Pieces of many texts in turn: the first of each, then the second, up to the dictionary's size."""
    parts = [pieces(t) for t in texts]
    size = max(256, min(PIECE_BYTES, DICTIONARY_BYTES // max(1, len(parts))))
    rows = (p[k][:size] for k in range(max(map(len, parts), default=0)) for p in parts if k < len(p))
    out = bytearray()
    for row in rows:
        if len(out) >= DICTIONARY_BYTES:
            break
        out += row
    return bytes(out[:DICTIONARY_BYTES])


def outline(text: str | None) -> str:
    return DIGITS.sub("0", CAPITALS.sub("A", SMALL.sub("a", text or "")))


class CompressionQuality:
    """Compares the sizes that a text takes with dictionaries of good and bad text.

    ``data``: dictionaries of good and bad text, then those of good and bad outlines. ``weights``: one for each of the
    features, then the offset.
    """

    def __init__(self, data: list[bytes], weights: list[float]):
        self.data, self.weights = data, weights
        self.sizers = []
        for content in data:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.sizers.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))

    def __reduce__(self):
        return CompressionQuality, (self.data, self.weights)

    def features(self, text: str | None) -> list[float]:
        """Of the text, then of its outline: the normalised difference of the sizes (above 0 if good text helps more)
        and the smaller size for each byte. All 0 for an empty text."""
        out = []
        for view, (good, bad) in ((text, self.sizers[:2]), (outline(text), self.sizers[2:])):
            parts = pieces(view)
            a, b = (sum(len(s.compress(p)) for p in parts) for s in (good, bad))
            out += [(b - a) / (a + b), min(a, b) / sum(map(len, parts))] if parts else [0.0, 0.0]
        return out

    def score(self, text: str | None) -> float:
        x = float(np.dot(self.weights, [*self.features(text), 1.0])) if text else self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of the columns of ``x`` and the offset for 0/1 values, by Newton's method with a weak pull to 0."""
    middle, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design, w = np.column_stack([(x - middle) / scale, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    pull = np.append(np.full(x.shape[1], 0.1), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.diag(pull), design.T @ (y - p) - pull * w)
        w += np.clip(step, -2, 2)
    return np.append(w[:-1] / scale, w[-1] - w[:-1] @ (middle / scale))


def log_odds(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def fit(texts: list[str], labels: list[int], good_share: float | None = None) -> CompressionQuality:
    """Dictionaries from every other row, the curve from the rest. ``good_share``: share of good rows where the model is
    used, if the rows given have another one."""
    share = good_share if good_share is not None else float(np.mean(labels)) if labels else 0.5
    if len(set(labels)) < 2:
        return CompressionQuality([b" "] * 4, [0.0] * 4 + [log_odds(share)])
    good, bad = ([t for t, v in zip(texts, labels) if v == value] for value in (1, 0))
    data = [dictionary(some[::2]) for some in (good, bad)]
    data += [dictionary(list(map(outline, some[::2]))) for some in (good, bad)]
    model = CompressionQuality(data, [0.0] * 5)
    rest = [(t, value) for value, some in ((1, good), (0, bad)) for t in some[1::2] or some]
    target = np.array([value for _, value in rest], dtype=float)
    weights = logistic(np.array([model.features(t) for t, _ in rest]), target)
    weights[-1] += log_odds(share) - log_odds(float(target.mean()))
    return CompressionQuality(data, weights.tolist())


def scores(model: CompressionQuality, text: str | Column) -> Column:
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    share = labels.where(~held_out()).where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    model = fit(*sample(docs, labels, "quality"), share)
    small_batches(spark)
    return docs.select("doc_id", held_out().alias("held_out"), scores(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
