"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rows for each label value, and most characters of a text, that a fit uses.
ROWS_PER_CLASS = 2000
MOST_CHARS = 20_000


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold of documents that no fit sees: crc32 of the id as text divides by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = ROWS_PER_CLASS, most_chars: int = MOST_CHARS
) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of up to ``rows`` documents of each label value outside the held-out fold.

    The rows with the lowest hash of their id are taken, so the sample doesn't depend on the order of the tables.
    Longer texts than ``most_chars``, texts that are null and labels other than 0 and 1 are left out.
    """
    known = labels.where(~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    some = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for v in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))  # 2 * rows ids
    found = docs.select("doc_id", "text").where(F.char_length("text") <= most_chars).join(chosen, "doc_id")
    pairs = sorted((r["doc_id"], r["label"], r["text"]) for r in found.collect())
    return [text for _, _, text in pairs], [value for _, value, _ in pairs]
