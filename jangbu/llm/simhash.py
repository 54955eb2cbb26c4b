"""Near copies of documents by SimHash fingerprints of 64 bits that differ in three bits or fewer.

A bit of a fingerprint is set if it is set in over half the hashes of the text's shingles. To find close fingerprints
without comparing all, each gets keys such that close ones share at least one:

- Of four segments of 16 bits, at most three can have an error, so at least one is equal.
- The other 48 bits have at most three errors, so of two stretches of 23 bits in them one has at most one.
- The binary Golay code splits all words of 23 bits among 4096 codewords. Two words that differ in one bit have
  different parity; the odd one gets the codewords of all words next to it, the even one just its own, so they meet.

A key is an equal segment with a codeword of one stretch. Rows that share a key are compared bit by bit.

Odd rows: a text without words (or null) has fingerprint 0 and is linked like any other. A text with fewer words than a
shingle has one shingle, all its words. Rows without an id get the group of their fingerprint but name none. Rows that
repeat an id are one document. An empty table gives an empty result.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.functions.joins import materialized
from jangbu.llm.batches import small_batches
from jangbu.llm.links import compare_blocks, connected
from jangbu.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text (A-Z lower-cased) over the XXH64 hashes of its shingles, repeats included."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts, last = (ends - lengths).tolist(), ends[min(words, len(parts)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # the bits of a long text take eight times its hashes
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column _fingerprint (long)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    small_batches(docs.sparkSession)
    return docs.withColumn("_fingerprint", of(F.encode(F.coalesce(text, F.lit("")), "UTF-8")))


def _remainders() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each word of 12 bits by the generator (low and high half of 23), as two tables."""
    words = np.arange(1 << 12, dtype=np.int64)
    low, high = words.copy(), words << 12
    for table in (low, high):
        for bit in range(23, 10, -1):
            table ^= np.where(table >> bit & 1, GENERATOR << (bit - 11), 0)
    return low, high


LOW, HIGH = _remainders()
# The one error of three bits or fewer that belongs to each remainder.
ERRORS = np.zeros(1 << 11, dtype=np.int64)
for _n in range(1, 4):
    for _bits in itertools.combinations(range(23), _n):
        _error = sum(1 << b for b in _bits)
        ERRORS[LOW[_error & 0xFFF] ^ HIGH[_error >> 12]] = _error


def codeword(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the codeword nearest to each word of 23 bits."""
    return (words ^ ERRORS[LOW[words & 0xFFF] ^ HIGH[words >> 12]]) >> 11


def search_keys(marks: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; those of any two that differ in three bits or fewer have one in common."""
    marks = marks.view(np.uint64)
    columns = []
    for segment in range(4):
        equal = (marks >> np.uint64(16 * segment) & np.uint64(0xFFFF)).astype(np.int64)
        low = marks & np.uint64((1 << 16 * segment) - 1)
        rest = (marks >> np.uint64(16 * segment) >> np.uint64(16) << np.uint64(16 * segment) | low).astype(np.int64)
        for part in range(2):
            word = rest >> (24 * part) & 0x7FFFFF
            odd = np.bitwise_count(word) % 2 == 1
            near = [codeword(word)] + [np.where(odd, codeword(word ^ 1 << bit), -1) for bit in range(23)]
            columns += [np.where(n < 0, -1, ((2 * segment + part) << 16 | equal) << 12 | n) for n in near]
    table = np.sort(np.stack(columns, axis=1), axis=1)
    keep = table >= 0
    keep[:, 1:] &= table[:, 1:] != table[:, :-1]
    return [row[k] for row, k in zip(table, keep)]


def groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of fingerprints (``marked`` has doc_id and _fingerprint): _fingerprint and component_id, the smallest
    doc_id that can be reached over links. Each different fingerprint is looked at once, however many copies it has."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the search keys find fingerprints that differ in up to {MAX_BITS} bits")

    @F.pandas_udf("array<long>")
    def keys(marks: pd.Series) -> pd.Series:
        return pd.Series(search_keys(marks.to_numpy()))

    def near(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        x, y = (f["_fingerprint"].to_numpy().view(np.uint64) for f in (a, b))
        return np.bitwise_count(x[:, None] ^ y[None, :]) <= max_bits

    each = materialized(marked.groupBy("_fingerprint").agg(F.min("doc_id").alias("node")))
    keyed = each.where("node is not null").select("node", "_fingerprint", F.explode(keys("_fingerprint")).alias("key"))
    found = compare_blocks(keyed, "key", near)
    components = connected(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    return each.join(components, "node", "left").select("_fingerprint", F.coalesce("component", "node").alias("component_id"))


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` (doc_id and text among others) with just the document of the smallest id from each group."""
    marked = materialized(fingerprints(docs, words=words).select("doc_id", "_fingerprint"))
    member = marked.join(groups(marked, max_bits), "_fingerprint")
    dropped = member.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of each document: doc_id, fingerprint (hexadecimal), component_id."""
    docs = read_table(spark, tables_dir, "documents")
    marked = materialized(fingerprints(docs).select("doc_id", "_fingerprint"))
    return marked.join(groups(marked), "_fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
