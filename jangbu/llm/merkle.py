"""Document fingerprints from a Merkle tree over sections and paragraphs.

Sections are parts between empty lines, paragraphs are lines. A section's hash covers the hashes of its paragraphs and
the root covers those of the sections, so equal roots mean equal texts and differing branches show where a text was
edited. Beside the root, a fingerprint holds the smallest hashes of the pieces of three words of all paragraphs;
comparing those of two fingerprints estimates the share of pieces that both texts have. A piece begins at every word, so
an added or removed word changes only the pieces around it.

Odd rows: a null text counts as empty. An empty text is like another empty text only. Rows that repeat an id follow
each other in any order. Rows without an id are a sequence of their own, whose last one has an empty next document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jangbu.functions.joins import join_small
from jangbu.sources.tables import read_table

SPACE = r"[\x20\x09\x0B-\x0D]+"
PIECE_WORDS = 3
KEPT_HASHES = 64
# Ids that are next to each other are handled together, so many at a time.
RUN = 1024


def _joined_hash(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def branches(text: str | Column) -> Column:
    """The tree of a text: an array of sections, each with its hash and the hashes of its paragraphs."""
    paragraphs = lambda section: F.transform(F.split(section, "\n", -1), lambda line: F.sha2(line, 256))
    nodes = F.transform(F.split(text, "\n\n", -1), paragraphs)
    return F.transform(nodes, lambda node: F.struct(_joined_hash(node).alias("hash"), node.alias("paragraphs")))


def root(tree: Column) -> Column:
    return _joined_hash(F.transform(tree, lambda section: section["hash"]))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Places (section, paragraph, from 0) at which two trees differ; only differing sections are looked into."""
    sections = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
    differing = F.filter(sections, lambda i: ~F.get(a, i)["hash"].eqNullSafe(F.get(b, i)["hash"]))

    def inside(i: Column) -> Column:
        p, q = (F.coalesce(F.get(x, i)["paragraphs"], F.array().cast("array<string>")) for x in (a, b))
        lines = F.sequence(F.lit(0), F.greatest(F.size(p), F.size(q)) - 1)
        changed = F.filter(lines, lambda j: ~F.get(p, j).eqNullSafe(F.get(q, j)))
        return F.transform(changed, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(differing, inside))


def piece_hashes(text: str | Column) -> Column:
    """Hashes of all pieces of three words in a row of each paragraph; a shorter paragraph is one piece."""
    words = F.transform(F.split(text, "\n", -1), lambda line: F.filter(F.split(line, SPACE, -1), lambda word: word != ""))

    def pieces(line: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(line) - PIECE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(line, i + k) for k in range(PIECE_WORDS))))

    return F.flatten(F.transform(F.filter(words, lambda line: F.size(line) > 0), pieces))


def fingerprint(text: str | Column) -> Column:
    """Struct of the root and the smallest piece hashes of a text."""
    pieces = piece_hashes(text)
    return F.struct(root(branches(text)).alias("root"), F.slice(F.array_sort(F.array_distinct(pieces)), 1, KEPT_HASHES).alias("hashes"))


def as_text(mark: str | Column) -> Column:
    """A fingerprint as one string: the root, then its piece hashes in hexadecimal."""
    mark = F.col(mark) if isinstance(mark, str) else mark
    return F.concat_ws(":", mark["root"], F.array_join(F.transform(mark["hashes"], lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of pieces common to the texts of two fingerprints, 0 to 1; 1 for equal roots."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    lowest = F.slice(F.array_sort(F.array_union(a["hashes"], b["hashes"])), 1, KEPT_HASHES)
    common = F.size(F.array_intersect(lowest, F.array_intersect(a["hashes"], b["hashes"])))
    return F.when(a["root"] == b["root"], 1.0).when(F.size(lowest) == 0, 0.0).otherwise(common / F.size(lowest))


def with_next(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``docs`` (doc_id, text) with mark (fingerprint), next_text and next_mark of the next lower doc_id; the lowest is
    followed by the highest.

    Documents are dealt out in runs of neighbouring ids. The highest one of each run is also sent to the run above,
    whose lowest document it follows, so the texts move once and no task sorts the whole table.
    """
    runs = docs.withColumn("_run", F.floor(F.col("doc_id") / run))
    tops = runs.where("doc_id is not null").groupBy("_run").agg(F.max("doc_id").alias("_top"))
    above = F.coalesce(F.lead("_run").over(Window.orderBy("_run")), F.min("_run").over(Window.partitionBy()))
    guests = join_small(docs, tops.select("_top", above.alias("_run")), F.expr("doc_id = _top"))
    both = runs.withColumn("_guest", F.lit(False)).unionByName(guests.drop("_top").withColumn("_guest", F.lit(True)))
    marked = both.repartition("_run").withColumn("mark", fingerprint("text"))
    order = Window.partitionBy("_run").orderBy("_guest", F.col("doc_id").desc())
    following = F.lead(F.struct("text", "mark")).over(order)
    return marked.withColumn("_next", following).where(~F.col("_guest")).select(
        "doc_id", "text", "mark", F.coalesce("_next.text", F.lit("")).alias("next_text"), F.col("_next.mark").alias("next_mark")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and of its text with the last third replaced by the start of the next document, and
    how much each document's fingerprint is like that of the edited text and of the next document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, third = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = with_next(docs).withColumn("n_chars", n.cast("bigint")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    ).withColumn("edited_mark", fingerprint("edited"))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("mark").alias("fingerprint"), as_text("edited_mark").alias("edited_fingerprint"),
        likeness("mark", "edited_mark").alias("near_edited"),
        F.coalesce(likeness("mark", "next_mark"), F.lit(0.0)).alias("near_next"),
    )
