"""Document fingerprints: sketches that keep every shingle hash below a fixed threshold.

All sketches keep the same fraction of hash space, so a long text keeps more hashes than a
short one, sketches can be merged by union, and the share of a small sketch found in a
large one estimates how much of the small text the large one contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.llm.texts import WORD, whole_text
from motiflane.operators.running import add_row_number
from motiflane.session import save_table
from motiflane.sources.lines import read_table

SHINGLE_WORDS = 5
FRACTION = 1 / 8
HASH_BITS = 48


def add_sketch(df: DataFrame, text: str, name: str, fraction: float = FRACTION) -> DataFrame:
    """Add the sorted sketch ``name`` (array of 48-bit hashes) of the column ``text``.

    Shingles are five consecutive words; a text of fewer words is one shingle, and a text
    without words has an empty sketch. The least hash is always kept, so that every other
    text, however short, has at least one.
    """
    word = lambda i: F.get("_words", i)
    starts = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("_words") - SHINGLE_WORDS)))
    shingle = lambda i: F.shiftrightunsigned(F.xxhash64(*[word(i + j) for j in range(SHINGLE_WORDS)]), 64 - HASH_BITS)
    below = F.filter("_hashes", lambda h: h < int(2**HASH_BITS * fraction))
    least = F.array_compact(F.array(F.array_min("_hashes")))
    return (
        df.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn("_hashes", F.transform(F.coalesce(starts, F.array().cast("array<int>")), shingle))
        .withColumn(name, F.sort_array(F.array_union(below, least)))
        .drop("_words", "_hashes")
    )


def containment(a: str, b: str) -> Column:
    """Share of the smaller sketch that the larger one has: 0 to 1. Two empty sketches are alike."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / smaller)


def sketch_text(sketch: str) -> Column:
    """The sketch as comma-separated hexadecimal numbers."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def next_documents(docs: DataFrame) -> DataFrame:
    """For each key the one that follows in descending order, the first after the last.

    Reads ``key``, a struct of the doc_id so that NULL has one too, and ``text``. Returns
    ``key, next_key, third``; ``third`` is a third of the document's characters. Only ids
    and counts are moved.
    """
    thirds = docs.groupBy("key").agg(F.max(F.floor(F.length("text") / 3)).alias("third"))
    placed = save_table(add_row_number(thirds, ["key"], name="place"), "document_order")
    followers = placed.select(F.col("key").alias("next_key"), F.col("place").alias("next_place"))
    return (
        placed.withColumn("next_place", F.pmod(F.col("place") - 1, F.greatest(F.lit(placed.count()), F.lit(1))))
        .join(followers, "next_place")
        .select("key", "next_key", "third")
    )


def fingerprint_documents(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare both with the next document's.

    The edited copy has its last third of characters replaced by as many from the start of
    the next document in descending order of ``doc_id``. Reads ``doc_id`` and ``text``;
    other columns are ignored. Returns one row per input row: ``doc_id, n_chars,
    edited_text, sketch, edited_sketch, near_edited, near_next``. A NULL text counts as
    empty. Rows repeating a ``doc_id`` follow the same document, and of such rows the one
    greatest in text order lends its start. An empty table gives an empty result.
    """
    texts = docs.select(F.struct("doc_id").alias("key"), whole_text().alias("text"))
    order = next_documents(texts)
    # Both joins below take exactly these columns, so Spark shuffles the texts once for both.
    sketched = add_sketch(texts, "text", "sketch", fraction)
    lent = (
        sketched.join(order.withColumnsRenamed({"key": "before", "next_key": "key"}), "key")
        .groupBy("before")
        .agg(F.max(F.struct(F.expr("left(text, third)").alias("start"), "sketch")).alias("next"))
        .withColumnRenamed("before", "key")
    )
    third = F.floor(F.col("n_chars") / 3)
    edited = (
        sketched.join(lent, "key")
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("kept", F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")))
        .withColumn("edited_text", F.concat("kept", F.substring("next.start", F.lit(1), third.cast("int"))))
        .select("key.doc_id", "n_chars", "edited_text", "sketch", F.col("next.sketch").alias("next_sketch"))
    )
    return add_sketch(edited, "edited_text", "edited_sketch", fraction).select(
        "doc_id",
        "n_chars",
        "edited_text",
        "sketch",
        "edited_sketch",
        containment("sketch", "edited_sketch").alias("near_edited"),
        containment("sketch", "next_sketch").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with their likeness."""
    return fingerprint_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        sketch_text("sketch").alias("fingerprint"),
        sketch_text("edited_sketch").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
