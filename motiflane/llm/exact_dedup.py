"""Exact duplicates of documents, found by comparing recipes of content-defined chunks.

Each text is cut where its own content says so (at line and sentence ends), so equal
passages give equal chunks wherever they stand. Distinct chunks get short identifiers,
and two texts are equal when their ordered identifier lists are. A text is read once and
never shuffled: only digests and identifiers move, however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motiflane.llm.texts import ascii_lower, whole_text
from motiflane.session import save_table
from motiflane.sources.lines import read_table

MIN_CHUNK = 512
MAX_CHUNK = 4096


def chunk_pattern(min_chars: int = MIN_CHUNK, max_chars: int = MAX_CHUNK) -> str:
    """Regular expression whose successive matches are the chunks of a text.

    A chunk ends at the first line or sentence end after ``min_chars``, or after
    ``max_chars`` where none comes. The chunks put together are the text.
    """
    return rf"(?s).{{{min_chars},{max_chars}}}?(?:\n|[.!?]\s)|.{{1,{max_chars}}}"


def chunk_identifiers(digests: DataFrame) -> DataFrame:
    """One row per distinct ``digest`` with its identifier ``(short, again)``.

    ``short`` is 64 bits of the SHA-256 digest. ``again`` tells apart digests that
    share those bits, so equal identifiers always mean equal digests.
    """
    same_short = Window.partitionBy("short").orderBy("digest")
    distinct = digests.select("digest").distinct().withColumn("short", F.xxhash64("digest"))
    return distinct.withColumn("again", F.row_number().over(same_short) - 1)


def find_equal_texts(docs: DataFrame, min_chars: int = MIN_CHUNK, max_chars: int = MAX_CHUNK) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z, and choose one of each.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks``. The row with the
    largest ``doc_id`` stays; of rows repeating that ``doc_id``, one. A NULL text counts
    as empty, empty texts equal each other, and a NULL ``doc_id`` ranks below all others.
    An empty table gives an empty result.
    """
    chunks = F.regexp_extract_all("norm", F.lit(chunk_pattern(min_chars, max_chars)), F.lit(0))
    read = save_table(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", ascii_lower(whole_text()).alias("norm"))
        .select("row", "doc_id", F.sha2("norm", 256).alias("text_sha256"), F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256))).alias("digests")),
        "chunk_digests",
    )
    places = read.select("row", F.posexplode("digests").alias("pos", "digest"))
    recipes = (
        places.join(chunk_identifiers(places), "digest")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "short", "again"))).alias("recipe"))
    )
    no_chunks = F.array().cast("array<struct<pos:int,short:bigint,again:int>>")
    listed = save_table(
        read.select("row", "doc_id", "text_sha256").join(recipes, "row", "left").withColumn("recipe", F.coalesce("recipe", no_chunks)),
        "chunk_recipes",
    )
    groups = listed.groupBy("recipe").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("best"))
    return listed.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, over the whole ``documents`` table."""
    return find_equal_texts(read_table(spark, sf_dir, "documents"))
