"""Assign documents to shards of near equal size, longest groups first.

Documents with equal texts form a group that stays together. Groups, largest first, go to
the shard with the least bytes so far, which a heap gives. The heap takes a bounded number
of items whatever the input: groups too small to matter alone are first put together, by a
hash of their text, into a fixed number of bundles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.llm.texts import whole_text
from motiflane.operators.running import add_row_number
from motiflane.session import save_table
from motiflane.sources.lines import read_table

SHARDS = 8
BUNDLES_PER_SHARD = 512


def longest_first(items: Iterable[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Give each (item, size) a shard: largest first, each to the least loaded; ties by name."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((item, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, bundles_per_shard: int = BUNDLES_PER_SHARD) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, shard, slot``.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``size`` is the text's bytes
    in UTF-8 plus 1 for the row. A NULL text counts as empty and stays with the empty ones.
    ``slot`` numbers a shard's rows from 0 in order of ``doc_id``, NULL first. A group of
    more than 1 / (shards * bundles_per_shard) of all bytes is an item of its own, so there
    are at most that many; the smaller ones share as many bundles. An empty table gives an
    empty result.
    """
    text = whole_text()
    rows = save_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("digest"),
        ),
        "document_bytes",
    )
    bundles = shards * bundles_per_shard
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles > total
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("digest"), F.lit(bundles)))
    items = groups.groupBy(F.when(large, F.col("digest")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size"))
    placed = longest_first(((r["item"], r["size"]) for r in items.collect()), shards)
    # At most 2 * shards * bundles_per_shard rows, so this always fits a broadcast.
    where = F.broadcast(docs.sparkSession.createDataFrame(placed, "item string, shard int"))
    own = where.select(F.col("item").alias("digest"), F.col("shard").alias("own_shard"))
    shared = where.select("item", F.col("shard").alias("bundle_shard"))
    sharded = (
        rows.withColumn("item", bundle)
        .join(own, "digest", "left")
        .join(shared, "item", "left")
        .select("row", "doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )
    return add_row_number(sharded, ["doc_id", "row"], ["shard"], "slot").drop("row")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    return assign_shards(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
