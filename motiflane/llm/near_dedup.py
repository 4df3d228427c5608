"""Near-duplicate documents by min-max hashing.

Under each permutation of the shingle hashes a document keeps both its least and its
greatest value, so a signature costs half as many permutations as values. Documents that
agree in a band of their signatures become candidates, and candidates are confirmed on
their full shingle sets.

Large groups of similar texts would give a square number of candidate pairs. Documents
with the same shingles are therefore one node from the start, each band bucket first
compares its members with one leader only, and after that just those pairs of a bucket are
compared that the links found so far do not yet connect. The leader is the member that meets
most others over all its buckets: of the copies of one original, that is the least edited,
which links to all that any other would link to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.session import save_table
from motiflane.sources.lines import read_table

SHINGLE_WORDS = 5
PERCENT = 80
BANDS = 24
BAND_VALUES = 4
ROWS_PER_BATCH = 256
SLICE = 1 << 13  # shingles hashed at a time, which bounds memory for long texts
CACHED_WORDS = 1 << 19
PARITY_BITS = 1024

_rng = np.random.default_rng(20240501)
_FACTORS = _rng.integers(0, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, len(_FACTORS), dtype=np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; fewer words make one shingle."""
    if not len(words):
        return words
    n = min(n, len(words))
    hashes = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        hashes = _mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i])
    return np.unique(hashes)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the min-max signature of a non-empty set."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    greatest = np.zeros(len(_FACTORS), np.uint64)
    for at in range(0, len(shingles), SLICE):
        permuted = np.multiply.outer(_FACTORS, shingles[at : at + SLICE]) + _SHIFTS[:, None]
        np.minimum(least, permuted.min(axis=1), out=least)
        np.maximum(greatest, permuted.max(axis=1), out=greatest)
    values = np.stack([least, greatest], axis=1).reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def cell_parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each of PARITY_BITS cells of the hash space holds an odd number of shingles, as 64-bit words.

    A shingle that only one of two sets has turns one bit, so the bits in which two sets
    differ are never more than the shingles in which they do.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sign_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Saved rows ``doc_id, n_shingles, set_key, bands, parity, shingles`` of every document.

    Words are separated by ASCII blanks, with A-Z in lower case. ``set_key`` identifies the
    shingle set. ``shingles`` keeps 32 bits of each hash, enough to intersect two sets.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                sizes, keys, bands, parity, sets = [], [], [], [], []
                for text in part.column("text").to_pylist():
                    words = (text or "").encode().lower().split()
                    hashes = shingle_hashes(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), shingle_words)
                    sizes.append(len(hashes))
                    keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                    bands.append(band_keys(hashes).view(np.int64) if len(hashes) else [])
                    parity.append(cell_parity(hashes))
                    sets.append((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "set_key": pa.array(keys, pa.binary()),
                        "bands": pa.array(bands, pa.list_(pa.int64())),
                        "parity": pa.array(parity, pa.list_(pa.int64())),
                        "shingles": pa.array(sets, pa.list_(pa.int32())),
                    }
                )

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, parity array<long>, shingles array<int>"
    return save_table(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, schema), "signed_documents")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its least node.

    Every round hangs each node's neighbours on its least neighbour, first the greater ones
    and then the lesser ones, until all nodes hang directly on the least of their component.
    """

    def hang(edges: DataFrame, greater: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if greater else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.join(least, "a").where(F.col("b") > F.col("a") if greater else F.lit(True)).select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (hung if greater else hung.union(least.select("a", "least"))).where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # From here on a is always the greater node of an edge.
    edges = save_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = save_table(hang(hang(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    first = sets.join(pairs.select(F.col("a").alias("node"), "b"), "node").select(
        F.col("node").alias("a"), F.col("b").alias("node"), F.col("n").alias("n_a"), F.col("shingles").alias("shingles_a")
    )
    shared = F.size(F.array_intersect("shingles", "shingles_a"))
    return sets.join(first, "node").where(100 * shared >= percent * (F.col("n") + F.col("n_a") - shared)).select("a", F.col("node").alias("b"))


def pairs_across(placed: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that lie in different components and may still be linked.

    Many texts around one original share buckets without being alike enough. Two bounds on
    what a pair can share rule nearly all such pairs out before they are made: shingles that
    no other candidate has, and the cells in which the parity of the two sets differs.
    """
    parts = save_table(
        placed.select("bucket", "node", "n").join(components, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "bucket_components",
    )
    several = parts.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_parts = save_table(parts.join(several.select("bucket"), "bucket", "left_semi"), "open_buckets")
    own = (
        sets.join(open_parts.select("node").distinct(), "node", "left_semi")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("having"))
        .where("having = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    # Plain columns compare several times faster in a join than elements of an array.
    parity = [f"parity{i}" for i in range(PARITY_BITS // 64)]
    hopeful = save_table(
        open_parts.join(own, "node", "left")
        .withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
        .where(100 * F.col("common") >= percent * F.col("n"))
        .join(sets.select("node", "parity"), "node")
        .select("bucket", "component", "node", "n", "common", *[F.get("parity", F.lit(i)).alias(p) for i, p in enumerate(parity)]),
        "hopeful_members",
    )

    def may_link(a: str, b: str) -> Column:
        both = F.col(f"n_{a}") + F.col(f"n_{b}")
        bits = (F.bit_count(F.col(f"{p}_{a}").bitwiseXOR(F.col(f"{p}_{b}"))) for p in parity)
        apart = F.coalesce(reduce(add, bits), F.lit(0))
        # Likeness is enough when (100 + percent) * shared >= percent * both; 2 * shared is both - apart.
        by_common = (100 + percent) * F.least(f"common_{a}", f"common_{b}") >= percent * both
        return by_common & ((100 + percent) * (both - apart) >= 2 * percent * both)

    def named(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed({c: f"{c}_{side}" for c in df.columns if c != "bucket"})

    # First whole components of a bucket by their most favourable values, then their members.
    # Only a component with one member there has a parity. The smaller component comes first.
    best = hopeful.groupBy("bucket", "component").agg(
        F.min("n").alias("n"),
        F.max("common").alias("common"),
        F.count(F.lit(1)).alias("members"),
        *[F.when(F.count(F.lit(1)) == 1, F.first(p)).alias(p) for p in parity],
    )
    apart = (
        named(best, "a")
        .join(named(best, "b"), "bucket")
        .where("members_a < members_b or (members_a = members_b and component_a < component_b)")
        .where(may_link("a", "b"))
        .select("bucket", "component_a", "component_b")
    )
    return (
        apart.join(named(hopeful, "a"), ["bucket", "component_a"])
        .join(named(hopeful, "b"), ["bucket", "component_b"])
        .where(may_link("a", "b"))
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .distinct()
    )


def find_links(signed: DataFrame, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """``(classes, components)``: the least doc_id of each shingle set, and their components."""
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = save_table(some.groupBy("set_key").agg(F.min("doc_id").alias("node")), "shingle_sets")
    nodes = classes.select(F.col("node").alias("doc_id"))
    places = (
        some.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
        .join(nodes, "doc_id", "left_semi")
        .select("bucket", F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"))
        .distinct()
    )
    members = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = save_table(places.join(members, "bucket"), "band_buckets")
    placed = met.join(met.groupBy("node").agg(F.sum("members").alias("met")), "node")
    leaders = placed.groupBy("bucket").agg(F.max(F.struct("met", "node", "n")).alias("leader"))
    placed = save_table(placed.join(leaders, "bucket").select("bucket", "node", "n", "leader"), "led_buckets")
    sets = save_table(
        some.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "parity", "shingles").join(placed.select("node").distinct(), "node", "left_semi"),
        "candidate_sets",
    )
    near_size = 100 * F.least("n", "leader.n") >= percent * F.greatest("n", "leader.n")
    led = placed.where((F.col("node") != F.col("leader.node")) & near_size).select(F.col("leader.node").alias("a"), F.col("node").alias("b"))
    links = save_table(confirm(led.distinct(), sets, percent), "leader_links")
    across = save_table(pairs_across(placed, connected_components(links), sets, percent), "cross_pairs")
    more = save_table(confirm(across, sets, percent), "cross_links")
    return classes, connected_components(links.union(more))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate groups: ``doc_id, n_shingles, component_id, kept``, one row per input row.

    Two documents are linked when ``percent`` of their joint word shingles are in both.
    ``component_id`` is the least ``doc_id`` reachable over links, and that document is kept.
    Reads ``doc_id`` and ``text``; other columns are ignored. A text without words is linked
    with nothing and kept. Rows that repeat a ``doc_id`` count as one document. A row without
    ``doc_id`` joins the group of the documents with its shingles; alone, it is kept with a
    NULL ``component_id``. Ids must be whole numbers. An empty table gives an empty result.
    """
    signed = sign_documents(docs, shingle_words)
    classes, components = find_links(signed, percent)
    groups = classes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("group_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles at 85 percent."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"), 3, 85)
