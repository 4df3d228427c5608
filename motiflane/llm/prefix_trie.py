"""The tree of openings that conversations share, built with z-fast tries.

A prompt cache keeps what several conversations begin with only once. Every distinct opening
of d turns is a node. Tasks insert batches of conversations into a trie whose nodes are whole
runs of turns, found through a hash table: the handle of a node is its opening cut at the
length in its run that is divisible by the greatest power of two. The place where a new
conversation leaves the trie is thus found in a number of look-ups that is the logarithm of
its length. At the end of a batch the runs are expanded to one row per turn, so an opening
that a third of all conversations share leaves each task once.

Openings are compared by 128 bits: two sums, over their turns, of hashes of turn and place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motiflane.llm.texts import whole_text
from motiflane.operators.running import add_row_number
from motiflane.session import save_table

# A longer conversation is inserted in pieces of this many turns.
PIECE = 4096
TURNS_PER_TRIE = 1 << 18
IDS_AT_ONCE = 4096
NODE = "key_a long, key_b long, parent_a long, parent_b long, depth long, chars_before long, conv_id long, sums array<long>"


class Node:
    """A run of turns: openings of ``start + 1`` to ``end`` turns along ``path``."""

    def __init__(self, path: Path, start: int, end: int, parent: Node | None):
        self.path, self.start, self.end, self.parent = path, start, end, parent
        self.children: dict[tuple, Node] = {}
        self.least, self.sums = None, None

    def count(self, conv_id: int, sums: list[int]) -> None:
        """Add a conversation, or all those of a child."""
        self.least = conv_id if self.least is None else min(self.least, conv_id)
        self.sums = list(sums) if self.sums is None else [x + y for x, y in zip(self.sums, sums)]


class Path:
    """The keys of a conversation's openings of ``first`` to ``last`` turns."""

    def __init__(self, first: int, keys: list[tuple[int, int]], chars_before: list[int]):
        self.first, self.last, self.keys, self.chars_before = first, first + len(keys) - 1, keys, chars_before

    def key(self, length: int) -> tuple[int, int]:
        return self.keys[length - self.first]


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A trie of paths with a hash table of its nodes."""

    def __init__(self):
        self.roots: dict[tuple, Node] = {}
        self.handles: dict[tuple, Node] = {}

    def _register(self, node: Node) -> None:
        self.handles[node.path.key(fattest(node.start, node.end))] = node
        node.parent.children[node.path.key(node.start + 1)] = node

    def exit_node(self, path: Path) -> tuple[Node, Node | None]:
        """The deepest node that lies wholly on ``path``, and the one below it that the path leaves."""
        deepest = self.roots.setdefault(path.keys[0], Node(path, path.first, path.first, None))
        low, high = path.first, path.last
        while low < high:
            length = fattest(low, high)
            node = self.handles.get(path.key(length))
            if node is None:
                high = length - 1
            elif node.end <= path.last and node.path.key(node.end) == path.key(node.end):
                deepest, low = node, node.end
            else:
                return node.parent, node
        return deepest, deepest.children.get(path.key(low + 1)) if low < path.last else None

    def insert(self, path: Path, conv_id: int, sums: list[int]) -> None:
        above, left = self.exit_node(path)
        if left is not None:
            # Both openings agree up to `same` turns; the run is cut there.
            same, high = left.start + 1, min(left.end, path.last)
            while same < high:
                middle = (same + high + 1) // 2
                if left.path.key(middle) == path.key(middle):
                    same = middle
                else:
                    high = middle - 1
            above = Node(left.path, left.start, same, above)
            left.start, left.parent = same, above
            self._register(above)
            self._register(left)
        if above.end < path.last:
            above = Node(path, above.end, path.last, above)
            self._register(above)
        above.count(conv_id, sums)

    def expand(self) -> Iterator[tuple]:
        """One row per opening: keys of it and of the one before, depth, characters before, least id, sums."""
        nodes = list(self.roots.values())
        for node in nodes:
            nodes.extend(node.children.values())
        for node in reversed(nodes):
            for length in range(node.start + 1, node.end + 1):
                before = node.path.chars_before[length - node.path.first - 1]
                yield *node.path.key(length), *node.path.key(length - 1), length - 1, before, node.least, node.sums
            if node.parent is not None:
                node.parent.count(node.least, node.sums)


def sum_by_opening(pieces: DataFrame) -> DataFrame:
    """For every opening in each batch, the least ``conv_id`` and the totals of ``adds``."""

    def rows(trie: ZFastTrie) -> pa.RecordBatch:
        names = [field.split()[0] for field in NODE.split(", ")]
        types = [pa.int64()] * (len(names) - 1) + [pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*trie.expand()), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = ZFastTrie(), 0
        for batch in batches:
            for piece in batch.to_pylist():
                # Sums run over 64 bits and wrap around.
                lanes = [np.cumsum([piece[f"start_{x}"], *(t[x] for t in piece["turns"])], dtype=np.int64).tolist() for x in "ab"]
                before = np.cumsum([piece["chars_before"], *(t["chars"] for t in piece["turns"])]).tolist()
                trie.insert(Path(piece["piece"] * PIECE, list(zip(*lanes)), before), piece["conv_id"], piece["adds"])
                held += len(piece["turns"])
                if held >= TURNS_PER_TRIE:
                    yield rows(trie)
                    trie, held = ZFastTrie(), 0
        if held:
            yield rows(trie)

    return pieces.select("conv_id", "piece", "start_a", "start_b", "chars_before", "turns", "adds").mapInArrow(run, NODE)


def wrapped(total: Column) -> Column:
    """A decimal sum of 64-bit numbers as the 64-bit number that is left after wrapping around."""
    rest = F.pmod(total, F.lit(Decimal(1 << 64)))
    return F.when(rest >= Decimal(1 << 63), rest - F.lit(Decimal(1 << 64))).otherwise(rest).cast("long")


def cut_pieces(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Saved pieces of conversations as hashes of their turns; all begin with an empty turn 0."""
    role, text = whole_text("role"), whole_text("text")
    known = turns.where("conv_id is not null")
    ids = known.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    said = known.select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("said"),
        F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
        F.length(text).cast("long").alias("chars"),
    )
    starts = ids.distinct().select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(""), F.lit(0).cast("long"))
    numbered = add_row_number(said.union(starts), ["said", "turn", "digest"], ["conv_id"], "place")
    hashed = numbered.select("conv_id", "place", F.xxhash64("place", "digest").alias("a"), F.xxhash64("digest", "place").alias("b"), "chars")
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(f"total_{c}")
    pieces = hashed.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns"), total("a"), total("b"), total("chars")
    )
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(f"total_{c}").over(earlier), F.lit(Decimal(0)))
    return save_table(
        pieces.select(
            "conv_id", "piece", "turns", "total_a", "total_b", "total_chars",
            wrapped(before("a")).alias("start_a"), wrapped(before("b")).alias("start_b"), before("chars").cast("long").alias("chars_before"),
        ),
        "conversation_pieces",
    )


def digest_ids(ends: DataFrame) -> DataFrame:
    """``key_a, key_b, ends_sha256``: one hash over all ``conv_id`` of a key, in order.

    A hash has to read its input in order. Tasks therefore first write out stretches of the
    sorted ids, so that the task that hashes a very common key reads few rows, one at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("key_a", "key_b", "conv_id")]
            a, b, ids = columns
            new = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            cuts = np.unique(np.concatenate([[0], new, np.arange(0, len(ids), IDS_AT_ONCE), [len(ids)]])).astype(int)
            texts = [",".join(map(str, ids[i:j].tolist())) for i, j in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[cuts[:-1]]) for c in columns), pa.array(texts, pa.string())], ["key_a", "key_b", "first_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = lambda: pa.RecordBatch.from_pylist([{"key_a": key[0], "key_b": key[1], "ends_sha256": hashed.hexdigest()}])
        key, hashed = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if key == (row["key_a"], row["key_b"]):
                    hashed.update(b",")
                else:
                    if key:
                        yield done()
                    key, hashed = (row["key_a"], row["key_b"]), hashlib.sha256()
                hashed.update(row["ids"].encode())
        if key:
            yield done()

    by_id, by_first = ["key_a", "key_b", "conv_id"], ["key_a", "key_b", "first_id"]
    stretches = ends.repartitionByRange(*by_id).sortWithinPartitions(*by_id).mapInArrow(write, "key_a long, key_b long, first_id long, ids string")
    return stretches.repartition("key_a", "key_b").sortWithinPartitions(*by_first).mapInArrow(digest, "key_a long, key_b long, ends_sha256 string")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, with what a cache saves by it.

    Reads ``conv_id, turn, role`` and ``text``, in order of ``turn`` (NULL first); turns with
    the same number follow in a fixed order, and repeated rows are repeated turns. A NULL role
    or text counts as empty. ``conversations`` may name more ids, which have no turns. Other
    columns are ignored, and so are rows without ``conv_id``.

    Returns one row per opening of ``depth`` turns, from the empty one that all share:
    ``conv_id`` (the least that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (openings below it, or itself, that nothing continues),
    ``saved_tokens`` (characters that conversations from here on repeat, all but the first of
    each), and ``ends_sha256`` (SHA-256 of the ids that end here, in order, with commas).
    Without conversations there are no rows.
    """
    pieces = cut_pieces(turns, conversations)
    counted = sum_by_opening(pieces.withColumn("adds", F.array(F.lit(1).cast("long"))))
    # All but the least id and the count follow from the key.
    nodes = save_table(
        counted.groupBy("key_a", "key_b").agg(
            *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "chars_before", "conv_id")], F.sum(F.col("sums")[0]).alias("n_convs")
        ),
        "openings",
    )
    below = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = save_table(nodes.join(below, ["key_a", "key_b"], "left").fillna(0, ["n_children"]), "openings")

    # Going down a conversation, it becomes the least of its opening at some turn and stays so.
    # Up to there all it says was said before. So what is saved from a node on is the sum over
    # its conversations, without the least, of these characters, less those before the node.
    own = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "chars_before")).alias("top"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    ends = pieces.groupBy("conv_id").agg(
        wrapped(F.sum("total_a")).alias("key_a"), wrapped(F.sum("total_b")).alias("key_b"), F.sum("total_chars").cast("long").alias("chars")
    )
    repeated = save_table(
        ends.join(own, "conv_id", "left").select(
            "conv_id", "key_a", "key_b", F.coalesce("top.chars_before", "chars").alias("repeated"), F.coalesce("leaf", F.lit(0)).alias("leaf")
        ),
        "repeated_characters",
    )
    adds = repeated.select("conv_id", F.array("repeated", "leaf").alias("adds"))
    sums = sum_by_opening(pieces.join(adds, "conv_id")).groupBy("key_a", "key_b").agg(F.sum(F.col("sums")[0]).alias("repeated"), F.sum(F.col("sums")[1]).alias("n_leaves"))

    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(repeated.select("conv_id", F.col("repeated").alias("own_repeated")), "conv_id")
        .join(parents, ["parent_a", "parent_b"], "left")
        .join(sums, ["key_a", "key_b"])
        .join(digest_ids(repeated.select("key_a", "key_b", "conv_id")), ["key_a", "key_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("repeated") - F.col("own_repeated") - (F.col("n_convs") - 1) * F.col("chars_before")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
