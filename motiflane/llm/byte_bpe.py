"""Byte-level BPE token ids of whole texts, and back.

A text of any length is cut into chunks that overlap, and the chunks are split into
pre-tokens by different tasks. A chunk that starts inside a word splits its first words
wrongly, but soon finds a boundary that the chunk before it has too; from there on both
agree, because the split pattern only looks ahead. The chunks are stitched at those
boundaries. Texts of one chunk, which are most, need no stitching and no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.llm.texts import whole_text
from motiflane.sources.lines import read_table

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How many characters before the end of a cut text a pre-token may still change.
LOOK_AHEAD = 4
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 512
ROWS_PER_BATCH = 256


@lru_cache(maxsize=2)
def _encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """Encoders of whole texts and of single pre-tokens for the lines of a rank file."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    make = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens={})
    return make("texts", SPLIT), make("pre-tokens", r"(?s).+")


def split_text(text: str) -> list[int]:
    """Where each pre-token of ``text`` ends."""
    return list(accumulate(map(len, regex.findall(SPLIT, text))))


class Stitcher:
    """Puts the pre-tokens of successive overlapping chunks of one text together.

    A pre-token longer than the overlap leaves no boundary in common. Then the text since
    the last settled boundary is split again together with the next chunk.
    """

    def __init__(self) -> None:
        self.start = 0  # the last settled boundary
        self.rest = ""  # the text seen after it

    def add(self, chunk: str, start: int, ends: Sequence[int], last: bool) -> list[str]:
        """Take the chunk that begins at ``start``, with the ends it has by itself; return what it settles."""
        settled = []
        if self.rest:
            sure = [0, *(e for e in split_text(self.rest) if e <= len(self.rest) - LOOK_AHEAD)]
            own = {start - self.start, *(start - self.start + e for e in ends)}
            common = next((i for i, end in enumerate(sure) if end in own), None)
            if common is None:
                chunk = self.rest + chunk[self.start + len(self.rest) - start :]
                ends = split_text(chunk)
            else:
                settled = [self.rest[a:b] for a, b in pairwise(sure[: common + 1])]
                skip = self.start + sure[common] - start
                chunk, ends = chunk[skip:], [e - skip for e in ends if e > skip]
                self.start += sure[common]
        sure_to = len(chunk) if last else len(chunk) - OVERLAP_CHARS
        sure = [0, *(e for e in ends if e <= sure_to)]
        self.start, self.rest = self.start + sure[-1], chunk[sure[-1] :]
        return settled + [chunk[a:b] for a, b in pairwise(sure)]


def _id_lists(ids: list[list[int]]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])))


def _replace_column(batch: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    columns = {name: batch.column(name) for name in batch.schema.names if name != old}
    return pa.RecordBatch.from_pydict(columns | {new: values})


def encode_texts(docs: DataFrame, ranks_file: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every text: ``doc_id, ids`` with one row per input row.

    Reads ``doc_id`` and ``text``; other columns are ignored. The ids are those that the
    ranks in ``ranks_file`` (default: the multilingual ones in the folder TOKENIZER_DIR)
    give for each pre-token by itself; text that looks like a special token is ordinary
    text. NULL and empty texts have no ids. An empty table gives an empty result.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    with open(path, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())  # as large as the vocabulary

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encodings(ranks.value)[0].encode_ordinary
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                yield _replace_column(part, "text", "ids", _id_lists([encode(t) for t in part.column("text").to_pylist()]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [split_text(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {"ends": _id_lists(ends)})

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks of a text come in order, one text after another."""
        encode = _encodings(ranks.value)[1].encode_ordinary
        ids: list[int] = []
        stitcher = Stitcher()
        for batch in batches:
            for at in range(batch.num_rows):
                chunk = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                for token in stitcher.add(chunk["text"], chunk["start"], chunk["ends"], chunk["last"]):
                    ids += encode(token)
                if chunk["last"]:
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(at, 1), "ids": _id_lists([ids])})
                    ids, stitcher = [], Stitcher()

    texts = docs.select("doc_id", whole_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > chunk_chars
    short = texts.where(~is_long).mapInArrow(whole, f"doc_id {id_type}, ids array<int>")
    cuts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    following = F.coalesce(F.get("cuts", F.col("chunk") + 1), F.lit(""))
    chunks = (
        texts.where(is_long)
        .select("doc_id", F.monotonically_increasing_id().alias("row"), cuts.alias("cuts"))
        .select("doc_id", "row", "cuts", F.posexplode("cuts").alias("chunk", "cut"))
        .select(
            "doc_id",
            "row",
            (F.col("chunk") * F.lit(chunk_chars).cast("long")).alias("start"),
            F.concat("cut", F.substring(following, 1, OVERLAP_CHARS)).alias("text"),
            (F.col("chunk") == F.size("cuts") - 1).alias("last"),
        )
        .repartition("row", "start")
    )
    long = (
        chunks.mapInArrow(split, f"doc_id {id_type}, row long, start long, text string, last boolean, ends array<int>")
        .repartition("row")
        .sortWithinPartitions("row", "start")
        .mapInArrow(stitch, f"doc_id {id_type}, ids array<int>")
    )
    return short.unionByName(long)


def decode_ids(tokens: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add the column ``decoded``: the tokens' raw bytes put together.

    NULL ids stand for no tokens. The bytes are the text in UTF-8 where the ids came from one.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    with open(path, "rb") as lines:
        ranks = tokens.sparkSession.sparkContext.broadcast(lines.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encodings(ranks.value)[0]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                decoded = [encoding.decode_bytes(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_pydict({n: part.column(n) for n in part.schema.names} | {"decoded": pa.array(decoded, pa.binary())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{schema}, decoded binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return decode_ids(encode_texts(read_table(spark, sf_dir, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
