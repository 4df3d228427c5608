"""Mix sources to target weights by drawing fixed-length blocks of their words.

The documents of a source, one after another, form a stream of words that is cut into
blocks. Each source draws as many blocks as its target needs. Every draw falls into a
random output shard, so a shard's counts per source are multinomial while each source's
total is fixed. Draws run through a pseudorandom permutation of the source's blocks: all
blocks are used once before any is used again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motiflane.llm.texts import WORD, whole_text
from motiflane.operators.running import add_running_sum
from motiflane.session import save_table
from motiflane.sources.lines import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 256
SHARDS = 64

# Steps of the block permutation. Both are primes, so the first shares no factor with a
# source's number of blocks unless that is a multiple of it; then the second is taken.
STEPS = (15_485_863, 32_452_843)
# Draws are made in runs of this many, so that one large source is drawn by many tasks.
RUN = 1 << 14


def measure(docs: DataFrame) -> DataFrame:
    """Saved rows ``row, doc_id, source, size, text_hash``; size is the number of words."""
    text = whole_text()
    return save_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "document_sizes",
    )


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: ``source_no, source, source_size, target``.

    Sources in code-point order, NULL last, take the weights in turn and share the sum of
    all sizes. No target passes ``max_repeats`` times its source's size; what is above is
    shared again by weight. The share per unit of weight that settles this is the largest
    of (words left) / (weight left), taken over the sources in order of their limit per
    weight. The windows here run over one small row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    limits = Window.orderBy("limit_per_weight", "source_no")
    turn = F.pmod(F.col("source_no"), F.lit(len(weights))).cast("int")
    everything = Window.partitionBy()
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(everything) - F.sum("limit").over(limits) + F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(limits) + F.col("weight"))
        .withColumn("per_weight", F.max(F.col("words_left") / F.col("weight_left")).over(everything))
        .select("source_no", "source", "source_size", F.least("limit", F.col("per_weight") * F.col("weight")).alias("target"))
    )


def draw_blocks(sources: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """One row per draw: ``source_no, draw, shard, block, part``.

    A source of S words has ``n_blocks`` blocks of S / n_blocks words, close to
    ``block_words``. ``part`` is the share of the block that is taken: 1 but for the last
    draw of a source, which only fills up its target.
    """
    wanted = F.col("target") * F.col("n_blocks") / F.col("source_size")
    runs = (
        sources.where("source_size > 0 and target > 0")
        .withColumn("wanted", wanted)
        .withColumn("draws", F.ceil(F.round("wanted", 6)).cast("long"))
        .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("draws") - 1) / F.lit(RUN)))))
        .repartition("source_no", "run")
    )
    first = F.col("run") * RUN
    draws = runs.withColumn("draw", F.explode(F.sequence(first, F.least(first + RUN, "draws") - 1)))
    start = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.col("n_blocks"))
    step = F.when(F.col("n_blocks") % STEPS[0] == 0, STEPS[1]).otherwise(STEPS[0]).cast("long")
    return draws.select(
        "source_no",
        "draw",
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "draw"), F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.pmod(F.col("draw"), F.col("n_blocks")) * step + start, F.col("n_blocks")).alias("block"),
        F.least(F.lit(1.0), F.col("wanted") - F.col("draw")).alias("part"),
    )


def mix_sources(
    sized: DataFrame,
    sources: DataFrame,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """The mix as spans of documents: ``shard, source_no, draw, row, doc_id, first_word, words``.

    ``sized`` comes from :func:`measure` and ``sources`` from :func:`source_targets`.
    Documents without words are in no block. The same input and seed give the same mix.
    """
    sources = sources.withColumn("n_blocks", F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long"))
    placed = add_running_sum(
        sized.where("size > 0").join(sources.drop("target").withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        "size",
        ["doc_id", "text_hash", "row"],
        ["source_no"],
    )
    # Block b of a source covers the words from edge(b) to edge(b + 1).
    edge = lambda b: F.floor(b * (F.col("source_size") / F.col("n_blocks")))
    block_of = lambda word: F.least(F.floor((word + 1) / (F.col("source_size") / F.col("n_blocks"))), F.col("n_blocks") - 1)
    end = F.col("before") + F.col("size")
    pieces = (
        placed.withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0), block_of(F.col("before")) - 1), block_of(end - 1))))
        .withColumn("block_start", edge(F.col("block")))
        .withColumn("block_end", F.when(F.col("block") == F.col("n_blocks") - 1, F.col("source_size")).otherwise(edge(F.col("block") + 1)))
        .withColumn("from", F.greatest("before", "block_start"))
        .withColumn("to", F.least(end, F.col("block_end")))
        .where(F.col("from") < F.col("to"))
        .select("source_no", "block", "row", "doc_id", "before", "from", "to", "block_start", "block_end")
    )
    taken_to = F.least(F.col("to"), F.col("block_start") + F.round(F.col("part") * (F.col("block_end") - F.col("block_start"))).cast("long"))
    # Draws grow with the corpus, but Spark estimates them by the few sources they are
    # expanded from and would broadcast them; the hint keeps this a shuffled join.
    return (
        draw_blocks(sources, block_words, shards, seed)
        .hint("merge")
        .join(pieces, ["source_no", "block"])
        .withColumn("words", taken_to - F.col("from"))
        .where("words > 0")
        .select("shard", "source_no", "draw", "row", "doc_id", (F.col("from") - F.col("before")).alias("first_word"), "words")
    )


def words_taken(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document a mix takes, repeats counted.

    Reads ``doc_id, text`` and ``source``; other columns are ignored. Returns one row per
    input row: ``doc_id, size, source_size, target, taken``. NULL and blank texts have size
    0 and give nothing; NULL is a source of its own. No document gives more than
    ``max_repeats`` times its words. An empty table gives an empty result.
    """
    sized = measure(docs)
    sources = save_table(source_targets(sized, weights, max_repeats), "source_targets")
    taken = mix_sources(sized, sources, block_words).groupBy("row").agg(F.sum("words").alias("taken"))
    named = sources.withColumnRenamed("source", "name")
    return (
        sized.join(taken, "row", "left")
        .join(named, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every document when all sources are mixed with weights 5, 2 and 1."""
    return words_taken(read_table(spark, sf_dir, "documents"))
