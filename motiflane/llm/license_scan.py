"""Find license mentions in documents with ordered signature rules.

Texts are reduced to words. A rule's pattern is only tried on texts that have its keyword.
Detections inside a longer one are dropped, and of equal ones the rule listed first counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motiflane.llm.license_rules import BASE_RULES, Rule, method_rules
from motiflane.llm.texts import ascii_lower, whole_text
from motiflane.sources.lines import read_table

# What separates words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Marks put around a match. Both separate words, so no text can contain them.
FROM, TO = "\x01", "\x02"


def _spans(words: Column, pattern: Column) -> Column:
    """Word positions (first, last) of each match of ``pattern``, as an array of structs."""
    whole_words = F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])"))
    marked = F.split(F.regexp_replace(words, whole_words, F.lit(f"{FROM}$0{TO}")), " ")
    places = lambda found: F.filter(F.transform(marked, lambda w, i: F.when(found(w), i)), lambda i: i.isNotNull())
    return F.arrays_zip(places(lambda w: F.startswith(w, F.lit(FROM))).alias("first"), places(lambda w: F.endswith(w, F.lit(TO))).alias("last"))


def scan_licenses(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every detection in every document: ``row, doc_id, n_words, detection``.

    ``detection`` is a struct ``first, last`` (word positions, from 0), ``priority, label,
    is_base, inside``; ``inside`` marks a detection within a longer or earlier listed one.
    A document without any has one row with a NULL detection. Reads ``doc_id`` and
    ``text``; other columns are ignored. NULL and empty texts have no words. Rows that
    repeat stay apart. An empty table gives an empty result.
    """
    listed = [(r, True) for r in base] + [(r, False) for r in (method_rules() if rules is None else rules)]
    rule_type = "array<struct<priority:int,label:string,keyword:string,pattern:string,is_base:boolean>>"
    all_rules = F.array(
        *[F.struct(F.lit(i), F.lit(r.label), F.lit(r.keyword), F.lit(r.pattern), F.lit(is_base)) for i, (r, is_base) in enumerate(listed)]
    ).cast(rule_type)
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r, _ in listed})])

    def detections(rule: Column) -> Column:
        spans = _spans(F.col("words"), rule["pattern"])
        return F.transform(spans, lambda s: F.struct(s["first"], s["last"], rule["priority"], rule["label"], rule["is_base"]))

    tried = F.filter("all_rules", lambda r: F.array_contains("keywords", r["keyword"]))
    found = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.trim(F.regexp_replace(ascii_lower(whole_text()), BETWEEN_WORDS, " ")).alias("words"),
        )
        .withColumn("word_list", F.split("words", " "))
        .withColumn("n_words", F.when(F.col("words") == "", 0).otherwise(F.size("word_list")).cast("long"))
        .withColumn("keywords", F.array_intersect("word_list", keywords))
        .withColumn("all_rules", F.when(F.size("keywords") > 0, all_rules))
        .select("row", "doc_id", "n_words", F.explode_outer(F.flatten(F.transform(tried, detections))).alias("d"))
    )
    # A span is inside another when one that starts earlier, or equally and reaches further, ends no earlier.
    longer = (
        Window.partitionBy("row")
        .orderBy(F.col("d.first"), F.col("d.last").desc(), F.col("d.is_base"), F.col("d.priority"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = F.coalesce(F.max("d.last").over(longer) >= F.col("d.last"), F.lit(False))
    return found.select("row", "doc_id", "n_words", F.when(F.col("d").isNotNull(), F.col("d").withField("inside", inside)).alias("detection"))


def label_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its license labels.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``. The
    first five tell of the base phrases alone. ``score`` grows with the number of words
    of the longest detection: 0 for none, 0.5 for one word, towards 1 for a license text.
    """
    d = F.col("detection")
    is_base = F.coalesce(d["is_base"], F.lit(False))
    stays = is_base | ~F.coalesce(d["inside"], F.lit(True))
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, d["label"]))), ",")
    return (
        scan_licenses(docs)
        .groupBy("row", "doc_id", "n_words")
        .agg(
            F.count(F.when(is_base, 1)).alias("n_base"),
            F.min(F.when(is_base, d["first"])).cast("long").alias("first_word"),
            F.max(F.when(is_base, d["first"])).cast("long").alias("last_word"),
            joined(is_base).alias("base_labels"),
            joined(stays).alias("labels"),
            F.coalesce(F.max(1 - F.pow(F.lit(2.0), -(d["last"] - d["first"] + 1))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document."""
    return label_documents(read_table(spark, sf_dir, "documents"))
