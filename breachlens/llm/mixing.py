"""Mix sources to target weights by systematic sampling.

Every source gets a target size. Its documents stand in a line in which each takes up its expected
number of copies, target size over source size. One random offset shifts the line, and a document is
taken once for every whole number that falls on its stretch. The line is ordered by document size, so
the words taken stay close to the target, not only the number of documents.

The line of a source is never sorted in one task. Documents are dealt into small buckets by size class
and key hash; a running sum over the bucket counts gives each bucket its place on the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.llm.common import word_count
from breachlens.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SIZE_CLASSES_PER_DOUBLING = 8
BUCKETS_PER_CLASS = 256
OFFSET_STEPS = 1 << 20


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target size of every source, from one row per source: source, source_size.

    Sources in code point order, null last, weigh ``weights`` in turn. They share the total size by
    weight, but none gets more than ``max_copies`` times its own size; what is over goes to the others
    by weight. The rows in one task are one per source.
    """
    everything = Window.partitionBy()
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes
              .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", F.element_at(in_turn, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * float(max_copies)))
    # Sources fill up in the order of most / weight. Before each of them, level is what a weight of 1 gets.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("level", (
        (F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    full = F.col("most") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return (ranked.withColumn("target", F.when(full, F.col("most")).otherwise(F.col("weight") * level))
            .select("source", "source_size", "target"))


def draw(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source", weights=WEIGHTS,
         max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """How often the mix takes each row: row (all columns as a struct), size, source_size, target, copies.

    ``size`` must not be null. Reruns over the same rows agree. Rows without a source are a source of
    their own, rows of size 0 may be taken and add nothing, and repeated rows are drawn one by one.
    Columns of ``docs`` cannot clash with the added ones, since they stay inside ``row``.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[source].cast("string").alias("source"),
        docs[key].alias("key"),
        size.cast("long").alias("size"),
    ).select(
        "row", "key", "size",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("line"),
        F.floor(F.log2(F.col("size") + 1.0) * SIZE_CLASSES_PER_DOUBLING).cast("int").alias("size_class"),
        F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(BUCKETS_PER_CLASS)).cast("int").alias("bucket"),
    )
    counts = rows.groupBy("line", "size_class", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = counts.groupBy("line").agg(F.sum("words").alias("source_size")).select(
        "line", F.when(F.col("line") != "", F.substring("line", 2, 1 << 30)).alias("source"), "source_size")
    targets = source_targets(sizes, weights, max_copies).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("line"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies))))
        .otherwise(0.0).alias("rate"))
    along = Window.partitionBy("line").orderBy("size_class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (counts.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
              .drop("n", "words").join(targets, "line"))
    within = Window.partitionBy("line", "size_class", "bucket").orderBy("size", "key")
    offset = (F.pmod(F.xxhash64("line", F.lit(seed)), F.lit(OFFSET_STEPS)) + 0.5) / OFFSET_STEPS
    end = F.col("before") + F.col("nth")
    return (rows.join(places, ["line", "size_class", "bucket"])
            .withColumn("nth", F.row_number().over(within))
            .select("row", "size", "source_size", "target",
                    (F.floor(end * F.col("rate") + offset) - F.floor((end - 1) * F.col("rate") + offset))
                    .cast("int").alias("copies")))


def mix(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as ``draw`` takes it."""
    return (draw(docs, size, **options).where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
            .select("row.*"))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, its words, its source's words and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return draw(sized, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
