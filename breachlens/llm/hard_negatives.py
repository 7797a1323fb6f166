"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Scores are inner products. Rows are dealt by length into buckets, longest first. A bucket holds each coordinate of its
directions as a sorted list. A score that must be reached bounds the angle to the anchor, and so the range in which each
coordinate can lie: only rows in the ranges of all the anchor's largest coordinates are candidates, and their scores are
computed exactly. Buckets too short for the score are not visited. No candidate is lost, whatever the ranges are worth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.llm.common import stored
from breachlens.sources.tables import read_table

BUCKET_ROWS = 8_000
PACK_ROWS = 4_000
FIRST_ROWS = 2_000
FOCUS = 3
SLACK = 1e-9
FOUND = "anchor_id long, place int, id long, score double"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column without nulls, all of one length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 1))


class Bucket:
    """Rows of similar length with a sorted list for each coordinate that an anchor asks for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0.0)
        self.directions = vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all rows whose score with the anchor may reach ``least``."""
        length = np.linalg.norm(anchor)
        if least <= 0 or not length:
            return np.arange(len(self.ids)) if least <= 0 else np.zeros(0, np.int64)
        cosine = least / (length * self.longest) - SLACK if self.longest else 2.0
        if cosine > 1:
            return np.zeros(0, np.int64)
        hits = np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        for f in focus:
            if f not in self.lists:
                order = np.argsort(self.directions[:, f], kind="stable")
                self.lists[f] = order, self.directions[order, f]
            order, values = self.lists[f]
            angle, wide = np.arccos(np.clip(anchor[f] / length, -1, 1)), np.arccos(cosine)
            range_ = np.cos(min(np.pi, angle + wide)) - SLACK, np.cos(max(0.0, angle - wide)) + SLACK
            hits[order[np.searchsorted(values, range_[0]):np.searchsorted(values, range_[1], side="right")]] += 1
        return np.flatnonzero(hits == len(focus))

    def best(self, key: int, label: str, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool,
             count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each range of 100 times the score, its place and the ids and scores of the ``count`` best rows in it.

        Rows have the anchor's label if ``same``, else another one. The anchor itself is left out.
        """
        asked = np.flatnonzero(lows <= highs)
        if not len(asked):
            return
        near = self.candidates(anchor, lows[asked].min() / 100)
        near = near[((self.labels[near] == label) == same) & (self.ids[near] != key)]
        scores = self.vectors[near] @ anchor
        for place in asked:
            inside = np.flatnonzero((100 * scores >= lows[place]) & (100 * scores <= highs[place]))
            if len(inside) > count:
                inside = inside[scores[inside] >= np.partition(scores[inside], -count)[-count]]
            order = inside[np.lexsort((self.ids[near[inside]], -scores[inside]))][:count]
            yield int(place), self.ids[near[order]], scores[order]


def _bucket(table: pa.Table | pa.RecordBatch) -> Bucket:
    return Bucket(table["id"].to_numpy(), np.array(table["label"].to_pylist(), object), _matrix(table["v"]))


def _anchors(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    columns = [table["id"].to_pylist(), table["label"].to_pylist(), _matrix(table["v"]), _matrix(table["lows"]), _matrix(table["highs"])]
    return zip(*columns)


def _search(rows: DataFrame, asked: DataFrame, same: bool, count: int) -> DataFrame:
    """The ``count`` best rows in each range of each asking row: anchor_id, place, id, score and rank.

    ``asked`` has id, label, v, and the arrays lows and highs.
    """
    spark = rows.sparkSession
    lengths = rows.groupBy("bucket").agg(F.max("length").alias("longest")).toPandas()  # one number for thousands of rows
    first = rows.orderBy(F.xxhash64("id"), "id").limit(FIRST_ROWS).select("id", "label", "v").toArrow()
    shared = spark.sparkContext.broadcast((first, lengths["bucket"].to_numpy(), lengths["longest"].to_numpy()))
    packs = asked.count() // PACK_ROWS + 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each asking row for every bucket that can hold one of its best, with lows raised by some first rows."""
        table, buckets, longest = shared.value
        sample = _bucket(table)
        for batch in batches:
            at, to, raised = [], [], []
            for i, (key, label, v, lows, highs) in enumerate(_anchors(batch)):
                lows = lows.copy()
                for place, ids, scores in sample.best(key, label, v, lows, highs, same, count):
                    if len(ids) == count:
                        lows[place] = max(lows[place], 100 * scores[-1])
                some = lows <= highs
                reached = buckets[longest * np.linalg.norm(v) * (1 + SLACK) >= lows[some].min() / 100] if some.any() else []
                at += [i] * len(reached)
                to += list(reached)
                raised += [lows] * len(reached)
            copies = batch.take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(copies[c] for c in ("id", "label", "v")), pa.array(raised, pa.list_(pa.float64())), copies["highs"],
                                              pa.array(to, pa.int32()), copies["pack"]], ["id", "label", "v", "lows", "highs", "bucket", "pack"])

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            bucket = _bucket(right)
            for key, label, v, lows, highs in _anchors(left):
                found += [(np.full(len(ids), key), np.full(len(ids), place), ids, scores)
                          for place, ids, scores in bucket.best(key, label, v, lows, highs, same, count)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 4
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.float64()
        return pa.table([pa.array(c, pa.float64()).cast(k) if not found else pa.array(c, k) for c, k in zip(columns, kinds)],
                        ["anchor_id", "place", "id", "score"])

    packed = asked.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int"))
    copies = packed.select("id", "label", "v", "lows", "highs", "pack").mapInArrow(
        visit, "id long, label string, v array<double>, lows array<double>, highs array<double>, bucket int, pack int")
    held = rows.select("id", "label", "v", "bucket", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack"))
    near = copies.groupBy("bucket", "pack").cogroup(held.groupBy("bucket", "pack")).applyInArrow(scan, FOUND)
    best_first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5,
         negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows for which ``anchors`` holds. Their positives are the best other rows of their label, the negatives
    the best rows of other labels that score from ``least`` to ``most`` percent of the positive. Ties go to the smaller key.
    Rows without a key or label, and vectors that are null, hold null or non-finite numbers or have another size than most,
    take no part. Of rows that repeat a key, the first by label and vector does. Scores of whole numbers are exact up to 2^46.
    """
    v = F.col(vector).cast("array<double>")
    named = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), v.alias("v"), anchors.alias("asks"))
    common = named.where("size(v) > 0").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") == (common["size"] if common else 0)) & finite)
    once = usable.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    held = stored(once.withColumn("length", length), "mined-vectors")
    buckets = held.count() // BUCKET_ROWS + 1
    rows = stored(held.repartitionByRange(buckets, F.desc("length"), F.xxhash64("id")).withColumn("bucket", F.spark_partition_id()), "length-buckets")
    asked = rows.where("asks").select("id", "label", "v")
    everything = [F.array(F.lit(x)).alias(name) for x, name in ((float("-inf"), "lows"), (float("inf"), "highs"))]
    best = stored(_search(rows, asked.select("*", *everything), True, positives), "positives")
    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("best"))

    def bounds(percent: int, missing: float) -> Column:
        """Bounds of an anchor's ranges. Anchors with fewer positives than others ask for ranges that nothing is in."""
        return F.concat(F.transform("best", lambda b: b["score"] * percent), F.array_repeat(F.lit(missing), F.lit(positives) - F.size("best")))
    full = bounds(least, 1.0).alias("lows"), bounds(most, 0.0).alias("highs")
    hard = _search(rows, asked.join(scores, "id").select("id", "label", "v", *full), False, negatives)
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives_of_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Numbers are counted in whole 256ths, so scores are exact. Every seventh row gets the next label, as wrong labels that a
    miner has to live with.
    """
    shown = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, tables, "embeddings").select("vec_id", shown.alias("label"), F.when(finite, whole).alias("embedding"))
    return mine(rows, F.col("vec_id") % 100 == 0).withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
