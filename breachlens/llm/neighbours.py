"""Nearest neighbours by Euclidean distance, scanning as few dimensions as the distance needs.

Vectors are dealt into lists by their nearest centre. The lists nearest to a query give a distance within which its neighbours
must be; then every list that reaches into that distance is searched, however many those are. Within a list, vectors are rotated at random, so that a distance over the first dimensions tells the whole distance within known bounds.
Candidates are scanned in blocks of columns; after each block, a test drops those whose distance so far is too large to end
among the nearest. Distances of the remaining ones are computed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.llm.common import stored
from breachlens.sources.tables import read_table

SAMPLE = 20_000
LIST_ROWS = 500
MOST_LISTS = 1_000
LEAST_CANDIDATES = 1_000
BLOCK_ROWS = 4_000
COLUMNS = 16
CONFIDENCE = 2.1


@dataclass
class Index:
    """Centres of the lists, and a rotation."""

    centres: np.ndarray
    rotation: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_index(sample: np.ndarray, lists: int, seed: int = 7, rounds: int = 12) -> Index:
    """Centres by k-means on the sample, and a random rotation."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)].astype(np.float64)
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    rotation, _ = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))
    return Index(centres, rotation)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column without nulls, all of one length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 1))


def nearest_rows(query: np.ndarray, rows: np.ndarray, count: int, columns: int = COLUMNS, confidence: float = CONFIDENCE,
                 limit: float = np.inf) -> np.ndarray:
    """Places of the rotated rows that may be among the ``count`` nearest to a rotated query, within a squared distance."""
    size = len(query)
    left, sums = np.arange(len(rows)), np.zeros(len(rows))
    for begin in range(0, size, columns):
        end = min(begin + columns, size)
        gaps = rows[left, begin:end] - query[begin:end]
        sums = sums + np.einsum("ij,ij->i", gaps, gaps)
        if begin == 0 and len(rows) > count:
            first = np.argpartition(sums, count - 1)[:count]
            limit = min(limit, ((rows[first] - query) ** 2).sum(axis=1).max())
        share = 1.0 if end == size else end / size * (1 + confidence / np.sqrt(end)) ** 2
        good = sums <= limit * share * (1 + 1e-5) + 1e-12
        left, sums = left[good], sums[good]
    if len(left) > count:
        left = left[sums <= np.partition(sums, count - 1)[count - 1] * (1 + 1e-5) + 1e-12]
    return left


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has the given size, is not zero, and has only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", count: int = 10) -> DataFrame:
    """The nearest other rows of every row for which ``queries`` holds: query_id, rank, vec_id, score.

    ``score`` is the distance; ties go to the smaller key. Vectors of another size than most, zero vectors and those with
    null or non-finite numbers take no part. The index is fitted on ``SAMPLE`` rows and holds all. Lists are cut into
    blocks of about ``BLOCK_ROWS``, so no task holds a whole large list. No usable vectors give no rows.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    common = named.where("size(v) > 0").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    held = named.where(usable(F.col("v"), common["size"] if common else 0) & F.col("id").isNotNull())
    sample = held.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toArrow()["v"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = int(min(MOST_LISTS, held.count() // LIST_ROWS + 1))
    shared = spark.sparkContext.broadcast(fit_index(_matrix(sample), lists))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gaps = _distances(_matrix(batch.column("v")), shared.value.centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(gaps.argmin(axis=1), pa.int32()), pa.array(np.sqrt(gaps.min(axis=1)))],
                                                 ["id", "v", "asks", "list", "away"])

    dealt = stored(held.mapInArrow(assign, "id long, v array<double>, asks boolean, list int, away double"), "vector-lists")
    sizes, reach = np.zeros(lists, np.int64), np.zeros(lists)
    for row in dealt.groupBy("list").agg(F.count("*").alias("size"), F.max("away").alias("reach")).collect():
        sizes[row["list"]], reach[row["list"]] = row["size"], row["reach"]
    blocks = np.maximum(-(-sizes // BLOCK_ROWS), 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away, within = _distances(_matrix(batch.column("v")), shared.value.centres), batch.column("within").to_numpy()
                order = away.argsort(axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                far, own = np.sqrt(np.take_along_axis(away, order, axis=1)), reach[order]
                # No vector of a list is nearer than its centre less its reach. The last term is for rounding.
                reached = far - own <= within[:, None] + 1e-6 * (far + own)
                near = (sizes[order] > 0) & np.where(np.isnan(within)[:, None], before < LEAST_CANDIDATES, reached)
                row, lists_ = np.nonzero(near)[0], order[near]
                times = blocks[lists_]
                block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row = np.repeat(row, times)
                yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(row)) for c in ("id", "v", "within")],
                                                  pa.array(np.repeat(lists_, times), pa.int32()), pa.array(block, pa.int32())],
                                                 ["id", "v", "within", "list", "block"])

    in_list = F.get(F.lit([int(b) for b in blocks]), F.col("list"))
    rows = dealt.select("id", "v", "list", F.pmod(F.xxhash64("id"), in_list).cast("int").alias("block"))

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            questions, own, ids = _matrix(left["v"]), _matrix(right["v"]), right["id"].to_numpy()
            turned = own @ shared.value.rotation
            limits = np.nan_to_num(left["within"].to_numpy(), nan=np.inf, posinf=np.inf) ** 2
            for query, original, turned_query, limit in zip(left["id"].to_numpy(), questions, questions @ shared.value.rotation, limits):
                near = nearest_rows(turned_query, turned, count + 1, limit=limit)
                near = near[ids[near] != query]
                exact = np.sqrt(((own[near] - original) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:count]
                found.append((np.full(len(best), query), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    def nearest(asked: DataFrame) -> DataFrame:
        """Neighbours in all lists within reach; where ``within`` is not a number, in the nearest lists."""
        copies = asked.select("id", "v", "within").mapInArrow(probe, "id long, v array<double>, within double, list int, block int")
        return copies.groupBy("list", "block").cogroup(rows.groupBy("list", "block")).applyInArrow(scan, "query_id long, vec_id long, score double")

    asked = dealt.where("asks").select("id", "v")
    first = nearest(asked.withColumn("within", F.lit(float("nan")))).groupBy(F.col("query_id").alias("id")).agg(
        F.get(F.sort_array(F.collect_list("score")), F.lit(count - 1)).alias("within"))
    near = nearest(asked.join(first, "id", "left").withColumn("within", F.coalesce("within", F.lit(float("inf")))))
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return search(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
