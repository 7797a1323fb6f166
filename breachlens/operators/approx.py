"""One-pass approximate summaries for very large tables.

Each estimate comes from a mergeable sketch built per task and combined after
the shuffle (HyperLogLog++ for distinct counts, a frequent-items sketch for
heavy hitters, quantile summaries for medians), so a hot key costs no more
than any other and no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.model.split import expand_copies
from breachlens.schema import BANDS


def approx_distinct_references(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct references per year (relative standard deviation ``rsd``)."""
    return (clean.where(F.col("year").isNotNull() & F.col("bi_reference").isNotNull())
            .groupBy("year")
            .agg(F.approx_count_distinct("bi_reference", rsd).cast("double").alias("references_est")))


def approx_top_types(view: DataFrame, min_share: float = 0.01, slack: float = 0.0005,
                     max_items: int = 16384) -> DataFrame:
    """Incident types holding at least ``min_share`` of the selection, with estimated counts.

    The frequent-items sketch tracks ``max_items`` items, so its count error is
    far below ``slack`` x N; types are reported when the estimate reaches
    (min_share - slack) x N, which keeps every true heavy hitter and drops
    types clearly below the share.
    """
    k = int(1 / (min_share - slack)) + 1
    summary = view.agg(
        F.count("*").alias("_n"),
        F.expr(f"approx_top_k(incident_type, {k}, {max_items})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_t"))
    return (items.where(F.col("_t.item").isNotNull()
                        & (F.col("_t.count") >= F.lit(min_share - slack) * F.col("_n")))
            .select(F.col("_t.item").alias("incident_type"), F.col("_t.count").cast("bigint").alias("est_incidents")))


def approx_band_median_by_sector(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median impact band per sector, over rows with a listed band."""
    banded = view.where(F.col("band_rank").isNotNull())
    per_sector = banded.groupBy("sector").agg(
        F.count("*").alias("banded_rows"),
        F.percentile_approx("band_rank", 0.5, accuracy).cast("int").alias("median_band_rank"),
    )
    labels = F.array(*[F.lit(b) for b in BANDS])
    return per_sector.withColumn("median_band", F.element_at(labels, F.col("median_band_rank")))


def sample_incidents(view: DataFrame, fraction: float = 0.01, seed: int = 42, chunk: int = 4096) -> DataFrame:
    """Bernoulli sample: each row is kept independently with probability ``fraction``.

    A seeded hash of a row's content and its number among equal rows decides, so the same seed and rows give the
    same sample however the table is split into files and tasks. Only hashes are shuffled to draw the rows, and many equal
    rows are drawn in chunks by several tasks.
    """
    columns = view.columns
    content = F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])
    chunks = (view.groupBy(content.alias("_content")).agg(F.count("*").alias("_copies"))
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk)))))
    large = chunks.where(F.col("_copies") > chunk).repartition("_content", "_chunk")
    copy = F.sequence(F.col("_chunk") * chunk + 1, F.least("_copies", (F.col("_chunk") + 1) * chunk))
    copies = chunks.where(F.col("_copies") <= chunk).unionByName(large).select("_content", F.explode(copy).alias("_copy"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "_content", "_copy"), F.lit(1 << 52)) / float(1 << 52)
    drawn = copies.where(chance < fraction).groupBy("_content").agg(F.count("*").alias("_drawn"))
    found = view.withColumn("_content", content).join(drawn, "_content").groupBy(*columns).agg(F.first("_drawn").alias("_drawn"))
    return expand_copies(found, "_drawn", chunk).select(*columns)
