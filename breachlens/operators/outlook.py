"""Lasting shifts in each sector's incidents, and what recent quarters will come to once late reports are in."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlens.functions import period_date, quarter_month, utc_wall_clock
from breachlens.schema import QUARTER_MONTHS

MOST_LAG = 12
RUNS = "sector string, first int, quarters int, mean_incidents double, change_pct double"


def quarter_number(year: str = "year", quarter: str = "quarter") -> Column:
    """Number of quarters since the year 0; null for quarters that are not recognised."""
    place = F.array_position(F.lit(list(QUARTER_MONTHS)), F.col(quarter)).cast("int")
    return F.when(place > 0, F.col(year) * 4 + place - 1)


def _period(number: Column) -> Column:
    return F.make_date(F.floor(number / 4).cast("int"), (number % 4 * 3 + 2).cast("int"), F.lit(1))


def best_runs(counts: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs that minimise squared differences from each run's mean plus a penalty per cut.

    Of totals equal within 1e-9, the one with fewer cuts wins, then the one with earlier cuts.
    """
    n = len(counts)
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (counts, counts.astype(float) ** 2))
    cost = lambda i, j: squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
    # rest[k][i]: least cost of the counts from i on in k + 1 runs.
    rest = [[cost(i, n) for i in range(n)] + [np.inf]]
    for _ in range(n - 1):
        rest.append([min((cost(i, j) + rest[-1][j] for j in range(i + 1, n)), default=np.inf) for i in range(n)] + [np.inf])
    totals = [rest[k][0] + k * penalty for k in range(n)]
    near = lambda x, least: x <= least + 1e-9 * max(abs(least), 1.0)
    cuts = next(k for k in range(n) if near(totals[k], min(totals)))
    starts = [0]
    for k in range(cuts, 0, -1):
        i = starts[-1]
        starts.append(next(j for j in range(i + 1, n) if near(cost(i, j) + rest[k - 1][j], rest[k][i])))
    return starts


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for sector, counts in zip(batch["sector"], batch["counts"]):
            counts = np.asarray(counts, float)
            usual = max(1.0, counts.mean(), float(np.median(np.diff(counts) ** 2)))
            starts = best_runs(counts, 3 * np.log(len(counts)) * usual)
            before = None
            for i, j in zip(starts, [*starts[1:], len(counts)]):
                mean = float(counts[i:j].mean())
                found.append((sector, i, j - i, mean, (mean - before) / before * 100 if before else None))
                before = mean
        yield pd.DataFrame(found, columns=["sector", "first", "quarters", "mean_incidents", "change_pct"])


def sector_trend_breaks(view: DataFrame, first_year: int = 2017, last_year: int = 2024) -> DataFrame:
    """Runs of quarters at one level, per sector: first and last quarter, length, mean and change against the run before.

    A cut must explain more than ordinary ups and downs, which are measured by the sector's own changes from quarter to
    quarter. Only counts leave the aggregation, as many per sector as there are quarters.
    """
    start, size = first_year * 4, (last_year - first_year + 1) * 4
    place = quarter_number() - start
    counts = view.where(place.between(0, size - 1)).groupBy("sector", place.alias("place")).agg(F.count("*").alias("n"))
    by_place = counts.groupBy("sector").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("found"))
    series = by_place.select("sector", F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0))).alias("counts"))
    return series.mapInPandas(_runs, RUNS).select(
        "sector", _period(F.col("first") + start).alias("from_period"), _period(F.col("first") + F.col("quarters") + start - 1).alias("to_period"),
        "quarters", "mean_incidents", "change_pct")


def load_lags(view: DataFrame, as_of: datetime) -> DataFrame:
    """Incidents loaded before a time by sector, quarter, age of the quarter and quarters until they were loaded."""
    loaded, last = utc_wall_clock("loaded_at"), as_of.year * 4 + (as_of.month - 1) // 3 - 1
    lag = F.year(loaded) * 4 + F.quarter(loaded) - 1 - quarter_number()
    period = period_date("year", quarter_month("quarter"))
    return (view.where((F.col("loaded_at") < F.lit(as_of)) & lag.between(0, MOST_LAG))
            .groupBy("sector", period.alias("period"), F.least(F.lit(MOST_LAG), last - quarter_number()).alias("age"), lag.alias("lag"))
            .agg(F.count("*").alias("n")))


def project_late_reports(lags: DataFrame) -> DataFrame:
    """Incidents loaded for each sector and quarter, and those expected once late reports are in.

    ``lags`` are stored counts by ``load_lags``. How much a quarter still grows is taken from older quarters of all sectors.
    """
    def seen(age: int, lag: int) -> Column:
        return F.sum(F.when((F.col("age") > age) & (F.col("lag") <= lag), F.col("n")).otherwise(0))
    growth = lags.agg(F.array(*[F.try_divide(seen(d, d + 1).cast("double"), seen(d, d)) for d in range(MOST_LAG)]).alias("growth")).scalar()
    known = lags.groupBy("sector", "period", "age").agg(F.sum("n").alias("loaded_incidents")).withColumn("growth", growth)
    ahead = F.aggregate(F.slice("growth", F.col("age") + 1, F.lit(MOST_LAG)), F.lit(1.0), lambda total, x: total * x)
    return known.select("sector", "period", "loaded_incidents", (F.col("loaded_incidents") * ahead).alias("expected_incidents"))


PROJECT_LATE_REPORTS_SQL = """
WITH r AS (SELECT sector, year, CAST(substr(quarter, 5) AS INTEGER) AS q, loaded_at AT TIME ZONE 'UTC' AS t FROM incident_reports
           WHERE year IS NOT NULL AND sector IS NOT NULL AND incident_category IS NOT NULL
             AND quarter IN ('Qtr 1', 'Qtr 2', 'Qtr 3', 'Qtr 4') AND loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
l AS (SELECT sector, make_date(year, 3 * q - 1, 1) AS period, least(12, 2023 * 4 + 3 - (year * 4 + q - 1)) AS age,
             year(t) * 4 + quarter(t) - 1 - (year * 4 + q - 1) AS lag FROM r),
k AS (SELECT * FROM l WHERE lag BETWEEN 0 AND 12),
g AS (SELECT d, CAST(count(*) FILTER (WHERE lag <= d + 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE lag <= d), 0) AS growth
      FROM range(12) AS t(d) LEFT JOIN k ON k.age > d GROUP BY d),
s AS (SELECT sector, period, age, count(*) AS loaded_incidents FROM k GROUP BY ALL)
SELECT sector, period, loaded_incidents,
       CASE WHEN age = 12 THEN CAST(loaded_incidents AS DOUBLE)
            WHEN (SELECT count(growth) = 12 - age FROM g WHERE d >= age)
            THEN loaded_incidents * (SELECT product(growth) FROM g WHERE d >= age) END AS expected_incidents
FROM s
"""
