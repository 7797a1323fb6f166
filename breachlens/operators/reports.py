"""Dashboard panels: headline indicators, breakdowns, trends and top-k lists.

Every panel is an aggregate over a selection of clean incident rows. Counts are
hash aggregates with a map-side partial phase, so a skewed key (one sector or
type holding much of the table) is pre-combined in every task before the
shuffle. Ranking and densifying happen on the aggregated rows, whose number is
bounded by the label domains, never on fact rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlens.functions import is_high_impact
from breachlens.functions.predicates import selection_predicate
from breachlens.operators.incidents import DEFAULT_VIEW_SQL
from breachlens.schema import BANDS, CYBER, LABELS, NON_CYBER


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator, 0.0 when the denominator is zero."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.coalesce(F.try_divide(num.cast("double") * F.lit(100.0), den), F.lit(0.0))


def tally(cond: Column | None = None, weight: str | None = None) -> Column:
    """Number of rows (matching ``cond``); with ``weight``, the sum of that count column instead.

    The weighted form lets a panel run on pre-counted cells instead of rows.
    """
    if weight is None:
        return F.count("*") if cond is None else F.count_if(cond)
    w = F.col(weight) if cond is None else F.when(cond, F.col(weight))
    return F.coalesce(F.sum(w), F.lit(0)).cast("bigint")


def _kpi_aggs(pred: Column | None = None, weight: str | None = None) -> list[Column]:
    base = F.lit(True) if pred is None else pred
    return [
        tally(base, weight).alias("total_incidents"),
        tally(base & (F.col("incident_category") == CYBER), weight).alias("_cyber"),
        tally(base & is_high_impact("band_rank"), weight).alias("_high"),
    ]


def _kpi_columns() -> list[Column]:
    return [
        F.col("total_incidents"),
        pct("_cyber", "total_incidents").alias("pct_cyber"),
        pct("_high", "total_incidents").alias("pct_high_impact"),
    ]


# ---------------------------------------------------------------- indicators

DASHBOARD_KPIS_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL})
SELECT (SELECT count(*) FROM v) AS total_incidents,
       coalesce((SELECT CAST(count(*) FILTER (WHERE incident_category = 'Cyber') AS DOUBLE) * 100
                 / nullif(count(*), 0) FROM v), 0.0) AS pct_cyber,
       coalesce((SELECT CAST(count(*) FILTER (WHERE band_rank >= 4) AS DOUBLE) * 100
                 / nullif(count(*), 0) FROM v), 0.0) AS pct_high_impact,
       (SELECT min(year) FROM incident_reports) AS year_min,
       (SELECT max(year) FROM incident_reports) AS year_max
"""


def headline_kpis(clean: DataFrame, years: Iterable[int] | None = None,
                  sectors: Iterable[str] | None = None,
                  categories: Iterable[str] | None = None, weight: str | None = None) -> DataFrame:
    """One row: incident count, percent cyber, percent high impact and the selected year range.

    The year range follows the year filter alone: the selected years as given,
    or every non-null year of the table when all are selected. One pass over
    the table computes both the selection counts and the table's year range.
    """
    pred = selection_predicate(years, sectors, categories)
    aggs = _kpi_aggs(pred, weight)
    if years is None:
        aggs += [F.min("year").alias("year_min"), F.max("year").alias("year_max")]
    out = clean.agg(*aggs)
    if years is None:
        return out.select(*_kpi_columns(), "year_min", "year_max")
    chosen = list(dict.fromkeys(years))
    lo = F.lit(min(chosen) if chosen else None).cast("int")
    hi = F.lit(max(chosen) if chosen else None).cast("int")
    return out.select(*_kpi_columns(), lo.alias("year_min"), hi.alias("year_max"))


def kpis_by(view: DataFrame, key: str) -> DataFrame:
    """Headline indicators per value of one column of the selection."""
    return view.groupBy(key).agg(*_kpi_aggs()).select(key, *_kpi_columns())


def _kpis_by_sql(key: str) -> str:
    return f"""
WITH v AS ({DEFAULT_VIEW_SQL})
SELECT {key}, count(*) AS total_incidents,
       CAST(count(*) FILTER (WHERE incident_category = 'Cyber') AS DOUBLE) * 100 / count(*) AS pct_cyber,
       CAST(count(*) FILTER (WHERE band_rank >= 4) AS DOUBLE) * 100 / count(*) AS pct_high_impact
FROM v GROUP BY {key}
"""


KPIS_BY_YEAR_SQL = _kpis_by_sql("year")
KPIS_BY_SECTOR_SQL = _kpis_by_sql("sector")
QUARTERLY_KPIS_SQL = _kpis_by_sql("period")


# ---------------------------------------------------------------- time trends

INCIDENTS_OVER_TIME_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL})
SELECT period, incident_category, count(*) AS incidents FROM v GROUP BY 1, 2 ORDER BY 1, 2
"""

INCIDENTS_OVER_TIME_DENSE_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     c AS (SELECT period, incident_category, count(*) AS n FROM v GROUP BY 1, 2)
SELECT p.period, k.incident_category, coalesce(c.n, 0) AS incidents
FROM (SELECT DISTINCT period FROM v) p CROSS JOIN (SELECT DISTINCT incident_category FROM v) k
LEFT JOIN c ON c.period = p.period AND c.incident_category = k.incident_category
"""


def incidents_over_time(view: DataFrame, weight: str | None = None) -> DataFrame:
    """Quarterly counts by category for observed pairs, in period order."""
    return (view.groupBy("period", "incident_category").agg(tally(None, weight).alias("incidents"))
            .orderBy("period", "incident_category"))


def densify(counts: DataFrame, row_key: str, col_key: str, value: str) -> DataFrame:
    """Every (row_key, col_key) pair of the observed values, with 0 for missing pairs.

    Each row key holds its counts in a map. A window over all row keys gathers the
    column keys (both are bounded by the label domains), and each row key expands
    against them, so no join pairs rows with rows and the counts are made once.
    """
    per_row = counts.groupBy(row_key).agg(
        F.map_from_entries(F.collect_list(F.struct(col_key, value))).alias("_cells"))
    keys = F.array_distinct(F.flatten(F.collect_set(F.map_keys("_cells")).over(Window.partitionBy())))
    return (per_row.withColumn("_keys", keys).select(row_key, F.explode("_keys").alias(col_key), "_cells")
            .select(row_key, col_key,
                    F.coalesce(F.try_element_at("_cells", F.col(col_key)), F.lit(0)).cast("bigint").alias(value)))


def incidents_over_time_dense(view: DataFrame) -> DataFrame:
    """Counts for every observed period and every observed category, zero where none."""
    counts = view.groupBy("period", "incident_category").agg(F.count("*").alias("incidents"))
    return densify(counts, "period", "incident_category", "incidents")


SECTOR_YEAR_TREND_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     c AS (SELECT sector, year, count(*) AS incidents FROM v GROUP BY 1, 2)
SELECT a.sector, a.year, a.incidents, coalesce(b.incidents, 0) AS prev_incidents,
       CASE WHEN coalesce(b.incidents, 0) = 0 THEN NULL
            ELSE CAST(a.incidents - b.incidents AS DOUBLE) * 100 / b.incidents END AS change_pct
FROM c a LEFT JOIN c b ON a.sector = b.sector AND a.year = b.year + 1
"""


def sector_year_trend(view: DataFrame) -> DataFrame:
    """Yearly counts per sector with the change against the same sector's previous year."""
    counts = view.groupBy("sector", "year").agg(F.count("*").alias("incidents"))
    year_before = Window.partitionBy("sector").orderBy("year").rangeBetween(-1, -1)
    prev_n = F.coalesce(F.col("prev_incidents"), F.lit(0))
    return counts.withColumn("prev_incidents", F.sum("incidents").over(year_before)).select(
        "sector", "year", "incidents", prev_n.alias("prev_incidents"),
        F.try_divide((F.col("incidents") - prev_n).cast("double") * F.lit(100.0),
                     F.when(prev_n != 0, prev_n)).alias("change_pct"),
    )


# ---------------------------------------------------------------- breakdowns

CATEGORY_COUNTS_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL})
SELECT incident_category, count(*) AS incidents,
       CAST(row_number() OVER (ORDER BY count(*) DESC, incident_category) AS INTEGER) AS rank
FROM v GROUP BY 1
"""

SECTOR_CATEGORY_COUNTS_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL})
SELECT sector, incident_category, count(*) AS incidents FROM v GROUP BY 1, 2
"""

SECTOR_CATEGORY_MATRIX_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL})
SELECT sector, count(*) FILTER (WHERE incident_category = 'Cyber') AS cyber,
       count(*) FILTER (WHERE incident_category = 'Non Cyber') AS non_cyber
FROM v GROUP BY 1
"""


def ranked(counts: DataFrame, key: str, value: str = "incidents", partition: tuple[str, ...] = ()) -> Column:
    """Row number by count descending, ties by key ascending (code point order)."""
    w = Window.orderBy(F.desc(value), F.asc(key))
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.desc(value), F.asc(key))
    return F.row_number().over(w)


def category_counts(view: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per category, largest first, with their rank."""
    counts = view.groupBy("incident_category").agg(tally(None, weight).alias("incidents"))
    return counts.withColumn("rank", ranked(counts, "incident_category"))


def sector_category_counts(view: DataFrame) -> DataFrame:
    """Rows per observed (sector, category) pair."""
    return view.groupBy("sector", "incident_category").agg(F.count("*").alias("incidents"))


def sector_category_matrix(view: DataFrame, categories: Iterable[str] = LABELS,
                           weight: str | None = None) -> DataFrame:
    """One row per sector with a count column per listed category; other categories feed no column."""
    aggs = [tally(F.col("incident_category") == c, weight).alias(c.lower().replace(" ", "_"))
            for c in categories]
    return view.groupBy("sector").agg(*aggs)


FACET_CROSSTAB_SQL = """
SELECT CAST(time_to_report AS VARCHAR) AS value_a, CAST(incident_category AS VARCHAR) AS value_b,
       count(*) AS incidents
FROM incident_reports
WHERE year IS NOT NULL AND sector IS NOT NULL AND incident_category IS NOT NULL
  AND time_to_report IS NOT NULL
GROUP BY 1, 2
"""

CROSSTAB_COLUMNS = (
    "year", "quarter", "data_subject_type", "data_type", "decision_taken", "incident_category",
    "incident_type", "subjects_band", "sector", "time_to_report",
)


def facet_crosstab(view: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Counts of every observed pair of non-null values of two raw columns, values as text."""
    if col_a == col_b or col_a not in CROSSTAB_COLUMNS or col_b not in CROSSTAB_COLUMNS:
        raise ValueError(f"crosstab needs two different columns among {CROSSTAB_COLUMNS}")
    a = F.col(col_a).cast("string")
    b = F.col(col_b).cast("string")
    return (view.where(a.isNotNull() & b.isNotNull())
            .groupBy(a.alias("value_a"), b.alias("value_b")).agg(F.count("*").alias("incidents")))


TYPE_LABEL_PURITY_SQL = """
SELECT incident_type, count(*) FILTER (WHERE incident_category = 'Cyber') AS cyber,
       count(*) FILTER (WHERE incident_category = 'Non Cyber') AS non_cyber, count(*) AS row_count,
       CAST(count(*) FILTER (WHERE incident_category = 'Cyber') AS DOUBLE) / count(*) AS cyber_share
FROM incident_reports WHERE incident_category IN ('Cyber', 'Non Cyber') GROUP BY 1
"""


def type_label_purity(clean: DataFrame) -> DataFrame:
    """Per incident type (null types as one row), how its labelled rows split between the classes."""
    labelled = clean.where(F.col("incident_category").isin(list(LABELS)))
    counts = labelled.groupBy("incident_type").agg(
        F.count_if(F.col("incident_category") == CYBER).alias("cyber"),
        F.count_if(F.col("incident_category") == NON_CYBER).alias("non_cyber"),
        F.count("*").alias("row_count"),
    )
    return counts.withColumn("cyber_share", F.try_divide(F.col("cyber").cast("double"), F.col("row_count")))


# ---------------------------------------------------------------- impact bands

IMPACT_BY_CATEGORY_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     b AS (SELECT * FROM (VALUES ('1 to 9', 1), ('10 to 99', 2), ('100 to 1k', 3), ('1k to 10k', 4),
                                 ('10k to 100k', 5), ('Over 100k', 6)) t(subjects_band, band_rank))
SELECT b.subjects_band, b.band_rank, c.incident_category,
       (SELECT count(*) FROM v WHERE v.band_rank = b.band_rank
                              AND v.incident_category = c.incident_category) AS incidents
FROM b CROSS JOIN (SELECT DISTINCT incident_category FROM v) c
"""

IMPACT_DISTRIBUTION_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     b AS (SELECT * FROM (VALUES ('1 to 9', 1), ('10 to 99', 2), ('100 to 1k', 3), ('1k to 10k', 4),
                                 ('10k to 100k', 5), ('Over 100k', 6)) t(subjects_band, band_rank)),
     n AS (SELECT b.subjects_band, b.band_rank, (SELECT count(*) FROM v WHERE v.band_rank = b.band_rank) AS incidents
           FROM b WHERE EXISTS (SELECT 1 FROM v))
SELECT subjects_band, band_rank, incidents,
       CAST(incidents AS DOUBLE) / nullif(sum(incidents) OVER (), 0) AS share
FROM n
"""


def _band_counts(weight: str | None = None) -> list[Column]:
    return [tally(F.col("band_rank") == r, weight).alias(f"_band{r}") for r in range(1, len(BANDS) + 1)]


def _band_rows() -> Column:
    """Six rows, one per band, from the per-band count columns."""
    return F.inline(F.array(*[
        F.struct(F.lit(label).alias("subjects_band"), F.lit(r).alias("band_rank"),
                 F.col(f"_band{r}").alias("incidents"))
        for r, label in enumerate(BANDS, start=1)
    ]))


def impact_by_category(view: DataFrame, weight: str | None = None) -> DataFrame:
    """Counts by band and category, every band for every category in the selection.

    One aggregate per category with a counter per band, then six rows per
    category: the grid is dense without any join.
    """
    per_cat = view.groupBy("incident_category").agg(*_band_counts(weight))
    return (per_cat.select("incident_category", _band_rows())
            .select("subjects_band", "band_rank", "incident_category", "incidents"))


def impact_distribution(view: DataFrame, weight: str | None = None) -> DataFrame:
    """Counts of the six bands with their share of the banded rows; no rows for an empty selection."""
    totals = view.agg(tally(None, weight).alias("_rows"), *_band_counts(weight)).where(F.col("_rows") > 0)
    rows = totals.select(_band_rows())
    banded = F.sum("incidents").over(Window.partitionBy())
    return rows.withColumn("share", F.try_divide(F.col("incidents").cast("double"), banded))


# ---------------------------------------------------------------- top-k

TOP_INCIDENT_TYPES_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     c AS (SELECT incident_type, count(*) AS incidents FROM v WHERE incident_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, incident_type) AS INTEGER) AS rank,
       incident_type, incidents
FROM c ORDER BY incidents DESC, incident_type LIMIT 10
"""

SECTOR_DRILLDOWN_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     c AS (SELECT incident_type, count(*) AS incidents FROM v
           WHERE incident_type IS NOT NULL AND sector = 'Health care' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, incident_type) AS INTEGER) AS rank,
       incident_type, incidents
FROM c ORDER BY incidents DESC, incident_type LIMIT 10
"""

SECTOR_DRILLDOWN_ALL_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     c AS (SELECT sector, incident_type, count(*) AS incidents FROM v
           WHERE incident_type IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sector ORDER BY incidents DESC, incident_type)
                          AS INTEGER) AS rank FROM c)
SELECT sector, rank, incident_type, incidents FROM r WHERE rank <= 10
"""


def top_k(view: DataFrame, key: str, k: int = 10, weight: str | None = None) -> DataFrame:
    """The k most frequent non-null values of a column with rank, count descending then value ascending.

    Planned as a partial and final count followed by TakeOrderedAndProject; the
    rank is numbered on the k surviving rows only.
    """
    counts = view.where(F.col(key).isNotNull()).groupBy(key).agg(tally(None, weight).alias("incidents"))
    top = counts.orderBy(F.desc("incidents"), F.asc(key)).limit(k)
    return top.select(ranked(top, key).alias("rank"), key, "incidents")


def top_k_per(view: DataFrame, group: str, key: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null values of ``key`` within every value of ``group``."""
    counts = (view.where(F.col(key).isNotNull()).groupBy(group, key)
              .agg(F.count("*").alias("incidents")))
    return (counts.withColumn("rank", ranked(counts, key, partition=(group,)))
            .where(F.col("rank") <= k).select(group, "rank", key, "incidents"))


def top_incident_types(view: DataFrame, k: int = 10) -> DataFrame:
    return top_k(view, "incident_type", k)


def sector_drilldown(view: DataFrame, sector: str | None = None, k: int = 10,
                     weight: str | None = None) -> DataFrame:
    """Top incident types within one sector, compared exactly; ``None`` means all sectors."""
    rows = view if sector is None else view.where(F.col("sector") == sector)
    return top_k(rows, "incident_type", k, weight)


def sector_drilldown_all(view: DataFrame, k: int = 10) -> DataFrame:
    """The drill-down of every sector at once."""
    return top_k_per(view, "sector", "incident_type", k)


TOP_TYPE_TREND_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL}),
     t AS (SELECT incident_type FROM v WHERE incident_type IS NOT NULL GROUP BY 1
           ORDER BY count(*) DESC, incident_type LIMIT 5)
SELECT period, incident_type, count(*) AS incidents
FROM v WHERE incident_type IN (SELECT incident_type FROM t) GROUP BY 1, 2
"""

TOP_TYPE_SHARE_SQL = f"""
WITH tr AS ({TOP_TYPE_TREND_SQL})
SELECT period, incident_type, incidents,
       CAST(incidents AS DOUBLE) / sum(incidents) OVER (PARTITION BY period) AS share
FROM tr
"""


def top_type_trend(view: DataFrame, n: int = 5, weight: str | None = None) -> DataFrame:
    """Quarterly counts of the n most frequent incident types of the whole selection.

    The selection is scanned once and reduced to (period, type) counts; each
    type's total and its rank among types are windows over those counts, whose
    number is bounded by periods x types, never by rows.
    """
    cells = (view.where(F.col("incident_type").isNotNull())
             .groupBy("period", "incident_type").agg(tally(None, weight).alias("incidents")))
    total = F.sum("incidents").over(Window.partitionBy("incident_type"))
    ranked_types = cells.withColumn("_total", total).withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.desc("_total"), F.asc("incident_type"))))
    return ranked_types.where(F.col("_rank") <= n).select("period", "incident_type", "incidents")


def with_period_share(trend: DataFrame, partition: tuple[str, ...] = ("period",)) -> DataFrame:
    """Adds each row's share of the incidents of its period (within its partition)."""
    total = F.sum("incidents").over(Window.partitionBy(*partition))
    return trend.withColumn("share", F.col("incidents").cast("double") / total)


def top_type_share(view: DataFrame, n: int = 5, weight: str | None = None) -> DataFrame:
    """Each top type's share of its period among the top types only."""
    return with_period_share(top_type_trend(view, n, weight))


# ---------------------------------------------------------------- filter choices

FACET_VALUES_SQL = """
WITH f AS (
  SELECT 'year' AS facet, CAST(year AS VARCHAR) AS value, year AS num FROM incident_reports
  UNION ALL SELECT 'sector', sector, NULL FROM incident_reports
  UNION ALL SELECT 'incident_category', incident_category, NULL FROM incident_reports
  UNION ALL SELECT 'data_subject_type', data_subject_type, NULL FROM incident_reports
  UNION ALL SELECT 'data_type', data_type, NULL FROM incident_reports
  UNION ALL SELECT 'incident_type', incident_type, NULL FROM incident_reports
  UNION ALL SELECT 'subjects_band', subjects_band, NULL FROM incident_reports
            WHERE subjects_band IN ('1 to 9', '10 to 99', '100 to 1k', '1k to 10k', '10k to 100k', 'Over 100k')
  UNION ALL SELECT 'time_to_report', time_to_report, NULL FROM incident_reports),
d AS (SELECT DISTINCT facet, value, num FROM f WHERE value IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY num, value) AS INTEGER) AS position
FROM d
"""

FACET_COLUMNS = (
    "year", "sector", "incident_category", "data_subject_type", "data_type", "incident_type",
    "subjects_band", "time_to_report",
)


def facet_values(clean: DataFrame, facets: Iterable[str] = FACET_COLUMNS) -> DataFrame:
    """Sorted distinct non-null values of each facet: years numerically, text by code point.

    Expects cleaned rows, so only listed bands are offered.
    """
    cells = F.inline(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"),
                 (F.col("year") if f == "year" else F.lit(None).cast("int")).alias("_num"))
        for f in facets
    ]))
    distinct = clean.select(cells).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy(F.asc("_num"), F.asc("value"))
    return distinct.select("facet", "value", F.row_number().over(w).alias("position"))


DRILLDOWN_OPTIONS_SQL = f"""
WITH v AS ({DEFAULT_VIEW_SQL})
SELECT sector, CAST(row_number() OVER (ORDER BY sector) AS INTEGER) AS position
FROM (SELECT DISTINCT sector FROM v) s
"""


def drilldown_options(view: DataFrame) -> DataFrame:
    """Distinct sectors of the selection with their position in code point order."""
    sectors = view.select("sector").where(F.col("sector").isNotNull()).distinct()
    return sectors.select("sector", F.row_number().over(Window.orderBy("sector")).alias("position"))

