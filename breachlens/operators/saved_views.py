"""Dashboard panels for every saved view in one batch.

A saved view holds three filter lists (years, sectors, categories), where a
null list means "every listed value" and an empty list selects nothing.

Evaluating each view against the fact rows would pair every view with every
row. Instead the selection is reduced once to small cells: the default-view
rows are counted per (year, sector, category, panel keys), and each cell is
repeated under all eight roll-up patterns of the three filter columns, where a
rolled-up column carries a null join key. A view expands its lists into keys
(a null list becomes the roll-up pattern, an empty list no keys at all) and
meets the cells in one null-safe equi-join. The work grows with the number of
views times their list lengths and with the label domains, not with the
number of incident rows, which are scanned exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlens.functions import is_high_impact
from breachlens.operators.incidents import DEFAULT_VIEW_SQL
from breachlens.operators.reports import FACET_COLUMNS, _band_rows, pct, tally
from breachlens.schema import BANDS, CYBER

# Columns of a view that say what it shows.
SELECTION = ("view_id long, years array<int>, sectors array<string>, categories array<string>, top_n int, "
             "drill_sector string")

_DIMS = (("year", "int", "years"), ("sector", "string", "sectors"),
         ("incident_category", "string", "categories"))


def selection_cells(view_rows: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                    combine: Callable[[str], Column] = F.sum) -> DataFrame:
    """Counts of the selection under every roll-up pattern of the three filter columns.

    ``_gid`` has bit 4 set when the year is rolled up, 2 for the sector and 1
    for the category; the join keys ``_k_year``, ``_k_sector`` and
    ``_k_category`` are null exactly where rolled up. ``keys`` are kept as they
    are in every pattern. ``combine`` merges a measure of several cells.
    """
    dims = [d for d, _, _ in _DIMS]
    base = view_rows.groupBy(*dims, *keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    patterns = []
    for gid in range(8):
        fields = [F.lit(gid).alias("_gid")]
        for bit, (dim, dtype, _) in zip((4, 2, 1), _DIMS):
            key = F.lit(None).cast(dtype) if gid & bit else F.col(dim)
            fields.append(key.alias(f"_k_{dim}"))
        patterns.append(F.struct(*fields))
    expanded = base.select(F.inline(F.array(*patterns)), *keys, *measures)
    group = ["_gid", *[f"_k_{d}" for d in dims], *keys]
    return expanded.groupBy(*group).agg(*[combine(m).alias(m) for m in measures])


def view_keys(views: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per view and combination of its distinct list values, with the roll-up pattern."""
    gid = sum((F.col(lst).isNull().cast("int") * F.lit(bit))
              for bit, (_, _, lst) in zip((4, 2, 1), _DIMS))
    out = views.select("view_id", *carry, gid.alias("_gid"), *[lst for _, _, lst in _DIMS])
    for dim, dtype, lst in _DIMS:
        values = F.when(F.col(lst).isNull(), F.array(F.lit(None).cast(dtype))).otherwise(F.array_distinct(lst))
        out = out.withColumn(f"_v_{dim}", F.explode(values))
    return out.drop(*[lst for _, _, lst in _DIMS])


def select_cells(views: DataFrame, cells: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cells selected by each view (inner: a view selecting nothing has no rows)."""
    keys = view_keys(views, carry)
    cond = [keys["_gid"] == cells["_gid"]] + [
        keys[f"_v_{d}"].eqNullSafe(cells[f"_k_{d}"]) for d, _, _ in _DIMS]
    joined = keys.join(cells, cond, "inner")
    return joined.drop(keys["_gid"]).drop(cells["_gid"]).drop(
        *[f"_v_{d}" for d, _, _ in _DIMS], *[f"_k_{d}" for d, _, _ in _DIMS])


def with_drill_sector(views: DataFrame) -> DataFrame:
    """Narrow each view's sector list to its drill-down sector, when it has one."""
    drill = F.col("drill_sector")
    narrowed = (F.when(drill.isNull(), F.col("sectors"))
                .when(F.col("sectors").isNull() | F.array_contains("sectors", drill), F.array(drill))
                .otherwise(F.array().cast("array<string>")))
    return views.withColumn("sectors", narrowed)


# ------------------------------------------------------------------ panels

_SELECTED_SQL = f"""
v AS ({DEFAULT_VIEW_SQL}),
sel AS (SELECT s.view_id, v.* FROM saved_views s JOIN v
        ON (s.years IS NULL OR list_contains(s.years, v.year))
       AND (s.sectors IS NULL OR list_contains(s.sectors, v.sector))
       AND (s.categories IS NULL OR list_contains(s.categories, v.incident_category)))
"""

SAVED_VIEW_KPIS_SQL = f"""
WITH {_SELECTED_SQL},
agg AS (SELECT view_id, count(*) AS n, count(*) FILTER (WHERE incident_category = 'Cyber') AS c,
               count(*) FILTER (WHERE band_rank >= 4) AS h FROM sel GROUP BY 1)
SELECT s.view_id, coalesce(agg.n, 0) AS total_incidents,
       coalesce(CAST(agg.c AS DOUBLE) * 100 / nullif(agg.n, 0), 0.0) AS pct_cyber,
       coalesce(CAST(agg.h AS DOUBLE) * 100 / nullif(agg.n, 0), 0.0) AS pct_high_impact,
       CASE WHEN s.years IS NULL THEN (SELECT min(year) FROM incident_reports) ELSE list_min(s.years) END AS year_min,
       CASE WHEN s.years IS NULL THEN (SELECT max(year) FROM incident_reports) ELSE list_max(s.years) END AS year_max
FROM saved_views s LEFT JOIN agg ON s.view_id = agg.view_id
"""


def saved_view_kpis(clean: DataFrame, view_rows: DataFrame, views: DataFrame, weight: str | None = None) -> DataFrame:
    """Headline indicators of every saved view; the year range follows the view's year list."""
    measures = {
        "n": tally(None, weight),
        "cyber": tally(F.col("incident_category") == CYBER, weight),
        "high": tally(is_high_impact("band_rank"), weight),
    }
    cells = selection_cells(view_rows, (), measures)
    per_view = (select_cells(views, cells).groupBy("view_id")
                .agg(*[F.sum(m).alias(m) for m in measures]))
    # The table's year range (scalar subqueries) for views selecting all years.
    table_min = clean.agg(F.min("year")).scalar()
    table_max = clean.agg(F.max("year")).scalar()
    out = views.select("view_id", "years").join(per_view, "view_id", "left")
    total = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "view_id",
        total.alias("total_incidents"),
        pct(F.coalesce(F.col("cyber"), F.lit(0)), total).alias("pct_cyber"),
        pct(F.coalesce(F.col("high"), F.lit(0)), total).alias("pct_high_impact"),
        F.when(F.col("years").isNull(), table_min).otherwise(F.array_min("years")).alias("year_min"),
        F.when(F.col("years").isNull(), table_max).otherwise(F.array_max("years")).alias("year_max"),
    )


SAVED_VIEW_OVER_TIME_SQL = f"""
WITH {_SELECTED_SQL}
SELECT view_id, period, incident_category, count(*) AS incidents FROM sel GROUP BY 1, 2, 3
"""


def saved_view_over_time(view_rows: DataFrame, views: DataFrame, weight: str | None = None) -> DataFrame:
    """Quarterly counts by category for every saved view."""
    cells = selection_cells(view_rows, ("period", "incident_category"), {"incidents": tally(None, weight)})
    return (select_cells(views, cells).groupBy("view_id", "period", "incident_category")
            .agg(F.sum("incidents").cast("bigint").alias("incidents")))


SAVED_VIEW_TOP_TYPE_SHARE_SQL = f"""
WITH {_SELECTED_SQL},
c AS (SELECT view_id, incident_type, count(*) AS n FROM sel WHERE incident_type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT c.view_id, c.incident_type,
             row_number() OVER (PARTITION BY c.view_id ORDER BY c.n DESC, c.incident_type) AS rk
      FROM c),
top AS (SELECT r.view_id, r.incident_type FROM r JOIN saved_views s ON s.view_id = r.view_id
        WHERE r.rk <= coalesce(s.top_n, 5)),
t AS (SELECT sel.view_id, sel.period, sel.incident_type, count(*) AS incidents FROM sel
      JOIN top ON top.view_id = sel.view_id AND top.incident_type = sel.incident_type GROUP BY 1, 2, 3)
SELECT view_id, period, incident_type, incidents,
       CAST(incidents AS DOUBLE) / sum(incidents) OVER (PARTITION BY view_id, period) AS share
FROM t
"""


def saved_view_top_type_share(view_rows: DataFrame, views: DataFrame, default_n: int = 5,
                              weight: str | None = None) -> DataFrame:
    """Per view, the period shares of its own top types (the view's top_n, default 5)."""
    typed = view_rows.where(F.col("incident_type").isNotNull())
    cells = selection_cells(typed, ("period", "incident_type"), {"incidents": tally(None, weight)})
    counts = (select_cells(views.withColumn("_n", F.coalesce("top_n", F.lit(default_n))), cells, ("_n",))
              .groupBy("view_id", "_n", "period", "incident_type")
              .agg(F.sum("incidents").cast("bigint").alias("incidents")))
    total = F.sum("incidents").over(Window.partitionBy("view_id", "incident_type"))
    rank = F.dense_rank().over(Window.partitionBy("view_id").orderBy(F.desc("_total"), F.asc("incident_type")))
    kept = (counts.withColumn("_total", total).withColumn("_rank", rank)
            .where(F.col("_rank") <= F.col("_n")))
    share = F.col("incidents").cast("double") / F.sum("incidents").over(Window.partitionBy("view_id", "period"))
    return kept.select("view_id", "period", "incident_type", "incidents", share.alias("share"))


SAVED_VIEW_DRILLDOWN_SQL = f"""
WITH {_SELECTED_SQL},
c AS (SELECT sel.view_id, sel.incident_type, count(*) AS incidents FROM sel JOIN saved_views s
      ON s.view_id = sel.view_id
      WHERE sel.incident_type IS NOT NULL AND (s.drill_sector IS NULL OR sel.sector = s.drill_sector)
      GROUP BY 1, 2),
r AS (SELECT view_id, CAST(row_number() OVER (PARTITION BY view_id ORDER BY incidents DESC, incident_type)
                           AS INTEGER) AS rank, incident_type, incidents FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def saved_view_drilldown(view_rows: DataFrame, views: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """Per view, the k most frequent incident types within its drill-down sector."""
    typed = view_rows.where(F.col("incident_type").isNotNull())
    cells = selection_cells(typed, ("incident_type",), {"incidents": tally(None, weight)})
    counts = (select_cells(with_drill_sector(views), cells).groupBy("view_id", "incident_type")
              .agg(F.sum("incidents").cast("bigint").alias("incidents")))
    rank = F.row_number().over(Window.partitionBy("view_id").orderBy(F.desc("incidents"), F.asc("incident_type")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("view_id", "rank", "incident_type", "incidents"))


SAVED_VIEW_IMPACT_SQL = f"""
WITH {_SELECTED_SQL},
b AS (SELECT * FROM (VALUES ('1 to 9', 1), ('10 to 99', 2), ('100 to 1k', 3), ('1k to 10k', 4),
                            ('10k to 100k', 5), ('Over 100k', 6)) t(subjects_band, band_rank)),
vc AS (SELECT DISTINCT view_id, incident_category FROM sel),
n AS (SELECT view_id, incident_category, band_rank, count(*) AS k FROM sel GROUP BY 1, 2, 3)
SELECT vc.view_id, b.subjects_band, b.band_rank, vc.incident_category, coalesce(n.k, 0) AS incidents
FROM vc CROSS JOIN b LEFT JOIN n
  ON n.view_id = vc.view_id AND n.incident_category = vc.incident_category AND n.band_rank = b.band_rank
"""


def saved_view_impact(view_rows: DataFrame, views: DataFrame, weight: str | None = None) -> DataFrame:
    """Per view, band by category counts with every band for each of its categories."""
    measures = {f"_band{r}": tally(F.col("band_rank") == r, weight) for r in range(1, len(BANDS) + 1)}
    cells = selection_cells(view_rows, ("incident_category",), measures)
    per_cat = (select_cells(views, cells).groupBy("view_id", "incident_category")
               .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))
    return (per_cat.select("view_id", "incident_category", _band_rows())
            .select("view_id", "subjects_band", "band_rank", "incident_category", "incidents"))


def saved_view_sector_categories(view_rows: DataFrame, views: DataFrame, weight: str | None = None) -> DataFrame:
    """Per view, counts of every observed sector and category pair."""
    cells = selection_cells(view_rows, ("sector", "incident_category"), {"incidents": tally(None, weight)})
    return (select_cells(views, cells).groupBy("view_id", "sector", "incident_category")
            .agg(F.sum("incidents").cast("bigint").alias("incidents")))


SAVED_VIEW_FACET_VALUES_SQL = f"""
WITH {_SELECTED_SQL},
f AS (SELECT view_id, 'year' AS facet, CAST(year AS VARCHAR) AS value, year AS num FROM sel
      {" ".join(f"UNION SELECT view_id, '{c}', {c}, NULL FROM sel" for c in FACET_COLUMNS if c != "year")})
SELECT view_id, facet, value, CAST(row_number() OVER (PARTITION BY view_id, facet ORDER BY num, value) AS INTEGER) AS position
FROM f WHERE value IS NOT NULL
"""


def saved_view_facet_values(view_rows: DataFrame, views: DataFrame) -> DataFrame:
    """The sorted choices that each facet still offers among the rows that a view selects."""
    dims = [d for d, _, _ in _DIMS]
    values = view_rows.select(*dims, F.inline(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"),
                 (F.col("year") if f == "year" else F.lit(None).cast("int")).alias("_num")) for f in FACET_COLUMNS])))
    cells = selection_cells(values.where(F.col("value").isNotNull()), ("facet", "value", "_num"), {"n": F.count("*")})
    offered = select_cells(views, cells).select("view_id", "facet", "value", "_num").distinct()
    position = F.row_number().over(Window.partitionBy("view_id", "facet").orderBy("_num", "value"))
    return offered.select("view_id", "facet", "value", position.alias("position"))


# Size of the summaries: 2^15 counters give a standard error of 0.6 %.
SUMMARY_BITS = 15


def reference_summaries(view_rows: DataFrame) -> DataFrame:
    """Summaries of the report references under every roll-up pattern of the filters. They hold no rows and can be merged."""
    known = view_rows.where(F.col("bi_reference").isNotNull())
    return selection_cells(known, (), {"summary": F.hll_sketch_agg("bi_reference", SUMMARY_BITS)}, F.hll_union_agg)


def saved_view_distinct_references(summaries: DataFrame, views: DataFrame) -> DataFrame:
    """Estimated number of different report references in each view, from summaries alone; 0 if it has none."""
    found = select_cells(views, summaries).groupBy("view_id").agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("n"))
    return views.select("view_id").join(found, "view_id", "left").select(
        "view_id", F.coalesce("n", F.lit(0)).cast("double").alias("references_est"))


SAVED_VIEW_DISTINCT_REFERENCES_SQL = f"""
WITH {_SELECTED_SQL}
SELECT s.view_id, CAST(count(DISTINCT sel.bi_reference) AS DOUBLE) AS references_est
FROM saved_views s LEFT JOIN sel ON s.view_id = sel.view_id GROUP BY 1
"""
