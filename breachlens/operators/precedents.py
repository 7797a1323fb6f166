"""Recorded incidents that resemble a hypothetical one, counted without comparing the two tables row by row.

An incident resembles a scenario if enough of its columns agree. For every set of that many columns or more, incidents are
counted by their values in it, and a scenario looks its own values up. An incident that agrees in more columns than needed is
found under several sets; counts of larger sets are taken out and added again so that each incident counts once. Values are
replaced by numbers first, which keeps the counts small; a value that no scenario has agrees with none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlens.schema import CATEGORICAL_FEATURES, CYBER
from breachlens.session import new_run_dir

# Values are numbered with 31 bits, so that two numbers fit in a long.
BITS = (1 << 31) - 1


def _numbered_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every value of some columns with a number from 1 in code point order, stored once: column, level, number."""
    path = new_run_dir(rows.sparkSession, "precedent_levels")
    values = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns])))
    number = F.row_number().over(Window.partitionBy("column").orderBy("level"))
    values.where(F.col("level").isNotNull()).distinct().withColumn("number", number).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_numbers(rows: DataFrame, levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    for c in columns:
        own = levels.where(F.col("column") == c).select(F.col("level").alias(c), F.col("number").alias(f"_number_{c}"))
        rows = rows.join(own, c, "left")
    return rows


def scenario_precedents(scenarios: DataFrame, incidents: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, agree: int = 4) -> DataFrame:
    """For each scenario, the incidents that agree in at least ``agree`` columns: scenario_id, precedents, cyber_share, usual_decision.

    Nulls agree with nothing, text agrees if it is exactly equal. ``usual_decision`` is their most frequent decision, ties to
    the first in code point order.
    """
    pairs = [columns[i:i + 2] for i in range(0, len(columns), 2)]
    keys = [f"_key_{i}" for i in range(len(pairs))]

    def mask(chosen: Sequence[str], pair: Sequence[str]) -> int:
        return sum(BITS << 31 * i for i, c in enumerate(pair) if c in chosen)

    sets = F.array(*[F.struct(
        F.lit((-1) ** (size - agree) * comb(size - 1, agree - 1)).alias("_sign"), F.lit(sum(1 << columns.index(c) for c in chosen)).alias("_needs"),
        *[F.lit(mask(chosen, pair)).cast("long").alias(f"_mask{key}") for key, pair in zip(keys, pairs)])
        for size in range(agree, len(columns) + 1) for chosen in combinations(columns, size)])
    levels, decisions = _numbered_levels(scenarios, columns), _numbered_levels(incidents, ["decision_taken"])

    def by_set(rows: DataFrame, *carry: str) -> DataFrame:
        """Each row once for every set of columns in which it has all values: two columns to a key, 0 for those outside the set."""
        rows = _with_numbers(rows, levels, columns)
        number = {c: F.coalesce(f"_number_{c}", F.lit(0)).cast("long") for c in columns}
        has = reduce(Column.__add__, [F.when(number[c] > 0, 1 << i).otherwise(0) for i, c in enumerate(columns)])
        whole = [reduce(Column.__add__, [number[c] * (1 << 31 * i) for i, c in enumerate(pair)]).alias(f"_whole{key}") for key, pair in zip(keys, pairs)]
        return (rows.select(*carry, has.alias("_has"), *whole).select("*", F.inline(sets))
                .where(F.col("_has").bitwiseAND(F.col("_needs")) == F.col("_needs"))
                .select(*carry, "_sign", *[F.col(f"_whole{key}").bitwiseAND(F.col(f"_mask{key}")).alias(key) for key in keys]))

    counted = incidents.groupBy(*columns, "decision_taken").agg(F.count("*").alias("n"), F.count_if(F.col("incident_category") == CYBER).alias("cyber"))
    counted = _with_numbers(counted, decisions, ["decision_taken"]).withColumnRenamed("_number_decision_taken", "decision")
    cells = by_set(counted, "decision", "n", "cyber").groupBy(*keys, "decision").agg(F.sum("n").alias("n"), F.sum("cyber").alias("cyber"))
    # A scenario has a row for every set, so even a small table of them is too large here to be sent to every task.
    by_decision = (by_set(scenarios, "scenario_id").hint("merge").join(cells, keys).groupBy("scenario_id", "decision")
                   .agg(F.sum(F.col("_sign") * F.col("n")).alias("n"), F.sum(F.col("_sign") * F.col("cyber")).alias("cyber")))
    usual = F.min(F.when(F.col("decision").isNotNull() & (F.col("n") > 0), F.struct((-F.col("n")).alias("_less"), "decision")))
    found = by_decision.groupBy("scenario_id").agg(F.sum("n").alias("n"), F.sum("cyber").alias("cyber"), usual.alias("usual"))
    named = decisions.select(F.col("number").alias("_usual"), F.col("level").alias("usual_decision"))
    return scenarios.select("scenario_id").join(found, "scenario_id", "left").join(named, F.col("usual.decision") == F.col("_usual"), "left").select(
        "scenario_id", F.coalesce("n", F.lit(0)).cast("long").alias("precedents"), F.try_divide(F.col("cyber").cast("double"), "n").alias("cyber_share"),
        "usual_decision")


SCENARIO_PRECEDENTS_SQL = f"""
WITH p AS (SELECT s.scenario_id, r.incident_category, r.decision_taken FROM risk_scenarios s JOIN incident_reports r
           ON {" + ".join(f"coalesce(CAST(s.{c} = r.{c} AS INTEGER), 0)" for c in CATEGORICAL_FEATURES)} >= 4),
d AS (SELECT scenario_id, decision_taken, row_number() OVER (PARTITION BY scenario_id ORDER BY count(*) DESC, decision_taken) AS place
      FROM p WHERE decision_taken IS NOT NULL GROUP BY 1, 2),
n AS (SELECT scenario_id, count(*) AS precedents, avg(CAST(coalesce(incident_category = 'Cyber', false) AS INTEGER)) AS cyber_share FROM p GROUP BY 1)
SELECT s.scenario_id, coalesce(n.precedents, 0) AS precedents, n.cyber_share, d.decision_taken AS usual_decision
FROM risk_scenarios s LEFT JOIN n USING (scenario_id) LEFT JOIN d ON d.scenario_id = s.scenario_id AND d.place = 1
"""
