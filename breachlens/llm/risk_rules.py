"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule measures a share or a length that grows with bad text. Labelled documents decide the cutoffs. In every
stratum, one half of them gives each rule a strict cutoff; the other half tests all rules together, from far wider cutoffs
down to these. Cutoffs are usable if the exact binomial bound shows that together they reject less than the allowed
share of good documents. Each step rejects all that the wider ones do, so only the number of strata needs a correction.
The strictest usable cutoffs are taken; a stratum with too few labels gets none. Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.llm.common import WORD, stored
from breachlens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
FALSE_REJECTION = 0.05
DOUBT = 0.05
STEPS = 40
# Rule and its highest cutoff. The cutoffs tried are even steps up to it.
RULES = {"symbols": 1.0, "capitals": 1.0, "duplicate_lines": 1.0, "repeated_words": 1.0, "word_length": 40.0}
EXACT_TERMS = 10_000


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts over every whole text: row (the other columns), n_words, word_chars, n_symbols, n_capitals, n_lines,
    n_dup_lines and n_repeat_words.

    A repeated word is one in a window of three words that the text has twice or more. Null texts count as empty.
    """
    held = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    without = lambda characters: F.length(F.translate("text", characters, ""))
    split = held.select(
        "row", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"),
        without(SPACES).alias("word_chars"), (F.length("text") - without(SYMBOLS)).alias("n_symbols"),
        (F.length("text") - without(CAPITALS)).alias("n_capitals"))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    counted = split.select(
        "row", F.size("words").alias("n_words"), "word_chars", "n_symbols", "n_capitals", F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), windows.alias("windows"))
    by_content = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    counted = counted.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), by_content))
    twice = F.filter("sorted", lambda x, i: F.coalesce(x["w"] == F.get("sorted", i - 1)["w"], F.lit(False))
                     | F.coalesce(x["w"] == F.get("sorted", i + 1)["w"], F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    return counted.select("row", *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines")],
                          F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_values() -> dict[str, Column]:
    """Value of each rule from the counts of ``measures``; 0 for a text without words."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "duplicate_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
            "word_length": share("word_chars", "n_words")}


def _log_factorial(x: Column) -> Column:
    """By Stirling's series at x + 8, where it is exact to about 12 digits."""
    y = x + 8.0
    series = y * F.log(y) - y + 0.5 * F.log(2 * math.pi * y) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5)))
    for i in range(1, 9):
        series = series - F.log(x + float(i))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most k cases among n, each of probability p; 1 if k is not under n * p.

    The terms are summed from k down. Beyond ``EXACT_TERMS`` terms the rest is replaced by a larger geometric sum, so the
    result is never too small.
    """
    k, n = k.cast("double"), n.cast("double")
    odds = (1 - p) / p
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log(1 - p))
    terms = F.sequence(F.lit(0), F.least(k, F.lit(float(EXACT_TERMS))).cast("int"))

    def add(s: Column, i: Column) -> Column:
        return F.struct((s["sum"] + s["term"]).alias("sum"), (s["term"] * (k - i) / (n - k + i + 1) * odds).alias("term"))
    rest = 1 - F.greatest(k - EXACT_TERMS, F.lit(0.0)) / (n - k + EXACT_TERMS + 1) * odds
    total = F.aggregate(terms, F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")), add, lambda s: s["sum"] + s["term"] / rest)
    return F.when(k < n * p, F.least(top * total, F.lit(1.0))).otherwise(1.0)


def certified_cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, doubt: float = DOUBT) -> DataFrame:
    """Cutoffs of each stratum: stratum, and one column per rule (null: no cutoff is certified).

    ``good`` has stratum, a value column per rule, and ``sets``, for documents known to be good. ``sets`` deals them into
    halves regardless of their values: where it holds, they set the strict cutoffs, the others test. With probability 1 - ``doubt``,
    all rules of all strata together reject at most ``false_rejection`` of the good documents of every stratum.
    """
    each = false_rejection / len(RULES)
    levels = good.select("stratum", "sets", *[F.least(F.ceil(F.col(r) / (most / STEPS)), F.lit(STEPS + 1)).cast("int").alias(r)
                                              for r, most in RULES.items()])
    strict = levels.where("sets").groupBy(F.col("stratum").alias("own")).agg(
        *[F.percentile_approx(r, 1 - each).alias(f"{r}_strict") for r in RULES])
    tested = levels.where(~F.col("sets")).join(F.broadcast(strict), F.col("stratum").eqNullSafe(F.col("own")))
    # A document is rejected by all cutoffs that are fewer steps wider than the strict ones than this.
    excess = F.greatest(F.lit(0), *[F.col(r) - F.col(f"{r}_strict") for r in RULES])
    counts = tested.groupBy("stratum", *strict.columns[1:], excess.alias("excess")).agg(F.count("*").alias("n"))
    cells = (counts.groupBy("stratum", *strict.columns[1:])
             .agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("excess", "n"))).alias("by_excess"))
             .withColumn("strata", F.count("*").over(Window.partitionBy()))
             .withColumn("wider", F.explode(F.sequence(F.lit(0), F.lit(STEPS)))))
    over = F.aggregate(F.map_entries(F.map_filter("by_excess", lambda at, n: at > F.col("wider"))), F.lit(0).cast("long"), lambda total, x: total + x["value"])
    usable = cells.withColumn("over", over).where(binomial_tail(F.col("over"), F.col("n"), false_rejection) * F.col("strata") <= doubt)
    step = lambda rule: F.min(F.col(f"{rule}_strict") + F.col("wider"))
    return usable.groupBy("stratum").agg(
        *[F.when(step(r) <= STEPS, step(r) * (most / STEPS)).alias(f"{r}_cutoff") for r, most in RULES.items()])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed and kept to measured rows with a stratum.

    A text of few words, or mostly of repeated ones, fails. Others are kept unless a rule is over its stratum's cutoff.
    """
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    over = F.lit(False)
    for rule, value in rule_values().items():
        over = over | F.coalesce(value > F.col(f"{rule}_cutoff") + 1e-12, F.lit(False))
    known = cutoffs.withColumnRenamed("stratum", "own")
    return (measured.join(known, F.col("stratum").eqNullSafe(F.col("own")), "left")
            .withColumn("base_failed", base).withColumn("kept", ~base & ~over).drop(*known.columns))


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document, by cutoffs certified on the labelled ones in each language."""
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "text")
    measured = stored(measures(docs).select("row.*", "*").drop("row").withColumnRenamed("lang", "stratum"), "quality-measures")
    labels = read_table(spark, tables, "labels").where("quality = 1").select("doc_id").distinct()
    good = measured.join(labels, "doc_id").select("stratum", (F.xxhash64("doc_id") % 2 == 0).alias("sets"), *[v.alias(r) for r, v in rule_values().items()])
    return judge(measured, certified_cutoffs(good)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
