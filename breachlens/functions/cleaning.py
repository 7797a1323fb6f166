"""Cleaning rules as JVM-side column expressions.

Every rule is an exact match: a label with different case, spacing or
punctuation is treated as unrecognised rather than guessed at, so that dirty
spellings stay visible to the audit jobs instead of silently merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachlens.schema import BANDS, HIGH_IMPACT_MIN_RANK, NULL_TOKENS, QUARTER_MONTHS, UNLISTED_QUARTER_MONTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_month(quarter: Column | str = "quarter") -> Column:
    """Middle month of a recognised quarter label; January for anything else, null included."""
    q = _col(quarter)
    expr = None
    for label, month in QUARTER_MONTHS.items():
        expr = F.when(q == label, F.lit(month)) if expr is None else expr.when(q == label, F.lit(month))
    return expr.otherwise(F.lit(UNLISTED_QUARTER_MONTH)).cast("int")


def period_date(year: Column | str = "year", month: Column | str = "month") -> Column:
    """First day of the given month of the year; null when the year is null or outside 1 to 9999."""
    return F.when(_col(year).between(1, 9999), F.make_date(_col(year), _col(month), F.lit(1)))


def band_rank(band: Column | str = "subjects_band", levels: Sequence[str] = BANDS) -> Column:
    """1-based position of the band in the ordered levels, null when not exactly one of them."""
    b = _col(band)
    expr = None
    for rank, label in enumerate(levels, start=1):
        expr = F.when(b == label, F.lit(rank)) if expr is None else expr.when(b == label, F.lit(rank))
    return expr.cast("int")


def clean_band(band: Column | str = "subjects_band", levels: Sequence[str] = BANDS) -> Column:
    """The band if it is exactly one of the ordered levels, else null."""
    b = _col(band)
    return F.when(b.isin(list(levels)), b)


def is_high_impact(rank: Column | str = "band_rank") -> Column:
    """True for bands affecting a thousand or more subjects; false for null or unlisted bands."""
    return F.coalesce(_col(rank) >= F.lit(HIGH_IMPACT_MIN_RANK), F.lit(False))


def null_if_token(value: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the text is exactly a missing-value token, else the text unchanged."""
    v = _col(value)
    return F.when(~v.isin(list(tokens)), v)


def fold_label(value: Column | str) -> Column:
    """Label with surrounding white space removed and letters lower-cased, inner text unchanged."""
    trimmed = F.regexp_replace(_col(value), r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def utc_wall_clock(ts: Column | str) -> Column:
    """Timestamp shifted so that calendar functions read its UTC date and time.

    Calendar functions such as ``quarter`` use the session time zone; this keeps
    results the same whatever zone the session is configured with.
    """
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def content_digest(*columns: str) -> Column:
    """16 bytes of the SHA-256 of some columns' values: equal for equal contents, nulls included, and else different."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.left(F.sha2(F.concat(*parts), 256), F.lit(32)))
