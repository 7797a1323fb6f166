"""Selection predicates of the dashboard filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachlens.schema import SELECTION_COLUMNS


def in_selection(column: Column | str, values: Iterable | None) -> Column:
    """One filter of the dashboard.

    ``None`` selects every listed value, i.e. the column must be present; a list
    requires exact membership, and an empty list selects nothing.
    """
    c = F.col(column) if isinstance(column, str) else column
    if values is None:
        return c.isNotNull()
    values = list(dict.fromkeys(values))
    if not values:
        return F.lit(False)
    return c.isin(values)


def selection_predicate(years=None, sectors=None, categories=None) -> Column:
    """AND of the year, sector and category filters."""
    return (
        in_selection("year", years)
        & in_selection("sector", sectors)
        & in_selection("incident_category", categories)
    )


def in_default_view() -> Column:
    """Rows shown with every filter at its default: year, sector and category all present."""
    pred = None
    for c in SELECTION_COLUMNS:
        pred = F.col(c).isNotNull() if pred is None else pred & F.col(c).isNotNull()
    return pred
