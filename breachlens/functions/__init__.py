"""Column expressions: cleaning rules, selection predicates and label folding."""

from breachlens.functions.cleaning import (
    band_rank,
    clean_band,
    content_digest,
    fold_label,
    is_high_impact,
    null_if_token,
    period_date,
    quarter_month,
    utc_wall_clock,
)
from breachlens.functions.predicates import in_default_view, in_selection, selection_predicate

__all__ = [
    "band_rank",
    "clean_band",
    "content_digest",
    "fold_label",
    "in_default_view",
    "in_selection",
    "is_high_impact",
    "null_if_token",
    "period_date",
    "quarter_month",
    "selection_predicate",
    "utc_wall_clock",
]
