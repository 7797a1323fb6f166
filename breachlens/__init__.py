"""Incident analytics on Spark.

Lazy DataFrame transformations over data-security incident reports: cleaning
and ingestion, dashboard filters, headline indicators, breakdowns and trends,
saved-view batches, data-quality audits, a cyber/non-cyber classifier, and
streaming and merge jobs that keep the clean table current.
"""

__all__ = ["schema"]
