"""Device-telemetry analytics on Spark.

Batch and streaming jobs over the activity tables of a multi-tenant device
service: per-minute transaction series, device histograms, schema migration
with keyed upserts, aggregate maintenance, data-quality and reconciliation
reports.  Every job is a composition of DataFrame operations; see the
``plans`` package for the end-to-end jobs and ``operators`` for the parts.
"""

__all__ = ["schemas"]
