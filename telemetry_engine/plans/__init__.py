"""End-to-end jobs.  Each job takes ``(spark, root)`` plus keyword parameters,
reads the tables under ``root`` and returns a DataFrame."""
