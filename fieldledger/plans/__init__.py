"""Reports, audits and analyses. Each takes ``(spark, source)`` and returns a DataFrame."""
