"""Detect and redact personally identifiable information (PII) using only Spark's built-in functions.

Regex generators produce overlapping candidate spans (`candidates`). Those that pass strict format validation are
marked `certain`. Gradient-boosted trees classify the rest by format and context (`features`, `model`), and `redaction`
replaces the accepted spans. The whole pipeline is one column expression, so it needs no shuffle or Python UDF.
"""
