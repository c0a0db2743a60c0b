"""Helpers for logging short job reports."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("pollmood.report")

_MAX_LINES = 100


def report(title: str, df: DataFrame) -> None:
    """Log a small DataFrame, such as top-N rows or metrics. If truncated, also log the number of omitted rows."""
    rows = df.take(_MAX_LINES + 1)
    lines = [
        ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in rows[:_MAX_LINES]
    ]
    if len(rows) > _MAX_LINES:
        lines.append(f"... and {df.count() - _MAX_LINES} more rows")
    logger.info("\n  ".join([title, *lines]))
