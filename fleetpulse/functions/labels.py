"""Derive alert labels by comparing two metric values with their thresholds."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from fleetpulse.config import AlertJob

NO_ALERT = ""


def exceeds(value: str, threshold: float | None) -> Column:
    """Return ``value > threshold``, or null if either is missing or the threshold is non-finite."""
    if threshold is None or not math.isfinite(threshold):
        return expr("boolean(NULL)")
    return expr(f"{value} > double('{float(threshold)}')")


def threshold_conditions(
    job: AlertJob, first: str, second: str
) -> tuple[Column, Column, Column]:
    """Return threshold breach conditions for both values, only the first, and only the second.

    None of the conditions is true if a value or threshold is missing.
    """
    first_exceeds = exceeds(first, job.first.threshold)
    second_exceeds = exceeds(second, job.second.threshold)
    return (
        first_exceeds & second_exceeds,
        first_exceeds & ~second_exceeds,
        ~first_exceeds & second_exceeds,
    )


def alert_label(job: AlertJob, first: str, second: str) -> Column:
    """Return the job's alert label for two values, or ``NO_ALERT``. The result is never null."""
    labels = (job.both_label, job.first.label, job.second.label)
    return coalesce(
        *map(when, threshold_conditions(job, first, second), labels), lit(NO_ALERT)
    )


def count_labels(
    job: AlertJob, both_alias: str, first_alias: str, second_alias: str
) -> list[Column]:
    """Build aliased aggregates that count each of the job's labels in the ``alert`` column."""
    labels = {
        both_alias: job.both_label,
        first_alias: job.first.label,
        second_alias: job.second.label,
    }
    return [
        count_if(col("alert") == label).alias(name) for name, label in labels.items()
    ]
