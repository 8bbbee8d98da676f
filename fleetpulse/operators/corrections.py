"""Deduplicate readings by sample key and upsert corrections from the topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from fleetpulse.functions.numbers import finite_or_null
from fleetpulse.operators.messages import ARRIVAL_ORDER
from fleetpulse.operators.readings import SAMPLE_KEY


def compact_readings(readings: DataFrame, metric: str) -> DataFrame:
    """Return one row per sample key with its maximum finite reading, or null if it has none."""
    return readings.groupBy(*SAMPLE_KEY).agg(
        F.max(finite_or_null(metric)).alias(metric)
    )


def get_latest_readings(topic_readings: DataFrame, metric: str) -> DataFrame:
    """Return the reading from the latest message for each sample key, even if it is null."""
    return topic_readings.groupBy(*SAMPLE_KEY).agg(
        max_by(metric, struct(*ARRIVAL_ORDER)).alias(metric)
    )


def upsert(stored: DataFrame, corrections: DataFrame, metric: str) -> DataFrame:
    """Upsert corrections into the stored readings. Both inputs must have one row per sample key.

    ``change_kind`` indicates whether a row was ``inserted``, ``updated`` or left ``unchanged``.
    """
    target = stored.selectExpr(*SAMPLE_KEY, metric, "true AS was_stored")
    source = corrections.selectExpr(
        *SAMPLE_KEY, f"{metric} AS correction", "true AS is_corrected"
    )
    change_kind_sql = f"""CASE WHEN was_stored IS NULL THEN 'inserted'
                    WHEN is_corrected AND correction IS DISTINCT FROM {metric} THEN 'updated'
                    ELSE 'unchanged' END AS change_kind"""
    value_sql = f"if(is_corrected, correction, {metric}) AS {metric}"
    return target.join(source, list(SAMPLE_KEY), "full").selectExpr(
        *SAMPLE_KEY, value_sql, change_kind_sql
    )
