"""Jobs that validate and store the wide dataset."""

from datetime import date

from pyspark.sql import DataFrame

from fleetpulse.concurrency import run_concurrently
from fleetpulse.functions.clock import utc_hour
from fleetpulse.layouts import METRICS
from fleetpulse.operators.readings import has_valid_key, to_readings
from fleetpulse.operators.records import (
    get_invalid_records,
    validate_records,
    get_valid_records,
    cast_metrics,
)
from fleetpulse.sources.tables import write_table


def write_validated_records(
    records: DataFrame, folder: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write valid records with typed columns, quarantine invalid ones as is, and read both back."""
    validated_df = validate_records(records)
    write_tasks = [
        lambda: write_table(
            get_valid_records(validated_df, strict=strict), f"{folder}/records"
        ),
        lambda: write_table(get_invalid_records(validated_df), f"{folder}/quarantine"),
    ]
    return tuple(run_concurrently(records.sparkSession, write_tasks))


def archive_day(records: DataFrame, folder: str, day: date) -> DataFrame:
    """Write one day's records as typed Parquet partitioned by hour, and read them back.

    Records without a server ID or a valid timestamp are quarantined. Reloading a day overwrites
    only that day's partition.
    """
    readings = cast_metrics(to_readings(records, day)).select(
        "sample_time",
        utc_hour("sample_time").alias("sample_hour"),
        "server_id",
        *METRICS,
    )
    invalid_key_df = records.filter(~has_valid_key().eqNullSafe(True))
    write_tasks = [
        lambda: write_table(
            readings, f"{folder}/metrics/sample_date={day}", ["sample_hour"]
        ),
        lambda: write_table(invalid_key_df, f"{folder}/quarantine/sample_date={day}"),
    ]
    return run_concurrently(records.sparkSession, write_tasks)[0]
