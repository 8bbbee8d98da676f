"""Helpers that load common query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import AlertJob
from fleetpulse.layouts import LAYOUTS, Layout
from fleetpulse.operators.alerts import alert_windows
from fleetpulse.operators.pairing import aggregate_signal_pairs
from fleetpulse.operators.readings import SAMPLE_KEY, unpivot_metrics, to_readings
from fleetpulse.operators.records import to_complete_readings, cast_metrics
from fleetpulse.operators.sharing import union_all
from fleetpulse.sources import tables


def load_readings(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Load the rows of a raw table that have a server ID and a valid timestamp."""
    return to_readings(tables.read_landed_table(spark, data_dir, layout))


def load_all_readings(spark: SparkSession, data_dir: str) -> dict[Layout, DataFrame]:
    """Load the readings of all four raw tables, keyed by layout."""
    return {layout: load_readings(spark, data_dir, layout) for layout in LAYOUTS}


def load_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the server ID and sample time of every reading in the four raw tables."""
    return union_all(
        df.select(*SAMPLE_KEY) for df in load_all_readings(spark, data_dir).values()
    )


def load_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw tables in long format, one row per finite metric value."""
    return unpivot_metrics(load_all_readings(spark, data_dir).values())


def load_dataset_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide dataset's finite metric values in long format, cast to the raw table types."""
    records = cast_metrics(to_readings(tables.dataset(spark, data_dir)))
    cast_exprs = [
        f"{layout.number_type}({name}) AS {name}"
        for layout in LAYOUTS
        for name in layout.metrics
    ]
    return unpivot_metrics([records.selectExpr(*SAMPLE_KEY, *cast_exprs)])


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide records that have a valid key and five plausible metric values."""
    return to_complete_readings(tables.dataset(spark, data_dir))


def load_signal_readings(
    spark: SparkSession, data_dir: str, job: AlertJob
) -> list[DataFrame]:
    """Load the readings for the job's first and second signals."""
    return [load_readings(spark, data_dir, layout) for layout in job.layouts]


def load_pair_aggregates(
    spark: SparkSession, data_dir: str, job: AlertJob
) -> DataFrame:
    """Load the job's signal pairs, aggregated by server and sample time."""
    return aggregate_signal_pairs(*load_signal_readings(spark, data_dir, job), job)


def alerts(spark: SparkSession, data_dir: str, job: AlertJob) -> DataFrame:
    """Compute the job's windows and their alert labels."""
    return alert_windows(*load_signal_readings(spark, data_dir, job), job)
