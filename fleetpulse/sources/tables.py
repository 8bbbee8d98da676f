"""Readers for the ``NAME.parquet`` tables in a data directory, and a Parquet table writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.layouts import DATASET_SCHEMA, MESSAGE_SCHEMA, Layout
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.topics import TopicFolder

CSV_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
THRESHOLD_SETS_SCHEMA = (
    "set_id bigint, cpu_threshold double, mem_threshold double, "
    "net_threshold double, disk_threshold double"
)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format source records, with every column as a string."""
    return _read(spark, data_dir, "server_metrics", DATASET_SCHEMA)


def read_landed_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the rows landed from one topic."""
    return _read(spark, data_dir, layout.table, layout.schema())


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker's retained log. Broker timestamps without a time zone are read as UTC."""
    return _read(spark, data_dir, "topic_messages", MESSAGE_SCHEMA)


def open_message_log(spark: SparkSession, data_dir: str) -> TopicFolder:
    """Open the retained log as a file-based broker for streaming reads."""
    return TopicFolder(spark, f"{data_dir}/topic_messages.parquet")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, one row per line."""
    return _read(spark, data_dir, "csv_lines", CSV_LINES_SCHEMA)


def threshold_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alert thresholds supplied with the datasets, one set per row."""
    return _read(spark, data_dir, "threshold_sets", THRESHOLD_SETS_SCHEMA)


def threshold_set(
    spark: SparkSession,
    data_dir: str,
    set_id: int | None = None,
    *,
    newest: bool = False,
) -> dict[str, float | None]:
    """Return the thresholds for ``set_id``; defaults to the oldest (or ``newest``) set, if any."""
    thresholds_df = threshold_sets(spark, data_dir)
    if set_id is not None:
        thresholds_df = thresholds_df.filter(thresholds_df.set_id == set_id)
    row = thresholds_df.orderBy("set_id", ascending=not newest).first()
    if row is None and set_id is not None:
        raise ValueError(f"there is no threshold set {set_id}")
    return row.asDict() if row else {}


def write_table(
    rows: DataFrame, path: str, folders_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, partitioned by ``folders_by``, and read it back."""
    FileSystem(rows.sparkSession, path).check_replaceable(path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "STATIC")
    writer.partitionBy(*folders_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
