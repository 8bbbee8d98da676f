"""Read raw tables landed as either CSV or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetpulse.layouts import KEY_COLUMNS, Layout
from fleetpulse.sources.csv_files import read_csv, read_csv_lines
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.tables import write_table


def read_raw_table(
    spark: SparkSession,
    path: str,
    layout: Layout,
    *,
    multiline: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a CSV or Parquet file or directory using the layout's schema.

    A CSV line with extra fields fails the read, unless a ``quarantine`` directory is given for it.
    """
    if (FileSystem(spark, path).first_file(path) or "").endswith(".parquet"):
        metrics = (col(name).cast(layout.number_type) for name in layout.metrics)
        return spark.read.parquet(path, recursiveFileLookup=True).select(
            *KEY_COLUMNS, *metrics
        )
    if not quarantine:
        return read_csv(spark, path, layout.schema(), multiline=multiline)
    lines = read_csv_lines(spark, path, layout.schema(), multiline=multiline)
    write_table(
        lines.filter("surplus_line IS NOT NULL"), f"{quarantine}/{layout.table}"
    )
    return lines.filter("surplus_line IS NULL").drop("surplus_line")
