"""Parquet tables partitioned into slices, so that an update rewrites only the affected slices."""

import json
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from fleetpulse.functions.clock import MINUTE
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.scratch import observe_metrics, stash, work_folder

SLICE_SECONDS = 30 * MINUTE


def time_slice(timestamp_col: str, seconds_earlier: int = 0) -> Column:
    """Return the slice ID (its start in Unix seconds) for a timestamp minus ``seconds_earlier``."""
    seconds_expr = f"(unix_seconds({timestamp_col}) - {seconds_earlier})"
    return expr(f"{seconds_expr} - pmod({seconds_expr}, {SLICE_SECONDS})")


def time_slices(start: int, end: int) -> range:
    """Return the IDs of the slices that overlap ``[start, end)``, given in Unix seconds."""
    return range(start - start % SLICE_SECONDS, end, SLICE_SECONDS)


class _SliceManifest(NamedTuple):
    """A table's last committed batch ID and the active directory (``turn``) of each slice."""

    batch_id: int | None
    turns: dict[int, int]


class SlicedTable:
    """A single-writer table partitioned by ``slice_of`` and updated by overwriting whole slices.

    Parquet has no transactions, so each slice is double-buffered in two directories. An update
    reads the active ones, writes the inactive ones and commits by replacing a small manifest file.
    Readers never see a partial update, and an interrupted update leaves the table unchanged. The
    manifest also records the latest batch ID, so replaying that batch is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, slice_of: Column):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._slice_of = slice_of
        self._files = FileSystem(spark, path)
        self._index_file = f"{path}/_index.json"

    def slices(self) -> list[int]:
        """Return the sorted IDs of the non-empty slices."""
        return sorted(self._index().turns)

    def read(self, slice_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given slices."""
        turns = self._index().turns
        selected_ids = turns if slice_ids is None else turns.keys() & slice_ids
        paths = [
            f"{self._path}/slice={s}/turn={turns[s]}" for s in sorted(selected_ids)
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self, slice_ids: Collection[int], df: DataFrame, batch_id: int | None = None
    ) -> set[int]:
        """Overwrite the given slices with ``df`` and return the IDs of the slices written.

        ``df`` may be derived from this table and may create new slices, but must not contain rows
        for existing slices outside ``slice_ids``.
        """
        manifest = self._index()
        if batch_id is not None and batch_id == manifest.batch_id:
            return set()
        turn_zero_slices = [s for s, turn in manifest.turns.items() if turn == 0]
        output_df = (
            df.select(*self._schema.names)
            .withColumn("slice", self._slice_of)
            .withColumn("turn", col("slice").isin(turn_zero_slices).cast("int"))
        )
        written_ids = overwrite_partitions(output_df, self._path, ["slice", "turn"])

        turns = {s: turn for s, turn in manifest.turns.items() if s not in slice_ids}
        if conflicts := written_ids & turns.keys():
            raise ValueError(
                f"rows fall into slices that are not being replaced: {sorted(conflicts)}"
            )
        turns |= {s: 1 - manifest.turns.get(s, 1) for s in written_ids}
        latest_batch_id = manifest.batch_id if batch_id is None else batch_id
        self._files.write_text(
            self._index_file,
            json.dumps(_SliceManifest(latest_batch_id, turns)._asdict()),
        )
        return written_ids

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> set[int]:
        """Overwrite the affected slices with ``merge_fn(their existing rows, updates_df)``."""
        if not self.slices():
            return self.replace([], merge_fn(self.read(), updates_df), batch_id)
        with work_folder(self._spark, "staged") as temp_dir:
            staged_df, metrics = stash(
                updates_df, temp_dir, slices=collect_set(self._slice_of)
            )
            slice_ids = metrics["slices"]
            return self.replace(
                slice_ids, merge_fn(self.read(slice_ids), staged_df), batch_id
            )

    def _index(self) -> _SliceManifest:
        raw_manifest = json.loads(self._files.read_text(self._index_file) or "{}")
        turns = {int(s): turn for s, turn in raw_manifest.get("turns", {}).items()}
        return _SliceManifest(raw_manifest.get("batch_id"), turns)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise and prune from a query plan."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: list[str]
) -> set[int]:
    """Overwrite only the partitions present in ``df`` and return the IDs of the slices written."""
    df, observation = observe_metrics(df, slices=collect_set("slice"))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
    writer.partitionBy(*partition_cols).parquet(path)
    return set(observation.get["slices"])
