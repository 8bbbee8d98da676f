"""Append-only Parquet tables in which each micro-batch writes its rows to its own partitions."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from fleetpulse.operators.skew import BROADCAST_BYTES, total_bytes
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.scratch import observe_metrics, stash, work_folder
from fleetpulse.sources.sliced import empty_dataframe, overwrite_partitions, time_slice

# Number of batches to accumulate before compacting their small files.
PACK_BATCHES = 32


class Batch(NamedTuple):
    """A materialized batch with its time slices and size in bytes, used to look up stored rows.

    A small batch is broadcast, so the stored rows are filtered before any shuffle.
    """

    rows: DataFrame
    slices: set[int]
    size: int

    def matching(self, stored: DataFrame, *keys: str) -> DataFrame:
        """Return the stored rows whose keys occur in this batch, using a semi join."""
        return stored.join(
            self._hinted(self.rows.select(*keys)), list(keys), "left_semi"
        )

    def thin_out(self, stored: DataFrame, *keys: str) -> DataFrame:
        """Pre-filter ``stored`` with ``matching`` for a later join, unless that needs a shuffle."""
        return self.matching(stored, *keys) if self.size <= BROADCAST_BYTES else stored

    def with_first(self, stored: DataFrame, time: Column | str) -> DataFrame:
        """Inner join ``stored`` to each server's minimum ``time`` in this batch, as ``since``."""
        min_times = self.rows.groupBy("server_id").agg(F.min(time).alias("since"))
        return stored.join(self._hinted(min_times), "server_id")

    def _hinted(self, df: DataFrame) -> DataFrame:
        return df.hint("broadcast" if self.size <= BROADCAST_BYTES else "merge")


class BatchLog:
    """An append-only table partitioned by time slice and batch ID.

    Writes are idempotent: a redelivered batch overwrites its own partitions. Every ``PACK_BATCHES``
    completed batches are compacted once into a ``pack`` partition with a few files per slice, which
    is then read instead. The original partitions are kept for readers that have already listed
    them. History backfilled before the stream started has a negative batch ID and is never
    compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str = "sample_time"
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, slice bigint, batch bigint")
        self._time = time
        self._files = FileSystem(spark, path)
        self._packs = f"{path}/packs"
        self._packs_end_file = f"{path}/packs/_end"

    def append(self, batch_id: int, rows: DataFrame) -> Batch:
        """Write a batch and return it as read back from storage."""
        uncompacted_ids = range(self._packed().stop, batch_id)
        if len(uncompacted_ids) >= PACK_BATCHES:
            self._pack(uncompacted_ids)
        rows = rows.select(*self._schema.names[:-2])
        observed, observation = observe_metrics(rows, size=total_bytes(rows))
        output = observed.withColumns(
            {"slice": time_slice(self._time), "batch": lit(batch_id)}
        )
        slices = overwrite_partitions(output, self._path, ["slice", "batch"])
        written = self._read(
            [f"{self._path}/slice={slice_id}/batch={batch_id}" for slice_id in slices]
        )
        return Batch(
            written.drop("batch"), slices, observation.get["size"] if slices else 0
        )

    def append_unseen(self, batch_id: int, rows: DataFrame) -> Batch:
        """Append a batch, deduplicating it against earlier batches with null-safe equality."""
        if not self.has_earlier(batch_id):
            return self.append(batch_id, rows)
        with staged(rows, time_slice(self._time)) as incoming:
            earlier = incoming.thin_out(
                self.read(incoming.slices, batch_id), "server_id", self._time
            )
            join_conditions = [
                expr(f"new.{name} <=> earlier.{name}") for name in rows.columns
            ]
            existing = earlier.alias("earlier").hint("merge")
            return self.append(
                batch_id,
                incoming.rows.alias("new").join(existing, join_conditions, "left_anti"),
            )

    def read(
        self, slices: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows with their ``batch``, optionally limited to ``slices`` and earlier batches."""
        if compacted_ids := self._packed():
            slice_ids = self.slices() if slices is None else sorted(slices)
            uncompacted = self._read(
                self._batch_folders(
                    slice_ids, lambda batch_id: batch_id not in compacted_ids
                )
            )
            rows = uncompacted.union(self._read_packs(slice_ids, compacted_ids.stop))
        else:
            rows = self._read(self._folders(slices))
        return rows if before is None else rows.filter(col("batch") < before)

    def read_earliest(self) -> DataFrame:
        """Read the earliest non-empty slice."""
        non_empty_slices = (
            slice_id for slice_id in self.slices() if list(self.batches([slice_id]))
        )
        return self.read(list(islice(non_empty_slices, 1)))

    def read_apart(
        self, slices: Collection[int] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read single-batch slices and multi-batch slices as two separate DataFrames."""
        slice_ids = self.slices() if slices is None else sorted(slices)
        paths_by_slice = {
            slice_id: self._batch_folders([slice_id], lambda _: True)
            for slice_id in slice_ids
        }
        single_batch_paths = [
            paths[0] for paths in paths_by_slice.values() if len(paths) == 1
        ]
        multi_batch_slices = [
            slice_id for slice_id, paths in paths_by_slice.items() if len(paths) > 1
        ]
        return self._read(single_batch_paths), self.read(multi_batch_slices)

    def slices(self) -> list[int]:
        """Return the IDs of the slices that contain rows."""
        return self._numbers(self._path, "slice=")

    def batches(self, slices: Collection[int] | None = None) -> Iterator[int]:
        """Iterate over the batch IDs in each of the given slices (all slices by default)."""
        return (
            batch_id
            for path in self._folders(slices)
            for batch_id in self._numbers(path, "batch=")
        )

    def has_earlier(self, batch_id: int, slices: Collection[int] | None = None) -> bool:
        """Return whether an earlier batch has rows in any of the given slices (all by default)."""
        return any(stored_id < batch_id for stored_id in self.batches(slices))

    def _packed(self) -> range:
        return range(int(self._files.read_text(self._packs_end_file) or 0))

    def _pack(self, batch_ids: range) -> None:
        """Compact the batches and commit by writing the end marker. Interrupted runs are redone."""
        if paths := self._batch_folders(
            self.slices(), lambda batch_id: batch_id in batch_ids
        ):
            partition_columns = {
                "slice": time_slice(self._time),
                "pack": lit(batch_ids.start),
            }
            rows = (
                self._read(paths)
                .withColumns(partition_columns)
                .hint("rebalance", "slice")
            )
            overwrite_partitions(rows, self._packs, list(partition_columns))
        self._files.write_text(self._packs_end_file, str(batch_ids.stop))

    def _read_packs(self, slices: Collection[int], end_batch_id: int) -> DataFrame:
        paths = list(
            filter(
                self._files.exists,
                (f"{self._packs}/slice={slice_id}" for slice_id in slices),
            )
        )
        if not paths:
            return self._read([])
        schema = StructType([*self._schema.fields, StructField("pack", LongType())])
        compacted = (
            self._spark.read.schema(schema)
            .option("basePath", self._packs)
            .parquet(*paths)
        )
        return compacted.filter(col("pack") < end_batch_id).drop("slice", "pack")

    def _batch_folders(
        self, slices: Collection[int], batch_filter: Callable[[int], bool]
    ) -> list[str]:
        return [
            f"{slice_path}/batch={batch_id}"
            for slice_path in self._folders(slices)
            for batch_id in self._numbers(slice_path, "batch=")
            if batch_filter(batch_id)
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, self._schema).drop("slice")
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).drop("slice")

    def _folders(self, slices: Collection[int] | None) -> list[str]:
        slice_ids = self.slices() if slices is None else sorted(slices)
        return list(
            filter(
                self._files.exists,
                (f"{self._path}/slice={slice_id}" for slice_id in slice_ids),
            )
        )

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        return sorted(
            int(name.removeprefix(prefix)) for name in self._files.names(folder, prefix)
        )


class KeyedLog:
    """A merge-on-read table keyed by server and ``time``, exposing the latest version of each key.

    A batch writes versions only for the keys it changes, so a slice stops growing once it no longer
    receives messages.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str):
        self.versions = BatchLog(spark, path, f"{schema}, is_deleted boolean", time)
        self._keys = ["server_id", time]

    def read(self, slices: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``slices``.

        A slice written by a single batch has one version per key, so it is read without a shuffle.
        """
        single_batch_rows, multi_batch_rows = self.versions.read_apart(slices)
        current = single_batch_rows.filter("NOT is_deleted").drop("batch", "is_deleted")
        return current.unionByName(self.newest(multi_batch_rows))

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key, given all its versions, excluding tombstones."""
        version = max_by(
            _non_key_struct(versions, [*self._keys, "batch"]), "batch"
        ).alias("version")
        latest = (
            versions.groupBy(*self._keys).agg(version).select(*self._keys, "version.*")
        )
        return latest.filter("NOT is_deleted").select(
            versions.drop("batch", "is_deleted").columns
        )

    def merge(
        self,
        batch_id: int,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Batch:
        """Upsert the keys in ``rows``, writing ``merge_fn(current_rows, rows)`` as new versions."""
        if not self.versions.has_earlier(batch_id):
            return self._put(batch_id, merge_fn(self.read([]), rows))
        with staged(rows, time_slice(self._keys[1])) as incoming:
            earlier = incoming.matching(
                self.versions.read(incoming.slices, batch_id), *self._keys
            )
            return self._put(batch_id, merge_fn(self.newest(earlier), incoming.rows))

    def revise(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> Batch:
        """Replace the current ``old_rows`` with ``new_rows``, writing only the changes."""
        before, after = (
            rows.select(*self._keys, _non_key_struct(new_rows, self._keys).alias(name))
            for name, rows in (("old", old_rows), ("new", new_rows))
        )
        changed = before.join(after, self._keys, "full").filter("NOT old <=> new")
        versions = changed.selectExpr(*self._keys, "new.*", "new IS NULL AS is_deleted")
        return self.versions.append(batch_id, versions)

    def _put(self, batch_id: int, rows: DataFrame) -> Batch:
        return self.versions.append(batch_id, rows.withColumn("is_deleted", lit(False)))


@contextmanager
def staged(rows: DataFrame, slice_of: Column) -> Iterator[Batch]:
    """Materialize the rows in scratch storage, so that their slices are known before use."""
    with work_folder(rows.sparkSession, "staged") as temp_dir:
        rows, metrics = stash(
            rows, temp_dir, slices=collect_set(slice_of), size=total_bytes(rows)
        )
        yield Batch(rows, set(metrics["slices"]), metrics["size"])


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))
