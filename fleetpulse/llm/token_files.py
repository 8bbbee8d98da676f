"""Read and write a tokenized corpus as a folder of binary shards, sorted by ``doc_id``.

Each task attempt writes uniquely named shards. Spark then commits the Parquet table ``manifest``,
which lists each shard with its starting token offset. Files from failed or duplicate attempts are
therefore never read, and a folder without a manifest is incomplete. The folder may be on any file
system supported by both Spark and PyArrow.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetpulse.llm.batches import chunk_batches, chunk_ranges_by_size
from fleetpulse.llm.ranges import partition_by_range, range_prefix_sum
from fleetpulse.llm.shards import Shard, ShardWriter
from fleetpulse.llm.word_encoder import WordEncoder
from fleetpulse.operators.skew import spread
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.scratch import materialize, work_folder

SHARD_TOKENS = 1 << 28

_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token IDs to a new or empty folder.

    Null or empty text produces only ``end_id``. Every row is written: null document IDs sort first,
    and ties are broken by text. A shard is closed once it reaches ``shard_tokens``, but documents
    never span shards. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(folder)
    write_partition = partial(
        _write_range,
        folder=filesystem.arrow_uri(folder),
        tokenizer=spark.sparkContext.broadcast(
            {"json": Path(tokenizer_path).read_text("utf-8")}
        ),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    ranged_df = partition_by_range(docs.select("doc_id", "text"), "doc_id")
    shards_df = ranged_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, "range int, file string, start bigint, n_tokens bigint"
    )
    with work_folder(spark, "shards") as scratch_dir:
        _with_global_offsets(materialize(shards_df, scratch_dir)).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, the global token offset ``start``, ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    return spread(manifest, "file").mapInArrow(
        partial(_read_shards, folder=FileSystem(spark, folder).arrow_uri(folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _with_global_offsets(shards_df: DataFrame) -> DataFrame:
    """Convert range-local token offsets to global offsets using a prefix sum of range totals."""
    global_offset = range_prefix_sum(shards_df, col("n_tokens")) + col("start")
    return shards_df.select("file", global_offset.alias("start"), "n_tokens")


def _write_range(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    chunks = chunk_batches(batches)
    chunk, start = next(chunks, None), 0
    while chunk is not None:
        range_id = chunk["range"][:1]
        filename = f"tokens-{range_id[0].as_py():06d}-{start:015d}-{uuid4().hex}.s8b"
        with filesystem.open_output_stream(f"{path}/{filename}") as output:
            writer = ShardWriter(output)
            while chunk is not None and writer.n_tokens < shard_tokens:
                doc_tokens = _get_cached_encoder(tokenizer).encode(chunk["text"])
                offsets = doc_tokens.offsets.to_numpy()
                token_ids = np.insert(doc_tokens.values.to_numpy(), offsets[1:], end_id)
                writer.append(chunk["doc_id"], np.diff(offsets) + 1, token_ids)
                chunk = next(chunks, None)
            writer.finish()
        yield pa.record_batch(
            {
                "range": range_id,
                "file": [filename],
                "start": [start],
                "n_tokens": [writer.n_tokens],
            }
        )
        start += writer.n_tokens


def _get_cached_encoder(tokenizer: Broadcast) -> WordEncoder:
    """Return the worker's encoder, stored in the broadcast value so later tasks reuse its cache."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state["encoder"] = WordEncoder(worker_state["json"])
    return worker_state["encoder"]


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
            shard = Shard(file)
            for start, end in chunk_ranges_by_size(
                np.diff(shard.offsets), _READ_BATCH_TOKENS
            ):
                offsets = shard.offsets[start : end + 1]
                doc_tokens = np.split(
                    shard.read(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.array(
                            [tokens.tobytes() for tokens in doc_tokens], pa.binary()
                        ),
                    }
                )
