"""Shard file format for Simple-8b encoded token IDs, with random access for training loaders.

All numbers are little-endian. A shard contains, in order:

- the encoded words (uint64) and the escaped IDs (uint32);
- the block index: ID, word and escape offsets per block, plus a row of end offsets (3 x int64);
- the document index: ID, token count and ID validity flag per document (3 x int64);
- the footer: word, escape, block and document counts (4 x int64), then the 8-byte ``MAGIC``.
"""

import struct

import numpy as np
import pyarrow as pa

from fleetpulse.llm.batches import lengths_to_offsets
from fleetpulse.llm.simple8b import pack, unpack

MAGIC = b"S8BTOK01"

_FOOTER_FORMAT = "<4q8s"


class ShardWriter:
    """Streams documents to a shard, buffering only the trailing tables in memory."""

    def __init__(self, output: pa.NativeFile):
        self._output = output
        self._ends = np.zeros(3, "<i8")
        self._escapes = []
        self._blocks = []
        self._documents = []

    @property
    def n_tokens(self) -> int:
        return int(self._ends[0])

    def append(
        self, doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token IDs."""
        packed = pack(token_ids)
        self._output.write(packed.words.tobytes())
        self._escapes.append(packed.escapes)
        self._blocks.append(packed.blocks + self._ends)
        has_doc_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        columns = [doc_ids.fill_null(0).to_numpy(), token_counts, has_doc_id]
        self._documents.append(np.column_stack(columns).astype("<i8"))
        self._ends += (len(token_ids), len(packed.words), len(packed.escapes))

    def finish(self) -> None:
        """Write the buffered tables and the footer."""
        for table in (*self._escapes, *self._blocks, self._ends, *self._documents):
            self._output.write(table.tobytes())
        counts = (sum(map(len, tables)) for tables in (self._blocks, self._documents))
        self._output.write(struct.pack(_FOOTER_FORMAT, *self._ends[1:], *counts, MAGIC))


class Shard:
    """Shard reader. Document ``i`` has ID ``doc_ids[i]`` and its tokens start at ``offsets[i]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        if len(footer) < footer_size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        num_words, num_escapes, num_blocks, num_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._escapes_at = 8 * num_words
        index_offset = self._escapes_at + 4 * num_escapes
        index_rows = self._numbers(
            "<i8", index_offset, 0, 3 * (num_blocks + 1 + num_docs)
        ).reshape(-1, 3)
        self._blocks = index_rows[: num_blocks + 1]
        doc_index = index_rows[num_blocks + 1 :]
        self.doc_ids = pa.array(doc_index[:, 0], pa.int64(), mask=doc_index[:, 2] == 0)
        self.offsets = lengths_to_offsets(doc_index[:, 1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in ``[start, end)``, reading only the blocks that contain them."""
        id_offsets = self._blocks[:, 0]
        start_block = self._blocks[id_offsets.searchsorted(start, "right") - 1].tolist()
        end_block = self._blocks[id_offsets.searchsorted(end)].tolist()
        words = self._numbers("<u8", 0, start_block[1], end_block[1])
        escapes = self._numbers("<u4", self._escapes_at, start_block[2], end_block[2])
        return unpack(words, escapes)[start - start_block[0] : end - start_block[0]]

    def _numbers(
        self, dtype: str, section_offset: int, start: int, end: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        return np.frombuffer(
            self._file.read_at(
                (end - start) * itemsize, section_offset + start * itemsize
            ),
            dtype,
        )
