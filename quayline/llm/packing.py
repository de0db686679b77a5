"""Pack documents into training sequences using sum-of-squares online bin packing.

The packer tracks the number of open windows at each fill level and places each piece so as to
minimise the sum of the squared counts. This keeps windows open at as many levels as possible, so
later pieces are likely to find an exact fit. The algorithm needs no lookahead, so each task packs
its own documents in a streaming pass and the packing itself requires no shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quayline.llm.corpus import select_id_and_text, spread
from quayline.llm.tokens import ID_TYPE, DocumentEncoder

IDS_PER_BATCH = 2**20
PLACEMENT_TYPE = pa.struct(
    (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(PLACEMENT_TYPE),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int) -> "Piece":
        """Return a slice, copied so that an open window does not retain the source buffer."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


class SequencePacker:
    """Bin packer that tracks one task's open windows by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open_count = 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens (highest on ties); 0 is a new window."""
        max_level = self.capacity - size
        increase = 2 * self.counts[size:] + 1
        decrease = 2 * self.counts[: max_level + 1] - 1
        # Empty and full windows are excluded from the sum of squares.
        increase[-1] = decrease[0] = 0
        cost_delta = np.where(
            decrease >= 0, increase - decrease, np.iinfo(np.int64).max
        )
        return max_level - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window and return that window if it is now full."""
        size = len(piece.ids)
        level = self.best_level(size) if size < self.capacity else 0
        window = self._take(level) if level else []
        window.append(piece)
        if level + size == self.capacity:
            return window
        self._windows[level + size].append(window)
        self.counts[level + size] += 1
        self.open_count += 1
        return None

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With ``top_up``, split the emptiest to fill the fullest."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts)
        windows = deque(map(self._take, levels.tolist()))
        while windows:
            window = windows.pop()
            remaining = self.capacity - sum(len(piece.ids) for piece in window)
            while top_up and remaining and windows:
                piece = windows[0].pop()
                if len(piece.ids) > remaining:
                    windows[0].append(piece.part(remaining, len(piece.ids)))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, remaining))
                remaining -= len(window[-1].ids)
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.open_count -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 1024,
    pad_id: int = 0,
    top_up: bool = True,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, binary ``ids`` and ``pieces``.

    Each piece records its ``doc_id``, its ``start`` and ``length`` within that document's
    ``doc_tokens`` tokens, and its ``offset`` in the sequence. Every token belongs to exactly one
    piece. A document longer than ``capacity`` fills whole sequences and the remainder is packed.
    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two. Sequence ids are unique
    but not consecutive.

    Open windows are flushed when a task ends or reaches ``max_open_windows``. With ``top_up``, each
    flush splits a few more documents so that at most one of the flushed windows needs padding.

    Null or empty text encodes to just the end-of-document id. Rows with null ids and duplicate rows
    are packed like any other row. Empty input produces no sequences. Documents are sorted within
    each partition, so task retries produce the same sequences. Other columns are ignored,
    regardless of name.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one id")

    def iter_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = SequencePacker(capacity)
        for doc_ids, ids, offsets in encoder.encode(batches):
            for doc_id, (begin, end) in zip(
                doc_ids.to_pylist(), pairwise(offsets.tolist())
            ):
                document = Piece(doc_id, end - begin, 0, ids[begin:end])
                for piece_start in range(0, end - begin, capacity):
                    if window := packer.place(
                        document.part(piece_start, piece_start + capacity)
                    ):
                        yield window
                if packer.open_count >= max_open_windows:
                    yield from packer.close(top_up)
        yield from packer.close(top_up)

    def build_row(window: list[Piece], sequence_id: int) -> tuple:
        ids = np.full(capacity, pad_id, ID_TYPE)
        placements = []
        n_tokens = 0
        for doc_id, doc_tokens, start, piece_ids in window:
            ids[n_tokens : n_tokens + len(piece_ids)] = piece_ids
            placements.append((doc_id, start, len(piece_ids), doc_tokens, n_tokens))
            n_tokens += len(piece_ids)
        output_ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
        return sequence_id, n_tokens, output_ids.tobytes(), placements

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = map(
            build_row,
            iter_windows(batches),
            count(TaskContext.get().partitionId() << 32),
        )
        for chunk in batched(rows, IDS_PER_BATCH // capacity + 1):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(SEQUENCE_SCHEMA))
            )

    sorted_docs = spread(select_id_and_text(docs)).sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))
