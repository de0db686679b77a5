"""Binary file format that stores token ids as compressed bit or byte planes.

Ids are split into fixed-size blocks; only the last block may be shorter. Each block is transposed
so that the same bit or byte of every id is contiguous, and each resulting plane is stored as a
checksummed zstandard frame. Frequent tokens have small ids, so high-order planes compress well.

    planes of block 0 | planes of block 1 | ... | chunk index | trailer

The chunk index holds the 64-bit offset of every plane and of the index itself, which allows random
access to any range of ids. All numbers are little-endian.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.frames import LookupTable, MaterializedFrame
from quayline.functions.columns import zero_if_null
from quayline.llm.corpus import slice_by_size, select_id_and_text
from quayline.llm.tokens import ID_TYPE, DocumentEncoder
from quayline.sources.locations import Location, without_wildcards

MAGIC = b"QLPLANE1"
# Trailer fields: id count, ids per block, bytes per id, bits per plane, magic bytes.
TRAILER_FORMAT = "<QIBB8s"
IDS_PER_BATCH = 2**21
IDS_PER_READ_TASK = 2**25


class TokenFileLayout(NamedTuple):
    """The block size and plane layout of a token file."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> list[bytes]:
        """Split a block of ids into planes, least significant first."""
        planes = (
            ids.astype(ID_TYPE).view(np.uint8).reshape(len(ids), -1).T[: self.id_bytes]
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [plane.tobytes() for plane in planes]

    def join(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` ids from its planes."""
        stacked = np.frombuffer(b"".join(planes), np.uint8).reshape(self.planes, -1)
        if self.plane_bits == 1:
            bits = np.unpackbits(stacked, axis=1, count=count)
            stacked = np.packbits(bits, axis=0, bitorder="little")
        return sum(plane.astype(ID_TYPE) << 8 * i for i, plane in enumerate(stacked))


class PlaneWriter:
    """Writes token ids to a stream, buffering less than one block between calls."""

    def __init__(
        self, stream: pa.NativeFile, layout: TokenFileLayout, level: int
    ) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._offsets = [0]
        self._pending = np.empty(0, ID_TYPE)
        self.id_count = 0

    def append(self, ids: np.ndarray) -> None:
        self.id_count += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            struct.pack(TRAILER_FORMAT, self.id_count, *self._layout, MAGIC)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for frame in map(self._compressor.compress, self._layout.split(block)):
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Random-access token file reader. Caches the last block read, so read in ascending order."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_size = struct.calcsize(TRAILER_FORMAT)
        trailer_offset = max(file.size() - trailer_size, 0)
        trailer = file.read_at(trailer_size, trailer_offset)
        if not trailer.endswith(MAGIC):
            raise ValueError("not a token file, or one that was cut off")
        self.id_count, *layout, _ = struct.unpack(TRAILER_FORMAT, trailer)
        self._file = file
        self.layout = TokenFileLayout(*layout)
        index_size = 8 * (
            -(-self.id_count // self.layout.block_ids) * self.layout.planes + 1
        )
        self._offsets = np.frombuffer(
            file.read_at(index_size, trailer_offset - index_size), "<u8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest: dict[int, np.ndarray] = {}

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.id_count:
            raise IndexError(
                f"the file has {self.id_count} ids, not {count} from {start}"
            )
        block_size = self.layout.block_ids
        end = start + count
        slices = [
            self._block(block_start // block_size)[
                max(start - block_start, 0) : end - block_start
            ]
            for block_start in range(start - start % block_size, end, block_size)
        ]
        return np.concatenate(slices or [np.empty(0, ID_TYPE)])

    def _block(self, block_index: int) -> np.ndarray:
        if block_index not in self._latest:
            layout = self.layout
            offsets = self._offsets[block_index * layout.planes :][
                : layout.planes + 1
            ].tolist()
            data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                data[a - offsets[0] : b - offsets[0]] for a, b in pairwise(offsets)
            )
            planes = [self._decompressor.decompress(frame) for frame in frames]
            count = min(
                layout.block_ids, self.id_count - block_index * layout.block_ids
            )
            self._latest = {block_index: layout.join(planes, count)}
        return self._latest[block_index]


def write_token_files(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    output_dir: str,
    plane_bits: int = 8,
    block_ids: int = 2**16,
    ids_per_file: int = 2**28,
    level: int = 1,
) -> None:
    """Tokenize documents and write the ids to a new shared directory, by ascending ``doc_id``.

    ``ids/`` holds the token files, each capped at roughly ``ids_per_file`` ids. Documents never
    span files. The Parquet index ``documents/`` records each document's global offset (``start``),
    ``n_tokens``, ``file`` and ``position`` in that file. It is written last and references only
    files from successful tasks, so orphaned files from a lost executor are never read. Arrow must
    also be able to open the directory: use a mounted file system, HDFS or a cloud object store.

    Null or empty text encodes to just the end id, and long text spans blocks. Null ``doc_id``
    values sort first, ties are broken by a hash of the text, and duplicate rows are kept. Empty
    input produces an empty ``documents/`` and no token files. Other columns are ignored,
    regardless of their names.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError(
            "a plane holds 1 or 8 bits of each id, and a block at least one id"
        )
    target = Location(docs_df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = _arrow_files_uri(target)
    layout = TokenFileLayout(
        block_ids, (encoder.largest_id.bit_length() + 7) // 8, plane_bits
    )
    encoder_bc = encoder.broadcast(docs_df.sparkSession)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        file_start = 0
        encoded = encoder_bc.value.encode(batches)
        for file_index, first_batch in enumerate(encoded):
            fs.create_dir(path)
            file_name = f"{partition_id:06}-{file_index:04}-{uuid4().hex}.planes"
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                writer = PlaneWriter(stream, layout, level)
                for doc_ids, ids, offsets in chain([first_batch], encoded):
                    positions = writer.id_count + offsets[:-1]
                    writer.append(ids)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": file_start + positions,
                            "n_tokens": np.diff(offsets),
                            "file": pa.repeat(file_name, len(doc_ids)),
                            "position": positions,
                            "part": pa.repeat(partition_id, len(doc_ids)),
                        }
                    )
                    if writer.id_count >= ids_per_file:
                        break
                writer.finish()
            file_start += writer.id_count

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = (
        "doc_id long, start long, n_tokens long, file string, position long, part long"
    )
    entries_df = MaterializedFrame(sorted_df.mapInArrow(write_partition, schema)).rows

    # The unpartitioned window is safe because it only processes one row per task.
    sizes_df = entries_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    joined_df = LookupTable(
        sizes_df.select("part", partition_offset.alias("earlier"))
    ).join(entries_df, "part")
    start = (F.col("start") + F.col("earlier")).alias("start")
    index_df = joined_df.select("doc_id", start, "n_tokens", "file", "position")
    index_df.write.parquet((target / "documents").path)


def read_token_files(
    spark: SparkSession, input_dir: str, where: Column | str = "true"
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and binary ``ids``.

    ``where`` filters the document index; only blocks containing matching documents are read.
    """
    source = Location(spark, input_dir)
    uri = _arrow_files_uri(source)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for row_slice in slice_by_size(batch["n_tokens"].to_numpy(), IDS_PER_BATCH):
                ids = []
                for file_name, entries in groupby(
                    batch[row_slice].to_pylist(), itemgetter("file")
                ):
                    with fs.open_input_file(f"{path}/{file_name}") as file:
                        read = PlaneReader(file).read
                        ids += [
                            read(doc["position"], doc["n_tokens"]).tobytes()
                            for doc in entries
                        ]
                metadata = batch[row_slice].select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column("ids", pa.array(ids, pa.binary()))

    index_df = spark.read.parquet(
        without_wildcards((source / "documents").path)
    ).filter(where)
    min_partitions = (
        index_df.agg(zero_if_null(F.sum("n_tokens"))).first()[0] // IDS_PER_READ_TASK
        + 1
    )
    partitioned_df = index_df.repartitionByRange(
        max(min_partitions, spark.sparkContext.defaultParallelism), "start"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return partitioned_df.sortWithinPartitions("start").mapInArrow(
        read_partition, schema
    )


def _arrow_files_uri(base_dir: Location) -> str:
    """Return the ``ids/`` URI that tasks open with Arrow, which uses ``s3://`` for ``s3a://``."""
    return quote((base_dir / "ids").qualified_path(), safe="/:@").replace(
        "s3a://", "s3://", 1
    )
