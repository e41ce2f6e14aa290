"""Questions that stretches of documents put to a distributed index, and their answers.

A chunk is a stretch of documents that one task reads together. It sorts what it
wants to know into buckets, as packed arrays; each bucket hears all chunks and
answers them in the order asked. So millions of lookups move as a few rows, and
a value that is everywhere is asked once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text in a chunk; a longer text fills one alone.
CHUNK_BYTES = 8 << 20
SCHEMA = "kind int, bucket int, chunk long, payload binary"
_ARROW = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("chunk", pa.int64()), ("payload", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    """Buckets for a session: a little more than shuffle partitions.

    Buckets that tell each other something send a row each way, so more of them cost their square.
    """
    return 3 * int(spark.conf.get("spark.sql.shuffle.partitions")) // 2


def chunked(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(chunk, rows) of one task's input, whose column ``text`` sets the size.

    Where a chunk ends follows from the rows alone, so every scan cuts alike.
    """
    chunk, size, parts = TaskContext.get().partitionId() << 32, 0, []
    for batch in batches:
        while batch.num_rows:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
            rows = int(np.searchsorted(sizes, limit - size)) + 1
            parts.append(batch.slice(0, rows))
            if rows > batch.num_rows:
                size += int(sizes[-1])
                break
            yield chunk, pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            chunk, size, parts, batch = chunk + 1, 0, [], batch.slice(rows)
    if parts:
        yield chunk, pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def rows_by_chunk(rows: DataFrame) -> DataFrame:
    """(chunk, rows): the rows of each chunk as one compressed value, to be joined with answers."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for chunk, batch in chunked(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "rows"])

    return rows.mapInArrow(of_partition, "chunk long, rows binary")


def opened(value: pa.BinaryScalar) -> pa.RecordBatch:
    """The rows that `rows_by_chunk` packed."""
    return pa.ipc.open_stream(value.as_buffer()).read_all().combine_chunks().to_batches()[0]


def pack(*arrays: np.ndarray) -> bytes:
    """Equally long arrays of integers, compressed byte by byte of significance."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T).tobytes() for a in arrays]
    return zstandard.compress(b"".join(planes), 1)


def unpack(payload: bytes | pa.BinaryScalar, *kinds: type) -> list[np.ndarray]:
    """The arrays that `pack` packed, given their types."""
    data = np.frombuffer(zstandard.decompress(payload if isinstance(payload, bytes) else payload.as_buffer()), np.uint8)
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    rows, out, at = len(data) // sum(sizes), [], 0
    for kind, size in zip(kinds, sizes):
        out.append(np.ascontiguousarray(data[at:at + rows * size].reshape(size, rows).T).view(kind).ravel())
        at += rows * size
    return out


def message_rows(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """(kind, bucket, chunk, payload) rows as Arrow."""
    return pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, row)) for row in rows], _ARROW)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, places) of each bucket that occurs, in ascending order."""
    if len(buckets):
        buckets = buckets.astype(np.min_scalar_type(buckets.max()))  # small numbers sort faster
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    for bucket, places in zip(found, np.split(order, starts[1:])):
        yield int(bucket), places


class SortedTable:
    """A sorted hash array with values beside it, memory-mapped from a file that lives as long as the table."""

    def __init__(self, hashes: np.ndarray, *values: np.ndarray) -> None:
        """Values of equal hashes are summed."""
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        self.first = order[starts]
        self.hashes = _mapped(hashes[starts])
        self.values = [_mapped(np.add.reduceat(v[order].astype(np.int64), starts) if len(starts) else v[:0].astype(np.int64)) for v in values]

    def of(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The values of each hash; zeros for those not there."""
        if not len(self.hashes):
            return [np.zeros(len(hashes), np.int64) for _ in self.values]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        there = self.hashes[at] == hashes
        return [np.where(there, v[at], 0).astype(np.int64) for v in self.values]


def _mapped(values: np.ndarray) -> np.ndarray:
    if not len(values):
        return values
    values = values.astype(np.min_scalar_type(values.max()))
    with TemporaryFile() as file:  # without a name, so that nothing is left behind
        file.write(values.tobytes())
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)
