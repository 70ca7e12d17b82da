"""Mergeable sketches that tell which hashed keys may occur more than once.

A sketch is a table of cells.  Each partition notes which cells its keys touch
once and which twice or more; merging partitions turns a cell that two of them
touched into a repeated one.  A key whose cells are not all repeated occurs
once for certain; the others are suspects that a caller confirms exactly.  The
table has a fixed size, so it may be broadcast at any input size: a fuller table
only lets more suspects through and never loses a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

_BLOCK_BITS = 16
_BUFFERED = 6_000_000
_PARTS = 8
CELLS = "block int, once binary, twice binary"


def _rows(cells: np.ndarray) -> pa.RecordBatch:
    """Cells touched once and cells touched again, as 16-bit positions per block."""
    cells = np.sort(cells)
    fresh = np.append(True, cells[1:] != cells[:-1])
    twice = np.unique(cells[~fresh])
    once = cells[fresh]
    blocks = np.unique(once >> _BLOCK_BITS)
    columns = []
    for found in (once, twice):
        ends = np.searchsorted(found, np.append(blocks, blocks[-1:] + 1) << _BLOCK_BITS)
        low = (found & 0xFFFF).astype("<u2")
        columns.append(pa.Array.from_buffers(pa.binary(), len(blocks), [
            None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(low)]))
    return pa.record_batch([pa.array(blocks.astype(np.int32)), *columns], names=["block", "once", "twice"])


def repeated_cells(df: DataFrame, cells_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                   bits: int) -> Broadcast:
    """Broadcast bitmap of the cells that the keys of ``df`` touch at least twice.

    ``cells_of`` yields the cells of one batch, as integers below 2**bits;
    ``bits`` is 16 at least.  The bitmap takes 2**bits / 8 bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for cells in cells_of(batch):
                held.append(cells.astype(np.int64))
                size += len(cells)
                if size >= _BUFFERED:
                    yield _rows(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield _rows(np.concatenate(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen, again = None, None, None
        for batch in batches:
            ids, out = batch.column(0).to_numpy(), []
            for i, (once, twice) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                if ids[i] != block:
                    if block is not None:
                        out.append((block, np.packbits(again).tobytes()))
                    block, seen, again = ids[i], np.zeros(1 << _BLOCK_BITS, bool), np.zeros(1 << _BLOCK_BITS, bool)
                cells = np.frombuffer(once.as_buffer(), "<u2")
                again[cells] |= seen[cells]
                seen[cells] = True
                again[np.frombuffer(twice.as_buffer(), "<u2")] = True
            if out:
                yield _merged(out)
        if block is not None:
            yield _merged([(block, np.packbits(again).tobytes())])

    merged = df.mapInArrow(count, CELLS).repartition("block").sortWithinPartitions("block") \
        .mapInArrow(merge, "block int, bitmap binary").persist()
    merged.count()
    table = np.zeros((1 << (bits - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    # Part by part, so that the driver holds the bitmap only once.
    for block, bitmap in merged.coalesce(_PARTS).toLocalIterator():
        table[block] = np.frombuffer(bitmap, np.uint8)
    merged.unpersist()
    return df.sparkSession.sparkContext.broadcast(table.ravel())


def _merged(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([int(r[0]) for r in rows], pa.int32()),
                            pa.array([r[1] for r in rows], pa.binary())], names=["block", "bitmap"])


def repeated(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell is marked in the bitmap."""
    return (table[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
