"""A count-min sketch of 64-bit values over a whole table, merged from the partitions' sketches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from walletlake.llm import textscan as ts

BLOCK_BITS = 16
_ROW_FACTORS = np.array([0x9FB21C651E98DF25, 0xA24BAED4963EE407], np.uint64)
_FLUSH = 1 << 22


def _cells(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each value in each row of the sketch, rows one after another."""
    return [((values * f) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits) for row, f in enumerate(_ROW_FACTORS)]


def _partial(batches: Iterator[pa.RecordBatch], values_of: Callable, bits: int) -> Iterator[pa.RecordBatch]:
    """A partition's sketch as the cells met once and those met more often, by block."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(_cells(np.concatenate(held), bits)), return_counts=True)
        blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
        low, often = cells.astype(np.uint16), counts > 1
        ends = np.r_[first[1:], len(cells)]
        once, more = ([low[a:b][often[a:b] == many].tobytes() for a, b in zip(first, ends)] for many in (False, True))
        return pa.record_batch([pa.array(blocks, pa.int64()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], ["block", "once", "more"])

    for batch in batches:
        for _, data, offsets in ts.text_slices(batch.column(0)):
            held.append(values_of(data, offsets))
            size += len(held[-1])
            if size > _FLUSH:
                yield flush()
                held, size = [], 0
    if size:
        yield flush()


def _merge_block(table: pa.Table) -> pa.Table:
    """One block of the merged sketch, as a bit for each cell counted more than once."""
    seen, often = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
    for once, more in zip(table["once"], table["more"]):
        cells = np.frombuffer(once.as_py(), np.uint16)
        often[cells[seen[cells]]] = True
        seen[cells] = True
        often[np.frombuffer(more.as_py(), np.uint16)] = True
        seen |= often
    return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(often, bitorder="little").tobytes()], pa.binary())})


def sketch_texts(texts: DataFrame, values_of: Callable[[np.ndarray, np.ndarray], np.ndarray], bits: int) -> Broadcast:
    """Count the values that ``values_of`` finds in slices of the one column of ``texts``. What is sent to the executors
    is a bit for each of two rows of ``2**bits`` cells: whether it was counted more than once."""
    bits = max(bits, BLOCK_BITS)
    blocks = (texts.mapInArrow(lambda batches: _partial(batches, values_of, bits), "block long, once binary, more binary")
              .groupBy("block").applyInArrow(_merge_block, "block long, bits binary").toArrow())
    merged = np.zeros((len(_ROW_FACTORS) << bits >> BLOCK_BITS, 1 << BLOCK_BITS >> 3), np.uint8)
    for block, cells in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist()):
        merged[block] = np.frombuffer(cells, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(merged.ravel())


def repeated(values: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether each value may have been counted more than once; never false where it was."""
    bits = (len(sketch) * 8 // len(_ROW_FACTORS)).bit_length() - 1
    told = np.ones(len(values), bool)
    for cells in _cells(values, bits):
        told &= (sketch[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return told
