"""Group near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits are linked. To find such pairs without
comparing all, a fingerprint is embedded as the numbers of bits set in its two-bit segments. The
Manhattan distance of two such vectors is at most the number of differing bits. Of the two
halves of a linked pair, one is therefore at most ``max_bits // 2`` apart, and with four bits
both vectors of that half have a neighbour at distance one in common. So every fingerprint enters the grid
cells at distance zero and one of each half, and only fingerprints in one cell are compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm import textscan as ts
from walletlake.llm.components import connected_components
from walletlake.llm.frames import stored, utf8

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACE = np.arange(8) * 256
_PAIR_ROWS = 1 << 18


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash over the word shingles of a text: a bit is set if more than half of the
    shingles' hashes have it. A shorter text is one shingle; a text without words gives zero."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.r_[np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined)]
    starts = np.r_[0, ends[:-1] + 1]
    ends = ends[min(shingle, len(words)) - 1:]
    counts, digest = np.zeros(2048, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048)
    bits = (counts.reshape(8, 256) @ _BITS_OF).ravel() * 2 > len(ends)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ts.worker_cache.clear()
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), utf8(text_col).alias("text")).mapInArrow(compute, "id long, fingerprint long")


def _cells(half: Column, side: int) -> Column:
    """Grid cells of one half: its segment counts, and those with one count changed by one."""
    counts = half - F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(0x55555555))
    near = [F.when(F.shiftrightunsigned(counts, s).bitwiseAND(F.lit(3)) != limit, counts + F.lit(step << s))
            for s in range(0, 32, 2) for limit, step in ((2, 1), (0, -1))]
    return F.transform(F.array_compact(F.array(counts, *near)), lambda c: c * 2 + side)


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what is linked within each cell; rows arrive sorted by cell. Only links that
    join two parts not connected yet are returned, so a large group costs no more rows than members."""

    def search(cell: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        part, found, prints = np.arange(len(cell)), [], nodes.view(np.uint64)
        at, gap = np.arange(len(cell)), 1
        while True:
            at = at[at + gap < len(cell)]
            at = at[cell[at] == cell[at + gap]]
            if not len(at):
                break
            near = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= max_bits]
            near = near[part[near] != part[near + gap]]
            for i in near.tolist():
                a, b = i, i + gap
                while part[a] != a:
                    a = part[a]
                while part[b] != b:
                    b = part[b]
                if a != b:
                    part[max(a, b)] = min(a, b)
                    found.append((i, i + gap))
            while len(near) and (part[part] != part).any():
                part = part[part]
            gap += 1
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], ["a", "b"])

    held, rows = [], 0
    for batch in batches:
        held.append([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)])
        rows += len(batch)
        if rows >= _PAIR_ROWS:
            cell, nodes = map(np.concatenate, zip(*held))
            whole = int(np.searchsorted(cell, cell[-1]))
            if whole:
                yield search(cell[:whole], nodes[:whole])
            held, rows = [[cell[whole:], nodes[whole:]]], len(cell) - whole
    if rows:
        yield search(*map(np.concatenate, zip(*held)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document: ``id_col``, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over links, itself included.

    Texts are lower-cased (A to Z) and split at ASCII white space. Null, empty and blank texts have
    fingerprint zero and are linked like others. Ids are integers; rows that share an id keep a row
    each. Rows without an id take part, but never name a group that has an id. ``max_bits`` is at most 4.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the grid finds pairs of at most 4 differing bits")
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    low, high = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32)
    cells = distinct.select(F.explode(F.concat(_cells(low, 0), _cells(high, 1))).alias("cell"), "fingerprint")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")
    linked = connected_components(links)
    names = distinct.join(linked, F.col("fingerprint") == F.col("node")).groupBy("component").agg(F.min("first").alias("least"))
    named = linked.join(names, "component").select("node", "least")
    groups = distinct.join(named, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
