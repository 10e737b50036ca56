"""Fingerprint documents with SimHash, and find fingerprints within a Hamming radius.

Terms are the words of a text and its pairs of neighbouring words. Each distinct term votes with its hash,
for or against every bit, with a weight that grows with the logarithm of its count. Weights are whole numbers, so
equal texts get equal fingerprints on every machine.

A search cuts fingerprints into two blocks more than the radius. Two fingerprints within the
radius differ in at most ``radius`` blocks and agree in at least two, so there is a table for each pair of blocks,
sorted by a permutation that puts those two first. Only fingerprints that start alike in a
table are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm import textscan as ts
from walletlake.llm.frames import stored, utf8

_PAIR = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BITS, _TERM_BITS = np.uint64(20), np.uint64(44)
_TEXTS = 256
_PLACES = np.arange(8) << 8
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct term of every text, by text: the text's number, a hash, and the count."""
    data = ts.LOWER[data]
    words = ts.find_words(data, offsets, ts.NOT_SPACE)
    codes, spelled = ts.coded_words(data, words, ts.NOT_SPACE)
    word = np.fromiter(map(xxhash.xxh64_intdigest, spelled.to_pylist()), np.uint64, len(spelled))[codes]
    row = words.text_of()
    new = np.r_[True, row[1:] != row[:-1]][:len(row)]
    texts, at = row[new], (np.cumsum(new) - 1).astype(np.uint64) << _TERM_BITS  # a slice has fewer texts with words than 2**20
    second = np.flatnonzero(~new)
    pairs = ts.mix(word[second - 1] * _PAIR + word[second])
    keys = np.sort(np.r_[at | word >> _TEXT_BITS, at[second] | pairs >> _TEXT_BITS])
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return texts[(keys[first] >> _TERM_BITS).astype(np.int64)], ts.mix(keys[first] << _TEXT_BITS), np.diff(np.r_[first, len(keys)])


def simhash(texts: pa.Array) -> np.ndarray:
    """64-bit fingerprints of texts given as UTF-8 bytes; a text without words gives zero."""
    prints = np.zeros(len(texts), np.uint64)
    for first, data, offsets in ts.text_slices(texts):
        row, term, count = _terms(data, offsets)
        weight, term = np.rint(16 * (1 + np.log2(count))), term.astype("<u8").view(np.uint8).reshape(-1, 8)
        for low in range(0, len(offsets) - 1, _TEXTS):
            part = slice(*np.searchsorted(row, [low, low + _TEXTS]))
            size = min(_TEXTS, len(offsets) - 1 - low)
            # The weight behind each value of each of the eight bytes, and from it that behind each bit.
            places = ((row[part] - low) << 11)[:, None] + _PLACES + term[part]
            bytes_held = np.bincount(places.ravel(), np.repeat(weight[part], 8), size << 11).reshape(size, 8, 256)
            against = np.bincount(row[part] - low, weight[part], size) / 2
            bits = (bytes_held @ _BITS_OF).reshape(size, 64) > against[:, None]
            prints[first + low:first + low + size] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return prints


def likeness(a: Column, b: Column) -> Column:
    """The cosine similarity of two texts' terms as their fingerprints tell it: 1 for equal ones, 0 for
    unrelated ones, which differ in half their bits."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(np.pi / 64)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a fingerprint in ``queries`` and one in ``prints`` that differ in at most ``radius`` bits.

    Both tables have one column ``fingerprint`` (long) without repeats. Returns ``query``, ``fingerprint`` and ``bits``. Every pair
    is found once: in the first table in which both start alike. A start that many fingerprints share may be split among tasks.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    masks = [F.lit(m - (1 << 64) if m >> 63 else m) for m in masks]
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(m).alias("start")) for i, m in enumerate(masks)]))
    dealt = lambda df, name: df.filter("fingerprint IS NOT NULL").select(F.col("fingerprint").alias(name), tables.alias("t")).select(name, "t.*")
    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(m) == 0, i) for i, m in enumerate(masks)])
    a, b = dealt(queries, "query"), dealt(prints, "fingerprint")
    near = (a["table"] == b["table"]) & (a["start"] == b["start"]) & (F.bit_count(differ) <= radius) & (first == a["table"])
    return a.join(b.hint("merge"), near).select("query", "fingerprint", F.bit_count(differ).alias("bits"))


def _edit(ids: pa.Array, texts: list[bytes], prints: np.ndarray, following: list[bytes], next_prints: np.ndarray) -> pa.RecordBatch:
    """Texts whose last third is replaced by the start of the following text, with all three fingerprints."""
    edited, chars = [], []
    for text, other in zip(texts, following):
        text = text.decode("utf-8", "replace")
        third = len(text) // 3
        edited.append((text[:len(text) - third] + other[:4 * third].decode("utf-8", "ignore")[:third]).encode())
        chars.append(len(text))
    long = lambda x: pa.array(x.view(np.int64))
    hashes = [hashlib.sha256(x).hexdigest() for x in edited]
    return pa.record_batch([ids, pa.array(chars, pa.int64()), pa.array(hashes, pa.string()), long(prints), long(simhash(pa.array(edited, pa.large_binary()))),
                            long(next_prints)], _EDITED)


_EDITED = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]


def _edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit all texts of a sorted partition but the last, whose neighbour is elsewhere; that one and the first come back as they are."""
    part, held, empty = TaskContext.get().partitionId(), None, pa.array([], pa.binary())

    def border(kind: str, ids: pa.Array, text: bytes) -> pa.RecordBatch:
        nulls = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), *[pa.int64()] * 3)]
        return pa.record_batch([ids, *nulls, pa.array([part], pa.int32()), pa.array([kind]), pa.array([text], pa.binary())], [*_EDITED, "part", "border", "text"])

    for batch in batches:
        if not len(batch):
            continue
        ids, texts, prints = batch.column(0), batch.column(1).to_pylist(), simhash(batch.column(1))
        if held is None:
            yield border("first", ids[:1], texts[0])
        else:
            ids, texts, prints = pa.concat_arrays([held[0], ids]), [held[1], *texts], np.r_[held[2], prints]
        held = ids[-1:], texts[-1], prints[-1:]
        done = _edit(ids[:-1], texts[:-1], prints[:-1], texts[1:], prints[1:])
        yield pa.record_batch([*done.columns, *[pa.nulls(len(done), t) for t in (pa.int32(), pa.string(), pa.binary())]], [*_EDITED, "part", "border", "text"])
    if held is not None:
        yield border("last", held[0], held[1])


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, the text that follows it in descending order of ids (the last is followed by the first), and the text
    with its last third of characters (rounded down) replaced by as many from the start of the one that follows, or all it has.

    Returns the id column, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``. Null texts are
    empty; texts without words have fingerprint zero. Rows that share an id follow each other in an order given by their
    texts, rows without one come last; a single row follows itself. Texts are sorted across tasks, and only those at
    the borders of tasks are handed on, one at a time.
    """
    keys = [F.desc_nulls_last("id"), "digest", "row"]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), utf8(text_col).alias("text")).withColumn("digest", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_chars long, edited_sha256 string, fingerprint long, edited_fingerprint long, next_fingerprint long"
    placed = texts.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text")
    done = stored(placed.mapInArrow(_edit_partition, f"{schema}, part int, border string, text binary"), "edited-texts")

    # One row for each task: its last text, and the first of the next task that has any.
    firsts = done.filter("border = 'first'").select("part", F.col("text").alias("following"))
    lasts = done.filter("border = 'last'").select("part", "id", "text")
    order = firsts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy(F.lit(0)))).alias("next"))
    pairs = lasts.join(order, "part").join(firsts.withColumnRenamed("part", "next"), "next").select("id", "text", "following")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, text, following = batch.slice(i, 1).columns
                yield _edit(ids, text.to_pylist(), simhash(text), following.to_pylist(), simhash(following))

    return done.filter("border IS NULL").select(_EDITED).union(pairs.mapInArrow(finish, schema)).withColumnRenamed("id", id_col)
