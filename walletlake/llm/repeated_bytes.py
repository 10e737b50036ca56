"""Cut every byte that lies in a long string found elsewhere in the corpus.

A window is any string of ``length`` bytes of one text. Sorting all suffixes would move every byte of
the corpus many times over, so only places where a repeat is possible are named and compared:

1. Every window is represented by its smallest ``part``-byte piece. Equal windows share it, at the same
   place in the window. A merged count-min sketch of these pieces rules out most of the corpus.
2. The windows left are named 32 neighbours at a time: by the string that all of them share, and by the whole
   stretch that they cover. Where a whole stretch occurs twice, all its windows do.
3. Only where stretches differ around the same shared string are windows named and compared one by one.

Documents are dealt into groups of bounded size. Each group asks about every distinct name once, so
copies, however many, cost one entry per group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.llm import textscan as ts
from walletlake.llm.countmin import repeated, sketch_texts
from walletlake.llm.frames import carried, unpacked, utf8

_NEIGHBOURS = 32
_LOW, _U = np.uint64(0xFFFFFFFF), np.uint64
_ANSWERS = "group long, bucket long, round int, flags binary"


class _Places:
    """Windows of a slice of texts, by start, with the place of the piece that stands for each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, part: int):
        codes = ts.byte_codes(data)
        self.sums, self.codes, self.offsets = ts.Prefix(codes), codes, offsets
        pieces = self.sums.windows(part)
        at = np.arange(len(pieces), dtype=np.uint64)
        # The upper half of a hash before its place: the smallest is the leftmost of the smallest hashes.
        least = ts.sliding_min(pieces & ~_LOW | at, length - part + 1)
        end = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
        self.starts = np.flatnonzero(np.arange(len(least)) + length <= end)
        self.piece = (least[self.starts] & _LOW).astype(np.int64)
        self.hashes = pieces

    def changes(self) -> np.ndarray:
        return np.flatnonzero(np.r_[True, self.piece[1:] != self.piece[:-1]][:len(self.piece)])


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int, part: int) -> np.ndarray:
    places = _Places(data, offsets, length, part)
    return places.hashes[places.piece[places.changes()]]


class _Stretches:
    """Stretches of neighbouring windows in a group of documents, and the distinct ones among them."""

    def __init__(self, table: pa.Table, sketch: np.ndarray, length: int, part: int):
        self.length, self.slices, shared, whole, done = length, [], [], [], 0
        for row, data, offsets in ts.text_slices(table["text"]):
            places = _Places(data, offsets, length, part)
            first = places.changes()
            open_ones = np.repeat(repeated(places.hashes[places.piece[first]], sketch), np.diff(np.r_[first, len(places.piece)]))
            at, piece = places.starts[open_ones], places.piece[open_ones]
            block = (piece - at) // _NEIGHBOURS
            new = np.r_[True, (piece[1:] != piece[:-1]) | (block[1:] != block[:-1])][:len(at)]
            piece, block, of = piece[new], block[new], np.cumsum(new) - 1
            low, high = piece - block * _NEIGHBOURS - _NEIGHBOURS + 1, piece - block * _NEIGHBOURS
            text = np.searchsorted(offsets, piece, "right") - 1
            start, end = np.maximum(low, offsets[text]), np.minimum(high + length, offsets[text + 1])
            clipped = _U(1) + (start - low).astype(np.uint64) * _U(64) + (high + length - end).astype(np.uint64)
            shared.append(ts.mix(places.sums.span(high, low + length) + block.astype(np.uint64)))
            whole.append(ts.mix(ts.Prefix(places.codes, 1).span(start, end) + clipped))
            self.slices.append((row, data, offsets, at.astype(np.int32), (of + done).astype(np.int32)))
            done += len(piece)
        names = np.rec.fromarrays([np.concatenate(shared), np.concatenate(whole)], names="shared,whole") if shared else np.rec.fromarrays([np.empty(0, np.uint64)] * 2, names="shared,whole")
        order = np.lexsort((names.whole, names.shared))
        new = np.r_[True, names[order][1:] != names[order][:-1]][:len(order)]
        self.distinct = np.empty(len(order), np.int64)
        self.distinct[order] = np.cumsum(new) - 1
        self.shared, self.whole = names.shared[order][new], names.whole[order][new]
        self.often = np.bincount(self.distinct, minlength=len(self.shared)) > 1

    def windows(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Names of the windows in wanted stretches, each once in order; which are met more than once; and
        for each slice the name of every window, or -1."""
        keys, more, at_of = [], [], []
        for _, data, _, at, of in self.slices:
            mine = wanted[self.distinct[of]]
            codes, start = ts.byte_codes(data) if mine.any() else np.empty(0, np.uint64), at[mine].astype(np.int64)
            keys.append(ts.Prefix(codes).span(start, start + self.length) if len(start) else np.empty(0, np.uint64))
            more.append((ts.Prefix(codes, 1).span(start, start + self.length) >> _U(32)).astype(np.uint32) if len(start) else np.empty(0, np.uint32))
            at_of.append(mine)
        keys, first, name, counts = np.unique(np.concatenate([*keys, np.empty(0, np.uint64)]), return_index=True, return_inverse=True, return_counts=True)
        more, names, done = np.concatenate([*more, np.empty(0, np.uint32)])[first], [], 0
        for mine in at_of:
            own = np.full(len(mine), -1)
            own[mine] = name[done:done + int(mine.sum())]
            done += int(mine.sum())
            names.append(own)
        return keys, more, counts > 1, names


def _cut_points(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of the sorted keys begins, and the end."""
    width = (1 << 64) // buckets + 1
    return np.r_[0, np.searchsorted(keys, np.array([i * width for i in range(1, buckets)], np.uint64)), len(keys)].astype(np.int64)


def _questions(group: int, buckets: int, keys: np.ndarray, more: np.ndarray, often: np.ndarray) -> pa.Table:
    at = _cut_points(keys, buckets)
    rows = [i for i in range(buckets) if at[i + 1] > at[i]]
    cut = lambda x: pa.array([x[at[i]:at[i + 1]].tobytes() for i in rows], pa.binary())
    return pa.table({"group": pa.array([group] * len(rows), pa.int64()), "bucket": pa.array(rows, pa.int64()), "keys": cut(keys), "more": cut(more), "often": cut(often)})


def _judge(table: pa.Table, number: int, kind: type) -> pa.Table:
    """Two bits for each name asked about: whether it occurs at least twice, and, once for every distinct name,
    whether others share its key but not the rest."""
    read = lambda name, dtype: [np.frombuffer(x.as_py(), dtype) for x in table[name]]
    parts = read("keys", np.uint64)
    ends = np.cumsum([len(p) for p in parts])
    keys, more, often = np.concatenate(parts), np.concatenate(read("more", kind)), np.concatenate(read("often", bool))
    # Sorted by group as well: whoever is asked to look closer is the same whenever this runs again.
    order = np.lexsort((np.repeat(table["group"].to_numpy(), np.diff(np.r_[0, ends])), more, keys))
    key, rest = keys[order], more[order]
    new_key = np.r_[True, key[1:] != key[:-1]]
    new = new_key | np.r_[True, rest[1:] != rest[:-1]]
    name = np.cumsum(new) - 1
    twice = (np.bincount(name) > 1) | (np.bincount(name, often[order]) > 0)
    kinds = np.bincount(np.cumsum(new_key) - 1, new)
    flags = np.zeros(len(keys), np.uint8)
    flags[order] = twice[name] + 2 * (new & (kinds > 1)[np.cumsum(new_key) - 1])
    return pa.table({"group": table["group"], "bucket": table["bucket"], "round": pa.array([number] * len(table), pa.int32()),
                     "flags": pa.array([flags[a:b].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)], pa.binary())})


def _flags(told: pa.Table, number: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    at, flags = _cut_points(keys, buckets), np.zeros(len(keys), np.uint8)
    for bucket, own, answer in zip(told["bucket"].to_pylist(), told["round"].to_pylist(), told["flags"].to_pylist()):
        if own == number:
            flags[at[bucket]:at[bucket + 1]] = np.frombuffer(answer, np.uint8)
    return flags


def remove_repeated_bytes(docs: DataFrame, text_col: str = "text", length: int = 400, part: int = 32,
                          group_bytes: int = 8 << 20, max_sketch_bits: int = 31) -> DataFrame:
    """Cut from every text the bytes covered by a string of ``length`` bytes that also starts anywhere else, in the
    same text or another. Strings overlap freely, never cross texts, and are judged on the input.

    Returns the columns of ``docs`` with the text as the kept UTF-8 bytes (a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of stretches cut; columns of these names are replaced. Null counts as the
    empty text. Names are hashes of 96 bits and more.
    """
    made = {name: name for name in ("n_bytes", "n_removed", "n_spans")}
    texts = docs.select(utf8(text_col).alias("text"), carried(docs, [text_col, *made]).alias("rest"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = int(total // group_bytes) + 1, int(total // (4 * group_bytes)) + 1
    sketch = sketch_texts(texts.select("text"), partial(_pieces, length=length, part=part), min(max_sketch_bits, int(total // 16).bit_length()))
    read = lambda table: _Stretches(table, sketch.value, length, part)

    def ask_stretches(table: pa.Table) -> pa.Table:
        found = read(table)
        return _questions(table["group"][0].as_py(), buckets, found.shared, found.whole, found.often)

    def ask_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        found = read(table)
        keys, more, often, _ = found.windows(_flags(told, 1, found.shared, buckets) > 1)
        return _questions(table["group"][0].as_py() if len(table) else 0, buckets, keys, more, often)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        found = read(table)
        flags = _flags(told, 1, found.shared, buckets)
        keys, _, _, names = found.windows(flags > 1)
        again = np.r_[_flags(told, 2, keys, buckets) & 1 > 0, False]  # the last for windows without a name
        kept, counts = [], []
        for (_, data, offsets, at, of), name in zip(found.slices, names):
            start = at[(flags[found.distinct[of]] & 1 > 0) | again[name]].astype(np.int64)
            change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + length, minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            for a, b in zip(offsets[:-1], offsets[1:]):
                own = gone[a:b]
                kept.append(data[a:b][~own].tobytes())
                counts.append((b - a, own.sum(), own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        columns = np.array(counts, np.int64).reshape(-1, 3).T
        return pa.table([pa.array(kept, pa.binary()), *map(pa.array, columns), table["rest"]], ["text", *made, "rest"])

    # With the other columns in the hash, copies of one text are spread over the groups.
    dealt = texts.withColumn("group", F.pmod(F.xxhash64("text", F.col("rest").cast("string")), F.lit(groups)).cast("long"))
    questions = "group long, bucket long, keys binary, more binary, often binary"
    first = dealt.groupBy("group").applyInArrow(ask_stretches, questions).groupBy("bucket").applyInArrow(lambda t: _judge(t, 1, np.uint64), _ANSWERS)
    second = (dealt.groupBy("group").cogroup(first.groupBy("group")).applyInArrow(ask_windows, questions)
              .groupBy("bucket").applyInArrow(lambda t: _judge(t, 2, np.uint32), _ANSWERS))
    schema = T.StructType([T.StructField("text", T.BinaryType()), *[T.StructField(n, T.LongType()) for n in made], texts.schema["rest"]])
    out = dealt.groupBy("group").cogroup(first.union(second).groupBy("group")).applyInArrow(cut, schema)
    return unpacked(out, docs, {text_col: "text"} | made)
