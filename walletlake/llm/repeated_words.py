"""Remove passages that an earlier document already holds.

A passage is any run of ``window`` words. Three passes over the texts find, exactly, every
window that also starts in a document with a smaller id:

1. Each partition sketches its windows in a count-min sketch, and the partial sketches are
   merged. Cells only ever overestimate, so a window whose cells say "once" occurs once.
   A window is counted by the smallest hash among its ``part``-word parts: equal windows
   share it, and so do neighbouring windows of a text, which makes the sketch several times smaller.
2. Only windows estimated repeated are grouped exactly, by a 96-bit hash. Documents are dealt
   into groups of bounded size by a hash of their id; each group asks about every distinct
   window once, so a window that a third of all documents share costs one entry per group.
3. Each group learns, one bit per question, whether an earlier document lies elsewhere, and
   cuts the covered words.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.llm import textscan as ts
from walletlake.llm.countmin import repeated, sketch_texts
from walletlake.llm.frames import carried, unpacked, utf8

_LAST_ID = np.iinfo(np.int64).max


class _Windows:
    """All windows of a slice of texts: hashes, the part that stands for each, and validity."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int, part: int):
        self.words = ts.find_words(data, offsets, ts.NOT_SPACE)
        codes = ts.word_hashes(data, self.words)
        n = max(0, len(codes) - window + 1)
        self.starts = np.flatnonzero(self.words.left()[:n] >= window)
        self.sums = ts.Prefix(codes)
        self.codes = codes
        self.window = window
        self.parts = ts.sliding_min(self.sums.windows(part), window - part + 1)[self.starts]

    def keys(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        more = ts.Prefix(self.codes, 1)
        return self.sums.span(at, at + self.window), (more.span(at, at + self.window) >> np.uint64(32)).astype(np.uint32)


def _stand_ins(data: np.ndarray, offsets: np.ndarray, window: int, part: int) -> np.ndarray:
    """The parts that stand for the windows of some texts, once for neighbours in one text that share one."""
    found = _Windows(data, offsets, window, part)
    parts, text = found.parts, found.words.text_of()[found.starts]
    return parts[np.r_[True, (parts[1:] != parts[:-1]) | (text[1:] != text[:-1])][:len(parts)]]


def _estimated_repeated(parts: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    changes = np.r_[True, parts[1:] != parts[:-1]][:len(parts)]
    return repeated(parts[changes], sketch)[np.cumsum(changes) - 1]


class _Group:
    """The windows estimated repeated in one group of documents, each distinct one once."""

    def __init__(self, table: pa.Table, sketch: np.ndarray, window: int, part: int):
        ids = np.array([_LAST_ID if i is None else i for i in table["id"].to_pylist()], np.int64)
        self.order = np.argsort(ids, kind="stable")
        self.ids, self.slices, keys, more, owners = ids[self.order], [], [], [], []
        self.texts = table["text"].take(pa.array(self.order))
        for row, data, offsets in ts.text_slices(self.texts):
            found = _Windows(data, offsets, window, part)
            at = found.starts[_estimated_repeated(found.parts, sketch)]
            a, b = found.keys(at)
            text = found.words.text_of()[at]
            self.slices.append((row, found.words.first, at))
            keys.append(a), more.append(b), owners.append(self.ids[row + text])
        join = lambda xs, kind: np.concatenate(xs) if xs else np.empty(0, kind)
        keys, more, self.owner = join(keys, np.uint64), join(more, np.uint32), join(owners, np.int64)
        self.keys, first, self.key_of = np.unique(keys, return_index=True, return_inverse=True)
        self.more, self.first_id = more[first], self.owner[first]


def _split(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of the sorted keys begins, and the end."""
    width = (1 << 64) // buckets + 1
    return np.r_[0, np.searchsorted(keys, np.array([i * width for i in range(1, buckets)], np.uint64)), len(keys)].astype(np.int64)


def _judge_bucket(table: pa.Table) -> pa.Table:
    """For each group's windows in this bucket: does an earlier document elsewhere hold it?"""
    read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table[name]]
    keys, more, ids = read("keys", np.uint64), read("more", np.uint32), read("ids", np.int64)
    ends = np.cumsum([len(k) for k in keys])
    keys, more, ids = np.concatenate(keys), np.concatenate(more), np.concatenate(ids)
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    apart = more[order][1:] != more[order][:-1]
    if (apart & ~new[1:]).any():  # different windows with the same first half of the hash
        order = np.lexsort((more, keys))
        new = np.r_[True, (keys[order][1:] != keys[order][:-1]) | (more[order][1:] != more[order][:-1])]
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    later = np.empty(len(ids), bool)
    later[order] = ids[order] > least[np.cumsum(new) - 1]
    bits = [np.packbits(later[a:b]).tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)]
    return pa.table({"group": table["group"], "bucket": table["bucket"], "later": pa.array(bits, pa.binary())})


def _cut(group: _Group, later: np.ndarray, window: int, rejoin: bool) -> tuple[list[bytes], list[int], list[int]]:
    gone = later[group.key_of] | (group.owner > group.first_id[group.key_of])
    texts, counts, removed, done = [], [], [], 0
    for row, first, at in group.slices:
        hit = at[gone[done:done + len(at)]]
        done += len(at)
        change = np.zeros(first[-1] + 1, np.int32)
        np.add.at(change, hit, 1)
        np.add.at(change, hit + window, -1)
        kept = np.cumsum(change)[:-1] == 0
        for i in range(len(first) - 1):
            keep = kept[first[i]:first[i + 1]]
            text = group.texts[row + i].as_py()
            lost = len(keep) - int(keep.sum())
            if lost:
                text = b" ".join(compress(text.split(), keep.tolist()))
            elif rejoin:
                text = b" ".join(text.split())
            texts.append(text), counts.append(len(keep)), removed.append(lost)
    return texts, counts, removed


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, part: int = 7,
                             rejoin: bool = False, group_bytes: int = 8 << 20, max_sketch_bits: int = 31) -> DataFrame:
    """Cut from every text the words covered by a ``window``-word sequence that also starts in a
    document with a smaller id. Words are runs without ASCII white space, compared unchanged.

    Returns the columns of ``docs`` with the text replaced, and ``n_words`` and ``n_removed``
    (columns of these names are replaced too). A text that loses words is its kept words joined by
    one space; others stay as they are, or are joined likewise with ``rejoin``. Null and empty
    texts have no words and come back as the empty text; texts shorter than a window lose
    nothing. Ids are integers; rows that share an id count as one document, and rows without one
    come after all others. Windows are judged on the input, not on what other cuts leave.

    The merged sketch is sent to all executors: two rows of at most ``2**max_sketch_bits`` bits.
    It grows with the corpus up to there; beyond, more windows are grouped exactly.
    """
    done = ["n_words", "n_removed"]
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), utf8(text_col).alias("text"), carried(docs, [text_col, *done]).alias("rest"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = int(total // group_bytes) + 1, int(total // (4 * group_bytes)) + 1
    sketch = sketch_texts(texts.select("text"), partial(_stand_ins, window=window, part=part), min(max_sketch_bits, int(total // 6).bit_length()))

    def ask(table: pa.Table) -> pa.Table:
        group = _Group(table, sketch.value, window, part)
        at = _split(group.keys, buckets)
        rows = [i for i in range(buckets) if at[i + 1] > at[i]]
        cut = lambda x: pa.array([x[at[i]:at[i + 1]].tobytes() for i in rows], pa.binary())
        return pa.table({"group": pa.array([table["group"][0].as_py()] * len(rows), pa.int64()),
                         "bucket": pa.array(rows, pa.int64()), "keys": cut(group.keys), "more": cut(group.more), "ids": cut(group.first_id)})

    def answer(table: pa.Table, told: pa.Table) -> pa.Table:
        group = _Group(table, sketch.value, window, part)
        at, later = _split(group.keys, buckets), np.zeros(len(group.keys), bool)
        for bucket, flags in zip(told["bucket"].to_pylist(), told["later"].to_pylist()):
            a, b = at[bucket], at[bucket + 1]
            later[a:b] = np.unpackbits(np.frombuffer(flags, np.uint8), count=int(b - a))
        kept, counts, removed = _cut(group, later, window, rejoin)
        return pa.table({"text": pa.array(kept, pa.binary()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "rest": table["rest"].take(pa.array(group.order))})

    dealt = texts.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("long"))
    asked = dealt.groupBy("group").applyInArrow(ask, "group long, bucket long, keys binary, more binary, ids binary")
    told = asked.groupBy("bucket").applyInArrow(_judge_bucket, "group long, bucket long, later binary")
    schema = T.StructType([T.StructField("text", T.BinaryType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), texts.schema["rest"]])
    out = dealt.groupBy("group").cogroup(told.groupBy("group")).applyInArrow(answer, schema)
    return unpacked(out.withColumn("text", F.col("text").cast("string")), docs, {text_col: "text", "n_words": "n_words", "n_removed": "n_removed"})
