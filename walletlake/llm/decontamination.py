"""Find benchmark passages in training documents.

The normalised word windows of all benchmark items form a hash set that every executor holds.
Documents are scanned where they lie: nothing is shuffled, and a passage that many documents
quote costs no more than any other. Hits are verified with a second, independent hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.llm import textscan as ts
from walletlake.llm.frames import carried, text_within, unpacked, utf8

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Digits, letters and everything beyond ASCII.
WORD_BYTES = ts.byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_PREFILTER_BITS = 22


class _Scan:
    """Windows of any length over the normalised words of a slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        self.words = ts.find_words(data, offsets, WORD_BYTES)
        codes = ts.word_hashes(data, self.words)
        self.sums, self.more, self.left = ts.Prefix(codes), ts.Prefix(codes, 1), self.words.left()

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = self.sums.windows(n)
        return hashes, self.left[:len(hashes)] >= n


class Windows:
    """The windows of some benchmark items: sorted hashes by length, and the items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        found: dict[int, list] = {}
        self.items = [item for item, _ in items]
        for row, data, offsets in ts.text_slices(pa.array([text for _, text in items], pa.binary())):
            scan = _Scan(data, offsets)
            counts = np.diff(scan.words.first)
            for n in np.unique(np.minimum(counts, window)):
                if n:
                    of = scan.words.text_of()
                    hashes, whole = scan.windows(int(n))
                    at = np.flatnonzero(whole & (np.minimum(counts, window)[of[:len(whole)]] == n))
                    found.setdefault(int(n), []).append((hashes[at], scan.more.span(at, at + n), row + of[at]))
        self.by_length = {}
        for n, parts in found.items():
            hashes, more, item = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((item, more, hashes))
            hashes, more, item = hashes[order], more[order], item[order]
            first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (more[1:] != more[:-1])])
            known = np.zeros(1 << _PREFILTER_BITS, bool)
            known[hashes >> np.uint64(64 - _PREFILTER_BITS)] = True
            self.by_length[n] = (hashes[first], more[first], np.r_[first, len(item)], item, known)

    def hits(self, scan: _Scan) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """By window length: start words of hits, which window each is, and the windows' items."""
        for n, (known_hashes, known_more, first, item, known) in self.by_length.items():
            hashes, whole = scan.windows(n)
            at = np.flatnonzero(known[hashes >> np.uint64(64 - _PREFILTER_BITS)] & whole)
            place = np.searchsorted(known_hashes, hashes[at])
            place[place == len(known_hashes)] = 0
            more = scan.more.span(at, at + n)
            while len(at):  # several known windows may share the first hash
                same = known_hashes[place] == hashes[at]
                hit = same & (known_more[place] == more)
                yield n, at[hit], place[hit], first, item
                at, place, more = at[same & ~hit], place[same & ~hit] + 1, more[same & ~hit]
                inside = place < len(known_hashes)
                at, place, more = at[inside], place[inside], more[inside]


def _scan_texts(column: pa.Array, windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, set[str]]]:
    """For each text: which words are hit, where its words start and end in it, and the items found."""
    for _, data, offsets in ts.text_slices(column):
        scan = _Scan(data, offsets)
        words, of = scan.words, scan.words.text_of()
        change = np.zeros(len(words.starts) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(offsets) - 1)]
        for n, at, place, first, item in windows.hits(scan):
            np.add.at(change, at, 1)
            np.add.at(change, at + n, -1)
            for pair in np.unique(of[at] * len(first) + place).tolist():
                text, window = divmod(pair, len(first))
                items[text].update(windows.items[i] for i in item[first[window]:first[window + 1]])
        hit = np.cumsum(change)[:-1] > 0
        for i, found in enumerate(items):
            own = slice(words.first[i], words.first[i + 1])
            yield hit[own], words.starts[own] - offsets[i], words.ends[own] - offsets[i], found


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and last word of every maximal run of hit words."""
    edges = np.diff(np.r_[False, hit, False].astype(np.int8))
    return list(zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist()))


def _with_marks(texts: DataFrame, text_col: str, windows: Broadcast) -> DataFrame:
    """Add the hits of one part of the benchmark to ``spans`` and ``found``. Equal texts have equal
    hits, so these are joined by digest, once for all copies."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, [x for run in _runs(hit) for x in run], sorted(found))
                    for d, (hit, _, _, found) in zip(batch.column(1).to_pylist(), _scan_texts(batch.column(0), windows.value)) if found]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                              enumerate((pa.string(), pa.list_(pa.int64()), pa.list_(pa.string())))], ["digest", "more_spans", "more_found"])

    text = utf8(F.col(f"rest.`{text_col}`"))
    keyed = texts.withColumn("digest", F.sha2(text, 256))
    marks = (keyed.select(text.alias("text"), "digest").mapInArrow(find, "digest string, more_spans array<long>, more_found array<string>")
             .groupBy("digest").agg(F.first("more_spans").alias("more_spans"), F.first("more_found").alias("more_found")))
    both = lambda a, b: F.when(F.col(b).isNull(), F.col(a)).otherwise(F.concat(a, b)).alias(a)
    return keyed.join(marks, "digest", "left").select(both("spans", "more_spans"), both("found", "more_found"), "rest")


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = 13, cut: bool = False, max_benchmark_bytes: int = 64 << 20) -> DataFrame:
    """Mark what each document shares with a benchmark.

    Texts are lower-cased (A to Z) and split into words of digits, letters and non-ASCII
    characters. A window is ``window`` consecutive words of an item, or all words of a shorter one.
    Document words inside an occurrence of a window are hit; a document is contaminated when at
    least one word and at least a twentieth of its words are.

    Returns the columns of ``docs`` with ``n_words``, ``n_hit``, ``items`` (sorted ids, as strings, of
    the items found) and ``contaminated``, which replace columns of the same names. With ``cut``, hit
    stretches are cut from the text. Null and empty texts have no words and are never
    contaminated; items without words match nothing; an item without id is listed as ''.

    The benchmark goes to the executors in parts of about ``max_benchmark_bytes`` of text. Each part but the
    last takes a scan of its own, whose hits are joined to the texts.
    """
    made = {"n_words": "n_words", "n_hit": "n_hit", "items": "items", "contaminated": "contaminated"}
    docs = docs.withColumn(text_col, F.col(f"`{text_col}`").cast("string"))
    doc_columns, made_names = docs.columns, list(made)
    texts = docs.select(F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("found"), carried(docs, [*made]).alias("rest"))
    items = benchmark.select(F.coalesce(F.col(f"`{item_id_col}`").cast("string"), F.lit("")).alias("id"), utf8(item_text_col).alias("text")).distinct()
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_benchmark_bytes) + 1

    def windows_of(part: int) -> Broadcast:
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow().to_pylist()
        return docs.sparkSession.sparkContext.broadcast(Windows(sorted((r["id"], r["text"]) for r in rows), window))

    for part in range(parts - 1):
        texts = _with_marks(texts, text_col, windows_of(part))
    windows = windows_of(parts - 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept, counts, items_of = text_within(batch.column("rest"), doc_columns, text_col, made_names), [], [], []
            earlier = zip(batch.column("spans").to_pylist(), batch.column("found").to_pylist())
            for row, ((hit, starts, ends, found), (spans, names)) in enumerate(zip(_scan_texts(texts, windows.value), earlier)):
                for first, last in zip(spans[::2], spans[1::2]):
                    hit[first:last + 1] = True
                counts.append((len(hit), int(hit.sum())))
                items_of.append(sorted(found.union(names)))
                if cut:
                    text, at, pieces = (texts[row].as_py() or "").encode(), 0, []
                    for first, last in _runs(hit):
                        pieces.append(text[at:starts[first]])
                        at = int(ends[last])
                    kept.append(b"".join([*pieces, text[at:]]))
            n, h = np.array(counts, np.int64).reshape(-1, 2).T
            columns = [pa.array(n), pa.array(h), pa.array(items_of, pa.list_(pa.string())), pa.array((h > 0) & (20 * h >= n)), batch.column("rest")]
            yield pa.RecordBatch.from_arrays([*[pa.array(kept, pa.binary())] * cut, *columns], [f.name for f in schema])

    schema = T.StructType([*[T.StructField("text", T.BinaryType())] * cut, T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                           T.StructField("items", T.ArrayType(T.StringType())), T.StructField("contaminated", T.BooleanType()), texts.schema["rest"]])
    out = texts.mapInArrow(judge, schema)
    if cut:
        out, made = out.withColumn("text", F.col("text").cast("string")), {text_col: "text"} | made
    return unpacked(out, docs, made)
