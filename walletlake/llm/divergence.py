"""Audit how the sources of a language differ in their words.

Every source's counts of the kept terms form a segment tree over term ids: leaves are counts, and a node is its two
halves. Nodes are hash-consed across all sources of a language, so stretches in which sources count
alike, above all zeros, are one node however often they occur. Two sources are compared by walking both
trees at once. Each pair of nodes that meets is followed once, with the number of places where it met, and
priced at its leaves.

Term ids are dealt into segments of bounded size, a tree each, so that a language's terms are
spread over many tasks; what the segments add to each pair of sources is summed up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm import textscan as ts
from walletlake.llm.frames import stored, utf8

_TERM = ~ts.byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_SCALE = 1_000_000_000
_SLICE = 12 << 20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each source's texts, and in how many of them it occurs."""
    for batch in batches:
        langs, sources = (batch.column(i).dictionary_encode() for i in range(2))
        lang, source = (x.indices.to_numpy(zero_copy_only=False).astype(np.int64) for x in (langs, sources))
        group = lang * len(sources.dictionary) + source
        for row, data, offsets in ts.text_slices(batch.column(2), _SLICE):
            data = ts.LOWER[data]
            words = ts.find_words(data, offsets, _TERM)
            codes, spelled = ts.coded_words(data, words, _TERM)
            held, times = np.unique(words.text_of() << 32 | codes, return_counts=True)
            keys, at, docs = np.unique(group[row + (held >> 32)] << 32 | held & 0xFFFFFFFF, return_inverse=True, return_counts=True)
            total = np.bincount(at, weights=times, minlength=len(keys)).astype(np.int64)
            of_lang, of_source = np.divmod(keys >> 32, len(sources.dictionary))
            yield pa.record_batch([langs.dictionary.take(pa.array(of_lang)), sources.dictionary.take(pa.array(of_source)), spelled.take(pa.array(keys & 0xFFFFFFFF)).cast(pa.binary()),
                                   pa.array(total), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _share(n: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share in billionths, at least 1: exact, as its products may pass 64 bits."""
    wide = (n + 2).cast("decimal(19,0)") * F.lit(_SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + 2 * kept).cast("decimal(19,0)")) + 1


class SharedTrees:
    """Segment trees over the rows of ``counts`` (a source each, a term each column), equal nodes shared."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.zeros((len(counts), width), np.int64)
        padded[:, :counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes, self.halves = nodes.reshape(padded.shape), []
        while nodes.shape[1] > 1:
            pairs, nodes_above = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            self.halves.append((pairs >> 32, pairs & 0xFFFFFFFF))
            nodes = nodes_above.reshape(len(counts), -1)
        self.roots, self.padding = nodes[:, 0], width - counts.shape[1]

    def meet(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts that meet in rows ``a`` and ``b``, and how often: each pair of nodes is followed once."""
        left, right, times = self.roots[[a]], self.roots[[b]], np.ones(1, np.int64)
        for low, high in reversed(self.halves):
            pairs, at = np.unique(np.r_[low[left] << 32 | low[right], high[left] << 32 | high[right]], return_inverse=True)
            times = np.bincount(at, weights=np.r_[times, times], minlength=len(pairs)).astype(np.int64)
            left, right = pairs >> 32, pairs & 0xFFFFFFFF
        return left, right, times


def _compare(row: dict, held: pa.ListArray) -> pa.RecordBatch:
    """What one segment adds to the divergence of each pair of a language's sources."""
    sources = [g["source"] for g in row["sources"]]
    entries, term = held.flatten(), np.repeat(np.arange(len(held)), held.value_lengths().to_numpy(zero_copy_only=False))
    counts = np.zeros((len(sources), max(1, len(held))), np.int64)
    counts[pc.index_in(entries.field("source"), pa.array(sources, pa.string())).to_numpy(zero_copy_only=False), term] = entries.field("n").to_numpy()
    trees = SharedTrees(counts[:, np.argsort(-counts.sum(axis=0), kind="stable")])
    leaves = [0, *trees.leaves.tolist()]
    shares = np.array([[1 + _SCALE * (n + 2) // (g["total"] + 2 * row["kept"]) for n in leaves] for g in row["sources"]] if row["kept"] else [[1] * len(leaves)] * len(sources), np.int64)
    surplus = trees.padding + (len(held) == 0)  # places that stand for no term; all sources count zero there
    price = lambda p, q: (p - q) ** 2 // (p + q)
    value = np.zeros((len(sources), len(sources)), np.int64)
    for a in range(len(sources)):
        for b in range(a):
            left, right, times = trees.meet(a, b)
            value[a, b] = value[b, a] = price(shares[a, left + 1], shares[b, right + 1]) @ times - surplus * price(shares[a, 0], shares[b, 0])
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = pa.array(sources, pa.string())
    return pa.record_batch([pa.array([row["lang"]] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value[a, b])],
                           ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 10,
                  top_terms: int = 10, cells: int = 1 << 18) -> DataFrame:
    """How far apart the sources of each language are, and which terms set each source apart.

    Terms are runs of letters, with A to Z lower-cased (every character beyond ASCII is a letter); a language keeps
    those that occur in ``least_docs`` of its documents. With ``count`` occurrences of a term, ``total`` of all
    kept terms and ``kept`` such terms, its share is ``p = 1 + floor(10**9 * (count + 2) / (total + 2 * kept))``, and
    two shares are ``floor((p - q)**2 / (p + q))`` apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 per source and part). In part ``pair`` the item is
    another source, and the value sums up all kept terms; every pair is there, in both directions. In part ``term``
    the item is a term that the source uses more than its language does: the ``top_terms`` furthest apart.
    Null texts, languages and sources count as empty. Sources without terms take part; a language without
    kept terms has pairs of value 0. Repeated rows count each time, and other columns are ignored.

    ``cells`` bounds a segment: its terms times the language's sources.
    """
    named = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    origin = [named(lang_col).alias("lang"), named(source_col).alias("source")]
    found = docs.select(*origin, utf8(text_col).alias("text")).mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    by_source = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held"))
    terms = stored(terms.filter(F.col("docs") >= least_docs).select("lang", F.col("term").cast("string"), "n", "held"), "kept-terms")

    counted = terms.select("lang", F.explode("held").alias("h")).groupBy("lang", F.col("h.source").alias("source")).agg(F.sum("h.n").alias("total"))
    sources = docs.select(*origin).distinct().join(counted, ["lang", "source"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("all"))
    langs = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources")).join(sizes, "lang", "left")
    langs = stored(langs.fillna(0, ["kept", "all"]), "languages")

    segment = F.pmod(F.xxhash64("term"), F.floor(F.col("kept") * F.size("sources") / cells) + 1)
    segments = terms.join(langs, "lang").groupBy("lang", segment.alias("segment")).agg(F.collect_list("held").alias("terms"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["lang", "kept", "sources"]).to_pylist()):
                held = batch.column("terms")[i].values
                yield _compare(row, held if held is not None else batch.column("terms").values[:0])

    pairs = langs.join(segments, "lang", "left").select("lang", "kept", "sources", "terms").repartition("lang", "terms").mapInArrow(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    uses = terms.select("lang", "term", F.col("n").alias("n_all"), F.explode("held").alias("h")).select("lang", "term", "n_all", "h.*")
    uses = uses.join(sources, ["lang", "source"]).join(langs.drop("sources"), "lang")
    p, q = _share(F.col("n"), F.col("total"), F.col("kept")), _share(F.col("n_all"), F.col("all"), F.col("kept"))
    uses = uses.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    telling = uses.select("lang", "source", "item", _divergence(F.col("p"), F.col("q")).alias("value")).withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", F.col("rank").cast("int")]
    return pairs.withColumn("rank", rank).select(*columns("pair")).union(telling.select(*columns("term")))
