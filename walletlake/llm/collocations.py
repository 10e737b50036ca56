"""Mine phrases whose words stand together more often than their parts' counts suggest.

Phrase counts are kept as streams sorted by phrase. A phrase's first part is looked up by merging the stream
of candidates in prefix order with the stream of counts, its rest by merging them in suffix order, and the
counts of longer phrases that extend a candidate come from the same two orders. All are sort-merge joins of streams
read in step, so no table of counts is ever held in memory.

Phrases are counted word by word: those of n words only where both their parts of n - 1 words are
frequent, since a phrase is never more frequent than a part of it. A bitmap of the frequent parts'
hashes tells where to look. Equal hashes only cost work: what is counted is the phrase itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm import textscan as ts
from walletlake.llm.frames import stored, utf8

_BREAKS = ts.byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
_WORD = ~_BREAKS & ~ts.byte_class((0x20, 0x20), (0x09, 0x09))
_SLICE = 2 << 20
_ROWS = 1 << 17
_BLOCK_BITS = 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Slice:
    """Words of some texts: a number for each word as spelled in its language, and where pieces end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        words = ts.find_words(data, offsets, _WORD)
        codes, self.spelled = ts.coded_words(data, words, _WORD)
        row = words.text_of()
        self.piece = row + np.searchsorted(np.flatnonzero(_BREAKS[data]), words.starts)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[row]
        self.distinct, self.word = np.unique(lang << 32 | codes, return_inverse=True)

    def hashes(self) -> np.ndarray:
        """A hash of each word with its language."""
        seeds = np.array([xxhash.xxh64_intdigest(x.as_py()) for x in self.langs], np.uint64)
        spelled = np.array([xxhash.xxh64_intdigest(x) for x in self.spelled.to_pylist()], np.uint64)
        return ts.mix(spelled[self.distinct & 0xFFFFFFFF] ^ seeds[self.distinct >> 32])[self.word]

    def together(self, n: int) -> np.ndarray:
        """Whether a phrase of ``n`` words starts at each word."""
        fits = np.zeros(len(self.piece), bool)
        starts = max(0, len(fits) - n + 1)
        fits[:starts] = self.piece[:starts] == self.piece[n - 1:]
        return fits

    def counts(self, at: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
        """The distinct phrases of ``n`` words among those that start at ``at``, with their counts."""
        phrase = self.word[at]
        for i in range(1, n):
            _, phrase = np.unique(phrase << 32 | self.word[at + i], return_inverse=True)
        _, first, counts = np.unique(phrase, return_index=True, return_counts=True)
        for i in range(0, len(first), _ROWS):
            words = [self.distinct[self.word[at[first[i:i + _ROWS]] + k]] for k in range(n)]
            parts = [self.spelled.take(pa.array(w & 0xFFFFFFFF)) for w in words]
            text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if n > 1 else parts[0]
            yield pa.record_batch([self.langs.take(pa.array(words[0] >> 32)).cast(pa.string()), text.cast(pa.binary()), pa.array(counts[i:i + _ROWS])], ["lang", "phrase", "n"])


def _slices(batch: pa.RecordBatch) -> Iterator[_Slice]:
    for row, data, offsets in ts.text_slices(batch.column(1), _SLICE):
        yield _Slice(ts.LOWER[data], offsets, batch.column(0).slice(row, len(offsets) - 1))
    pa.default_memory_pool().release_unused()


def _places(hashes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bit that stands for the ``n`` words from each word on."""
    mixed = hashes[:len(hashes) - n + 1].copy()
    for i in range(1, n):
        mixed = ts.mix(mixed * _STEP + hashes[i:len(hashes) - n + 1 + i])
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _frequent_parts(counts: DataFrame, n: int, bits: int) -> np.ndarray:
    """The bitmap of the phrases of ``n`` words in ``counts``, merged block by block on the executors."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _slices(batch):
                at = np.unique(_places(found.hashes(), n, bits)[::n])
                yield pa.record_batch([pa.array(at >> _BLOCK_BITS), pa.array(at & ((1 << _BLOCK_BITS) - 1))], ["block", "bit"])

    def merge(table: pa.Table) -> pa.Table:
        flags = np.zeros(1 << _BLOCK_BITS, bool)
        flags[table["bit"].to_numpy()] = True
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    blocks = counts.select("lang", F.col("phrase").cast("binary")).mapInArrow(mark, "block long, bit long").groupBy("block").applyInArrow(merge, "block long, bits binary").toArrow()
    bitmap = np.zeros((1 << bits - _BLOCK_BITS, 1 << _BLOCK_BITS >> 3), np.uint8)
    for block, flags in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist()):
        bitmap[block] = np.frombuffer(flags, np.uint8)
    return bitmap.ravel()


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, longest: int, least: int, max_bits: int = 31) -> tuple[DataFrame, DataFrame]:
    """``(counts, sizes)``: every phrase of up to ``longest`` words that occurs ``least`` times or more in a language
    (``lang``, ``phrase``, ``words``, ``n``), and the number of words of each language (``lang``, ``total``).

    The bitmap sent to the executors has 16 bits for each frequent phrase, at most ``2**max_bits`` in
    all; beyond that it rules out less, and more phrases are counted than needed.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), utf8(text_col).alias("phrase"))
    levels, sizes, sent = [], None, None
    for n in range(1, longest + 1):
        def count(batches: Iterator[pa.RecordBatch], n: int = n, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for found in _slices(batch):
                    fits = found.together(n)
                    if sent is not None and len(fits) >= n:
                        bits = (len(sent.value) * 8).bit_length() - 1
                        at = _places(found.hashes(), n - 1, bits)
                        known = (sent.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                        fits[:len(known) - 1] &= known[:-1] & known[1:]
                    yield from found.counts(np.flatnonzero(fits), n)

        counted = texts.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        if n == 1:
            counted = stored(counted, "word-counts")
            sizes = counted.groupBy("lang").agg(F.sum("n").alias("total"))
        level = stored(counted.filter(F.col("n") >= least).select("lang", F.col("phrase").cast("string"), F.lit(n).alias("words"), "n"), "phrase-counts")
        levels.append(level)
        if n < longest:
            bits = min(max_bits, max(_BLOCK_BITS, (16 * level.count()).bit_length()))
            sent = docs.sparkSession.sparkContext.broadcast(_frequent_parts(level, n, bits))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    return counts, sizes


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                      covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best first.

    Texts are lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line ends, pieces into words at blanks and
    tabs; phrases never cross pieces. A candidate occurs ``a >= least`` times. Cut into two parts that
    occur ``l`` and ``r`` times, it scores ``floor(1000000 * a * a / (l * r))``; its lowest-scoring cut counts, of
    equal ones the first. A candidate is left out if a longer one holds it in at least ``covered_percent``
    percent of its occurrences.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``; equal scores
    are ordered by ``a``, then by the phrase's UTF-8 bytes. Null texts have no words, a null language is ``und``,
    repeated rows count each time, and other columns are ignored. Texts of any length are read whole, one slice at a time.
    """
    counts, sizes = phrase_counts(docs, text_col, lang_col, longest, least)
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    split = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("tail"))
    in_order = lambda part, n: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)).hint("merge")
    priced = cuts.join(in_order("head", "l"), ["lang", "head"]).join(in_order("tail", "r"), ["lang", "tail"])
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.expr("CAST(1000000 * a * a AS DECIMAL(38,0)) div (l * r)")
    priced = priced.select("lang", "phrase", F.col("a").alias("count"), "k", F.col("l").alias("first"), F.col("r").alias("rest"),
                           exact("a").alias("a"), exact("l").alias("l"), exact("r").alias("r")).withColumn("score", score)
    best = priced.groupBy("lang", "phrase").agg(F.first("count").alias("a"), F.min(F.struct("score", "k", "first", "rest")).alias("cut"))

    inner = F.explode(F.array(F.array_join(F.slice(split, F.lit(1), F.col("words") - 1), " "), F.array_join(F.slice(split, F.lit(2), F.col("words") - 1), " ")))
    longer = phrases.filter("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer.hint("merge"), ["lang", "phrase"], "left").filter(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * covered_percent)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return kept.withColumn("rank", rank).filter(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", F.col("cut.first").alias("l"), F.col("cut.rest").alias("r"), F.col("total").alias("n"), F.col("cut.score").alias("score"))
