"""Accept or reject web pages by their address.

Rules on hosts and path prefixes decide what they cover. The rest is judged by two character
models, one of accepted and one of rejected addresses, both counted over everything that the rules decide:
the mean difference of their log-likelihoods a character is held against a threshold that
best separates decided addresses kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.llm import textscan as ts
from walletlake.llm.frames import stored

ALLOW, BLOCK = "allow", "block"
_SMOOTHING = 4.0
_BINS = 200  # of the score, for each unit of log-likelihood
_SLICE_BYTES = 1 << 18


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of an address; both empty for null or without ``://``."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(parts(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of the rules (``host/path`` to verdict) that fits, and its verdict, else nulls. A rule fits
    its host and all its subdomains, where the path starts with the rule's."""
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        own, slash, prefix = name.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + prefix)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: places of characters with so much context, and one number that holds length,
    context and, in its last byte, the character. Every address is led in by a zero byte."""
    padded = np.insert(data, offsets[:-1], 0).astype(np.uint64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    depth = np.arange(len(padded)) - (offsets[:-1] + np.arange(len(offsets) - 1))[row]
    grams = padded.copy()
    for n in range(order + 1):
        if n:
            grams[n:] |= padded[:-n] << np.uint64(8 * n)
        at = np.flatnonzero(depth >= max(n, 1))
        yield at - 1 - row[at], grams[at] | np.uint64(n << 56)


def _distinct(column: pa.ChunkedArray, order: int) -> np.ndarray:
    """All grams of some addresses once, sorted."""
    found = [np.unique(np.concatenate([grams for _, grams in _grams(data, offsets, order)])) for _, data, offsets in ts.text_slices(column, _SLICE_BYTES)]
    return np.unique(np.concatenate([np.empty(0, np.uint64), *found]))


def _dealt(grams: np.ndarray, buckets: int) -> dict[int, np.ndarray]:
    """Places of the grams of each bucket. All that follows one context is in one bucket."""
    bucket = (ts.mix(grams >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, first[1:])))


def _count(batches: Iterator[pa.RecordBatch], order: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """How often each gram occurs in rejected and in accepted addresses, by slice and bucket."""
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, data, offsets in ts.text_slices(batch.column(0), _SLICE_BYTES):
            owner = np.repeat(good[row:row + len(offsets) - 1], np.diff(offsets))
            places, grams = map(np.concatenate, zip(*_grams(data, offsets, order)))
            grams, which = np.unique(grams, return_inverse=True)
            counts = np.bincount(2 * which + owner[places], minlength=2 * len(grams)).reshape(-1, 2)
            dealt = _dealt(grams, buckets)
            yield pa.RecordBatch.from_arrays([pa.array(dealt, pa.int64()), pa.array([grams[at].tobytes() for at in dealt.values()], pa.binary()),
                                              pa.array([counts[at].tobytes() for at in dealt.values()], pa.binary())], ["bucket", "grams", "counts"])


def _look_up(asked: pa.Table, counted: pa.Table) -> pa.Table:
    """For each gram asked for in a bucket: its counts, and those of its context, rejected before accepted."""
    read = lambda column, kind: np.frombuffer(b"".join(column.to_pylist()), kind)
    grams, counts = read(counted["grams"], np.uint64), read(counted["counts"], np.int64).reshape(-1, 2)
    order = np.argsort(grams, kind="stable")
    grams, sums = grams[order], np.zeros((len(grams) + 1, 2), np.int64)
    np.cumsum(counts[order], axis=0, out=sums[1:])
    between = lambda low, high: sums[np.searchsorted(grams, high, "right")] - sums[np.searchsorted(grams, low)]
    last, seen = np.uint64(255), []
    for row in asked["grams"]:
        wanted = np.frombuffer(row.as_py(), np.uint64)
        seen.append(np.hstack([between(wanted, wanted), between(wanted & ~last, wanted | last)]).tobytes())
    return pa.table({"group": asked["group"], "bucket": asked["bucket"], "seen": pa.array(seen, pa.binary())})


def _score(column: pa.ChunkedArray, grams: np.ndarray, seen: np.ndarray, order: int) -> np.ndarray:
    """Mean log-likelihood ratio a character, accepted against rejected; 0 for an empty text."""
    out = []
    for _, data, offsets in ts.text_slices(column, _SLICE_BYTES):
        chance = np.full((len(data), 2), 1 / 256)
        for at, found in _grams(data, offsets, order):
            counts = seen[np.searchsorted(grams, found)]
            chance[at] = (counts[:, :2] + _SMOOTHING * chance[at]) / (counts[:, 2:] + _SMOOTHING)
        size = np.diff(offsets)
        score = np.zeros(len(size))
        score[size > 0] = np.add.reduceat(np.log(chance[:, 1]) - np.log(chance[:, 0]), offsets[:-1][size > 0]) / size[size > 0]
        out.append(score)
    return np.concatenate(out) if out else np.empty(0)


def _scored(texts: DataFrame, counted: DataFrame, order: int, groups: int, buckets: int) -> DataFrame:
    """``texts`` with a ``score`` in place of the ``address``. They are dealt into groups, and each group asks for the counts
    of every distinct gram once, so one that all addresses share costs an entry per group."""
    def ask(table: pa.Table) -> pa.Table:
        grams = _distinct(table["address"], order)
        dealt = _dealt(grams, buckets)
        return pa.table({"group": pa.array([table["group"][0].as_py()] * len(dealt), pa.int64()), "bucket": pa.array(dealt, pa.int64()),
                         "grams": pa.array([grams[at].tobytes() for at in dealt.values()], pa.binary())})

    def answer(table: pa.Table, told: pa.Table) -> pa.Table:
        grams = _distinct(table["address"], order)
        dealt, seen = _dealt(grams, buckets), np.zeros((len(grams), 4), np.int64)
        for bucket, counts in zip(told["bucket"].to_pylist(), told["seen"].to_pylist()):
            seen[dealt[bucket]] = np.frombuffer(counts, np.int64).reshape(-1, 4)
        return table.drop_columns(["address", "group"]).append_column("score", pa.array(_score(table["address"], grams, seen, order), pa.float64()))

    kept = [c for c in texts.columns if c != "address"]
    dealt = texts.select(*kept, "address", F.pmod(F.xxhash64("id", "address"), F.lit(groups)).alias("group"))
    asked = dealt.groupBy("group").applyInArrow(ask, "group long, bucket long, grams binary")
    told = asked.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInArrow(_look_up, "group long, bucket long, seen binary")
    schema = T.StructType([*[texts.schema[c] for c in kept], T.StructField("score", T.DoubleType())])
    return dealt.groupBy("group").cogroup(told.groupBy("group")).applyInArrow(answer, schema)


def _best_threshold(rows: list) -> float:
    """The score from which on accepting keeps both kinds of errors rarest; 0 if one kind is missing."""
    bins = np.array([r["bin"] for r in rows], np.int64)
    good, bad = (np.array([r[k] for r in rows], float) for k in ("good", "bad"))
    if not good.sum() or not bad.sum():
        return 0.0
    order = np.argsort(bins)
    errors = np.r_[0, np.cumsum(good[order])] / good.sum() + 1 - np.r_[0, np.cumsum(bad[order])] / bad.sum()
    best = int(np.argmin(errors))
    below, above = np.r_[bins[order][0] - 1, bins[order]][best] + 1, np.r_[bins[order], bins[order][-1] + 1][best]
    return float(below + above) / 2 / _BINS  # the middle of the gap between both kinds


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", order: int = 5, group_bytes: int = 1 << 19) -> DataFrame:
    """Verdict on every address: ``id_col``, ``host``, ``path``, ``rule`` (null where none fits), ``score`` (null where a rule
    decides) and ``verdict``, ``allow`` or ``block``.

    ``rules`` maps ``host/path-prefix`` to a verdict; the longest that fits wins. Both models count exactly what
    follows every context of up to ``order`` (at most 6) characters of host and path, in a table that grows with the
    addresses. An address that is null, or has no ``://``, is an empty text with score 0. Where the rules
    decide nothing, or only one way, the models say little and the threshold is 0.
    """
    if not 0 <= order <= 6:
        raise ValueError("a gram holds at most 6 characters of context")
    url = F.col(f"`{url_col}`").cast("string")
    total = pages.agg(F.sum(F.octet_length(url))).first()[0] or 0
    groups = max(int(total // group_bytes) + 1, pages.sparkSession.sparkContext.defaultParallelism)
    host, path = host_and_path(url)
    parts = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "verdict": verdict, "address": F.concat("host", "path").cast("binary")})
    good, held = F.when(F.col("rule").isNotNull(), F.col("verdict") == ALLOW), F.pmod(F.xxhash64("address"), F.lit(10)) == 0

    counted = ruled.filter(F.col("rule").isNotNull() & ~held).select("address", good.alias("good"))
    counted = counted.mapInArrow(lambda batches: _count(batches, order, groups), "bucket long, grams binary, counts binary")
    texts = ruled.filter(F.col("rule").isNull() | held).select("id", "host", "path", good.alias("good"), "address")
    scored = stored(_scored(texts, counted, order, groups, groups), "scored-addresses")

    bins = scored.filter("good IS NOT NULL").groupBy(F.floor(F.col("score") * _BINS).alias("bin")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    threshold = _best_threshold(bins.collect())
    judged = scored.filter("good IS NULL").select("id", "host", "path", F.lit(None).cast("string").alias("rule"), "score",
                                                  F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK).alias("verdict"))
    by_rule = ruled.filter("rule IS NOT NULL").select("id", "host", "path", "rule", F.lit(None).cast("double").alias("score"), "verdict")
    return by_rule.union(judged).withColumnRenamed("id", id_col)
