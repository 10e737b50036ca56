"""Grade the severity of toxic language with ordinal regression.

A text's features are its words and their beginnings, as hashes: inflected and compound forms of
a term share their beginnings. A feature's value grows with its count over the square root of the
text's words and levels off towards 1, so that one chance occurrence in a long text weighs little. The cumulative-link model gives every feature one weight and every
border between two neighbouring grades a threshold; the chance that a text lies above a
border is the logistic function of its summed weights less the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.llm import textscan as ts
from walletlake.llm.decontamination import LOWER, WORD_BYTES
from walletlake.llm.frames import carried, text_within, unpacked, utf8

_BEGINNINGS = (4, 6, 8)  # bytes
_TABLE_BITS = 20
_HALF_VALUE = 0.1
_LEAST_CLEAR = 4.0  # standard deviations; a feature unrelated to the grade hardly ever gets there


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, the words in each text, and features with the text of each."""
    for row, data, offsets in ts.text_slices(column):
        data = LOWER[data]
        words = ts.find_words(data, offsets, WORD_BYTES)
        sums, of = ts.Prefix(ts.byte_codes(data)), words.text_of()
        spans = [words.ends, *[np.minimum(words.starts + n, words.ends) for n in _BEGINNINGS]]
        yield row, np.diff(words.first), np.concatenate([sums.span(words.starts, end) for end in spans]), np.tile(of, len(spans))


def _values(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    rate = counts / np.sqrt(words)
    return rate / (rate + _HALF_VALUE)


@dataclass
class SeverityModel:
    """Weights of hashed features (sorted), and the ascending thresholds between grades."""

    grades: list[int]
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def __post_init__(self):
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[self.features >> np.uint64(64 - _TABLE_BITS)] = True

    def present(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each slice: first row, number of texts, and the pairs of text and known feature with their values."""
        for row, words, hashes, of in _features(column):
            at = np.flatnonzero(self.known[hashes >> np.uint64(64 - _TABLE_BITS)])
            place = np.searchsorted(self.features, hashes[at])
            hit = place < len(self.features)
            hit[hit] = self.features[place[hit]] == hashes[at][hit]
            pairs, counts = np.unique(of[at][hit] * max(1, len(self.features)) + place[hit], return_counts=True)
            text, feature = np.divmod(pairs, max(1, len(self.features)))
            yield row, len(words), text, feature, _values(counts, words[text])

    def above(self, column: pa.Array) -> np.ndarray:
        """Chance of every text to lie above each threshold."""
        sums = [np.bincount(of, self.weights[feature] * value, minlength=texts) for _, texts, of, feature, value in self.present(column)]
        return _logistic(np.concatenate(sums)[:, None] - self.thresholds) if sums else np.empty((0, len(self.thresholds)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(of: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, sample_weight: np.ndarray, features: int, grades: int,
                penalty: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model for sparse features, given as row,
    feature and value, and grades from 0. Thresholds are a first one and positive gaps, so they stay in order."""
    share = sample_weight / sample_weight.sum()
    higher = 1 - np.cumsum(np.bincount(grade, share, grades))[:-1]
    first = -np.log(np.clip(higher, 1e-6, 1 - 1e-6) / np.clip(1 - higher, 1e-6, 1))
    values = np.r_[np.zeros(features), first[0], np.log(np.maximum(np.diff(first), 1e-2))]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, gaps = values[:features], np.exp(values[features + 1:])
        thresholds = values[features] + np.r_[0, np.cumsum(gaps)]
        score = np.bincount(of, weights[feature] * value, minlength=len(grade))
        above = np.c_[np.ones(len(grade)), _logistic(score[:, None] - thresholds), np.zeros(len(grade))]
        slope = above * (1 - above)
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-12)
        by_score = -share * (slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_threshold = np.zeros(grades + 1)
        np.add.at(by_threshold, grade, share * slope[rows, grade] / chance)
        np.add.at(by_threshold, grade + 1, -share * slope[rows, grade + 1] / chance)
        tail = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        gradient = np.r_[np.bincount(feature, by_score[of] * value, minlength=features) + penalty * weights, tail[0], tail[1:] * gaps]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:features], values[features] + np.r_[0, np.cumsum(np.exp(values[features + 1:]))]


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
                 rows_per_grade: int = 4000, features: int = 1000, least_rows: int = 3) -> SeverityModel:
    """Fit the model on labelled documents: at most ``rows_per_grade`` of every grade, those whose ids have the smallest
    hashes, weighted so that grades count as often as among all labels. It keeps the ``features`` whose values
    go most clearly with the grade, of those in at least ``least_rows`` of these texts.

    Grades are integers, of which there are few. Labels without id or grade, and those whose document is
    missing, are left out. With fewer than two grades nothing can be learnt, and every text gets grade 0.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{grade_col}`").cast("int").alias("grade")).dropna()
    totals = {r["grade"]: r["count"] for r in known.groupBy("grade").count().orderBy("grade").collect()}
    grades = list(totals)
    if len(grades) < 2:
        return SeverityModel([0], np.empty(0, np.uint64), np.empty(0), np.empty(0))
    picked = None
    for place, grade in enumerate(grades):
        some = known.filter(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(rows_per_grade).select("id", F.lit(place).alias("place"))
        picked = some if picked is None else picked.union(some)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), utf8(text_col).alias("text"))
    sample = texts.join(F.broadcast(picked), "id").select("text", "place")  # at most rows_per_grade ids of each grade

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            for row, words, hashes, of in _features(batch.column(0)):
                distinct, at = np.unique(hashes, return_inverse=True)
                pairs, counts = np.unique(at * len(words) + of, return_counts=True)
                feature, text = np.divmod(pairs, len(words))
                value = _values(counts, words[text])
                sums = [np.bincount(feature, x, len(distinct)) for x in (np.ones(len(value)), value, value**2, value * place[row + text])]
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, sums)], ["feature", "texts", "total", "squares", "by_place"])

    size = sample.agg(F.count("*").alias("n"), F.avg("place").alias("mean"), F.stddev_pop("place").alias("spread")).first()
    if not size["spread"]:  # no text, or one grade only
        return SeverityModel([0], np.empty(0, np.uint64), np.empty(0), np.empty(0))
    chance = size["spread"] * F.sqrt(F.col("squares") - F.col("total") ** 2 / (size["n"] + 1))
    clear = F.abs(F.col("by_place") - F.col("total") * size["mean"]) / chance  # in standard deviations
    chosen = (sample.mapInArrow(count, "feature long, texts double, total double, squares double, by_place double")
              .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("texts", "total", "squares", "by_place")])
              .filter((F.col("texts") >= least_rows) & (clear >= _LEAST_CLEAR)).orderBy(clear.desc(), "feature").limit(features).select("feature").toArrow())
    blank = SeverityModel(grades, np.sort(chosen["feature"].to_numpy().view(np.uint64)), np.zeros(len(chosen)), np.zeros(len(grades) - 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts, of, feature, value in blank.present(batch.column(0)):
                offsets = pa.array(np.searchsorted(of, np.arange(texts + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (feature, value)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, texts), *lists], ["place", "features", "values"])

    rows = sample.mapInArrow(read, "place int, features array<long>, values array<double>").toArrow().combine_chunks()
    place = rows["place"].to_numpy().astype(np.int64)
    found, value = (pc.list_flatten(rows[c]).to_numpy() for c in ("features", "values"))
    share = np.array([totals[g] for g in grades], float) / np.maximum(1, np.bincount(place, minlength=len(grades)))
    of = np.repeat(np.arange(len(place)), pc.list_value_length(rows["features"]).to_numpy())
    weights, thresholds = fit_ordinal(of, found, value, place, share[place], len(chosen), len(grades))
    return SeverityModel(grades, blank.features, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` with ``severity``, the expected grade, and ``grade``, the highest that the text reaches with a
    chance of at least one half (both replace columns of these names). Null and empty texts have no
    features and get what the thresholds alone say."""
    model, made = docs.sparkSession.sparkContext.broadcast(model), ["severity", "grade"]
    docs = docs.withColumn(text_col, F.col(f"`{text_col}`").cast("string"))
    rows, columns = docs.select(carried(docs, made).alias("rest")), docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = np.array(model.value.grades)
        for batch in batches:
            above = model.value.above(text_within(batch.column(0), columns, text_col, made))
            yield pa.RecordBatch.from_arrays([pa.array(grades[0] + above @ np.diff(grades).astype(float)), pa.array(grades[(above >= 0.5).sum(axis=1)].astype(np.int32)),
                                              batch.column(0)], ["severity", "grade", "rest"])

    schema = T.StructType([T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType()), rows.schema["rest"]])
    return unpacked(rows.mapInArrow(score, schema), docs, {"severity": "severity", "grade": "grade"})
