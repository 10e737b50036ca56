"""Exact quantiles of groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per factor e of the absolute value: one spans half a percent.
_RANGES = 200


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Equality of the keys, in which NULL equals NULL."""
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, levels: list[float]) -> DataFrame:
    """``n`` (rows with a value) and ``quantiles`` (one per level, interpolated as ``percentile`` does) of each group.

    ``percentile`` gathers all distinct values of a group in one task. Here rows are counted per narrow range of values; the
    counts tell in which ranges the wanted ranks lie, and only these are put in order. So one task orders
    the values within half a percent of a quantile at most. Groups without a value have no row.
    """
    v = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    v = v.withColumn("_range", F.signum("_v") * F.floor(F.log1p(F.abs("_v")) * _RANGES))
    order = Window.partitionBy(*keys).orderBy("_range")
    ranges = v.groupBy(*keys, "_range").agg(F.count("*").alias("_n"))
    ranges = ranges.withColumn("_before", F.sum("_n").over(order) - F.col("_n")).withColumn("n", F.sum("_n").over(Window.partitionBy(*keys)))
    at = F.array(*[F.lit(float(p)) * (F.col("n") - 1) for p in levels])
    places = ranges.select("*", F.posexplode(at).alias("_level", "_at")).withColumn("_rank", F.explode(F.array_distinct(F.array(F.floor("_at"), F.ceil("_at")))))
    places = places.filter((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_n")))

    inside = [*keys, "_range"]
    chosen = places.select(inside).distinct()
    values = v.join(chosen, _same(v, chosen, inside), "left_semi").groupBy(*inside, "_v").agg(F.count("*").alias("_c"))
    values = values.withColumn("_end", F.sum("_c").over(Window.partitionBy(*inside).orderBy("_v")))
    rank = places["_rank"] - places["_before"]
    found = places.join(values, _same(places, values, inside) & (rank < values["_end"]) & (rank >= values["_end"] - values["_c"]))
    found = found.groupBy(*[places[k] for k in keys], "n", "_level", "_at").agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    between = (F.ceil("_at") - F.col("_at")) * F.col("_low") + (F.col("_at") - F.floor("_at")) * F.col("_high")
    found = found.withColumn("_q", F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(between))
    return found.groupBy(*keys, "n").agg(F.array_sort(F.collect_list(F.struct("_level", "_q"))).alias("_q")).select(*keys, "n", F.col("_q._q").alias("quantiles"))
