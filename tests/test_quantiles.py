"""Exact quantiles against Spark's own percentile."""

from __future__ import annotations

from pyspark.sql import functions as F

from walletlake.operators.quantiles import exact_quantiles


def test_equal_percentile(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 1000 == 1, None).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).when(F.col("id") % 5 == 0, 12.5).when(F.col("id") % 2 == 0, F.randn(3) * 1000).otherwise(F.rand(5) / 100).alias("v"))
    rows = rows.union(spark.sql("SELECT 'none', CAST(NULL AS DOUBLE) UNION ALL SELECT 'one', -3D UNION ALL SELECT 'two', 1D UNION ALL SELECT 'two', 2D")).checkpoint()
    levels = [0.0, 0.25, 0.5, 0.99, 1.0]
    for keys in (["k"], []):
        expected = rows.groupBy(*keys).agg(F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, levels))).alias("q")).filter("n > 0")
        got = exact_quantiles(rows, keys, "v", levels)
        assert {str(tuple(r)) for r in got.collect()} == {str(tuple(r)) for r in expected.collect()}
