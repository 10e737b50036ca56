"""Published tables: each job returns what its computation returns, a rerun changes nothing,
an incremental refresh over an older stored table equals a full computation, and a version
that fails its checks is never read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from walletlake.operators import ledger as ledger_ops
from walletlake.plans import features, growth, ledger, published
from walletlake.plans import profiles as profile_jobs
from walletlake.plans.common import rate_book, tables
from walletlake.sources.sinks import PART, BucketedTable, DataCheckError, VersionedTable, check_table, join_by_key, publish_version


def _rows(df):
    cols = sorted(df.columns)
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def _alias(data_dir: str) -> str:
    """A fresh path to the same feeds, so the job gets tables of its own for this test."""
    link = os.path.join(tempfile.mkdtemp(prefix="walletlake-feeds-"), "feeds")
    os.symlink(data_dir, link)
    return link


def test_incremental_refresh_equals_full_valuation(spark, sf_dir):
    """Store a valuation of the transfers known at a cutoff, then refresh from all feeds."""
    data_dir = _alias(sf_dir)
    t = tables(spark, sf_dir)
    cut = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    old = t.transfers.filter(F.col("updated_at") < F.lit(cut))
    stored = ledger_ops.value_transfers(old, rate_book(t), t.assets, keep=("updated_at",)) \
        .withColumnRenamed("updated_at", "source_updated_at")
    publish_version(published.published_table(spark, data_dir, "value_transfers"), stored, "value_transfers")
    refreshed = published.value_transfers(spark, data_dir)
    assert _rows(refreshed) == _rows(ledger.value_transfers(spark, sf_dir))


def test_rollup_counts_files_that_land_newest_first(spark, sf_dir):
    """The file with the latest uploads lands first; older ones that land later must count too."""
    feeds = tempfile.mkdtemp(prefix="walletlake-feeds-")
    events = pq.read_table(os.path.join(sf_dir, "app_events.parquet")).sort_by([("server_upload_time", "descending")])
    os.mkdir(f"{feeds}/app_events.parquet")
    third = events.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(events.slice(i * third, third), f"{feeds}/app_events.parquet/part-{i}.parquet")
        refreshed = published.event_rollup_hourly(spark, feeds)
        assert _rows(refreshed) == _rows(growth.event_rollup_hourly(spark, feeds))
    assert _rows(refreshed) == _rows(growth.event_rollup_hourly(spark, sf_dir))


def test_failed_checks_never_replace_the_last_good_version(spark):
    base = tempfile.mkdtemp(prefix="walletlake-table-")
    table = VersionedTable(spark, os.path.join(base, "t"), checked=True)
    good = spark.createDataFrame([(1, 0.5), (2, 1.0)], "k int, p double")
    publish_version(table, good, "t", ["k"], {"p in (0, 1]": (F.col("p") <= 0) | (F.col("p") > 1)})
    bad = spark.createDataFrame([(1, 0.5), (1, 2.0), (3, None)], "k int, p double")
    with pytest.raises(DataCheckError) as err:
        publish_version(table, bad, "t", ["k"], {"p in (0, 1]": (F.col("p") <= 0) | (F.col("p") > 1)})
    assert "p in (0, 1]: 1 rows" in str(err.value) and "k unique: 1 repeated keys" in str(err.value)
    assert table.versions() == [0] and table.next_version() == 2
    assert sorted(r["k"] for r in table.read().collect()) == [1, 2]
    check_table(good, "t", ["k"])


# -- the stored ledger -----------------------------------------------------------------------------------

def _land(feeds: str, name: str, rows, part: int) -> None:
    os.makedirs(f"{feeds}/{name}.parquet", exist_ok=True)
    pq.write_table(rows, f"{feeds}/{name}.parquet/part-{part}.parquet")


def test_stored_ledger_follows_its_feeds(spark, data_root):
    """Postings land in three files: the middle ones first, then newer ones, then the oldest, which are late. Small buckets
    split busy users over several parts. The table always equals a new build, and is left alone when nothing has landed."""
    sf_dir = os.path.join(data_root, "sf0.001")
    feeds = tempfile.mkdtemp(prefix="walletlake-feeds-")
    for name in os.listdir(sf_dir):
        if name != "ledger_entries.parquet":
            os.symlink(os.path.join(sf_dir, name), os.path.join(feeds, name))
    entries = pq.read_table(os.path.join(sf_dir, "ledger_entries.parquet")).sort_by("timestamp")
    n = entries.num_rows
    for part, (a, b) in enumerate([(n // 3, n // 2), (n // 2, n), (0, n // 3)]):
        _land(feeds, "ledger_entries", entries.slice(a, b - a), part)
        got = published.stored_ledger(spark, feeds, rows_per_bucket=n // 40)
        assert _rows(got.drop(PART)) == _rows(ledger.build_ledger(spark, feeds))
        assert got.filter(F.col(PART) > 0).count() > 0
        published.stored_ledger(spark, feeds)
        assert len(published.ledger_table(spark, feeds).versions()) == part + 1


def test_views_join_users_where_the_stored_ledger_lies(spark, sf_dir):
    data_dir = _alias(sf_dir)
    stored = published.stored_ledger(spark, data_dir, rows_per_bucket=2000)
    want = _rows(profile_jobs.transaction_views(spark, sf_dir))
    assert _rows(published.transaction_views(spark, data_dir)) == want
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        users = tables(spark, sf_dir).users.select(F.col("id").alias("u"), "tag")
        plan = join_by_key(stored, "main_party_user_id", users, "u")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Between the join and the scan of the ledger, its left side, there is no exchange.
    left = plan[plan.index("SortMergeJoin"):]
    assert "Exchange" not in left[:left.index("FileScan")] and "Bucketed: true" in left


def test_a_new_session_opens_bucketed_tables(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="walletlake-table-"), "it's here")
    rows = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 50), (None, 51)], "k string, id int")
    table = BucketedTable(spark, base, "k")
    counts = rows.groupBy(F.col("k").alias("key")).agg(F.count("*").alias("n"))
    publish_version(table, table.deal(rows, "id", counts, 10), "t", buckets=4)
    for name in [r["tableName"] for r in spark.sql("SHOW TABLES LIKE 'bucketed_*'").collect()]:
        if base.replace("'", "") in spark.sql(f"DESCRIBE FORMATTED {name}").toPandas().to_string().replace("'", ""):
            spark.sql(f"DROP TABLE {name}")  # only the description: the files are the table's own
    found = BucketedTable(spark, base, "k").read()
    assert _rows(found.drop(PART)) == _rows(rows)
    people = spark.createDataFrame([("a", "Ada"), ("c", "Cem")], "who string, name string")
    named = join_by_key(found, "k", people, "who")
    assert named.count() == 52 and named.filter("name = 'Ada'").count() == 50


def test_rules_are_counted_while_writing(spark):
    """Broken rows are found without a second scan, also in a table without rows."""
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="walletlake-table-"), "t"), checked=True)
    rows = spark.range(10).withColumn("v", F.col("id") - 3)
    with pytest.raises(DataCheckError, match="v not negative: 3 rows"):
        publish_version(table, rows, "t", rules={"v not negative": F.col("v") < 0})
    assert table.read() is None
    assert publish_version(table, rows.filter("false"), "t", rules={"v not negative": F.col("v") < 0}).count() == 0
