"""Streams must end where the batch computation over the whole feed ends, and resume from
their checkpoint without counting anything twice."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from walletlake.sources.tables import current_operations, read_table
from walletlake.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture()
def base(spark):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"t-{uuid.uuid4().hex}")


def test_operation_upsert_equals_latest_versions(spark, sf_dir, base):
    table = jobs.stream_operation_upsert_run(spark, sf_dir, base)
    want = current_operations(read_table(spark, sf_dir, "operations")).select(*jobs.OPERATION_COLUMNS)
    assert _rows(table.read(), jobs.OPERATION_COLUMNS) == _rows(want, jobs.OPERATION_COLUMNS)
    # Restarting from the same checkpoint finds no new files and leaves the table as it was.
    again = jobs.stream_operation_upsert_run(spark, sf_dir, base)
    assert again.read().count() == want.count()


def test_event_counts_equal_batch(spark, sf_dir, base):
    got = jobs.stream_event_counts_run(spark, sf_dir, base).read()
    ev = read_table(spark, sf_dir, "app_events").distinct()
    want = ev.groupBy(F.date_trunc("hour", "client_event_time").alias("window_start"), "event_type") \
        .agg(F.count("*").alias("n_events"))
    cols = ["window_start", "event_type", "n_events"]
    assert _rows(got, cols) == _rows(want, cols)


def test_fan_alerts_equal_batch(spark, sf_dir, base):
    got = jobs.stream_fan_alerts_run(spark, sf_dir, base).read()
    ops = current_operations(read_table(spark, sf_dir, "operations"))
    want = jobs.fan_windows(jobs.live_payments(ops))
    cols = ["user_id", "window_start", "n_senders"]
    assert _rows(got, cols) == _rows(want, cols)


def test_card_balance_breach_equals_batch(spark, sf_dir, base):
    got = jobs.stream_card_balance_breach_run(spark, sf_dir, base).read()
    cards = read_table(spark, sf_dir, "card_transactions").filter(F.col("status") == "CLEARED")
    signed = F.when(F.col("entry_type") == "CREDIT", F.col("amount")).when(
        F.col("entry_type") == "DEBIT", -F.col("amount")).otherwise(F.lit(0))
    from walletlake.operators.windows import running_sum
    run = running_sum(cards.withColumn("_s", signed), ["user_id"], "timestamp", "_s", "_b", tie_cols=["id"])
    want = run.filter(F.col("_b") >= 2000).groupBy("user_id").agg(F.min(F.struct("timestamp", "id", "_b")).alias("x")) \
        .select("user_id", F.col("x.timestamp").alias("triggered_at"), F.col("x.id").alias("txn_id"),
                F.col("x._b").cast("decimal(18,4)").alias("balance_usd"))
    cols = ["user_id", "triggered_at", "txn_id", "balance_usd"]
    got_rows = [] if got is None else _rows(got, cols)
    assert got_rows == _rows(want, cols)


def test_event_counts_over_files_landing_newest_first(spark, sf_dir, base):
    """The events land as four files, latest uploads first, and a sample of the first file's rows
    is sent again in the last file; copies must not count twice and no event may be lost."""
    table = pq.read_table(os.path.join(sf_dir, "app_events.parquet")).sort_by([("server_upload_time", "descending")])
    feed = tempfile.mkdtemp(prefix="walletlake-landing-")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    parts[3] = pa.concat_tables([parts[3], parts[0].slice(0, 25)])
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(feed, f"app_events_{i}.parquet"))
    got = jobs.stream_event_counts_run(spark, feed, base).read()
    ev = read_table(spark, sf_dir, "app_events").distinct()
    want = ev.groupBy(F.date_trunc("hour", "client_event_time").alias("window_start"), "event_type") \
        .agg(F.count("*").alias("n_events"))
    cols = ["window_start", "event_type", "n_events"]
    assert _rows(got, cols) == _rows(want, cols)


def test_event_counts_resume_from_their_checkpoint(spark, sf_dir, base):
    """Each run finds one more file, which also sends some earlier events again."""
    table = pq.read_table(os.path.join(sf_dir, "app_events.parquet"))
    feed = tempfile.mkdtemp(prefix="walletlake-landing-")
    half = table.num_rows // 2
    cols = ["window_start", "event_type", "n_events"]
    for i, (a, b) in enumerate([(0, half), (half - 40, table.num_rows)]):
        pq.write_table(table.slice(a, b - a), os.path.join(feed, f"app_events_{i}.parquet"))
        got = jobs.stream_event_counts_run(spark, feed, base).read()
        want = read_table(spark, feed, "app_events*").distinct().groupBy(
            F.date_trunc("hour", "client_event_time").alias("window_start"), "event_type").agg(F.count("*").alias("n_events"))
        assert _rows(got, cols) == _rows(want, cols)


def test_operation_upsert_over_files_with_late_and_repeated_versions(spark, sf_dir, base):
    """Operations land as three files in update order, and the last file re-sends a sample
    of first-file versions; later versions must win and re-sent older ones must not."""
    table = pq.read_table(os.path.join(sf_dir, "operations.parquet")).sort_by("updated_at")
    feed = tempfile.mkdtemp(prefix="walletlake-landing-")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    parts[2] = pa.concat_tables([parts[2], parts[0].slice(0, 40)])
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(feed, f"operations_{i}.parquet"))
    got = jobs.stream_operation_upsert_run(spark, feed, base).read()
    want = current_operations(read_table(spark, sf_dir, "operations")).select(*jobs.OPERATION_COLUMNS)
    assert _rows(got, jobs.OPERATION_COLUMNS) == _rows(want, jobs.OPERATION_COLUMNS)


def test_fan_alerts_over_files_in_update_order(spark, sf_dir, base):
    """Operations land as three files in update order; recomputing only touched recipients
    per batch must end where the batch computation over all versions ends."""
    table = pq.read_table(os.path.join(sf_dir, "operations.parquet")).sort_by("updated_at")
    feed = tempfile.mkdtemp(prefix="walletlake-landing-")
    n = table.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pq.write_table(table.slice(a, b - a), os.path.join(feed, f"operations_{i}.parquet"))
    got = jobs.stream_fan_alerts_run(spark, feed, base).read()
    ops = current_operations(read_table(spark, sf_dir, "operations"))
    want = jobs.fan_windows(jobs.live_payments(ops))
    cols = ["user_id", "window_start", "n_senders"]
    assert _rows(got, cols) == _rows(want, cols)


def test_card_balance_breach_withdraws_cancelled_crossings(spark, base, tmp_path):
    """Made-up card rows land in any order: an earlier debit that lands late cancels a crossing."""
    def land(name, rows):
        landed = spark.createDataFrame([(i, u, "CLEARED", kind, amount, f"2024-{at}") for i, u, kind, amount, at in rows],
                              "id string, user_id string, status string, entry_type string, amount int, at string") \
            .selectExpr("id", "user_id", "CAST(NULL AS STRING) card_id", "CAST(at AS TIMESTAMP) timestamp", "'LOAD' type", "entry_type", "status", "'USD' currency",
                        "CAST(amount AS DECIMAL(18,4)) amount", "id provider_transaction_id", "CAST(NULL AS STRING) provider_details")
        pq.write_table(landed.toArrow(), tmp_path / f"card_transactions_{name}.parquet")
        found = jobs.stream_card_balance_breach_run(spark, str(tmp_path), base).read()
        return sorted((r["user_id"], r["txn_id"], float(r["balance_usd"])) for r in found.collect())

    assert land("a", [("c1", "u", "CREDIT", 2000, "03-05 10:00:00"), ("d1", "v", "CREDIT", 1500, "01-31 23:00:00")]) == [("u", "c1", 2000.0)]
    assert land("b", [("c0", "u", "DEBIT", 500, "03-04 10:00:00"), ("d2", "v", "CREDIT", 600, "02-01 00:00:00")]) == [("v", "d2", 2100.0)]
    assert land("c", [("c2", "u", "CREDIT", 900, "03-05 09:00:00"), ("d0", "v", "CREDIT", 700, "01-31 22:00:00")]) == [("u", "c1", 2400.0), ("v", "d1", 2200.0)]


def _in_folder(sf_dir, feed):
    """The feed's rows as a folder of three files, as Spark writes it; their names don't hold the feed's."""
    table = pq.read_table(os.path.join(sf_dir, f"{feed}.parquet"))
    landing = tempfile.mkdtemp(prefix="walletlake-landing-")
    os.mkdir(os.path.join(landing, f"{feed}.parquet"))
    size = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"{feed}.parquet", f"part-{i}.parquet"))
    return landing


@pytest.mark.parametrize("feed, query, cols", [
    ("app_events", jobs.stream_event_counts, ["window_start", "event_type", "n_events"]),
    ("operations", jobs.stream_fan_alerts, ["user_id", "window_start", "n_senders"]),
    ("operations", jobs.stream_operation_upsert, jobs.OPERATION_COLUMNS),
    ("card_transactions", jobs.stream_card_balance_breach, ["user_id", "triggered_at", "txn_id", "balance_usd"]),
])
def test_feeds_may_be_folders_of_files(spark, sf_dir, feed, query, cols):
    got = _rows(query(spark, _in_folder(sf_dir, feed)), cols)
    assert got and got == _rows(query(spark, sf_dir), cols)
