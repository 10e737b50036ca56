"""Structured Streaming versions of jobs that run continuously over arriving feed files.

Each stream keeps its result in a versioned table: every micro-batch writes a complete new
version ``v=<batch id>`` from the previous complete version plus the batch, so a replayed
batch rewrites the same version and a reader always sees a whole table. Together with the
query checkpoint this makes the sinks exactly-once across restarts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampType

from walletlake.functions.core import row_digest
from walletlake.session import ensure_utc, shared_folder
from walletlake.sources.schemas import SCHEMAS
from walletlake.sources.sinks import VersionedTable
from walletlake.sources.tables import latest_by_key

OPERATION_COLUMNS = ["id", "product", "user_id", "status", "amount", "updated_at", "is_deleted"]

# A stream that starts with a feed's whole history takes it in batches of this size, since every batch may touch every month.
HISTORY_BYTES = 256 << 20


def stream_base(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a stream, in the folder that all executors share."""
    return os.path.join(shared_folder(spark), "walletlake_streams", f"{name}-{uuid.uuid4().hex}")


def read_feed_stream(spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 1) -> DataFrame:
    """Read one feed's Parquet files as a stream. A batch takes files of up to ``batch_bytes`` in all, but one at
    least. The feed may be one file, several whose names begin with its own, or folders of files named so."""
    ensure_utc(spark)
    return (spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", batch_bytes)
            .parquet(os.path.join(data_dir, f"{table}*.parquet")))


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# -- current version of each operation ---------------------------------------------------------------

def merge_latest_versions(current: DataFrame | None, batch: DataFrame, key: str = "id",
                          version: str = "updated_at") -> DataFrame:
    """Keep, per key, the row with the greatest version among the stored and new rows; older
    or repeated versions never replace a newer one."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_by_key(rows, key, [version])


class PartitionedUpsert:
    """The current-version table of a change log, partitioned by the creation month (or day) of each
    key, so a micro-batch rewrites only the months its rows belong to: late versions of an
    operation arrive within weeks of its creation, so a batch touches a few recent months
    however large the table has grown.

    A batch's months are read (partition pruning), merged with the batch, staged under
    ``<path>/_staging/<batch>`` and swapped in with Spark's dynamic partition overwrite, after
    which a ``_COMMITTED`` marker says the table exists; the staging folder, made by this
    writer in the same call, is then removed. The merge keeps the
    newest version per key, so replaying a batch after a failure leaves the same table.
    Assumes a key's creation time never changes between versions.
    """

    PART = "created_in"

    def __init__(self, spark: SparkSession, path: str, columns=OPERATION_COLUMNS, key: str = "id", unit: str = "month"):
        self.spark = spark
        self.path = path
        self.columns = list(columns)
        self.key = key
        self.unit = unit

    def _exists(self, sub: str = "") -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path + sub)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.columns, F.to_date(F.date_trunc(self.unit, "created_at")).alias(self.PART))
        months = rows.select(self.PART).distinct()
        current = None
        if self._exists("/_COMMITTED"):
            current = self.spark.read.parquet(self.path).join(F.broadcast(months), self.PART, "left_semi") \
                .select(*self.columns, self.PART)
        merged = merge_latest_versions(current, rows, self.key)
        staging = f"{self.path}/_staging/{batch_id:012d}"
        merged.write.mode("overwrite").parquet(staging)
        self.spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(self.PART).parquet(self.path)
        self._mark_committed()
        self._remove(staging)

    def _mark_committed(self) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path + "/_COMMITTED")
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()

    def read(self, months: DataFrame | None = None) -> DataFrame | None:
        """The table, or only the creation months listed in ``months`` (a one-column frame
        of month starts), which prunes the other partitions."""
        if not self._exists("/_COMMITTED"):
            return None
        t = self.spark.read.parquet(self.path)
        if months is not None:
            t = t.join(F.broadcast(months.select(F.col(months.columns[0]).alias(self.PART)).distinct()),
                       self.PART, "left_semi")
        return t.select(*self.columns)


def operation_upsert_writer(table: PartitionedUpsert):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
    return write


def stream_operation_upsert_run(spark: SparkSession, data_dir: str, base: str, batch_bytes: int = 1):
    """Start (or resume from ``base``) the upsert stream and run it over all available files.

    No watermark drops rows here: a version that arrives late may still be the newest of its
    id, and repeated or older versions are neutralised by the merge, not by stream state.
    """
    table = PartitionedUpsert(spark, os.path.join(base, "table"))
    src = read_feed_stream(spark, data_dir, "operations", batch_bytes)
    _run(src.writeStream.foreachBatch(operation_upsert_writer(table)), os.path.join(base, "checkpoint"))
    return table


def stream_operation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously updated table of the current version of each operation."""
    return stream_operation_upsert_run(spark, data_dir, stream_base(spark, "operation_upsert"), batch_bytes=HISTORY_BYTES).read()


# -- hourly event counts ---------------------------------------------------------------------------

EVENT_COLUMNS = ["user_id", "amplitude_id", "client_event_time", "server_upload_time", "event_type",
                 "ip_address", "os_name", "app_version", "event_properties"]


def event_fingerprint() -> F.Column:
    """A 256-bit digest of the whole event row: exact copies share it."""
    return row_digest(EVENT_COLUMNS)


def stream_event_counts_run(spark: SparkSession, data_dir: str, base: str, batch_bytes: int = 1):
    """Tumbling one-hour counts by event type, replaced in the result table as they change.

    Files may land in any order and events may be weeks late, so nothing is ever dropped as late. A
    digest of every distinct event is kept in a table partitioned by event day: copies are
    recognised there, however far apart they land, and a batch rewrites only its days and
    recounts only its hours.
    """
    events = PartitionedUpsert(spark, os.path.join(base, "events"), ["id", "event_type", "created_at", "updated_at"], unit="day")
    counts = VersionedTable(spark, os.path.join(base, "table"))
    hour = F.date_trunc("hour", "created_at").alias("window_start")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(event_fingerprint().alias("id"), "event_type", F.col("client_event_time").alias("created_at"),
                             F.col("server_upload_time").alias("updated_at"))
        events.write(batch, batch_id)
        hours = batch.select(hour).distinct()
        fresh = events.read(batch.select(F.to_date("created_at").alias("day"))).withColumn("window_start", F.date_trunc("hour", "created_at")) \
            .join(hours, "window_start", "left_semi").groupBy("window_start", "event_type").agg(F.count("*").alias("n_events"))
        old = counts.read(before=batch_id)
        if old is not None:
            fresh = old.join(hours, "window_start", "left_anti").unionByName(fresh)
        counts.write(fresh, batch_id)

    src = read_feed_stream(spark, data_dir, "app_events", batch_bytes)
    _run(src.writeStream.foreachBatch(write), os.path.join(base, "checkpoint"))
    return counts


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly event counts by type over the event stream."""
    return stream_event_counts_run(spark, data_dir, stream_base(spark, "event_counts"), batch_bytes=HISTORY_BYTES).read()


# -- sliding-window fan-in alerts ------------------------------------------------------------------------

def fan_windows(payments: DataFrame, hours: int = 6, min_senders: int = 10) -> DataFrame:
    """(recipient, window_start, n_senders) for windows [s, s + hours) on whole hours with
    at least ``min_senders`` distinct senders. Each payment joins the ``hours`` windows that
    contain it, so the count is an exact grouped distinct count."""
    p = payments.filter(F.col("counterparty_id").isNotNull()).select(
        F.col("counterparty_id").alias("user_id"), F.col("user_id").alias("_s"),
        F.date_trunc("hour", "created_at").alias("_h"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda k: F.col("_h") - F.make_dt_interval(hours=k))
    w = p.select("user_id", "_s", F.explode(starts).alias("window_start"))
    return w.groupBy("user_id", "window_start").agg(F.count_distinct("_s").alias("n_senders")) \
        .filter(F.col("n_senders") >= min_senders)


def window_keys(payments: DataFrame, hours: int = 6) -> DataFrame:
    """The distinct (recipient, window_start) windows that hold each payment's creation hour."""
    h = F.date_trunc("hour", "created_at")
    starts = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda k: h - F.make_dt_interval(hours=k))
    return payments.select(F.col("counterparty_id").alias("user_id"), F.explode(starts).alias("window_start")).distinct()


def live_payments(current_ops: DataFrame) -> DataFrame:
    return current_ops.filter(~F.coalesce("is_deleted", F.lit(False)) & (F.col("product") == "PAYMENT")
                              & (F.col("status") == "SETTLED"))


def stream_fan_alerts_run(spark: SparkSession, data_dir: str, base: str, hours: int = 6, min_senders: int = 10, batch_bytes: int = 1):
    """Each micro-batch merges new operation versions into the current-operations table (only
    the creation months the batch touches are rewritten), then recomputes the windows of only
    the recipients the batch touched and replaces their alerts, so late or superseded versions
    are handled exactly. Only the windows holding a new version's creation hour are
    recomputed, from the creation months those windows span."""
    cols = ["id", "product", "user_id", "counterparty_id", "status", "created_at", "updated_at", "is_deleted"]
    ops_table = PartitionedUpsert(spark, os.path.join(base, "operations"), columns=cols)
    alerts = VersionedTable(spark, os.path.join(base, "alerts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*cols)
        ops_table.write(batch, batch_id)
        # A new payment version (whatever its status) can only change the windows that hold
        # its creation hour; those (recipient, window) pairs are recomputed from the payments
        # of the creation months the windows span, and replace their old alerts.
        keys = window_keys(batch.filter((F.col("product") == "PAYMENT") & F.col("counterparty_id").isNotNull()), hours)
        months = keys.select(F.trunc(F.to_date("window_start"), "month").alias("m")).unionByName(
            keys.select(F.trunc(F.to_date(F.col("window_start") + F.make_dt_interval(hours=F.lit(hours))), "month")
                        .alias("m")))
        recipients = keys.select(F.col("user_id").alias("_r")).distinct()
        pays = live_payments(ops_table.read(months)).join(recipients, F.col("counterparty_id") == F.col("_r"),
                                                          "left_semi")
        fresh = fan_windows(pays, hours, min_senders).join(keys, ["user_id", "window_start"], "left_semi")
        old = alerts.read(before=batch_id)
        if old is not None:
            fresh = old.join(keys, ["user_id", "window_start"], "left_anti").unionByName(fresh)
        alerts.write(fresh, batch_id)

    src = read_feed_stream(spark, data_dir, "operations", batch_bytes)
    _run(src.writeStream.foreachBatch(write), os.path.join(base, "checkpoint"))
    return alerts


def stream_fan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding six-hour windows in which a user receives payments from ten or more senders."""
    return stream_fan_alerts_run(spark, data_dir, stream_base(spark, "fan_alerts"), batch_bytes=HISTORY_BYTES).read()


# -- card balance breach ------------------------------------------------------------------------------

BREACH_SCHEMA = StructType([StructField("user_id", StringType()), StructField("triggered_at", TimestampType()),
                            StructField("txn_id", StringType()), StructField("balance_usd", DecimalType(18, 4))])


def stream_card_balance_breach_run(spark: SparkSession, data_dir: str, base: str, limit: float = 2000, batch_bytes: int = 1):
    """First crossing of the limit by each user's running balance, whatever order rows land in.

    Cleared rows are kept by month. Of every user's day, and of every user's month, only the net amount
    and the highest balance within it, counted from its start, are kept. A batch recomputes the days and
    months that it touches. Running over a user's months finds the month of the first crossing; only that
    month's days, and of those only one day's rows, are read to find the transaction. A crossing that late
    rows cancel disappears from the result.
    """
    totals = ["id", "user_id", "net", "peak", "created_at", "updated_at"]
    rows = PartitionedUpsert(spark, os.path.join(base, "rows"), ["id", "user_id", "signed", "created_at", "updated_at"])
    days = PartitionedUpsert(spark, os.path.join(base, "days"), totals)
    months = PartitionedUpsert(spark, os.path.join(base, "months"), totals, unit="year")
    alerts = VersionedTable(spark, os.path.join(base, "table"))
    money = "decimal(18,4)"

    def within(of: DataFrame, span: str, amount: str, order: list[str]) -> DataFrame:
        """Add the sum of the earlier amounts of the same user and span."""
        earlier = Window.partitionBy("user_id", span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return of.withColumn("before", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))

    def summed(of: DataFrame, span: str, amount: str, highest, batch_id: int) -> DataFrame:
        """Totals per user and span. The batch number is their version: the latest totals replace earlier ones."""
        per_span = of.groupBy("user_id", span).agg(F.sum(amount).cast(money).alias("net"), F.max(F.col("before") + highest).cast(money).alias("peak"))
        return per_span.select(F.concat_ws("|", "user_id", span).alias("id"), "user_id", "net", "peak", F.to_timestamp(span).alias("created_at"),
                               F.timestamp_seconds(F.lit(batch_id)).alias("updated_at"))

    def first_over(of: DataFrame, highest, span) -> DataFrame:
        """Per user the first span in which the balance reaches the limit, with the balance at its start."""
        opening = F.col("opening") + F.col("before")
        return of.filter(opening + highest >= limit).groupBy("user_id").agg(F.min(F.struct("created_at", opening.alias("opening"))).alias("at")) \
            .select("user_id", span(F.col("at.created_at")), "at.opening")

    def to_day(at):
        return F.to_date(at).alias("day")

    def to_month(at):
        return F.trunc(F.to_date(at), "month").alias("month")

    def write(batch: DataFrame, batch_id: int) -> None:
        signed = F.when(F.col("entry_type") == "CREDIT", F.col("amount")).when(F.col("entry_type") == "DEBIT", -F.col("amount")).otherwise(0)
        batch = batch.select("id", "user_id", signed.cast(money).alias("signed"), F.col("timestamp").alias("created_at"),
                             F.col("timestamp").alias("updated_at"))
        rows.write(batch, batch_id)
        touched = batch.select("user_id", to_day("created_at"), to_month("created_at")).distinct()
        touched_months = touched.select("user_id", "month").distinct()
        own = rows.read(touched_months.select("month")).withColumn("day", to_day("created_at")).join(touched, ["user_id", "day"], "left_semi")
        days.write(summed(within(own, "day", "signed", ["created_at", "id"]), "day", "signed", F.col("signed"), batch_id), batch_id)
        own = days.read(touched_months.select("month")).withColumn("month", to_month("created_at")).join(touched_months, ["user_id", "month"], "left_semi")
        months.write(summed(within(own, "month", "net", ["created_at"]), "month", "net", F.col("peak"), batch_id), batch_id)

        users = touched.select("user_id").distinct()
        all_months = months.read().join(users, "user_id", "left_semi").withColumn("ever", F.lit(0)).withColumn("opening", F.lit(0))
        month = first_over(within(all_months, "ever", "net", ["created_at"]), F.col("peak"), to_month)
        its_days = days.read(month.select("month")).withColumn("month", to_month("created_at")).join(month, ["user_id", "month"])
        day = first_over(within(its_days, "month", "net", ["created_at"]), F.col("peak"), to_day)
        its_rows = rows.read(day.select(F.trunc("day", "month").alias("month"))).withColumn("day", to_day("created_at")).join(day, ["user_id", "day"])
        crossed = within(its_rows, "day", "signed", ["created_at", "id"]).withColumn("balance", F.col("opening") + F.col("before") + F.col("signed"))
        fresh = crossed.filter(F.col("balance") >= limit).groupBy("user_id").agg(F.min(F.struct("created_at", "id", "balance")).alias("x")).select(
            "user_id", F.col("x.created_at").alias("triggered_at"), F.col("x.id").alias("txn_id"), F.col("x.balance").cast(money).alias("balance_usd"))
        old = alerts.read(before=batch_id)
        if old is not None:
            fresh = old.join(users, "user_id", "left_anti").unionByName(fresh)
        alerts.write(fresh, batch_id)

    src = read_feed_stream(spark, data_dir, "card_transactions", batch_bytes).filter(F.col("status") == "CLEARED")
    _run(src.writeStream.foreachBatch(write), os.path.join(base, "checkpoint"))
    return alerts


def stream_card_balance_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time each user's signed running balance of cleared card rows reaches 2,000 USD."""
    result = stream_card_balance_breach_run(spark, data_dir, stream_base(spark, "card_balance_breach"), batch_bytes=HISTORY_BYTES).read()
    if result is None:
        return spark.createDataFrame([], BREACH_SCHEMA)
    return result
