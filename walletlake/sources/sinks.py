"""Table sinks and incremental-load rules: publish, versioned tables, data checks, select
changed rows, upsert, append new.

Plain Parquet has no MERGE, so an upsert returns the merged DataFrame to be written to a
new path (never over the path being read): a ``VersionedTable`` writes every refresh as a
complete new version folder, and readers take the newest version that finished (and, for
checked tables, passed its checks).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from walletlake.session import shared_folder

CHECKED_MARKER = "_CHECKED"


class DataCheckError(Exception):
    """A published table broke one of its declared checks."""


class VersionedTable:
    """A table rewritten whole per refresh into ``<path>/v=<version>`` folders.

    A version is visible once Spark's ``_SUCCESS`` file exists; with ``checked=True`` it also
    needs the ``_CHECKED`` marker that ``mark_checked`` writes after the checks passed, so a
    version that failed its checks is never read.
    """

    def __init__(self, spark: SparkSession, path: str, checked: bool = False):
        self.spark = spark
        self.path = path
        self.checked = checked

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def _folders(self) -> list[tuple[int, bool]]:
        fs, p, jvm = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not name.startswith("v="):
                continue
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            ok = done and (not self.checked or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), CHECKED_MARKER)))
            out.append((int(name[2:]), ok))
        return sorted(out)

    def versions(self) -> list[int]:
        return [v for v, ok in self._folders() if ok]

    def next_version(self) -> int:
        """One past every version folder ever started, so a failed attempt is never reused."""
        folders = self._folders()
        return folders[-1][0] + 1 if folders else 0

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return self.open(vs[-1]) if vs else None

    def open(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))

    def mark_checked(self, version: int) -> None:
        self.write_note(version, CHECKED_MARKER, "")

    def write_note(self, version: int, name: str, text: str) -> None:
        """Keep a short text beside a version's rows. Names start with an underscore, which readers of the rows skip."""
        fs, _, jvm = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(self.version_path(version), name), True)
        try:
            out.writeUTF(text)
        finally:
            out.close()

    def read_note(self, version: int, name: str) -> str | None:
        fs, _, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(self.version_path(version), name)
        if not fs.exists(path):
            return None
        held = fs.open(path)
        try:
            return held.readUTF()
        finally:
            held.close()


PART = "key_part"
BUCKETS_NOTE = "_BUCKETS"


class BucketedTable(VersionedTable):
    """A versioned table whose rows lie in buckets by ``key``, so that a join on the key leaves them where they are.

    A key with very many rows would fill one bucket. Its rows are dealt over numbered parts, kept in the column
    ``key_part`` (0 for every other key), and buckets hold (key, part). ``join_by_key`` repeats the other side's row for
    each part of its key. The session's catalog only describes the files; any session can open them again.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, checked: bool = False):
        super().__init__(spark, path, checked)
        self.key = key

    def _described(self, version: int, schema, buckets: int) -> str:
        """Name of the catalog table over a version's files."""
        path = self.version_path(version)
        name = f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`, {PART}) "
                       f"SORTED BY (`{self.key}`, {PART}) INTO {buckets} BUCKETS LOCATION '{place}'")
        return name

    def deal(self, df: DataFrame, row_id: str, counts: DataFrame, rows_per_part: int) -> DataFrame:
        """Add the part of each row. ``counts`` has the columns ``key`` and ``n``, at least the number of the key's rows."""
        large = counts.filter(F.col("n") > rows_per_part).select(
            F.col("key").alias("_large"), F.ceil(F.col("n") / rows_per_part).cast("int").alias("_parts"))
        part = F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int")
        return df.join(large, F.col(self.key) == F.col("_large"), "left").withColumn(PART, F.coalesce(part, F.lit(0))) \
            .drop("_large", "_parts")

    def write(self, df: DataFrame, version: int, buckets: int = 8) -> None:
        """Write rows that ``deal`` has given their parts; each task writes one bucket as one file."""
        name = self._described(version, df.schema, buckets)
        df.repartition(buckets, self.key, PART).write.insertInto(name, overwrite=True)
        self.write_note(version, BUCKETS_NOTE, str(buckets))

    def open(self, version: int) -> DataFrame:
        schema = self.spark.read.parquet(self.version_path(version)).schema
        return self.spark.table(self._described(version, schema, int(self.read_note(version, BUCKETS_NOTE))))


def join_by_key(stored: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Left join with a table that has one row per key; if ``stored`` is a bucketed table, only the other one moves.

    Parts above 0 exist only for keys with very many rows, and the files' statistics rule them out elsewhere, so looking for
    them reads next to nothing."""
    if PART not in stored.columns:
        return stored.join(other, F.col(key) == F.col(other_key), "left")
    parts = stored.filter(F.col(PART) > 0).groupBy(F.col(key).alias("_split")).agg(F.max(PART).alias("_last"))
    spread = other.join(parts, F.col(other_key) == F.col("_split"), "left") \
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_last", F.lit(0))))).drop("_split", "_last")
    return stored.join(spread, (F.col(key) == F.col(other_key)) & (F.col(PART) == F.col("_part")), "left").drop("_part")


def table_root(spark: SparkSession) -> str:
    """Where published tables live: in the folder that all executors share."""
    return os.path.join(shared_folder(spark), "walletlake_tables")


def _broken_rows(rules: dict[str, Column]) -> list[Column]:
    return [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, cond in enumerate(rules.values())]


def _repeated_keys(df: DataFrame, unique: list[str]) -> int:
    return df.groupBy(*unique).count().filter(F.col("count") > 1).count()


def _raise_if_broken(table: str, rules: dict[str, Column], counts: dict, unique: list[str] | None, repeated: int) -> None:
    problems = [f"{name}: {counts[f'_r{i}']} rows" for i, name in enumerate(rules) if counts.get(f"_r{i}")]
    if repeated:
        problems.append(f"{', '.join(unique)} unique: {repeated} repeated keys")
    if problems:
        raise DataCheckError(f"{table}: " + "; ".join(problems))


def check_table(df: DataFrame, table: str, unique: list[str] | None = None,
                rules: dict[str, Column] | None = None) -> None:
    """Run declared checks over a table and raise ``DataCheckError`` listing every
    broken one. ``rules`` maps a check name to a condition a row breaks the check with (NULL
    counts as passing). All row rules cost one aggregate pass; uniqueness one grouped pass.
    Only counts reach the driver."""
    counts = df.agg(*_broken_rows(rules)).first().asDict() if rules else {}
    _raise_if_broken(table, rules or {}, counts, unique, _repeated_keys(df, unique) if unique else 0)


def publish_version(table: VersionedTable, df: DataFrame, name: str, unique: list[str] | None = None,
                    rules: dict[str, Column] | None = None, **how) -> DataFrame:
    """Write ``df`` as the table's next version, check it, mark it checked and return it read
    back. A failed check leaves the version unmarked (so unread) and raises.

    Rows that break a rule are counted while they are written, without another pass. Only uniqueness reads the
    written keys again. ``how`` goes to the table's ``write``."""
    version = table.next_version()
    seen = Observation() if rules else None
    table.write(df.observe(seen, *_broken_rows(rules)) if rules else df, version, **how)
    written = table.open(version)
    _raise_if_broken(name, rules or {}, seen.get if rules else {}, unique, _repeated_keys(written, unique) if unique else 0)
    if table.checked:
        table.mark_checked(version)
    return written


def publish(df: DataFrame, path: str, cluster_by: list[str] | None = None,
            partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a result table as Parquet, optionally range-clustered and partitioned."""
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def changed_since(source: DataFrame, target: DataFrame | None, ts: str,
                  lookback: str | None = None, inclusive: bool = True, mark: str | None = None) -> DataFrame:
    """Rows of ``source`` at or after the stored maximum of ``ts`` minus ``lookback`` (an
    interval literal such as '12 HOURS'). An empty or missing target selects everything. ``mark`` is
    the target's column that holds the maximum, if named otherwise.

    The mark is a scalar subquery evaluated once by Spark; nothing is collected to the driver.
    """
    if target is None:
        return source
    since = target.agg(F.max(mark or ts)).scalar()
    if lookback:
        since = since - F.expr(f"INTERVAL {lookback}")
    cond = (F.col(ts) >= since) if inclusive else (F.col(ts) > since)
    return source.filter(since.isNull() | cond)


def upsert(target: DataFrame | None, delta: DataFrame, key: list[str]) -> DataFrame:
    """Replace target rows by key with the delta's rows and append new keys; columns that
    only one side has are kept and NULL on the other."""
    if target is None:
        return delta
    kept = target.join(delta.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def append_new(target: DataFrame | None, delta: DataFrame, key: list[str], order: str) -> DataFrame:
    """Insert only keys the target has never seen (first write wins): for each unseen key
    the delta row with the smallest ``order``; stored rows stay untouched."""
    rest = [c for c in delta.columns if c not in key and c != order]
    first = delta.groupBy(*key).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_row")) \
        .select(*key, "_row.*").select(*delta.columns)
    if target is None:
        return first
    fresh = first.join(target.select(*key).distinct(), key, "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)
