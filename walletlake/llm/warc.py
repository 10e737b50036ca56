"""Write web pages to WARC archives and read them back.

Records are dealt into shards by ranges of page ids and sorted within. One task writes a
shard's files, starting a new one when the compressed size reaches a limit, under temporary names that
no other attempt of the task uses. A table lists the files of the attempts that counted; only these get
their final names, and the archive is complete once its manifest is written. A payload that
repeats an earlier page's is written as a revisit without content.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.frames import utf8

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "shard long, part long, temporary string, name string, records long, bytes long, digest string"
_BOUND_SAMPLE = 20_000


def record_head(page: int | None, url: str | None, kind: str, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """WARC and HTTP headers of a record, in a fixed order. Spaces and control characters in the
    address are percent-encoded."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    place = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}", f"WARC-Target-URI: {place}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (size if kind == 'response' else 0)}"]
    if kind == "revisit":
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


class _Shard:
    """The files of one shard; a new one begins once the last has reached ``limit`` bytes."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.part, self.out, self.done = shard, limit, 0, None, []
        self.attempt = f"{TaskContext.get().taskAttemptId()}-{uuid.uuid4().hex}"

    def add(self, member: bytes) -> None:
        if self.out is None:
            self.temporary = f"_{self.shard:06d}-{self.part:05d}-{self.attempt}.tmp"
            self.out, self.size, self.records, self.digest = self.files.open_output_stream(f"{self.folder}/{self.temporary}", compression=None), 0, 0, hashlib.sha256()
        self.out.write(member)
        self.digest.update(member)
        self.size, self.records = self.size + len(member), self.records + 1
        if self.size >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.shard, self.part, self.temporary, f"pages-{self.shard:06d}-{self.part:05d}.warc.gz", self.records, self.size, self.digest.hexdigest()))
            self.out, self.part = None, self.part + 1


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z",
                   least_revisit: int = 100, shard_bytes: int = 64 << 20, file_bytes: int = 32 << 20) -> DataFrame:
    """Write a record for every page to gzipped WARC files in the new folder ``folder``, and return its manifest.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the smallest id is a response and
    the others revisit it; all smaller payloads are responses. Null payloads count as empty. Ids are integers;
    rows that share id and payload are written alike, and pages without id are responses. The same pages
    give the same files, byte for byte, however they are partitioned, except where ids repeat.

    ``folder`` is a path or address that all executors can write to, through pyarrow's file systems. ``shard_bytes`` is the
    uncompressed size that a task handles, ``file_bytes`` the compressed size at which a file ends.
    """
    spark, payload = pages.sparkSession, utf8(html_col)
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"), payload.alias("html"))
    keys = rows.select("id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    known = keys.filter((F.col("size") >= least_revisit) & F.col("id").isNotNull())
    firsts = known.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")
    revisits = known.select("id", "digest").join(firsts, "digest").filter("id > refers_to")

    total = keys.agg(F.sum("size")).first()[0] or 0
    shards = int(total // shard_bytes) + 1
    sample = sorted(r["id"] for r in keys.filter("id IS NOT NULL").select("id").orderBy(F.xxhash64("id"), "id").limit(_BOUND_SAMPLE).collect())
    bounds = sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []
    shard = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b <= F.coalesce("id", F.lit(-(1 << 63))))) if bounds else F.lit(0)

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    nothing = lambda kind: F.lit(None).cast(kind)
    both = revisits.select("id", nothing("string").alias("url"), nothing("binary").alias("html"), "digest", "refers_to").distinct().union(
        rows.select("id", "url", "html", nothing("string"), nothing("long"))).withColumn("shard", shard.cast("int"))
    # A page's revisit notes, which have a digest, come right before it.
    dealt = both.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "id", F.col("digest").isNull(), "url")
    files = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("digest", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, noted_for, notes = None, None, {}
        for batch in batches:
            columns = [batch.column(c) for c in ("id", "url", "html", "digest", "refers_to", "shard")]
            for i in range(len(batch)):
                page, url, html, digest, refers_to, number = (c[i].as_py() for c in columns)
                if digest is not None:
                    notes = notes if page == noted_for else {}
                    noted_for, notes[digest] = page, refers_to
                    continue
                if out is None:
                    out = _Shard(folder, number, file_bytes)
                own = hashlib.sha256(html).hexdigest()
                first = notes.get(own) if page is not None and page == noted_for else None
                kind = "response" if first is None else "revisit"
                record = record_head(page, url, kind, own, len(html), first, date) + (html if first is None else b"") + b"\r\n\r\n"
                out.add(gzip.compress(record, 6, mtime=0))
        if out is not None:
            out.close()
            yield _table(out.done, files)

    written = f"{folder.rstrip('/')}/_written"
    dealt.mapInArrow(write, _FILES).write.parquet(written)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                if store.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:  # else an earlier attempt did it
                    store.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    manifest = f"{folder.rstrip('/')}/_manifest"
    spark.read.schema(_FILES).parquet(written).mapInArrow(publish, _FILES).drop("temporary").write.parquet(manifest)
    return spark.read.parquet(manifest)


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers and block of every record of an archive, one at a time."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record ends too early")
        yield headers, block


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all files in a manifest: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and
    ``html`` (null for revisits). Digests and lengths of responses are computed from their payloads, and a
    record whose header says otherwise stops the job."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("html", pa.binary())])
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn and urn != "<urn:page:>" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, length = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rpartition(b": ")[2])
                        full = headers["WARC-Type"] == "response"
                        if full and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, length):
                            raise ValueError(f"{headers['WARC-Record-ID']} in {name} is damaged")
                        rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], number(headers.get("WARC-Refers-To")),
                                     digest, length, payload if full else None))
                        size += len(payload)
                        if size > 8 << 20:
                            yield _table(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield _table(rows, schema)

    found = manifest.select("name").repartitionByRange(max(1, manifest.count()), "name").mapInArrow(  # a task for each file
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html binary")
    return found.withColumn("html", F.col("html").cast("string"))
