"""Writing pages as WARC archives and reading them back.

Pages are cut into ranges of ids that depend on the data alone and sorted within them.  Each range
starts new files, and a file ends when its compressed size reaches a limit.  Headers, record ids
and digests come from the content, so reruns write the same bytes.

Tasks write files under temporary names and report them.  Once all are written, the reported
files get their final names, and a manifest lists them.  Readers open only files in the manifest, so
files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections import Counter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.llm.ranges import range_of, range_starts
from civicpulse.llm.tables import utf8

# Uncompressed bytes of a range and compressed bytes of a file.
RANGE_BYTES = 64 << 20
FILE_BYTES = 16 << 20
SMALLEST_REVISIT = 100
DATE = "2000-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "range int, number int, temporary string, name string, records bigint, bytes bigint"


def _record_id(key: int | None, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{copy}')}>"


def record(key: int | None, copy: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record or, with `refers_to`, one that revisits that page's payload."""
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = status if refers_to is not None else status + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(key, copy),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, 0),
        "X-Page-Id": key,
        "X-Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Files:
    """The files of one task: each record is a gzip member of its own."""

    def __init__(self, folder: str, most_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.most_bytes = most_bytes
        self.range, self.number, self.out = None, 0, None
        self.done = []

    def add(self, range_: int, data: bytes) -> None:
        if range_ != self.range:
            self.close()
            self.range, self.number = range_, 0
        if self.out is None:
            self.temporary = f"writing-{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.records = self.bytes = 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.records += 1
        self.bytes += len(member)
        if self.bytes >= self.most_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.range:06d}-{self.number:04d}.warc.gz"
            self.done.append((self.range, self.number, self.temporary, name, self.records, self.bytes))
            self.out, self.number = None, self.number + 1


def _revisits(pages: DataFrame) -> DataFrame:
    """``key``, ``digest`` and ``refers_to`` of pages whose payload an earlier page has too."""
    large = pages.where(F.octet_length("html") >= SMALLEST_REVISIT).select("key", F.sha2("html", 256).alias("digest"))
    first = large.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = large.join(first.drop("n"), "digest").where("refers_to is not null and (key is null or key > refers_to)")
    return later.select("key", "digest", "refers_to").distinct()


def write_warc(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = DATE, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each row of `pages` below the new `folder`; returns the manifest.

    `folder` must be a URI or path that every executor can write to.  Of equal payloads of at
    least 100 bytes, the page with the smallest id gets a response record and the others
    revisit it; rows that repeat this id and payload are responses too.  A NULL page is an
    empty payload; a NULL url leaves its header out; a NULL id comes after all others.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col(id_col).cast("bigint").alias("key"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    )
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    ranges = total // range_bytes + 1
    starts = range_starts(pages, "key", ranges)
    # What a page revisits travels as a row of its own that sorts before the page.
    none = F.lit(None).cast("string")
    rows = pages.select("key", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("bigint").alias("refers_to"))
    notes = _revisits(pages).select("key", F.lit(0).alias("kind"), none.alias("url"), F.col("digest").alias("html"), "refers_to")
    sorted_rows = (
        rows.unionByName(notes).withColumn("range", range_of(F.col("key"), starts))
        .repartition(len(starts) + 1, "range").sortWithinPartitions("range", "key", "kind", "url", "html")
    )
    storage.make_dir(spark, folder)

    def write(batches):
        files, last, noted, copies = _Files(folder, file_bytes), object(), {}, Counter()
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("range", "key", "kind", "url", "refers_to")]
            for range_, key, kind, url, refers_to, html in zip(*columns, utf8(batch.column("html")), strict=True):
                if key != last:
                    last, noted, copies = key, {}, Counter()
                if kind == 0:
                    noted[html.decode()] = refers_to
                    continue
                found = noted.get(hashlib.sha256(html).hexdigest()) if noted else None
                files.add(range_, record(key, copies[key], url, html, found, date))
                copies[key] += 1
        files.close()
        names = [field.split()[0] for field in FILES.split(", ")]
        if files.done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*files.done, strict=True)), strict=True)), _schema(FILES))

    # The report of finished files is stored before any gets its final name.
    report = f"{folder}/written"
    sorted_rows.mapInArrow(write, FILES).write.parquet(report)
    files = spark.read.parquet(report)

    def name(batches):
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist(), strict=True):
                if store.get_file_info(f"{base}/{old}").type != fs.FileType.NotFound:
                    store.move(f"{base}/{old}", f"{base}/{new}")
            yield batch

    storage.publish(spark, lambda path: files.mapInArrow(name, FILES).write.parquet(path), f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def parse(stream):
    """(headers, payload) of each record of an uncompressed WARC stream, one at a time."""
    while version := stream.readline():
        if version == b"\r\n":
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("a WARC record is cut off")
        http, _, payload = block.partition(b"\r\n\r\n")
        fields = dict(line.lower().split(b": ", 1) for line in http.split(b"\r\n")[1:])
        headers["payload-length"] = int(fields[b"content-length"])
        yield headers, payload


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of an archive folder: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, if wanted, ``payload`` (NULL for revisits).

    Payloads are checked against their digests.
    """
    columns = (
        "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
        + ", payload binary" * payloads
    )
    manifest = spark.read.parquet(f"{folder}/manifest").select("name")

    def read(batches):
        store, base = fs.FileSystem.from_uri(folder)
        schema = _schema(columns)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as packed, gzip.open(packed) as stream:
                    for h, payload in parse(stream):
                        digest, response = h["warc-payload-digest"].removeprefix("sha256:"), h["warc-type"] == "response"
                        if response and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: payload and digest of {h['warc-record-id']} differ")
                        numbers = [int(h[k]) if k in h else None for k in ("x-page-id", "x-refers-to-page-id")]
                        row = (numbers[0], h.get("warc-target-uri"), h["warc-type"], numbers[1], h["payload-length"], digest)
                        rows.append(row + ((payload if response else None,) if payloads else ()))
                        size += len(payload) * payloads
                        if len(rows) >= 5_000 or size > 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    files = manifest.count()
    return manifest.repartition(max(1, files), "name").mapInArrow(read, columns)
