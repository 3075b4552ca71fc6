"""Web archives: a writer of one gzip member per record, and a splittable reader.

A compressed archive has no index, yet each record starts its own gzip member.
The reader gives every task a range of bytes.  The task looks for gzip's magic
number, proves a candidate by decoding the start of a record from it, and then
owns all records that start inside its range, the last of which may end beyond.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.session import stored, work_dir

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 18
_END = b"\r\n\r\n"
#: Payloads below this size are always stored, as a reference would not be shorter.
LEAST_SHARED_BYTES = 100
#: Beyond so many ranges, a reading task takes several.
MOST_READING_TASKS = 50_000


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop-style address."""
    if ":/" not in uri:
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, date: str) -> bytes:
    """One record; a revisit names the page that holds its payload."""
    head = ["WARC/1.1", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            f"Page-ID: {'' if page_id is None else page_id}", f"Payload-Length: {len(payload)}"]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        head += ["WARC-Type: response", "Content-Type: application/http; msgtype=response"]
        body = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload
    else:
        head += ["WARC-Type: revisit", f"Refers-To-Page-ID: {refers_to}", "WARC-Profile: "
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        body = b""
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + _END + body + _END


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` to ``folder``; returns ``path, size`` of each archive.

    The payload is the html in UTF-8; NULL counts as empty.  Of the records
    with equal payloads of at least ``LEAST_SHARED_BYTES``, those of the
    smallest page_id are responses and the others revisits of it.  Rows without
    a page_id are always responses.  A task that is run again writes a new file,
    and only files of finished tasks are listed.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    keys = stored(pages.select("page_id", F.sha2("payload", 256).alias("digest"),
                               F.octet_length("payload").alias("size"))
                  .filter(F.col("page_id").isNotNull() & (F.col("size") >= LEAST_SHARED_BYTES)),
                  "payload-digests")
    first = stored(keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                              F.max("page_id").alias("last"))
                   .filter("refers_to < last").drop("last"), "shared-payloads")
    revisits = stored(keys.join(first, "digest").filter("page_id != refers_to")
                      .select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = (pages.withColumn("digest", F.sha2("payload", 256))
            .join(revisits, ["page_id", "digest"], "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        context = TaskContext.get()
        name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz"
        size = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    page_id, digest, url, payload, refers_to = (
                        batch.column(c)[i].as_py()
                        for c in ("page_id", "digest", "url", "payload", "refers_to"))
                    packed = zlib.compress(_record(page_id, url, payload, digest, refers_to, date),
                                           4, 31)
                    out.write(packed)
                    size += len(packed)
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())],
                              ["path", "size"])

    return stored(rows.select("page_id", "digest", "url", "payload", "refers_to")
                  .mapInArrow(write, "path string, size long"), "archives")


class _Member:
    """Decodes one gzip member from a file, piece by piece."""

    def __init__(self, file, start: int):
        self.file, self.at = file, start
        self.decoder, self.text = zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Decode a further piece; false at the member's end."""
        if self.decoder.eof:
            return False
        data = self.decoder.unconsumed_tail
        if not data:
            data = self.file.read_at(_READ, self.at)
            self.at += len(data)
            if not data:
                raise zlib.error("the file ends inside a record")
        self.text += self.decoder.decompress(data, 4 * _READ)
        return True

    def until(self, mark: bytes) -> bytes:
        """What comes before ``mark``, which is skipped."""
        while mark not in self.text and self.more():
            pass
        head, _, self.text = self.text.partition(mark)
        return head

    def end(self) -> int:
        """Where the next member starts."""
        while self.more():
            self.text = b""
        return self.at - len(self.decoder.unused_data)


def _headers(member: _Member) -> dict[str, str]:
    """A record's header fields by lower-case name; empty if it does not start like one."""
    while len(member.text) < 5 and member.more():
        pass
    if not member.text.startswith(b"WARC/"):
        return {}
    lines = member.until(_END).decode("utf-8", "replace").split("\r\n")[1:]
    fields = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _starts_record(file, at: int) -> bool:
    try:
        fields = _headers(_Member(file, at))
        return "warc-type" in fields and fields.get("content-length", "").isdecimal()
    except zlib.error:
        return False


def _first_record(file, begin: int, end: int) -> int | None:
    """The first record that starts in ``begin:end``."""
    while begin < end:
        data = file.read_at(min(_READ, end - begin) + len(_MAGIC) - 1, begin)
        found = data.find(_MAGIC)
        while found >= 0:
            if _starts_record(file, begin + found):
                return begin + found
            found = data.find(_MAGIC, found + 1)
        begin += _READ
    return None


def _read_record(file, at: int) -> tuple[dict[str, str], int, str, int]:
    """Headers, payload size and digest of the record at ``at``, and the next one's place."""
    member = _Member(file, at)
    fields = _headers(member)
    left = int(fields["content-length"])
    if left and fields.get("content-type", "").startswith("application/http"):
        left = max(0, left - len(member.until(_END)) - len(_END))
    size, digest = left, hashlib.sha256()
    while left:
        if not member.text and not member.more():
            raise ValueError(f"record at {at} is shorter than it says")
        part, member.text = member.text[:left], member.text[left:]
        digest.update(part)
        left -= len(part)
    return fields, size, digest.hexdigest(), member.end()


def read_archives(archives: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """A row for each record of the archives ``path, size``.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    A response's size and digest are taken from the payload read; a payload
    that differs from its recorded SHA-256 raises an error.  A revisit has the
    size and digest that its headers give for the page it refers to, NULL where
    they give none.  Records of other types, such as ``warcinfo`` and
    ``request``, are skipped.  Records of other writers have no page_id.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = _open(row["path"])
                rows = []
                with system.open_input_file(path) as file:
                    at = _first_record(file, row["begin"], row["end"])
                    while at is not None and at < row["end"]:
                        fields, size, digest, following = _read_record(file, at)
                        at, here = following, at
                        kind = fields["warc-type"].lower()
                        if kind not in ("response", "revisit"):
                            continue
                        known, _, told = fields.get("warc-payload-digest", "").partition(":")
                        told = told if known.lower() == "sha256" else None
                        if kind == "response" and told and told != digest:
                            raise ValueError(f"damaged payload in {path} at {here}")
                        page, refers_to, length = (
                            int(fields[k]) if fields.get(k) else None
                            for k in ("page-id", "refers-to-page-id", "payload-length"))
                        rows.append((page, size, digest, kind, None) if kind == "response"
                                    else (page, length, told, kind, refers_to))
                if rows:
                    yield pa.record_batch(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (
                            pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    ranges = archives.filter("size > 0").select(
        "path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)")).alias("begin"))
    ranges = ranges.select("path", "begin", F.least(F.col("begin") + split_bytes, "size").alias("end"))
    # A fixed number, since Spark would merge rows as small as these into one task.
    tasks = min(max(ranges.count(), 1), MOST_READING_TASKS)
    return ranges.repartition(tasks).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and read them back."""
    return read_archives(write_archives(pages, work_dir(spark, "warc")))
