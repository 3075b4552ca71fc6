import gzip
import hashlib

from facturo.llm.warc import archive_round_trip, read_archives, write_archives
from facturo.session import work_dir

BIG = "é<p>" * 300_000


def expected(rows):
    first = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        if page_id is not None and len(data) >= 100:
            first[data] = min(page_id, first.get(data, page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = first.get(data) if page_id is not None else None
        refers = None if refers == page_id else refers
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(),
                    "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_round_trip_over_any_split(spark):
    # Made-up pages, one of which quotes a record and gzip's magic number.
    rows = [(9, "http://a", "x" * 200), (4, None, "x" * 200), (5, "http://b\r\nX: y", "x" * 200),
            (1, "u", None), (2, "u", ""), (3, "u", "short"), (6, "u", "short"), (7, "u", BIG),
            (None, "u", "x" * 200), (8, "u", "WARC/1.1\r\n\r\n\x1f\x08 \r\n\r\n" * 20), (7, "u", BIG)]
    pages = spark.createDataFrame([(*r, 0) for r in rows],
                                  "page_id long, url string, html string, size int").repartition(2)
    archives = write_archives(pages, work_dir(spark, "warc-test"))
    for split in (100, 999, 1 << 24):
        got = sorted((tuple(r) for r in read_archives(archives, split).collect()), key=str)
        assert got == expected(rows)
    for row in archives.filter("size > 0").collect():
        with open(row.path.removeprefix("file:"), "rb") as file:
            assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_round_trip(spark, pages).collect() == []


def test_each_range_has_a_task(spark):
    pages = spark.range(400).selectExpr("id page_id", "'u' url", "repeat(sha2(string(id), 256), 9) html")
    archives = write_archives(pages.repartition(1), work_dir(spark, "warc-test"))
    split = archives.agg({"size": "sum"}).first()[0] // 20 + 1
    assert read_archives(archives, split).rdd.getNumPartitions() == 20
    assert read_archives(archives, split).count() == 400


def test_records_of_other_writers(spark, scratch):
    # Made-up archive with record types, digests and header spelling that this writer does not use.
    def record(kind, body, *more):
        head = ["WARC/1.0", f"WARC-Type:{kind}", f"content-length: {len(body)}", *more]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    data = b"".join([
        record("warcinfo", b"software: made up"),
        record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http"),
        record("response", b"HTTP/1.1 200 OK\r\n\r\nhello", "Content-Type: application/http",
               "WARC-Payload-Digest: sha1:AAAA"),
        record("revisit", b"", "WARC-Payload-Digest: sha1:AAAA")])
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        size = file.write(data)
    archives = spark.createDataFrame([(f"{scratch}/other.warc.gz", size)], "path string, size long")
    want = [(None, 5, hashlib.sha256(b"hello").hexdigest(), "response", None),
            (None, None, None, "revisit", None)]
    for split in (40, 1 << 20):
        assert sorted(map(tuple, read_archives(archives, split).collect()), key=str) == sorted(want, key=str)
