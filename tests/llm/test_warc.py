"""Pages written to web archives and read back."""

import gzip
import hashlib
import os

import pytest

from pulsefold.llm import warc


def test_round_trip_and_filters(spark, tmp_path):
    warc.register(spark)
    big = "é" * 600
    rows = [(1, "http://a.example/\n", big), (2, None, big), (3, "http://c.example", "small"), (4, "d", "small"), (5, "e", None), (6, "f", "x\r\n\r\ny")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, payload string")
    folder = str(tmp_path / "a")
    warc.archive_records(pages).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    got = {r["record_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload"] and bytes(r["payload"]).decode()) for r in read.collect()}
    assert got["<urn:page:1>"] == ("revisit", "<urn:page:2>", 1200, None)
    assert {k: v[3] or "" for k, v in got.items() if v[0] == "response"} == {f"<urn:page:{i}>": h or "" for i, _, h in rows if i != 1}
    assert [r["record_id"] for r in read.filter("record_type = 'revisit'").collect()] == ["<urn:page:1>"]
    assert spark.read.format("warc").option("payloads", "false").load(folder).filter("payload is not null").count() == 0
    warc.archive_records(pages.limit(0)).write.format("warc").mode("append").save(str(tmp_path / "b"))
    assert spark.read.format("warc").load(str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("name", ["crawl.warc", "crawl.warc.gz"])
def test_archives_of_other_origin(spark, tmp_path, name):
    """Records made up for the test: a description of the archive, a plain file, and a request with its response."""
    blocks = [("warcinfo", "application/warc-fields", b"software: x\r\n"), ("resource", "text/plain", b"a\r\n\r\nb"), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n"),
              ("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + b"page" * 5000), ("metadata", "text/plain", b"")]
    pack = gzip.compress if name.endswith(".gz") else bytes
    with open(tmp_path / name, "wb") as file:
        for i, (kind, content, block) in enumerate(blocks):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
            file.write(pack(head.encode() + block + b"\r\n\r\n"))
    warc.register(spark)
    records = spark.read.format("warc").load(str(tmp_path))
    got = [(r["record_type"], bytes(r["payload"])) for r in records.orderBy("record_id").collect()]
    assert got == [(kind, block.split(b"\r\n\r\n", 1)[-1] if kind in ("request", "response") else block) for kind, _, block in blocks]
    assert [r["payload_bytes"] for r in records.filter("record_type = 'response'").collect()] == [20000]


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_tables(spark, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table)
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    last = {p: i for i, p in sorted(payloads.items()) if len(p) >= 1000}
    expected = {i: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", last[p]) if last.get(p, i) != i else ("response", None))) for i, p in payloads.items()}
    assert {r[0]: tuple(r)[1:] for r in warc.page_archive(spark, base).collect()} == expected
