"""Web archives (WARC 1.1) as a Spark data source, and archives without repeated payloads.

Every task writes one file, and every file is a partition to read. The reader
parses a record's headers first; a record that pushed-down filters rule out, and
every payload if none is asked for, is skipped without being read. Archives of
other origin may be compressed (`.warc.gz`) and hold records of any type.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, InputPartition, WriterCommitMessage

from pulsefold.session import materialize, run_folder

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")
#: Headers of a record by column; a column of headers may be filtered before payloads are read.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: Repeated payloads that every executor is told of, about 100 bytes each. If there are more, pages are joined to them.
TOLD_COPIES = 500_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _folder(options: dict) -> str:
    path = options["path"]
    return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file:///") else path


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.folder = _folder(options)

    def write(self, rows: Iterator) -> Written:
        system, folder = _open(self.folder)
        system.create_dir(folder, recursive=True)
        path = f"{folder}/.{uuid.uuid4().hex}.warc"
        with system.open_output_stream(path) as file:
            for row in rows:
                file.write(encode_record(row.asDict()))
        return Written(path)

    def commit(self, messages: list) -> None:
        """Show the files of the tasks that count; those of lost tasks stay hidden."""
        system, _ = _open(self.folder)
        for message in filter(None, messages):
            folder, _, name = message.path.rpartition("/")
            system.move(message.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list) -> None:
        system, _ = _open(self.folder)
        for message in filter(None, messages):
            system.delete_file(message.path)


def encode_record(row: dict) -> bytes:
    """One record: its headers, then an HTTP response, without its body if it is a revisit."""
    body = b"" if row["record_type"] == "revisit" else bytes(row["payload"] or b"")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode() + body
    headers = [f"{name}: {''.join(c if c >= ' ' else ' ' for c in row[column])}" for column, name in HEADERS.items() if row[column] is not None]
    if row["record_type"] == "revisit":
        headers.append(f"WARC-Profile: {REVISIT_PROFILE}")
    headers += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.payloads = _folder(options), options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, str] = {}

    def pushFilters(self, filters: list) -> Iterator:
        """Take equality filters on header columns; Spark applies the others."""
        for each in filters:
            if isinstance(each, EqualTo) and each.attribute[0] in HEADERS and each.attribute[0] not in self.wanted:
                self.wanted[each.attribute[0]] = each.value
            else:
                yield each

    def partitions(self) -> list[ArchiveFile]:
        system, folder = _open(self.folder)
        files = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [ArchiveFile(x.path) for x in files if x.base_name.endswith((".warc", ".warc.gz")) and not x.base_name.startswith(".")] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        system, _ = _open(self.folder)
        with system.open_input_file(partition.path) as raw:
            file = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            while headers := _headers(file):
                start, length = file.tell(), int(headers["content-length"])
                values = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
                if all(values[column] == value for column, value in self.wanted.items()):
                    http = _headers(file) if headers.get("content-type", "").startswith("application/http") else {}
                    left = start + length - file.tell()
                    payload = file.read(left) if self.payloads and values["record_type"] != "revisit" else None
                    yield (*values.values(), int(http.get("content-length", left)), payload)
                file.seek(start + length)


def _headers(file) -> dict[str, str]:
    """The headers that come next in a file, by small-letter name; none at its end."""
    first = file.readline()
    while first in (b"\r\n", b"\n"):
        first = file.readline()
    found = {}
    while first and (line := file.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("a record's headers don't end")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcDataSource(DataSource):
    """`spark.read.format("warc")`; the option `payloads` (default true) says whether payloads are read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with filters pushed down to it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """A record for every page, in the columns of `SCHEMA`.

    Of pages with equal payloads of at least `LEAST_REVISIT_BYTES`, the one with
    the largest id is the response and the others are revisits of it. A null
    page is an empty payload.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    pages = pages.select(F.col(page_id).alias("id"), F.col(url).alias("target_uri"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    last = pages.filter(large).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("copies")).filter("copies > 1")
    last = materialize(last)
    if last.count() <= TOLD_COPIES:
        last = F.broadcast(last)  # payloads stay where they are
    revisit = F.coalesce(F.col("last") != F.col("id"), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))
    return pages.join(last, "digest", "left").select(
        name("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), F.when(revisit, name("last")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to web archives and list what they hold."""
    register(spark)
    folder = run_folder(spark, "archive")
    archive_records(spark.read.parquet(f"{base}/pages.parquet")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    number = lambda column: F.regexp_extract(column, "([0-9-]+)>$", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
