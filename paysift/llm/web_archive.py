"""Store web pages as WARC files and read them back through a two-level capture index.

Records are compressed one by one, so each can be read alone. A payload that
occurs more than once is stored with the page of the smallest id; the others
are revisit records that refer to it. Spark's text writer makes the files: it
puts one zero byte after each compressed record, padding that gzip readers skip.

The index holds a line per capture, sorted by the URL with its host reversed,
in compressed blocks of some thousand lines. A directory keeps the first key of
each block. A lookup searches the directory, then one block, then reads only
the bytes of the captures found.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.frames import materialize, pack, read_table, scratch_dir, unpack

LEAST_SHARED = 100  # bytes from which equal payloads are stored once
RECORDS_PER_FILE = 5_000
_LINES = 2_000
_RECORD = "record_type string, page_id long, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts reversed, then path and query; scheme, port and fragment don't count."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # a malformed address is its own key
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    clean = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of an uncompressed record; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    page = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"record_type": fields["WARC-Type"], "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "refers_to": page("WARC-Refers-To"),
            "payload": None if revisit else body}


def _gzip(data: bytes) -> bytes:
    press = zlib.compressobj(4, wbits=31)
    return press.compress(data) + press.flush()


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to WARC files in a new folder.

    A null page is an empty payload, a null URL an empty one. Of rows with
    equal payloads of LEAST_SHARED bytes or more, those with the smallest id
    are responses. Rows without an id are always responses.

    Spark ends each row with a separator. A zero byte fits: gzip members of
    less than 16 MB end with one, and an empty member follows longer ones. So
    the files are plain gzip files, one member after the other.
    """
    pages = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                         F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"))
    digest = F.sha2(F.col("html").cast("binary"), 256)
    prints = materialize(pages.where((F.octet_length("html") >= LEAST_SHARED) & F.col("id").isNotNull()).select("id", digest.alias("digest")), "digests")
    first = prints.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("last > refers_to").drop("last")
    again = prints.join(first, "digest").where("id > refers_to").groupBy("id").agg(
        F.map_from_entries(F.collect_set(F.struct("digest", "refers_to"))).alias("seen"))  # one entry, unless rows repeat the id

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                member = _gzip(_record(page, url, html, digest, refers_to, date))
                out.append((member if member[-1] == 0 else member + _gzip(b""))[:-1])
            yield pa.record_batch([pa.array(out, pa.binary())], names=["record"])

    refers_to = F.try_element_at("seen", F.col("digest"))
    # Both joins shuffle at every size, so that the disk a run needs follows the input.
    (pages.withColumn("digest", digest).join(again.hint("merge"), "id", "left")
     .select("id", "url", F.col("html").cast("binary").alias("html"), "digest", refers_to.alias("refers_to"))
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The capture index of the files in a folder, stored: rows (block, first_key, lines), in key order."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(data):
                    member, size = zlib.decompressobj(wbits=31), 0
                    text = b""
                    while not member.eof:
                        text += member.decompress(data[at + size:at + size + 65536])
                        size += min(65536, len(data) - at - size)
                    size -= len(member.unused_data)
                    if text:
                        found = parse_record(text)
                        rows.append((url_key(found["url"]), found["page_id"], path, at, size))
                    at += size
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=_LINE)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo in range(0, batch.num_rows, _LINES):
                part = batch.slice(lo, _LINES)
                yield pa.record_batch([pa.array([number]), pa.array([part["key"][0].as_py()]), pa.array([pack(dict(zip(part.schema.names, part.columns)))], pa.binary())],
                                      names=["block", "first_key", "lines"])
                number += 1

    lines = materialize(_files(spark, folder).mapInArrow(captures, "key string, page_id long, path string, start long, size long"), "captures")
    return materialize(lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                       .mapInArrow(blocks, "block long, first_key string, lines binary"), "capture-index")


_LINE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("path", pa.string()), ("start", pa.int64()), ("size", pa.int64())])


def read_archive(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """All captures of an index, read from their places in the files of ``folder``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in batch["lines"]:
                yield unpack(lines.as_buffer()).select(["path", "start", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, spans in zip(batch["content"], batch["spans"].to_pylist()):
                data = memoryview(content.as_buffer())
                for lo in range(0, len(spans), 200):
                    found = [parse_record(zlib.decompress(data[s["start"]:s["start"] + s["size"]], wbits=31)) for s in spans[lo:lo + 200]]
                    yield pa.RecordBatch.from_pylist(found, schema=_FIELDS)

    spans = index.mapInArrow(places, "path string, start long, size long").groupBy("path").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return _files(spark, folder).join(spans.hint("merge"), "path").select("content", "spans").mapInArrow(read, _RECORD)


_FIELDS = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


@dataclass
class CaptureIndex:
    """Lookups by URL: the directory in memory, one entry per block, and the blocks as stored."""

    blocks: DataFrame

    def __post_init__(self):
        self.directory = [(r.first_key, r.block) for r in self.blocks.select("first_key", "block").orderBy("first_key", "block").collect()]

    def lookup(self, url: str) -> list[dict]:
        """All captures of a URL, by page id; an unknown URL has none."""
        key = url_key(url)
        first = max(bisect_left(self.directory, key, key=lambda d: d[0]) - 1, 0)
        numbers = [block for _, block in self.directory[first:bisect_right(self.directory, key, key=lambda d: d[0])]]
        found = []
        for row in self.blocks.where(F.col("block").isin(numbers)).collect() if numbers else []:
            lines = unpack(row.lines)
            keys = lines["key"].to_pylist()
            found += lines.slice(lo := bisect_left(keys, key), bisect_right(keys, key) - lo).to_pylist()
        return [parse_record(zlib.decompress(self._bytes(x), wbits=31)) for x in sorted(found, key=lambda x: (x["page_id"] is not None, x["page_id"]))]

    def _bytes(self, line: dict) -> bytes:
        """Only the bytes of one record, from any file system that Spark reads."""
        jvm, conf = self.blocks.sparkSession._jvm, self.blocks.sparkSession._jsparkSession.sessionState().newHadoopConf()
        path = jvm.org.apache.hadoop.fs.Path(line["path"])
        stream = path.getFileSystem(conf).open(path)
        try:
            stream.seek(line["start"])
            return bytes(stream.readNBytes(line["size"]))
        finally:
            stream.close()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back through their capture index."""
    folder = scratch_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder, index_archive(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
