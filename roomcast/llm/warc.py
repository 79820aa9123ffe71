"""WARC archives as a Spark data source, for reading and writing.

Files are the unit of work.  A reader looks at a record's headers first and passes over
the payload of records whose headers are not wanted.  Written archives hold one
gzip member for each record that states its own length, so that passing over it takes
a seek instead of inflating it; archives from elsewhere are inflated to the next record.
"""

from __future__ import annotations

import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage,
)

from roomcast.context import cut_lineage, fresh_path

#: Columns that come straight from a record's own headers.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "record_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
ARROW_SCHEMA = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_length", pa.int64()), ("payload", pa.binary())])
#: Compressed bytes after which a writer starts a new file, and that a reader takes in one task.
FILE_BYTES = 256 << 20
#: Payload bytes in one batch of rows, about.
BATCH_BYTES = 8 << 20
SMALLEST_DUPLICATE = 1000


def store_address(path: str) -> str:
    """A Spark path as Arrow knows it."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; ``ValueError`` for a store that Arrow doesn't know."""
    return fs.FileSystem.from_uri(store_address(path)) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


def gzip_member(record: bytes) -> bytes:
    """One gzip member whose extra field ``sl`` states its whole length and that of the record."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = 24 + len(body) + 8
    if max(length, len(record)) >= 1 << 32:  # the field holds 32 bits
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record))


class Member:
    """Reads one gzip member of a file from ``begin`` on, inflating no more than is asked for."""

    def __init__(self, file: io.BufferedIOBase, begin: int):
        self.file, self.begin, self.taken = file, begin, 0
        self.inflater, self.ready = zlib.decompressobj(31), b""
        file.seek(begin)
        head = file.peek(24)[:24]
        self.stated = struct.unpack("<I", head[16:20])[0] if len(head) == 24 and head[3] == 4 and head[12:14] == b"sl" else None

    def _more(self) -> bool:
        if self.inflater.eof or not (raw := self.file.read(1 << 14)):
            return False
        self.taken += len(raw)
        self.ready += self.inflater.decompress(raw)
        return True

    def readline(self) -> bytes:
        while b"\n" not in self.ready and self._more():
            pass
        line, found, self.ready = self.ready.partition(b"\n")
        return line + found

    def read(self, size: int) -> bytes:
        parts, held = [self.ready], len(self.ready)
        self.ready = b""
        while held < size and self._more():
            parts.append(self.ready)
            held += len(self.ready)
            self.ready = b""
        whole = b"".join(parts)
        self.ready = whole[size:]
        return whole[:size]

    def end(self) -> int:
        """Where the next member begins."""
        if self.stated:
            return self.begin + self.stated
        self.ready = b""
        while self._more():
            self.ready = b""
        return self.begin + self.taken - len(self.inflater.unused_data)


def read_headers(source) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    headers = {}
    while (line := source.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def read_records(file: io.BufferedIOBase, zipped: bool, wanted: dict[str, frozenset]) -> Iterator[dict]:
    """The records of one archive whose headers have the ``wanted`` values."""
    begin = 0
    while True:
        file.seek(begin)
        if not file.peek(1):
            return
        source = Member(file, begin) if zipped else file
        while (line := source.readline()) and not line.strip():
            pass
        if not line:
            begin = source.end() if zipped else file.tell()
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {begin}")
        headers = read_headers(source)
        length = int(headers.get("content-length", 0))
        after = None if zipped else file.tell() + length
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        if all(row[column] in values for column, values in wanted.items()):
            block = source.read(length)
            if len(block) < length:
                raise ValueError(f"the WARC record at byte {begin} is cut short")
            stated = None
            if headers.get("content-type", "").startswith("application/http"):
                head, _, block = block.partition(b"\r\n\r\n")
                stated = read_headers(io.BytesIO(head.partition(b"\r\n")[2])).get("content-length")
            yield row | {"payload": block, "payload_length": int(stated) if stated else len(block)}
        begin = source.end() if zipped else after


@dataclass
class ArchivePart(InputPartition):
    """Files that one task reads."""

    files: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, wanted: dict[str, frozenset]):
        self.path, self.wanted = path, wanted

    def partitions(self) -> list[ArchivePart]:
        store, path = open_store(self.path)
        found = store.get_file_info(path)
        infos = [found] if found.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        parts, size = [ArchivePart([])], 0
        for info in sorted(infos, key=lambda i: i.path):
            if not info.is_file or not re.search(r"\.warc(\.gz)?$", info.path) or "/_" in info.path[len(path):]:
                continue
            if parts[-1].files and size + info.size > FILE_BYTES:
                parts.append(ArchivePart([]))
                size = 0
            parts[-1].files.append(info.path)
            size += info.size
        return parts

    def read(self, partition: ArchivePart) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(self.path)
        rows, held = [], 0
        for path in partition.files:
            with io.BufferedReader(store.open_input_file(path), 1 << 16) as file:
                for row in read_records(file, path.endswith(".gz"), self.wanted):
                    rows.append(row)
                    held += len(row["payload"])
                    if held > BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


@dataclass
class WrittenArchives(WriterCommitMessage):
    """The files that one task wrote, still in the folder for unfinished ones."""

    files: list[str]


def record_bytes(row: dict) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers of its page and leaves out the payload."""
    payload = row["payload"] or b""
    length = len(payload) if row.get("payload_length") is None else row["payload_length"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    block = http + (b"" if row["record_type"] == "revisit" else payload)
    headers = {name: re.sub(r"\s+", " ", row[column]) for column, name in HEADERS.items() if row.get(column) is not None}
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's records into files of its own; only those of tasks that counted are moved into place."""

    def __init__(self, path: str):
        self.path, self.unfinished = path, f"_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenArchives:
        store, path = open_store(self.path)
        store.create_dir(f"{path}/{self.unfinished}")
        files, out, size = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{path}/{self.unfinished}/{files[-1]}", compression=None), 0
                member = gzip_member(record_bytes(batch.slice(i, 1).to_pylist()[0]))
                out.write(member)
                size += len(member)
                if size > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return WrittenArchives(files)

    def commit(self, messages: list[WrittenArchives | None]) -> None:
        store, path = open_store(self.path)
        for file in (f for m in messages if m for f in m.files):
            store.move(f"{path}/{self.unfinished}/{file}", f"{path}/{file}")
        self.abort(messages)

    def abort(self, messages: list[WrittenArchives | None]) -> None:
        store, path = open_store(self.path)
        if store.get_file_info(f"{path}/{self.unfinished}").type != fs.FileType.NotFound:
            store.delete_dir(f"{path}/{self.unfinished}")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc").mode("append").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        wanted = {c: frozenset(json.loads(self.options[c])) for c in HEADERS if c in self.options}
        return WarcReader(self.options["path"], wanted)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are added to a folder; write with mode append")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, **headers: str | list[str]) -> DataFrame:
    """The records of a ``.warc`` or ``.warc.gz`` file, or of all below a folder.

    ``headers`` keep only records whose header column has the value, or one of the
    values, given: ``read_warc(spark, path, record_type="response")``.  They are tested
    before a payload is read.  They belong to the load and not to a later ``where``,
    because Spark hands the filters pushed to a Python source by one scan of a
    DataFrame on to its other scans.

    Headers that a record lacks are null; a record without a payload has an empty one.
    Files and folders whose names begin with ``_`` are passed over, and a folder without
    archives gives an empty table.  A record that is cut short fails the job.
    """
    if unknown := set(headers) - set(HEADERS):
        raise ValueError(f"no header columns: {sorted(unknown)}")
    spark.dataSource.register(WarcSource)
    wanted = {c: json.dumps([v] if isinstance(v, str) else list(v)) for c, v in headers.items()}
    return spark.read.format("warc").options(**wanted).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records``, with the columns that :func:`read_warc` returns, to the archives in ``path``."""
    open_store(path)  # an unknown store fails here and not in the tasks
    records.sparkSession.dataSource.register(WarcSource)
    columns = [F.col(c).cast("string") for c in HEADERS] + [F.col("payload_length").cast("long"), F.col("payload").cast("binary")]
    records.select(*columns).write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, smallest_duplicate: int = SMALLEST_DUPLICATE) -> DataFrame:
    """One WARC record for each row of ``pages(page_id, url, html)``.

    Of pages with equal payloads of at least ``smallest_duplicate`` bytes the one with
    the largest ``page_id`` is a response and the others revisit it.  Other columns are
    ignored.

    * A null ``html`` is an empty payload; a null ``url`` leaves the header out.
    * Rows that repeat the largest ``page_id`` of a payload are all responses.
    * Rows without ``page_id`` have a record without id; among equal payloads they
      revisit the others, or are responses where no row has an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")}
    )
    large = F.col("payload_length") >= smallest_duplicate
    # Written first: Spark can then split the join's share of a payload that very many pages have.
    repeated = cut_lineage(
        pages.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.col("digest").alias("_digest"), "original")
    )
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    urn = F.lit("urn:page:")
    return pages.join(repeated, (F.col("digest") == F.col("_digest")) & large, "left").select(
        F.concat(F.lit("<"), urn, "page_id", F.lit(">")).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisits, F.concat(F.lit("<"), urn, "original", F.lit(">"))).alias("refers_to"),
        "payload_length",
        F.when(~revisits, F.col("payload")).alias("payload"),
    )


def page_number(urn: str) -> Column:
    """The page id in a record id that :func:`page_records` made."""
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def run_warc(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages below ``root`` in the shared folder and list the records that the archives hold."""
    path = fresh_path(spark, "warc")
    write_warc(page_records(spark.read.parquet(f"{root}/pages.parquet")), path)
    # What was stored is measured anew; a revisit states its page's length and digest.
    stored = read_warc(spark, path, record_type="response").select(
        "*", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest")
    )
    stated = read_warc(spark, path, record_type="revisit").select(
        "*", F.col("payload_length").alias("bytes"), F.substring_index("payload_digest", ":", -1).alias("digest")
    )
    return stored.unionByName(stated).select(
        page_number("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", page_number("refers_to").alias("refers_to"),
    )
